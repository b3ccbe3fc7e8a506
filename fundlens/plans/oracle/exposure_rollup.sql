-- Each level as an aggregate of its own.
WITH {{book}},
money AS (
  SELECT trim(fund) AS fund, underlying,
    100 * (coalesce(delta, 0) * quantity)::DECIMAL(22,8) * underlying_price AS d,
    100 * coalesce(theta, 0) * quantity AS t, 100 * coalesce(vega, 0) * quantity AS v
  FROM priced
)
SELECT 'fund_underlying', fund, underlying, count(*), coalesce(sum(d), 0)::DECIMAL(38,8), coalesce(sum(t), 0)::DECIMAL(38,8), coalesce(sum(v), 0)::DECIMAL(38,8) FROM money GROUP BY fund, underlying
UNION ALL SELECT 'fund', fund, NULL, count(*), coalesce(sum(d), 0)::DECIMAL(38,8), coalesce(sum(t), 0)::DECIMAL(38,8), coalesce(sum(v), 0)::DECIMAL(38,8) FROM money GROUP BY fund
UNION ALL SELECT 'underlying', NULL, underlying, count(*), coalesce(sum(d), 0)::DECIMAL(38,8), coalesce(sum(t), 0)::DECIMAL(38,8), coalesce(sum(v), 0)::DECIMAL(38,8) FROM money GROUP BY underlying
UNION ALL SELECT 'total', NULL, NULL, count(*), coalesce(sum(d), 0)::DECIMAL(38,8), coalesce(sum(t), 0)::DECIMAL(38,8), coalesce(sum(v), 0)::DECIMAL(38,8) FROM money HAVING count(*) > 0
