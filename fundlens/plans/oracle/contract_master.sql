WITH s AS (
  SELECT DISTINCT symbol FROM (SELECT stock_ticker AS symbol FROM holding_rows UNION ALL SELECT ticker FROM trade_rows)
  WHERE regexp_matches(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}')
),
t AS (
  SELECT symbol,
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)(\d{2})', 1) AS underlying,
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)(\d{2})', 2) AS dd,
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)(\d{2})', 3) AS side,
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)(\d{2})', 4) AS cut,
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)(\d{2})', 5) AS dropped
  FROM s
)
SELECT symbol, underlying, try_strptime('20' || dd, '%Y%m%d')::DATE AS expiry,
  CASE WHEN side = 'C' THEN 'CALL' ELSE 'PUT' END AS call_put,
  (TRY_CAST(cut AS DECIMAL(20,4)) * 0.1)::DECIMAL(12,4) AS strike,
  (TRY_CAST(substr(cut || dropped, 1, 8) AS DECIMAL(20,4)) * 0.001)::DECIMAL(12,4) AS strike_exact
FROM t WHERE length(dd) = 6 AND try_strptime('20' || dd, '%Y%m%d') IS NOT NULL
