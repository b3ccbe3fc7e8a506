-- Both neighbours by comparing an option with every listed strike of its expiry and side.
WITH {{book}},
listed AS (SELECT underlying, expiry, call_put, strike, c.delta AS delta FROM first_contract WHERE as_of = (SELECT d FROM latest)),
open AS (
  SELECT source_file, symbol, fund, underlying, expiry, call_put, strike, quantity FROM live l
  WHERE NOT EXISTS (SELECT 1 FROM listed c WHERE c.underlying = l.underlying AND c.expiry = l.expiry AND c.call_put = l.call_put AND c.strike = l.strike)
),
near AS (
  SELECT o.*, max(c.strike) FILTER (c.strike < o.strike) AS bs, arg_max(c.delta, c.strike) FILTER (c.strike < o.strike) AS bd,
    min(c.strike) FILTER (c.strike > o.strike) AS us, arg_min(c.delta, c.strike) FILTER (c.strike > o.strike) AS ud
  FROM open o LEFT JOIN listed c ON c.underlying = o.underlying AND c.expiry = o.expiry AND c.call_put = o.call_put AND c.delta IS NOT NULL
  GROUP BY ALL
)
SELECT source_file, symbol, fund, underlying, expiry, call_put, strike, quantity, bs, bd, us, ud,
  CASE WHEN bd IS NULL OR ud IS NULL THEN coalesce(bd, ud)::DOUBLE
       ELSE bd::DOUBLE + (ud::DOUBLE - bd::DOUBLE) * ((strike - bs)::DOUBLE / (us - bs)::DOUBLE) END
FROM near
