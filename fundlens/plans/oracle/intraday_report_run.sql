WITH {{book}},
t AS (
  SELECT n.*,
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 1) AS underlying,
    CASE WHEN length(regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 2)) = 6 THEN
      try_strptime('20' || regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 2), '%Y%m%d')::DATE END AS expiry,
    CASE WHEN regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 3) = 'C' THEN 'CALL' ELSE 'PUT' END AS call_put,
    (TRY_CAST(regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 4) AS DECIMAL(20,4)) * 0.1)::DECIMAL(12,4) AS strike
  FROM intraday_netted n WHERE asset_class = 'OPTION'
),
p AS (
  SELECT t.*, c.c.delta AS delta, c.c.gamma AS gamma, c.c.theta AS theta, c.c.vega AS vega
  FROM t JOIN first_contract c
    ON c.as_of = (SELECT d FROM latest) AND c.underlying = t.underlying AND c.expiry = t.expiry
   AND c.call_put = t.call_put AND c.strike = t.strike
  WHERE t.expiry >= (SELECT d FROM latest) AND c.c.bid IS NOT NULL AND c.c.ask IS NOT NULL AND c.c.underlying_price IS NOT NULL
)
SELECT underlying, fund,
  round_even(sum(delta * quantity), 4)::DECIMAL(38,4) AS delta, sum(gamma * quantity)::DECIMAL(38,8) AS gamma,
  sum(vega * quantity)::DECIMAL(38,8) AS vega, round_even(sum(theta * quantity), 4)::DECIMAL(38,4) AS theta,
  sum(CASE WHEN call_put = 'CALL' THEN quantity ELSE 0 END)::DECIMAL(18,4) AS covered_call_capacity
FROM p GROUP BY underlying, fund
