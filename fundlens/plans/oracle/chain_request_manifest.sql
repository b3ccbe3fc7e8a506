WITH {{book}},
intraday_live AS (
  SELECT
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 1) AS underlying,
    CASE WHEN length(regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 2)) = 6 THEN
      try_strptime('20' || regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 2), '%Y%m%d')::DATE END AS expiry,
    CASE WHEN regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 3) = 'C' THEN 'CALL' ELSE 'PUT' END AS call_put,
    (TRY_CAST(regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 4) AS DECIMAL(20,4)) * 0.1)::DECIMAL(12,4) AS strike
  FROM intraday_netted WHERE asset_class = 'OPTION'
),
opts AS (
  SELECT underlying, call_put, strike, expiry FROM live
  UNION SELECT underlying, call_put, strike, expiry FROM intraday_live WHERE expiry >= (SELECT d FROM latest)
)
SELECT DISTINCT underlying, call_put AS contract_type,
  regexp_replace(regexp_replace(CAST(strike AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') AS strike_text,
  expiry AS from_date, expiry AS to_date
FROM opts
