-- Options of every snapshot day left out of the archive-wide exposure, with why.
WITH {{book}},
all_terms AS (
  SELECT *,
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 1) AS underlying,
    CASE WHEN length(regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 2)) = 6 THEN
      try_strptime('20' || regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 2), '%Y%m%d')::DATE
    END AS expiry,
    CASE WHEN regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 3) = 'C' THEN 'CALL' ELSE 'PUT' END AS call_put,
    (TRY_CAST(regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 4) AS DECIMAL(20,4)) * 0.1)::DECIMAL(12,4) AS strike
  FROM daily_netted
  WHERE asset_class = 'OPTION'
)
SELECT snapshot_date, source_file, fund, symbol, quantity, 'bad_expiry' AS reason
FROM all_terms WHERE expiry IS NULL
UNION ALL
SELECT t.snapshot_date, t.source_file, t.fund, t.symbol, t.quantity,
       CASE WHEN c.c IS NULL THEN 'no_quote' ELSE 'null_price' END AS reason
FROM all_terms t LEFT JOIN first_contract c
  ON c.as_of = t.snapshot_date AND c.underlying = t.underlying AND c.expiry = t.expiry
 AND c.call_put = t.call_put AND c.strike = t.strike
WHERE t.expiry >= t.snapshot_date
  AND (c.c IS NULL OR c.c.bid IS NULL OR c.c.ask IS NULL OR c.c.underlying_price IS NULL)
