WITH {{book}}
SELECT source_file, symbol, strike,
  (TRY_CAST(substr(cut || regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)(\d{2})', 5), 1, 8) AS DECIMAL(20,4)) * 0.001)::DECIMAL(12,4) AS strike_exact
FROM terms
WHERE strike <> (TRY_CAST(substr(cut || regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)(\d{2})', 5), 1, 8) AS DECIMAL(20,4)) * 0.001)::DECIMAL(12,4)
