WITH {{book}}
SELECT source_file, symbol AS option_symbol, itm = 1 AS hl_itm,
  coalesce(days_to_expiry BETWEEN 0 AND 5, false) AS hl_expiry,
  coalesce(days_to_earnings BETWEEN 0 AND 5, false) AS hl_earnings
FROM report
