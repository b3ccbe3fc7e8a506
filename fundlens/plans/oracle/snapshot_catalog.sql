SELECT snapshot_date, source_file,
  CASE WHEN source_file = 'Fund_Intraday - intraday.csv' THEN 'intraday' ELSE 'holdings' END AS kind,
  count(DISTINCT row_no) AS line_count
FROM (SELECT snapshot_date, source_file, row_no FROM holding_rows
      UNION ALL SELECT snapshot_date, source_file, row_no FROM trade_rows)
GROUP BY snapshot_date, source_file
