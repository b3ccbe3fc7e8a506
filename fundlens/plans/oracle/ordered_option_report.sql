WITH {{book}}
SELECT source_file, symbol AS option_symbol, fund, underlying, days_to_expiry,
  row_number() OVER (PARTITION BY source_file ORDER BY fund NULLS FIRST, underlying NULLS FIRST,
                     days_to_expiry NULLS FIRST, first_row_no)::INTEGER AS report_order
FROM report
