WITH {{book}}
SELECT 'holdings' AS book, source_file, symbol, asset_class, fund, weight, quantity, first_row_no FROM netted
UNION ALL
SELECT 'intraday', source_file, symbol, asset_class, fund, weight, quantity, first_row_no FROM intraday_netted
