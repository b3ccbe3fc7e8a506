WITH {{book}}
SELECT source_file, row_no, fund, symbol, asset_class, quantity, weight FROM classified
