WITH {{book}}
SELECT source_file, symbol, asset_class, fund, NULL::DATE AS expiry, quantity FROM netted WHERE asset_class <> 'OPTION'
UNION ALL
SELECT source_file, symbol, asset_class, fund, expiry, quantity FROM live
