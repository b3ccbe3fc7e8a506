WITH {{book}}
SELECT source_file, symbol, fund, weight, quantity, 1 AS delta, 1 AS unit, 'STOCK' AS call_put
FROM netted WHERE asset_class = 'STOCK'
