WITH {{book}}
SELECT source_file, symbol, underlying, fund, call_put, coalesce(quantity, 0) AS quantity, delta, gamma, theta, vega FROM valued
UNION ALL
SELECT source_file, symbol, symbol, fund, 'STOCK', coalesce(quantity, 0), 1::DECIMAL(12,4), 0::DECIMAL(12,4), 0::DECIMAL(12,4), 0::DECIMAL(12,4)
FROM netted WHERE asset_class = 'STOCK'
