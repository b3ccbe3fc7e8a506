WITH {{book}}
SELECT source_file, symbol, fund, weight, weight_1, weight_2, weight_5, quantity
FROM with_history WHERE asset_class = 'CASH'
