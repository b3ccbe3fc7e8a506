WITH {{book}}
SELECT source_file, symbol, fund, weight_1, weight_2, weight_5, quantity_1, quantity_2, quantity_5
FROM with_history WHERE asset_class IN ('OPTION', 'CASH')
