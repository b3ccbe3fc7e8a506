WITH {{book}}
SELECT source_file, symbol, fund, weight, weight_5, (weight - weight_5)::DECIMAL(12,4) AS drift
FROM with_history WHERE asset_class IN ('OPTION', 'CASH') AND weight_5 <> 0 AND weight <> 0
