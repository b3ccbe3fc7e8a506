-- The stored state gives the look-backs of the whole history.
WITH {{book}},
ranked AS (
  SELECT fund, symbol, weight, quantity,
    row_number() OVER (PARTITION BY fund, symbol
                       ORDER BY holding_date DESC, snapshot_date DESC, row_no DESC, source_file DESC) AS obs
  FROM hlines WHERE holding_date IS NOT NULL AND fund IS NOT NULL AND symbol IS NOT NULL
)
SELECT fund, symbol,
  CASE WHEN max(obs) >= 2 THEN max(CASE WHEN obs = 2 THEN weight END) ELSE 0 END::DECIMAL(12,4) AS weight_1,
  CASE WHEN max(obs) >= 3 THEN max(CASE WHEN obs = 3 THEN weight END) ELSE 0 END::DECIMAL(12,4) AS weight_2,
  CASE WHEN max(obs) >= 6 THEN max(CASE WHEN obs = 6 THEN weight END) ELSE 0 END::DECIMAL(12,4) AS weight_5,
  CASE WHEN max(obs) >= 2 THEN max(CASE WHEN obs = 2 THEN quantity END) ELSE 0 END::DECIMAL(18,4) AS quantity_1,
  CASE WHEN max(obs) >= 3 THEN max(CASE WHEN obs = 3 THEN quantity END) ELSE 0 END::DECIMAL(18,4) AS quantity_2,
  CASE WHEN max(obs) >= 6 THEN max(CASE WHEN obs = 6 THEN quantity END) ELSE 0 END::DECIMAL(18,4) AS quantity_5
FROM ranked GROUP BY fund, symbol
