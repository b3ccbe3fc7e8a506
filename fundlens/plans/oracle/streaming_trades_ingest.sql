-- The stream ends with every non-blank trade line typed, as the batch ingest.
SELECT snapshot_date, source_file, row_no,
       try_strptime(trade_date, '%m/%d/%Y')::DATE AS trade_day,
       fund, ticker AS symbol, type AS side,
       TRY_CAST(quantity AS DECIMAL(18,4)) AS quantity,
       (fund IS NOT NULL AND ticker IS NOT NULL AND TRY_CAST(quantity AS DECIMAL(18,4)) IS NOT NULL) AS valid
FROM trade_rows
WHERE coalesce(trade_date, fund, ticker, type, CAST(quantity AS VARCHAR), CAST(price AS VARCHAR), order_ref, broker) IS NOT NULL
