SELECT snapshot_date, source_file, row_no, fund, ticker, type, quantity FROM trade_rows
WHERE trade_date IS NOT NULL OR fund IS NOT NULL OR ticker IS NOT NULL OR type IS NOT NULL OR quantity IS NOT NULL
   OR price IS NOT NULL OR order_ref IS NOT NULL OR broker IS NOT NULL
