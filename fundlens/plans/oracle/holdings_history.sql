WITH {{book}}
SELECT snapshot_date, source_file, row_no, holding_date, fund, symbol, quantity, weight FROM hlines
