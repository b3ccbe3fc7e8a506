-- Every distinct landed holdings line typed; valid when every typed field is present.
WITH {{book}}
SELECT snapshot_date, source_file, row_no, holding_date, fund, symbol, quantity, weight,
       (holding_date IS NOT NULL AND fund IS NOT NULL AND symbol IS NOT NULL
        AND quantity IS NOT NULL AND weight IS NOT NULL) AS valid
FROM valid_lines
