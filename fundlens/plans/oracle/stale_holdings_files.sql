WITH {{book}},
per_file AS (SELECT snapshot_date, source_file, max(holding_date) AS file_date FROM hlines GROUP BY 1, 2),
prev AS (SELECT *, lag(file_date) OVER (PARTITION BY source_file ORDER BY snapshot_date) AS previous_file_date FROM per_file)
SELECT snapshot_date, source_file, file_date, previous_file_date FROM prev WHERE file_date <= previous_file_date
