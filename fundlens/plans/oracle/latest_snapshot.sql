WITH {{book}}
SELECT d AS snapshot_date FROM latest
