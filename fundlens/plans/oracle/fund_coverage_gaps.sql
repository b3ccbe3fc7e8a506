WITH {{book}},
seen AS (SELECT trim(account) AS fund, max(snapshot_date) AS last_seen FROM holding_rows WHERE account IS NOT NULL GROUP BY 1)
SELECT r.fund, s.last_seen FROM fund_roster r LEFT JOIN seen s USING (fund)
WHERE r.active AND (s.last_seen IS NULL OR s.last_seen < (SELECT d FROM latest))
