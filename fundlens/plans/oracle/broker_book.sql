-- Per login: the account of its latest fetch day with the lowest account_seq
-- (the latest fetch of it that day), its positions and one CASH row.
WITH {{broker}},
chosen AS (
    SELECT login_id,
           arg_max(fetch_id, (fetched_at::DATE, -account_seq, fetched_at, fetch_id)) AS fetch_id
    FROM broker_accounts GROUP BY login_id
),
cash AS (
    SELECT a.login_id, a.fetch_id,
           CASE WHEN json_valid(a.body) THEN
               coalesce(json_array_length(a.body, '$.securitiesAccount.positions'), 0) ELSE 0 END::INTEGER AS position_no,
           'CASH' AS symbol, 'CASH' AS asset_class,
           CASE WHEN json_valid(a.body) THEN
               TRY_CAST(a.body ->> '$.securitiesAccount.initialBalances.cashBalance' AS DECIMAL(18,4)) END AS quantity,
           CAST(0 AS DECIMAL(12,4)) AS weight
    FROM broker_accounts a SEMI JOIN chosen c ON a.login_id = c.login_id AND a.fetch_id = c.fetch_id
)
SELECT p.login_id, p.fetch_id, p.position_no, p.symbol, p.asset_class, p.quantity, p.weight
FROM broker_positions_all p SEMI JOIN chosen c ON p.login_id = c.login_id AND p.fetch_id = c.fetch_id
UNION ALL
SELECT * FROM cash
