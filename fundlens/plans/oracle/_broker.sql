-- Every position of every readable account body, numbered in list order, with
-- the broker option grammar's groups of its symbol.
broker_raw AS (
    SELECT a.fetch_id, a.fetched_at, a.login_id, a.account_seq, a.account_hash,
           (u.n - 1)::INTEGER AS position_no,
           u.p ->> '$.instrument.assetType' AS asset_type,
           u.p ->> '$.instrument.symbol' AS raw_symbol,
           TRY_CAST(u.p ->> '$.longQuantity' AS DECIMAL(18,4)) - TRY_CAST(u.p ->> '$.shortQuantity' AS DECIMAL(18,4)) AS quantity
    FROM broker_accounts a,
         LATERAL (SELECT UNNEST(json_extract(a.body, '$.securitiesAccount.positions[*]')) AS p,
                         generate_subscripts(json_extract(a.body, '$.securitiesAccount.positions[*]'), 1) AS n) u
    WHERE json_valid(a.body)
),
broker_flat AS (
    SELECT *,
           regexp_extract(raw_symbol, '([a-zA-Z]+)(\d*)\s+(\d+)([C|P])(\d+\.?\d*)',
                          ['letters', 'digits', 'date_digits', 'side', 'strike_digits']) AS g,
           regexp_matches(raw_symbol, '([a-zA-Z]+)(\d*)\s+(\d+)([C|P])(\d+\.?\d*)') AS is_option_symbol
    FROM broker_raw
    WHERE asset_type IN ('OPTION', 'EQUITY')
),
broker_positions_all AS (
    SELECT fetch_id, fetched_at, login_id, account_seq, account_hash, position_no, raw_symbol AS broker_symbol,
           CASE WHEN asset_type = 'EQUITY' THEN raw_symbol
                WHEN is_option_symbol THEN
                    g.letters || g.digits || '_' || g.date_digits || g.side ||
                    regexp_replace(regexp_replace(
                        CAST(round_even(TRY_CAST(g.strike_digits AS DECIMAL(24,6)) / 1000, 2) AS DECIMAL(24,2))::VARCHAR,
                        '0+$', ''), '\.$', '.0')
           END AS symbol,
           CASE WHEN asset_type = 'OPTION' THEN 'OPTION' ELSE 'STOCK' END AS asset_class,
           CAST(quantity AS DECIMAL(18,4)) AS quantity,
           CAST(0 AS DECIMAL(12,4)) AS weight
    FROM broker_flat
)
