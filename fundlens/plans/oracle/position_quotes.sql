-- Latest netted positions with the newest quote on or before the pricing day:
-- options looked up by their broker symbol, everything else by ticker.
WITH {{book}},
flat_quotes AS (
    SELECT response_id, requested_at, quote_symbol,
           CASE WHEN json_type(q) = 'OBJECT' THEN
               map_from_entries(list_transform(json_keys(q), lambda k: {'k': k, 'v': q ->> ('$."' || k || '"')}))
           END AS quote
    FROM (
        SELECT response_id, requested_at, quote_symbol,
               json_extract(body, '$."' || quote_symbol || '".quote') AS q
        FROM (
            SELECT response_id, requested_at, body, UNNEST(json_keys(body)) AS quote_symbol
            FROM quote_responses
            WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
        )
    )
),
newest_quote AS (
    SELECT quote_symbol, arg_max({'q': quote}, (requested_at, response_id)).q AS quote
    FROM flat_quotes WHERE requested_at::DATE <= (SELECT d FROM latest)
    GROUP BY quote_symbol
),
keyed AS (
    SELECT n.source_file, n.symbol,
           CASE WHEN n.asset_class = 'OPTION' THEN
               CASE WHEN t.strike IS NOT NULL THEN
                   printf('%-6s%s%s%08d', t.underlying, t.dd, CASE WHEN t.call_put = 'CALL' THEN 'C' ELSE 'P' END,
                          trunc(t.strike * 1000)::BIGINT)
               END
           ELSE n.symbol END AS quote_symbol
    FROM netted n
    LEFT JOIN terms t ON t.source_file = n.source_file AND t.symbol = n.symbol AND t.asset_class = n.asset_class
)
SELECT k.source_file, k.symbol, k.quote_symbol, q.quote
FROM keyed k LEFT JOIN newest_quote q ON q.quote_symbol = k.quote_symbol
