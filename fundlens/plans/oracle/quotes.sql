-- One row per top-level symbol of each usable quote response, its quote
-- object's fields as text.
WITH usable AS (
    SELECT response_id, body FROM quote_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
keyed AS (
    SELECT response_id, body, UNNEST(json_keys(body)) AS quote_symbol FROM usable
),
quoted AS (
    SELECT response_id, quote_symbol,
           json_extract(body, '$."' || quote_symbol || '".quote') AS q
    FROM keyed
)
SELECT response_id, quote_symbol,
       CASE WHEN json_type(q) = 'OBJECT' THEN
           map_from_entries(list_transform(json_keys(q), lambda k: {'k': k, 'v': q ->> ('$."' || k || '"')}))
       END AS quote
FROM quoted
