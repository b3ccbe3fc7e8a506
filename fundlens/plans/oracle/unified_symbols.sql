-- Distinct broker option symbols held or quoted, with their unified form.
WITH {{broker}},
candidates AS (
    SELECT broker_symbol FROM broker_positions_all WHERE asset_class = 'OPTION'
    UNION
    SELECT request_symbol FROM quote_responses WHERE asset_type = 'OPTION'
),
matched AS (
    SELECT broker_symbol,
           regexp_extract(broker_symbol, '([a-zA-Z]+)(\d*)\s+(\d+)([C|P])(\d+\.?\d*)',
                          ['letters', 'digits', 'date_digits', 'side', 'strike_digits']) AS g
    FROM candidates
    WHERE regexp_matches(broker_symbol, '([a-zA-Z]+)(\d*)\s+(\d+)([C|P])(\d+\.?\d*)')
)
SELECT broker_symbol,
       g.letters || g.digits || '_' || g.date_digits || g.side ||
       regexp_replace(regexp_replace(
           CAST(round_even(TRY_CAST(g.strike_digits AS DECIMAL(24,6)) / 1000, 2) AS DECIMAL(24,2))::VARCHAR,
           '0+$', ''), '\.$', '.0') AS unified_symbol
FROM matched
