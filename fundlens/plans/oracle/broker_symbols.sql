-- Distinct unified symbols with their 21-character broker form.
WITH {{broker}},
candidates AS (
    SELECT broker_symbol FROM broker_positions_all WHERE asset_class = 'OPTION'
    UNION
    SELECT request_symbol FROM quote_responses WHERE asset_type = 'OPTION'
),
matched AS (
    SELECT regexp_extract(broker_symbol, '([a-zA-Z]+)(\d*)\s+(\d+)([C|P])(\d+\.?\d*)',
                          ['letters', 'digits', 'date_digits', 'side', 'strike_digits']) AS g
    FROM candidates
    WHERE regexp_matches(broker_symbol, '([a-zA-Z]+)(\d*)\s+(\d+)([C|P])(\d+\.?\d*)')
),
unified AS (
    SELECT DISTINCT g.letters || g.digits AS root, g.date_digits, g.side,
           CAST(round_even(TRY_CAST(g.strike_digits AS DECIMAL(24,6)) / 1000, 2) AS DECIMAL(24,2)) AS strike
    FROM matched
)
SELECT root || '_' || date_digits || side ||
       regexp_replace(regexp_replace(strike::VARCHAR, '0+$', ''), '\.$', '.0') AS unified_symbol,
       printf('%-6s%s%s%08d', root, date_digits, side, trunc(strike * 1000)::BIGINT) AS broker_symbol
FROM unified
