-- Requested chain keys with no contract to price them: 'failed' when no
-- response was usable, 'not_listed' when usable responses list no contract.
WITH {{book}},
requests AS (
  SELECT as_of, symbol AS underlying, contract_type, strike_text, from_date AS expiry, requested_at,
         (status = 200 AND body IS NOT NULL AND json_valid(body)) AS usable
  FROM chain_responses
),
per_key AS (
  SELECT as_of, underlying, contract_type, strike_text, expiry,
         count(*) AS requests, sum(CASE WHEN usable THEN 1 ELSE 0 END)::BIGINT AS usable_responses,
         min(requested_at) AS first_requested_at
  FROM requests GROUP BY ALL
)
SELECT k.as_of, k.underlying, k.contract_type, k.strike_text, k.expiry, k.requests, k.usable_responses,
       k.first_requested_at, CASE WHEN k.usable_responses = 0 THEN 'failed' ELSE 'not_listed' END AS reason
FROM per_key k
WHERE NOT EXISTS (
  SELECT 1 FROM first_contract f
  WHERE f.as_of = k.as_of AND f.underlying = k.underlying AND f.expiry = k.expiry
    AND f.call_put = k.contract_type AND f.strike = TRY_CAST(k.strike_text AS DECIMAL(12,4))
)
