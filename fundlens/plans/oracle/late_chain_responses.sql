-- Pricing keys whose chosen contract comes from a response requested after
-- the pricing day.
WITH {{book}},
chosen AS (
  SELECT as_of, underlying, expiry, call_put, strike,
         arg_min({'response_id': response_id, 'requested_at': requested_at}, (requested_at, response_id, seq)) AS c
  FROM chains WHERE expiry IS NOT NULL AND strike IS NOT NULL AND underlying IS NOT NULL
  GROUP BY as_of, underlying, expiry, call_put, strike
)
SELECT as_of, underlying, expiry, call_put, strike, c.response_id, c.requested_at,
       datediff('day', as_of, c.requested_at::DATE)::INTEGER AS days_late
FROM chosen
WHERE c.requested_at::DATE > as_of
