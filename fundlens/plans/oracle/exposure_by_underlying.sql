WITH {{book}}
SELECT underlying, count(DISTINCT fund) AS funds,
  sum(delta * quantity)::DECIMAL(38,8) AS delta, sum(gamma * quantity)::DECIMAL(38,8) AS gamma,
  sum(vega * quantity)::DECIMAL(38,8) AS vega, sum(theta * quantity)::DECIMAL(38,8) AS theta,
  sum(CASE WHEN call_put = 'CALL' THEN quantity ELSE 0 END)::DECIMAL(18,4) AS covered_call_capacity
FROM valued GROUP BY underlying
