WITH {{book}}
SELECT source_file, underlying, fund,
  round_even(sum(delta * quantity), 4)::DECIMAL(38,4) AS delta,
  sum(gamma * quantity)::DECIMAL(38,8) AS gamma,
  sum(vega * quantity)::DECIMAL(38,8) AS vega,
  round_even(sum(theta * quantity), 4)::DECIMAL(38,4) AS theta
FROM valued
GROUP BY source_file, underlying, fund
