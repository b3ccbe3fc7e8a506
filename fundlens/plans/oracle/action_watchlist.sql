WITH {{book}}
SELECT source_file, symbol AS option_symbol, fund, underlying, quantity, extrinsic, days_to_expiry, days_to_earnings,
  CASE WHEN rule_expiry AND rule_extrinsic THEN 'both' WHEN rule_expiry THEN 'expiry' ELSE 'extrinsic' END AS rule
FROM report WHERE action_needed = 1
