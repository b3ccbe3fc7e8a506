WITH {{book}}
SELECT source_file, underlying, fund,
  sum(CASE WHEN call_put = 'CALL' THEN quantity ELSE 0 END)::DECIMAL(18,4) AS covered_call_capacity
FROM valued
GROUP BY source_file, underlying, fund
