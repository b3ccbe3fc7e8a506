-- Exposure of the latest unexpired options whose cut strike differs from the
-- written strike, priced at the written strike.
WITH chain_responses AS (
  SELECT * FROM main.chain_responses UNION ALL BY NAME SELECT * FROM main.exact_strike_responses
),
{{book}},
exact_terms AS (
  SELECT *,
    (TRY_CAST(substr(cut || regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)(\d{2})', 5), 1, 8)
       AS DECIMAL(20,4)) * 0.001)::DECIMAL(12,4) AS strike_exact
  FROM terms
),
cut_live AS (
  SELECT * FROM exact_terms WHERE expiry >= (SELECT d FROM latest) AND strike <> strike_exact
),
exact_priced AS (
  SELECT l.source_file, l.underlying, l.fund, l.call_put, l.quantity, c.c.delta AS delta, c.c.gamma AS gamma,
         c.c.vega AS vega, c.c.theta AS theta
  FROM cut_live l JOIN first_contract c
    ON c.as_of = (SELECT d FROM latest) AND c.underlying = l.underlying AND c.expiry = l.expiry
   AND c.call_put = l.call_put AND c.strike = l.strike_exact
  WHERE c.c.bid IS NOT NULL AND c.c.ask IS NOT NULL AND c.c.underlying_price IS NOT NULL
)
SELECT source_file, underlying, fund,
  round_even(sum(delta * quantity), 4)::DECIMAL(38,4) AS delta,
  sum(gamma * quantity)::DECIMAL(38,8) AS gamma,
  sum(vega * quantity)::DECIMAL(38,8) AS vega,
  round_even(sum(theta * quantity), 4)::DECIMAL(38,4) AS theta,
  sum(CASE WHEN call_put = 'CALL' THEN quantity ELSE 0 END)::DECIMAL(18,4) AS covered_call_capacity
FROM exact_priced
GROUP BY source_file, underlying, fund
