-- Gains by cutting both running sums at the closed quantity, in one window per side.
WITH {{book}},
lines AS (
  SELECT c.fund, c.symbol, c.sign, c.quantity, t.price::DECIMAL(12,4) AS price,
    sum(c.quantity) OVER (PARTITION BY c.fund, c.symbol, c.sign ORDER BY c.snapshot_date, c.row_no, c.source_file
                          ROWS UNBOUNDED PRECEDING) - c.quantity AS before
  FROM carried c JOIN trade_rows t USING (snapshot_date, source_file, row_no)
  WHERE c.fund IS NOT NULL AND c.symbol IS NOT NULL AND t.price IS NOT NULL AND c.quantity > 0 AND c.sign IS NOT NULL
),
totals AS (
  SELECT fund, symbol, coalesce(sum(quantity) FILTER (sign = 1), 0) AS bought, coalesce(sum(quantity) FILTER (sign = -1), 0) AS sold
  FROM lines GROUP BY ALL
)
SELECT l.fund, l.symbol, least(bought, sold)::DECIMAL(18,4) AS closed_quantity,
  sum(-sign * greatest(least(least(bought, sold) - before, quantity), 0)::DECIMAL(18,4) * price)::DECIMAL(38,8) AS realized,
  (bought - sold)::DECIMAL(18,4) AS open_quantity
FROM lines l JOIN totals t ON t.fund = l.fund AND t.symbol = l.symbol
GROUP BY l.fund, l.symbol, bought, sold
