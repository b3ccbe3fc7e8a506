WITH {{book}},
l AS (SELECT * FROM hlines WHERE fund IS NOT NULL AND symbol IS NOT NULL),
q AS (SELECT snapshot_date, fund, symbol, sum(quantity)::DECIMAL(18,4) AS quantity FROM l GROUP BY 1, 2, 3),
days AS (SELECT DISTINCT fund, snapshot_date FROM hlines WHERE fund IS NOT NULL),
pairs AS (
  SELECT * FROM (SELECT fund, snapshot_date, lag(snapshot_date) OVER (PARTITION BY fund ORDER BY snapshot_date) AS previous_date FROM days)
  WHERE previous_date IS NOT NULL
),
cur AS (SELECT p.snapshot_date, q.fund, q.symbol, q.quantity FROM q JOIN pairs p USING (fund, snapshot_date)),
prv AS (SELECT p.snapshot_date, q.fund, q.symbol, q.quantity AS previous_quantity
        FROM q JOIN pairs p ON p.fund = q.fund AND p.previous_date = q.snapshot_date),
j AS (
  SELECT coalesce(c.snapshot_date, v.snapshot_date) AS snapshot_date, coalesce(c.fund, v.fund) AS fund,
    coalesce(c.symbol, v.symbol) AS symbol, coalesce(c.quantity, 0) AS quantity, coalesce(v.previous_quantity, 0) AS previous_quantity
  FROM cur c FULL OUTER JOIN prv v ON c.snapshot_date = v.snapshot_date AND c.fund = v.fund AND c.symbol = v.symbol
)
SELECT snapshot_date, fund, symbol, quantity::DECIMAL(18,4), previous_quantity::DECIMAL(18,4),
  (quantity - previous_quantity)::DECIMAL(18,4) AS change
FROM j WHERE quantity - previous_quantity <> 0
