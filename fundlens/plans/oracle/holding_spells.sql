-- A spell begins on a day whose previous day of the fund lacks the symbol.
WITH {{book}},
own AS (SELECT * REPLACE (trim(fund) AS fund) FROM hlines WHERE fund IS NOT NULL),
calendar AS (SELECT fund, snapshot_date, lag(snapshot_date) OVER (PARTITION BY fund ORDER BY snapshot_date) AS previous
             FROM (SELECT DISTINCT fund, snapshot_date FROM own)),
held AS (SELECT fund, symbol, snapshot_date, coalesce(sum(quantity), 0)::DECIMAL(18,4) AS q FROM own WHERE symbol IS NOT NULL GROUP BY ALL),
starts AS (
  SELECT h.*, coalesce(lag(h.snapshot_date) OVER (PARTITION BY fund, symbol ORDER BY snapshot_date) <> c.previous, true) AS begins
  FROM held h JOIN calendar c USING (fund, snapshot_date)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY fund, symbol ORDER BY snapshot_date) AS spell FROM starts)
SELECT fund, symbol, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day, count(*) AS days,
  arg_min(q, snapshot_date) AS first_quantity, arg_max(q, snapshot_date) AS last_quantity,
  max(snapshot_date) = (SELECT max(snapshot_date) FROM calendar c WHERE c.fund = n.fund) AS still_held
FROM numbered n GROUP BY fund, symbol, spell
