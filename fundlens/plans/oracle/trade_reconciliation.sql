-- Every symbol of a fund on each of its holding dates, compared with the date before.
WITH {{book}},
own AS (SELECT * REPLACE (trim(fund) AS fund) FROM hlines WHERE holding_date IS NOT NULL AND fund IS NOT NULL),
landed AS (SELECT fund, holding_date, max(snapshot_date) AS snapshot_date FROM own GROUP BY ALL),
dates AS (SELECT fund, holding_date AS d, lag(holding_date) OVER (PARTITION BY fund ORDER BY holding_date) AS p FROM landed),
held AS (
  SELECT fund, holding_date, symbol, coalesce(sum(quantity), 0) AS q
  FROM own JOIN landed USING (fund, holding_date, snapshot_date) WHERE symbol IS NOT NULL GROUP BY ALL
),
traded AS (
  SELECT t.fund, d.d, t.symbol, coalesce(sum(t.sign * t.quantity), 0) AS q
  FROM (SELECT * REPLACE (trim(fund) AS fund) FROM carried WHERE sign IS NOT NULL AND symbol IS NOT NULL) t
  JOIN dates d ON d.fund = t.fund AND t.snapshot_date > d.p AND t.snapshot_date <= d.d
  GROUP BY ALL
),
keys AS (
  SELECT d.fund, d.d, h.symbol FROM dates d JOIN held h ON h.fund = d.fund AND h.holding_date IN (d.d, d.p) WHERE d.p IS NOT NULL
  UNION SELECT fund, d, symbol FROM traded
),
moved AS (
  SELECT k.fund, k.d, k.symbol, coalesce(a.q, 0) - coalesce(b.q, 0) AS held_change, coalesce(t.q, 0) AS traded,
    regexp_extract(k.symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 2) AS dd
  FROM keys k JOIN dates d USING (fund, d)
  LEFT JOIN held a ON a.fund = k.fund AND a.holding_date = d.d AND a.symbol = k.symbol
  LEFT JOIN held b ON b.fund = k.fund AND b.holding_date = d.p AND b.symbol = k.symbol
  LEFT JOIN traded t ON t.fund = k.fund AND t.d = k.d AND t.symbol = k.symbol
)
SELECT fund, d AS holding_date, symbol, held_change::DECIMAL(18,4), traded::DECIMAL(18,4), (held_change - traded)::DECIMAL(18,4),
  coalesce(length(dd) = 6 AND try_strptime('20' || dd, '%Y%m%d')::DATE <= d, false) AS expired
FROM moved WHERE held_change <> 0 OR traded <> 0
