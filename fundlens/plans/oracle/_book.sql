-- Shared steps of the latest holdings book, as DuckDB common table expressions.
latest AS (
  SELECT max(d) AS d FROM (SELECT snapshot_date AS d FROM holding_rows UNION ALL SELECT snapshot_date FROM trade_rows)
),
hlines AS (
  SELECT DISTINCT ON (snapshot_date, source_file, row_no)
    snapshot_date, source_file, row_no,
    coalesce(try_strptime(date_text, '%Y-%m-%d'), try_strptime(date_text, '%m/%d/%Y'))::DATE AS holding_date,
    account AS fund, stock_ticker AS symbol,
    TRY_CAST(shares AS DECIMAL(18,4)) AS quantity,
    TRY_CAST(regexp_replace(trim(weightings), '%$', '') AS DECIMAL(12,4)) AS weight
  FROM holding_rows
),
latest_lines AS (SELECT * FROM hlines WHERE snapshot_date = (SELECT d FROM latest)),
classified AS (
  SELECT *,
    CASE WHEN symbol IS NULL THEN NULL
         WHEN starts_with(symbol, '912') OR starts_with(symbol, 'FGXXX') OR starts_with(symbol, 'Cash') THEN 'CASH'
         WHEN regexp_matches(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}') THEN 'OPTION'
         ELSE 'STOCK' END AS asset_class
  FROM latest_lines
),
netted AS (
  SELECT source_file, symbol, asset_class,
    arg_min({'f': fund}, row_no).f AS fund,
    arg_min({'w': weight}, row_no).w AS weight,
    sum(quantity)::DECIMAL(18,4) AS quantity,
    min(row_no) AS first_row_no
  FROM classified WHERE symbol IS NOT NULL
  GROUP BY source_file, symbol, asset_class
),
opt_groups AS (
  SELECT n.*,
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 1) AS underlying,
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 2) AS dd,
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 3) AS side,
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 4) AS cut
  FROM netted n WHERE asset_class = 'OPTION'
),
terms AS (
  SELECT *,
    CASE WHEN length(dd) = 6 THEN try_strptime('20' || dd, '%Y%m%d')::DATE END AS expiry,
    CASE WHEN side = 'C' THEN 'CALL' ELSE 'PUT' END AS call_put,
    (TRY_CAST(cut AS DECIMAL(20,4)) * 0.1)::DECIMAL(12,4) AS strike
  FROM opt_groups
),
live AS (SELECT * FROM terms WHERE expiry >= (SELECT d FROM latest)),
cr AS (
  SELECT response_id, requested_at, as_of, symbol AS underlying, body::JSON AS j
  FROM chain_responses WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
),
side_maps AS (
  SELECT response_id, requested_at, as_of, underlying, (j->>'underlyingPrice')::DECIMAL(12,4) AS underlying_price,
         'CALL' AS call_put, j->'callExpDateMap' AS m FROM cr
  UNION ALL
  SELECT response_id, requested_at, as_of, underlying, (j->>'underlyingPrice')::DECIMAL(12,4),
         'PUT', j->'putExpDateMap' FROM cr
),
exp_keys AS (SELECT *, unnest(json_keys(m)) AS ekey FROM side_maps WHERE m IS NOT NULL AND json_type(m) = 'OBJECT'),
strike_maps AS (SELECT *, m->ekey AS sm FROM exp_keys),
strike_keys AS (SELECT *, unnest(json_keys(sm)) AS skey FROM strike_maps WHERE json_type(sm) = 'OBJECT'),
lists AS (SELECT *, sm->skey AS lst FROM strike_keys),
entries AS (
  SELECT *, unnest(range(CAST(json_array_length(lst) AS BIGINT))) AS seq FROM lists WHERE json_type(lst) = 'ARRAY'
),
chains AS (
  SELECT response_id, requested_at, as_of, underlying,
    TRY_CAST(split_part(ekey, ':', 1) AS DATE) AS expiry, call_put,
    TRY_CAST(skey AS DECIMAL(12,4)) AS strike, seq::INTEGER AS seq, underlying_price,
    (lst->seq->>'bid')::DECIMAL(12,4) AS bid,
    (lst->seq->>'ask')::DECIMAL(12,4) AS ask,
    (lst->seq->>'daysToExpiration')::INTEGER AS days_to_expiry,
    (lst->seq->>'inTheMoney')::BOOLEAN AS in_the_money,
    (lst->seq->>'delta')::DECIMAL(12,4) AS delta,
    (lst->seq->>'gamma')::DECIMAL(12,4) AS gamma,
    (lst->seq->>'theta')::DECIMAL(12,4) AS theta,
    (lst->seq->>'vega')::DECIMAL(12,4) AS vega,
    (lst->seq->>'openInterest')::BIGINT AS open_interest,
    (lst->seq->>'volatility')::DECIMAL(12,4) AS volatility
  FROM entries
),
first_contract AS (
  SELECT as_of, underlying, expiry, call_put, strike,
    arg_min({'response_id': response_id, 'underlying_price': underlying_price, 'bid': bid, 'ask': ask,
             'days_to_expiry': days_to_expiry, 'in_the_money': in_the_money, 'delta': delta, 'gamma': gamma,
             'theta': theta, 'vega': vega, 'open_interest': open_interest, 'volatility': volatility},
            (requested_at, response_id, seq)) AS c
  FROM chains WHERE expiry IS NOT NULL AND strike IS NOT NULL AND underlying IS NOT NULL
  GROUP BY as_of, underlying, expiry, call_put, strike
),
enriched AS (
  SELECT l.*, c.response_id, c.underlying_price, c.bid, c.ask, c.days_to_expiry, c.in_the_money, c.delta, c.gamma,
         c.theta, c.vega, c.open_interest, c.volatility
  FROM live l JOIN (SELECT as_of, underlying, expiry, call_put, strike, unnest(c) FROM first_contract) c
    ON c.as_of = (SELECT d FROM latest) AND c.underlying = l.underlying AND c.expiry = l.expiry
   AND c.call_put = l.call_put AND c.strike = l.strike
),
priced AS (
  SELECT *,
    round_even((bid + ask) * 0.5, 2)::DECIMAL(12,4) AS price,
    (CASE WHEN call_put = 'CALL' THEN greatest(underlying_price - strike, 0)
          ELSE greatest(strike - underlying_price, 0) END)::DECIMAL(12,4) AS intrinsic
  FROM enriched WHERE bid IS NOT NULL AND ask IS NOT NULL AND underlying_price IS NOT NULL
),
valued AS (
  SELECT *, (price - intrinsic)::DECIMAL(12,4) AS extrinsic, CASE WHEN in_the_money THEN 1 ELSE 0 END AS itm FROM priced
)
,
-- Non-blank lines of every intraday file, signed by their own side code.
tlines AS (
  SELECT snapshot_date, source_file, row_no, fund, ticker AS symbol, type AS side,
    TRY_CAST(quantity AS DECIMAL(18,4)) AS quantity,
    CASE WHEN type IN ('B', 'BC') THEN 1 WHEN type IN ('S', 'SS') THEN -1 END AS own_sign
  FROM trade_rows
  WHERE coalesce(trade_date, fund, ticker, type, CAST(quantity AS VARCHAR), CAST(price AS VARCHAR), order_ref, broker) IS NOT NULL
),
carried AS (
  SELECT *, last_value(own_sign IGNORE NULLS) OVER (
      PARTITION BY snapshot_date, source_file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sign
  FROM tlines
),
intraday AS (SELECT * FROM carried WHERE snapshot_date = (SELECT d FROM latest) AND source_file = 'Fund_Intraday - intraday.csv'),
-- Latest earnings response per symbol on or before the pricing day, and its pick.
eresp AS (
  SELECT symbol, arg_max({'status': status, 'body': body}, (requested_at, response_id)) AS r
  FROM earnings_responses WHERE requested_at::DATE <= (SELECT d FROM latest) GROUP BY symbol
),
eentries AS (
  SELECT symbol AS underlying, seq, TRY_CAST(r.body::JSON->'earningsCalendar'->seq->>'date' AS DATE) AS earnings_date
  FROM (SELECT *, unnest(range(CAST(json_array_length(r.body::JSON->'earningsCalendar') AS BIGINT))) AS seq
        FROM eresp WHERE r.status = 200 AND r.body IS NOT NULL AND json_valid(r.body)
          AND json_type(r.body::JSON->'earningsCalendar') = 'ARRAY')
),
epick AS (
  SELECT underlying, max(seq) AS seq, arg_max(earnings_date, seq) AS earnings_date
  FROM eentries
  WHERE earnings_date BETWEEN (SELECT d FROM latest) - 1 AND (SELECT d FROM latest) + 100
  GROUP BY underlying
),
edays AS (
  SELECT u.underlying, coalesce(p.earnings_date, DATE '2099-12-31') AS earnings_date,
    datediff('day', (SELECT d FROM latest), coalesce(p.earnings_date, DATE '2099-12-31'))::INTEGER AS days_to_earnings
  FROM (SELECT DISTINCT regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 1) AS underlying
        FROM classified WHERE asset_class = 'OPTION') u
  LEFT JOIN epick p USING (underlying)
),
-- Look-backs of every (fund, symbol) over the distinct history lines.
ranked_history AS (
  SELECT fund, symbol, weight, quantity,
    row_number() OVER (PARTITION BY fund, symbol
                       ORDER BY holding_date DESC, snapshot_date DESC, row_no DESC, source_file DESC) AS obs
  FROM hlines WHERE holding_date IS NOT NULL AND fund IS NOT NULL AND symbol IS NOT NULL
),
lookbacks AS (
  SELECT fund, symbol, max(obs) AS n,
    max(CASE WHEN obs = 2 THEN weight END) AS w1, max(CASE WHEN obs = 3 THEN weight END) AS w2,
    max(CASE WHEN obs = 6 THEN weight END) AS w5,
    max(CASE WHEN obs = 2 THEN quantity END) AS q1, max(CASE WHEN obs = 3 THEN quantity END) AS q2,
    max(CASE WHEN obs = 6 THEN quantity END) AS q5
  FROM ranked_history GROUP BY fund, symbol
),
with_history AS (
  SELECT p.*,
    CASE WHEN p.weight = 0 OR l.n IS NULL THEN 0 WHEN l.n >= 2 THEN l.w1 ELSE 0 END::DECIMAL(12,4) AS weight_1,
    CASE WHEN p.weight = 0 OR l.n IS NULL THEN 0 WHEN l.n >= 3 THEN l.w2 ELSE 0 END::DECIMAL(12,4) AS weight_2,
    CASE WHEN p.weight = 0 OR l.n IS NULL THEN 0 WHEN l.n >= 6 THEN l.w5 ELSE 0 END::DECIMAL(12,4) AS weight_5,
    CASE WHEN p.weight = 0 OR l.n IS NULL THEN 0 WHEN l.n >= 2 THEN l.q1 ELSE 0 END::DECIMAL(18,4) AS quantity_1,
    CASE WHEN p.weight = 0 OR l.n IS NULL THEN 0 WHEN l.n >= 3 THEN l.q2 ELSE 0 END::DECIMAL(18,4) AS quantity_2,
    CASE WHEN p.weight = 0 OR l.n IS NULL THEN 0 WHEN l.n >= 6 THEN l.q5 ELSE 0 END::DECIMAL(18,4) AS quantity_5
  FROM netted p LEFT JOIN lookbacks l ON l.fund = p.fund AND l.symbol = p.symbol
),
report AS (
  SELECT v.*, h.weight_1, h.weight_2, h.weight_5, h.quantity_1, h.quantity_2, h.quantity_5, e.days_to_earnings,
    CASE WHEN (v.itm = 1 AND v.days_to_expiry <= 5) OR v.extrinsic <= v.strike * 0.01 THEN 1 ELSE 0 END AS action_needed,
    coalesce(v.itm = 1 AND v.days_to_expiry <= 5, false) AS rule_expiry,
    coalesce(v.extrinsic <= v.strike * 0.01, false) AS rule_extrinsic
  FROM valued v
  JOIN with_history h ON h.source_file = v.source_file AND h.symbol = v.symbol AND h.asset_class = 'OPTION'
  LEFT JOIN edays e ON e.underlying = v.underlying
)
,
-- The newest intraday file netted across funds (lines with a sign only).
intraday_netted AS (
  SELECT source_file, symbol,
    CASE WHEN regexp_matches(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}') THEN 'OPTION' ELSE 'STOCK' END AS asset_class,
    arg_min({'f': fund}, row_no).f AS fund, 0::DECIMAL(12,4) AS weight,
    sum(sign * quantity)::DECIMAL(18,4) AS quantity, min(row_no) AS first_row_no
  FROM intraday WHERE symbol IS NOT NULL AND sign IS NOT NULL
  GROUP BY source_file, symbol, asset_class
),
-- Every day's files netted and priced on their own day; missing quantities count 0.
daily_netted AS (
  SELECT snapshot_date, source_file, symbol,
    CASE WHEN starts_with(symbol, '912') OR starts_with(symbol, 'FGXXX') OR starts_with(symbol, 'Cash') THEN 'CASH'
         WHEN regexp_matches(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}') THEN 'OPTION' ELSE 'STOCK' END AS asset_class,
    arg_min({'f': fund}, row_no).f AS fund, sum(coalesce(quantity, 0))::DECIMAL(18,4) AS quantity
  FROM hlines
  WHERE symbol IS NOT NULL
  GROUP BY snapshot_date, source_file, symbol, asset_class
),
daily_terms AS (
  SELECT *,
    regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 1) AS underlying,
    try_strptime('20' || regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 2), '%Y%m%d')::DATE AS expiry,
    CASE WHEN regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 3) = 'C' THEN 'CALL' ELSE 'PUT' END AS call_put,
    (TRY_CAST(regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 4) AS DECIMAL(20,4)) * 0.1)::DECIMAL(12,4) AS strike
  FROM daily_netted
  WHERE asset_class = 'OPTION' AND length(regexp_extract(symbol, '\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}', 2)) = 6
),
daily_priced AS (
  SELECT t.*, c.c.delta AS delta, c.c.gamma AS gamma, c.c.theta AS theta, c.c.vega AS vega
  FROM daily_terms t JOIN first_contract c
    ON c.as_of = t.snapshot_date AND c.underlying = t.underlying AND c.expiry = t.expiry
   AND c.call_put = t.call_put AND c.strike = t.strike
  WHERE t.expiry >= t.snapshot_date AND c.c.bid IS NOT NULL AND c.c.ask IS NOT NULL AND c.c.underlying_price IS NOT NULL
)
,
-- Every distinct holdings line typed, funds without surrounding blanks.
valid_lines AS (SELECT * REPLACE (trim(fund) AS fund) FROM hlines)
