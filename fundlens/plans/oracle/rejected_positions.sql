WITH {{book}},
matched AS (
  SELECT l.*, c.c.response_id AS response_id, c.c.bid AS bid, c.c.ask AS ask, c.c.underlying_price AS spot
  FROM live l LEFT JOIN first_contract c
    ON c.as_of = (SELECT d FROM latest) AND c.underlying = l.underlying AND c.expiry = l.expiry
   AND c.call_put = l.call_put AND c.strike = l.strike
)
SELECT source_file, symbol, row_no, fund, 'blank_symbol' AS reason FROM latest_lines WHERE symbol IS NULL
UNION ALL
SELECT source_file, symbol, first_row_no, fund, 'bad_expiry' FROM terms WHERE expiry IS NULL
UNION ALL
SELECT source_file, symbol, first_row_no, fund,
  CASE WHEN response_id IS NULL THEN 'no_quote' ELSE 'null_price' END
FROM matched WHERE bid IS NULL OR ask IS NULL OR spot IS NULL
