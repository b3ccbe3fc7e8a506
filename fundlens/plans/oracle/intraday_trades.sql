WITH {{book}}
SELECT snapshot_date, source_file, row_no, fund, ticker AS symbol, type AS side, TRY_CAST(quantity AS DECIMAL(18,4)) AS quantity
FROM trade_rows WHERE snapshot_date = (SELECT d FROM latest) AND source_file = 'Fund_Intraday - intraday.csv'
