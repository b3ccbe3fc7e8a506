WITH {{book}}
SELECT symbol, count(DISTINCT fund) AS funds, arg_min(fund, row_no) AS first_fund
FROM intraday WHERE fund IS NOT NULL AND symbol IS NOT NULL
GROUP BY symbol HAVING count(DISTINCT fund) >= 2
