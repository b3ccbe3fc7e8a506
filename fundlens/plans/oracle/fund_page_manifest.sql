SELECT fund, 'fund_page' AS kind, 'https://www.incomefunds.example/our-etfs/' || lower(fund) || '/' AS url FROM fund_roster
UNION ALL SELECT NULL, 'intraday_page', 'https://www.incomefunds.example/ym/intraday-file'
