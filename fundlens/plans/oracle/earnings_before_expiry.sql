WITH {{book}}
SELECT source_file, symbol AS option_symbol, fund, days_to_expiry, days_to_earnings
FROM report WHERE days_to_earnings >= 0 AND days_to_earnings <= days_to_expiry
