WITH {{book}}
SELECT underlying, earnings_date, days_to_earnings FROM edays
