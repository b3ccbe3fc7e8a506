WITH {{book}}
SELECT underlying, seq::INTEGER AS seq, earnings_date FROM epick
