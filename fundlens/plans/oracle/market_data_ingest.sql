-- One row per listed contract of every usable chain response.
WITH {{book}}
SELECT response_id, as_of, underlying, expiry, call_put, strike, seq, underlying_price, bid, ask,
       days_to_expiry, in_the_money, delta, gamma, theta, vega, open_interest, volatility
FROM chains
