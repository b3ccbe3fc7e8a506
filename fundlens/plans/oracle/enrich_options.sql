WITH {{book}}
SELECT source_file, symbol, fund, underlying, expiry, call_put, strike, quantity, underlying_price, bid, ask,
  days_to_expiry, in_the_money, delta, gamma, theta, vega, open_interest, volatility
FROM enriched
