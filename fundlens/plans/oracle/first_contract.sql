WITH {{book}}
SELECT as_of, underlying, expiry, call_put, strike, c.response_id, c.underlying_price, c.bid, c.ask,
  c.days_to_expiry, c.in_the_money, c.delta, c.gamma, c.theta, c.vega, c.open_interest, c.volatility
FROM first_contract
