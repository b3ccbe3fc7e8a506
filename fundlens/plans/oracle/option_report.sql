WITH {{book}}
SELECT source_file, symbol AS option_symbol, underlying, fund, weight, weight_1, weight_2, weight_5, itm, price,
  days_to_expiry, days_to_earnings, quantity, quantity_1, quantity_2, quantity_5, extrinsic, call_put, strike,
  underlying_price, expiry, delta, gamma, theta, vega, open_interest, volatility
FROM report
