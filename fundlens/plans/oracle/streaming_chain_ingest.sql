-- The stream ends with every listed contract of every usable response, late ones included.
WITH {{book}}
SELECT response_id, as_of, underlying, expiry, call_put, strike, seq, bid, ask, delta
FROM chains
