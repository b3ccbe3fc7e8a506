-- Options and equities of every account snapshot, options under their unified symbol.
WITH {{broker}}
SELECT fetch_id, position_no, login_id, account_hash, symbol, asset_class, quantity, weight
FROM broker_positions_all
