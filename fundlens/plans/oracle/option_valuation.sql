WITH {{book}}
SELECT source_file, symbol, underlying, strike, price, intrinsic, extrinsic FROM valued
