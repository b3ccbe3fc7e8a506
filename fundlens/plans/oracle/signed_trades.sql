WITH {{book}}
SELECT snapshot_date, row_no, side, own_sign AS sign, (own_sign * quantity)::DECIMAL(18,4) AS signed_quantity FROM tlines
