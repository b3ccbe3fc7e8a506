WITH {{book}}
SELECT snapshot_date, row_no, side, sign, (sign * quantity)::DECIMAL(18,4) AS signed_quantity FROM carried
