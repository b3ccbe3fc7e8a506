"""Intraday trades: blank lines, carried direction and netting across funds."""

import datetime as dt
from decimal import Decimal as D

from fundlens.operators import positions as P
from fundlens.sources import trades as TS

DAY = dt.date(2025, 1, 3)
SCHEMA = "snapshot_date date, source_file string, row_no bigint, fund string, symbol string, side string, quantity decimal(18,4)"


def lines(spark, rows):
    return spark.createDataFrame([(DAY, TS.INTRADAY_FILE, *r) for r in rows], SCHEMA)


def test_carry_direction_across_blocks(spark):
    # side X has nothing to inherit; SS sets -1; later unknown codes inherit it,
    # across block boundaries (blocks of two rows here)
    rows = [(1, "A", "S1", "X", D(1)), (2, "A", "S1", "SS", D(2)), (4, "B", "S2", "X", D(3)),
            (5, "B", "S2", "b", D(4)), (9, "A", "S3", "B", D(5)), (12, "A", "S3", "", D(6))]
    for block in (2, 3, 1 << 16):
        got = {r["row_no"]: (r["sign"], r["signed_quantity"]) for r in P.carry_direction(lines(spark, rows), block).collect()}
        assert got == {1: (None, None), 2: (-1, D(-2)), 4: (-1, D(-3)), 5: (-1, D(-4)), 9: (1, D(5)), 12: (1, D(6))}, block


def test_netting_merges_funds_unless_by_fund(spark):
    rows = [(1, "FA", "XYZ", "B", D(10)), (2, "FB", "XYZ", "S", D(4))]
    positions = P.intraday_positions(lines(spark, rows))
    merged = P.net_positions(positions).collect()
    assert [(r["fund"], r["quantity"]) for r in merged] == [("FA", D(6))]
    split = sorted((r["fund"], r["quantity"]) for r in P.net_positions(positions, by_fund=True).collect())
    assert split == [("FA", D(10)), ("FB", D(-4))]


def test_blank_lines_dropped(spark):
    raw = spark.createDataFrame(
        [(DAY, TS.INTRADAY_FILE, 1, "01/03/2025", "F", "X", "B", 1.0, 1.0, "r", "b"),
         (DAY, TS.INTRADAY_FILE, 2, None, None, None, None, None, None, None, None),
         (DAY, TS.INTRADAY_FILE, 3, None, None, "", None, None, None, None, None)],
        "snapshot_date date, source_file string, row_no bigint, trade_date string, fund string, ticker string, "
        "type string, quantity double, price double, order_ref string, broker string",
    )
    assert sorted(r["row_no"] for r in TS.drop_blank_trades(raw).collect()) == [1, 3]
    typed = {r["row_no"]: r for r in TS.typed_trades(raw).collect()}
    assert typed[1]["trade_day"] == DAY and typed[1]["valid"]
    assert not typed[3]["valid"]


def test_unknown_side_rejected_instead_of_carried(spark):
    rows = [(1, "A", "S1", "SS", D(2)), (2, "A", "S1", "X", D(3)), (3, "B", "S2", "BC", D(4))]
    carried = {r["row_no"]: r["sign"] for r in P.intraday_positions(lines(spark, rows)).collect()}
    assert carried == {1: -1, 2: -1, 3: 1}
    rejected = {r["row_no"]: r["sign"] for r in P.intraday_positions(lines(spark, rows), unknown_side="reject").collect()}
    assert rejected == {1: -1, 2: None, 3: 1}
    netted = {r["symbol"]: r["quantity"] for r in P.net_positions(
        P.intraday_positions(lines(spark, rows), unknown_side="reject")).collect()}
    assert netted == {"S1": D(-2), "S2": D(4)}


def test_unknown_side_rule_is_checked(spark):
    import pytest

    with pytest.raises(ValueError):
        P.intraday_positions(lines(spark, []), unknown_side="guess")
