"""Trade gains, reconciliation, spells and other archive-wide views, on rows made
by hand and against plain Python."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

from fundlens.operators import exposure as X
from fundlens.operators import ledger as L
from fundlens.operators import pricing as R
from fundlens.sources import holdings as HS
from fundlens.sources import trades as TS

D = [dt.date(2025, 1, d) for d in (2, 3, 6, 7, 8)]
OPTION = "ABC   250106C00100000"


def trade_rows(spark, rows):
    """Rows of (day, row_no, fund, ticker, side, quantity, price)."""
    full = [(d, TS.INTRADAY_FILE, n, None, f, t, s, q, p, None, None) for d, n, f, t, s, q, p in rows]
    return spark.createDataFrame(full, TS.LANDED_SCHEMA)


def holding_rows(spark, rows):
    """Rows of (day, row_no, date text, fund, ticker, shares)."""
    full = [(d, "F.csv", n, h, f, t, None, None, q, 1.0, 1.0, "1") for d, n, h, f, t, q in rows]
    return spark.createDataFrame(full, HS.LANDED_SCHEMA)


def queue_gains(rows):
    """First in, first out with a queue of open units, as a ledger keeps it."""
    open_units, realized, closed = defaultdict(deque), defaultdict(Decimal), defaultdict(Decimal)
    for _, _, fund, ticker, side, quantity, price in sorted(rows, key=lambda r: r[:2]):
        key, sign = (fund, ticker), 1 if side == "B" else -1
        left, price, queue = Decimal(str(quantity)), Decimal(str(price)), open_units[(fund, ticker)]
        while left and queue and queue[0][0] != sign:
            part = min(left, queue[0][1])
            realized[key] += part * (price - queue[0][2]) * -sign
            closed[key] += part
            left -= part
            queue[0][1] -= part
            if not queue[0][1]:
                queue.popleft()
        if left:
            queue.append([sign, left, price])
    return sorted((f, t, closed[f, t], realized[f, t], sum((s * q for s, q, _ in u), Decimal(0))) for (f, t), u in open_units.items())


def test_gains_equal_a_queue(spark):
    pick = random.Random(4)
    rows = [
        (pick.choice(D), n, pick.choice("XY"), pick.choice(("S1", "S2")), pick.choice("BS"), pick.choice((1.0, 2.5, 7.0, 0.25)), pick.choice((1.5, 2.0, 10.25)))
        for n in range(300)
    ]
    signed = L.archive_trades(trade_rows(spark, rows))
    for block_rows in (1 << 16, 7):
        assert sorted(tuple(r) for r in L.realized_gains(signed, block_rows).collect()) == queue_gains(rows)
    swapped = [(*r[:4], "S" if r[4] == "B" else "B", *r[5:]) for r in rows]
    turned = L.realized_gains(L.archive_trades(trade_rows(spark, swapped)))
    assert sorted((r[0], r[1], r[2], -r[3], -r[4]) for r in turned.collect()) == queue_gains(rows)


def test_trades_explain_changes(spark):
    held = holding_rows(spark, [
        (D[0], 1, "2025-01-02", "X ", "S1", 10.0), (D[0], 2, "2025-01-02", "X", OPTION, -5.0),
        (D[1], 1, "2025-01-02", "X", "S1", 12.0),  # the same date landed again: this one counts
        (D[3], 1, "2025-01-07", "X", "S1", 20.0), (D[3], 2, "2025-01-07", "X", "S2", None), (D[3], 3, None, "X", "S3", 9.0),
    ])
    trades = trade_rows(spark, [
        (D[0], 1, "X", "S1", "B", 99.0, 1.0), (D[1], 1, "X", "S1", "B", 3.0, 1.0), (D[3], 1, " X", "S1", "B", 4.0, 1.0),
        (D[4], 1, "X", "S1", "B", 7.0, 1.0), (D[2], 1, "Y", "S1", "B", 7.0, 1.0), (D[2], 2, "X", "S9", "S", 1.0, 1.0),
    ])
    got = {r["symbol"]: tuple(r)[3:] for r in L.reconcile_trades(held, L.archive_trades(trades)).collect()}
    assert got == {"S1": (8, 7, 1, False), "S9": (0, -1, 1, False)}
    once = holding_rows(spark, [(D[0], 1, "2025-01-02", "X", OPTION, -5.0), (D[3], 1, "2025-01-07", "X", "S1", 1.0)])
    rows = {r["symbol"]: tuple(r)[3:] for r in L.reconcile_trades(once, L.archive_trades(trades.limit(0))).collect()}
    assert rows == {OPTION: (5, 0, 5, True), "S1": (1, 0, 1, False)}


def test_reconciliation_has_no_nested_loop(spark):
    plan = L.reconcile_trades(holding_rows(spark, []), L.archive_trades(trade_rows(spark, [])))
    assert "NestedLoop" not in plan._jdf.queryExecution().toString() and plan.count() == 0


def test_spells_follow_the_funds_own_days(spark):
    held = [
        (D[0], 1, None, "X", "S1", 1.0), (D[0], 1, None, "X", "S1", 1.0), (D[1], 1, None, "X ", "S1", None), (D[2], 1, None, "Y", "S1", 4.0),
        (D[3], 1, None, "X", None, 5.0), (D[4], 1, None, "X", "S1", 2.0), (D[4], 2, None, "X", "S1", 3.0),
    ]
    got = sorted(tuple(r) for r in L.holding_spells(holding_rows(spark, held)).collect())
    assert got == [("X", "S1", D[0], D[1], 2, 1, 0, False), ("X", "S1", D[4], D[4], 1, 5, 5, True), ("Y", "S1", D[2], D[2], 1, 4, 4, True)]


def test_rollup_levels_add_up(spark):
    schema = "fund string, underlying string, quantity decimal(18,4), underlying_price decimal(12,4), delta decimal(12,4), theta decimal(12,4), vega decimal(12,4)"
    d = Decimal
    rows = [("X", "A", d(2), d(10), d("0.5"), d(1), None), ("X ", "A", d(1), d(10), None, d(1), d(3)), (None, "B", d(-1), d(5), d("0.25"), None, d(1))]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in X.exposure_rollup(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        ("fund_underlying", "X", "A"): (2, 1000, 300, 300), ("fund_underlying", None, "B"): (1, -125, 0, -100),
        ("fund", "X", None): (2, 1000, 300, 300), ("fund", None, None): (1, -125, 0, -100),
        ("underlying", None, "A"): (2, 1000, 300, 300), ("underlying", None, "B"): (1, -125, 0, -100), ("total", None, None): (3, 875, 300, 200),
    }
    assert X.exposure_rollup(spark.createDataFrame([], schema)).count() == 0


def test_nearest_listed_strikes(spark):
    day, d = D[0], Decimal
    schema = "as_of date, underlying string, expiry date, call_put string, strike decimal(12,4)"
    unquoted = spark.createDataFrame([(day, u, D[4], "CALL", d(s)) for u, s in (("A", 12), ("A", 1), ("A", 99), ("B", 12), ("A", 12))], schema)
    contracts = spark.createDataFrame(
        [(day, "A", D[4], "CALL", d(s), None if x is None else d(x)) for s, x in ((10, "0.8"), (20, "0.3"), (13, None))], f"{schema}, delta decimal(12,4)"
    )
    got = [tuple(r)[4:] for r in R.nearest_listed_contracts(unquoted, contracts).orderBy("underlying", "strike").collect()]
    assert [g[:5] for g in got] == [
        (1, None, None, 10, d("0.8")), (12, 10, d("0.8"), 20, d("0.3")), (12, 10, d("0.8"), 20, d("0.3")), (99, 20, d("0.3"), None, None), (12, None, None, None, None)
    ]
    assert [None if g[5] is None else round(g[5], 6) for g in got] == [0.8, 0.7, 0.7, 0.3, None]
