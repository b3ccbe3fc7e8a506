"""Look-backs count observations: copies once, re-landed dates twice, nulls kept."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from fundlens.operators import audits as A
from fundlens.operators import history as H
from fundlens.plans import runs
from fundlens.sources import holdings as HS

RAW = (
    "snapshot_date date, source_file string, row_no bigint, date_text string, account string, stock_ticker string, "
    "cusip string, security_name string, shares double, price double, market_value double, weightings string"
)


def raw(spark, rows):
    return spark.createDataFrame(
        [(s, "f.csv", r, d, "F", "X", None, None, q, 1.0, 1.0, w) for s, r, d, q, w in rows], RAW
    )


def test_dates_in_both_formats_order_across_year_end(spark):
    rows = [(dt.date(2025, 1, 3), 1, "01/02/2025", 2.0, "2%"), (dt.date(2025, 1, 2), 1, "12/31/2024", 1.0, "1%")]
    table = H.lookbacks(HS.typed_holdings(raw(spark, rows)), {"weight": "weight"}).first()
    assert table["weight_1"] == D(1)


def test_copies_count_once_and_relanded_dates_twice(spark):
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    rows = [
        (d1, 1, "2025-01-01", 1.0, "1"),
        (d1, 1, "2025-01-01", 1.0, "1"),  # the same line landed twice
        (d2, 1, "2025-01-01", 2.0, "2"),  # a stale download repeats the date
        (d3, 1, "2025-01-03", 3.0, "3"),
    ]
    table = H.lookbacks(HS.typed_holdings(raw(spark, rows)), {"quantity": "quantity"}).first()
    assert (table["observations"], table["quantity_1"], table["quantity_2"], table["quantity_5"]) == (3, D(2), D(1), D(0))


def test_null_shares_stay_null(spark):
    rows = [(dt.date(2025, 1, 1), 1, "2025-01-01", None, "1"), (dt.date(2025, 1, 2), 1, "2025-01-02", 5.0, "1")]
    table = H.lookbacks(HS.typed_holdings(raw(spark, rows)), {"quantity": "quantity"}).first()
    assert table["quantity_1"] is None


def test_zero_weight_text_zeroes_lookbacks(spark):
    hist = raw(spark, [(dt.date(2025, 1, d), 1, f"2025-01-0{d}", float(d), f"{d}") for d in range(1, 4)])
    table = H.history_lookbacks(HS.typed_holdings(hist))
    positions = spark.createDataFrame([("F", "X", "0.00%")], "fund string, symbol string, w string").select(
        "fund", "symbol", F.regexp_replace(F.trim("w"), "%$", "").cast("decimal(12,4)").alias("weight")
    )
    row = H.position_history(positions, table).first()
    assert row["weight_1"] == 0 and row["quantity_1"] == 0


def test_weight_text_forms(spark):
    rows = [(dt.date(2025, 1, 1), n, "2025-01-01", 1.0, w) for n, w in enumerate([" 4.5%", "4.5", "4.5%%", "x"])]
    got = [r["weight"] for r in HS.typed_holdings(raw(spark, rows)).orderBy("row_no").collect()]
    assert got == [D("4.5"), D("4.5"), None, None]


def test_state_reads_new_days_only_and_equals_the_whole_history(spark, scratch, monkeypatch):
    day = lambda d: dt.date(2025, 1, d)
    landed = f"{scratch}/landed/holding_rows.parquet"
    days = {d: [(day(d), 1, f"2025-01-{d:02}", float(d), f"{d}")] for d in range(1, 10)}
    days[9].append((day(9), 2, "2025-01-02", 90.0, "90"))  # an old holding date that lands late
    read = []
    whole = H.newest_lines
    monkeypatch.setattr(H, "newest_lines", lambda lines: read.append(lines.count()) or whole(lines))

    def land(*new):
        raw(spark, [r for d in new for r in days[d]]).write.mode("append").parquet(landed)
        got = runs.lookback_state(spark, f"{scratch}/landed", out=f"{scratch}/out")
        want = H.history_lookbacks(HS.typed_holdings(spark.read.parquet(landed))).select(*got.columns)
        assert got.collect() == want.collect() and got.count() == 1

    land(1, 2, 3)
    land(5, 6, 7, 8)
    land(4, 9)
    runs.lookback_state(spark, f"{scratch}/landed", out=f"{scratch}/out")  # nothing new: nothing read
    land(9)  # a known day with more lines
    assert read == [3, 4, 3, 12]


def test_a_day_without_symbols_ends_all_holdings(spark):
    schema = "snapshot_date date, fund string, symbol string, quantity decimal(18,4)"
    day = lambda d: dt.date(2025, 1, d)
    rows = [(day(1), "F", "X", D(5)), (day(2), "F", None, D(5)), (day(3), "F", "X", D(5)), (day(2), None, "X", D(1))]
    changes = A.position_changes(spark.createDataFrame(rows, schema)).orderBy("snapshot_date").collect()
    assert [(r["snapshot_date"], r["change"]) for r in changes] == [(day(2), D(-5)), (day(3), D(5))]
