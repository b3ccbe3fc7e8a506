"""A small book worked by hand: one holdings file of one fund.

Every value below is made up for the test.  as_of is 2025-01-03 and ABC
trades at 102.00.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fundlens.operators import history as H
from fundlens.operators import pricing as R
from fundlens.plans.book import BookRun

AS_OF = dt.date(2025, 1, 3)
FILE = "Holdings - FAB.csv"

# (row, symbol, quantity, weight)
BOOK = [
    (1, "ABC   250108C00100000", "-10", "-0.50"),
    (2, "2ABC  250207P00100010", "-20", "-1.00"),
    (3, "ABC   250207C00100000", "20", "2.00"),
    (4, "ABC   250102C00095000", "5", "0.10"),
    (5, "ABC   250207C00012250", "5", "0.10"),
    (6, "ABC", "250", "9.30"),
    (7, "912797AB1", "1000", "90.00"),
]
# (expiry, side, strike, bid, ask, days, itm, delta, gamma, theta, vega)
CHAIN = [
    (dt.date(2025, 1, 8), "CALL", "100", "3.40", "3.60", 5, True, "0.60", "0.05", "-0.20", "0.10"),
    (dt.date(2025, 2, 7), "PUT", "100", "0.95", "1.05", 35, False, "-0.40", "0.02", "-0.05", "0.30"),
    (dt.date(2025, 2, 7), "CALL", "100", "5.90", "6.10", 35, True, "0.58", "0.02", "-0.06", "0.30"),
]
HISTORY_DAYS = [dt.date(2024, 12, d) for d in (24, 26, 27, 30, 31)]
HISTORY_QTY = [-4, -5, -6, -7, -8]


def positions(spark):
    rows = [
        ("holdings", AS_OF, FILE, r, "FAB", s, None, D(q), D(w)) for r, s, q, w in BOOK
    ]
    df = spark.createDataFrame(
        rows,
        "book string, snapshot_date date, source_file string, row_no bigint, fund string, symbol string, "
        "asset_class string, quantity decimal(18,4), weight decimal(12,4)",
    )
    from fundlens.functions import symbols as S

    return df.withColumn("asset_class", S.classify_holding_symbol(F.col("symbol")))


def contracts(spark):
    rows = [
        (n, dt.datetime(2025, 1, 3, 10), AS_OF, "ABC", e, s, D(k), 0, D("102.00"), D(b), D(a), days, itm,
         D(de), D(g), D(t), D(v), 100, D("30"))
        for n, (e, s, k, b, a, days, itm, de, g, t, v) in enumerate(CHAIN)
    ]
    chains = spark.createDataFrame(
        rows,
        "response_id bigint, requested_at timestamp, as_of date, underlying string, expiry date, "
        "call_put string, strike decimal(12,4), seq int, underlying_price decimal(12,4), bid decimal(12,4), "
        "ask decimal(12,4), days_to_expiry int, in_the_money boolean, delta decimal(12,4), gamma decimal(12,4), "
        "theta decimal(12,4), vega decimal(12,4), open_interest bigint, volatility decimal(12,4)",
    )
    return R.first_contract(chains)


def history(spark):
    rows = [
        (d, FILE, 1, d, "FAB", BOOK[0][1], D(q), D(q) * D("0.05"))
        for d, q in zip(HISTORY_DAYS, HISTORY_QTY)
    ]
    rows += [(AS_OF, FILE, r, AS_OF, "FAB", s, D(q), D(w)) for r, s, q, w in BOOK]
    return spark.createDataFrame(
        rows,
        "snapshot_date date, source_file string, row_no bigint, holding_date date, fund string, "
        "symbol string, quantity decimal(18,4), weight decimal(12,4)",
    )


def earnings(spark, dates):
    import json

    body = json.dumps({"earningsCalendar": [{"date": d} for d in dates]})
    return spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 3, 8), "ABC", AS_OF, AS_OF, 200, body)],
        "response_id bigint, requested_at timestamp, symbol string, from_date date, to_date date, "
        "status int, body string",
    )


@pytest.fixture()
def book(spark):
    return BookRun(
        positions(spark), contracts(spark), AS_OF,
        earnings_responses=earnings(spark, ["2025-04-10", "2025-01-28"]),
        lookback_table=H.history_lookbacks(history(spark)),
    )


def by_symbol(df, *cols):
    return {r["symbol"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_prices_and_flags(book):
    got = by_symbol(book.priced, "strike", "price", "intrinsic", "extrinsic", "action_needed")
    assert got == {
        BOOK[0][1]: (D("100"), D("3.5"), D("2"), D("1.5"), 1),
        BOOK[1][1]: (D("100"), D("1"), D("0"), D("1"), 1),
        BOOK[2][1]: (D("100"), D("6"), D("2"), D("4"), 0),
    }


def test_expired_rejected_and_classes(book):
    rejected = {r["symbol"]: r["reason"] for r in book.rejected.collect()}
    assert rejected == {BOOK[4][1]: "no_quote"}
    unexpired = {r["symbol"] for r in book.unexpired.collect()}
    assert BOOK[3][1] not in unexpired
    classes = {r["symbol"]: r["asset_class"] for r in book.netted.collect()}
    assert classes["ABC"] == "STOCK" and classes["912797AB1"] == "CASH"


def test_lookbacks(book):
    report = {r["option_symbol"]: r for r in book.option_report.collect()}
    first = report[BOOK[0][1]]
    assert (first["quantity_1"], first["quantity_2"], first["quantity_5"]) == (D("-8"), D("-7"), D("-4"))
    assert (first["weight_1"], first["weight_2"], first["weight_5"]) == (D("-0.4"), D("-0.35"), D("-0.2"))
    other = report[BOOK[2][1]]
    assert (other["weight_1"], other["quantity_5"]) == (0, 0)


def test_days_to_earnings_picks_last_listed(book):
    days = {r["underlying"]: r["days_to_earnings"] for r in book.earnings_days.collect()}
    assert days == {"ABC": 25}


def test_days_to_earnings_without_calendar(spark):
    run = BookRun(positions(spark), contracts(spark), AS_OF, earnings_responses=earnings(spark, []))
    days = {r["underlying"]: r["days_to_earnings"] for r in run.earnings_days.collect()}
    assert days == {"ABC": 27390}


def test_earnings_listed_nearest_first(spark):
    run = BookRun(positions(spark), contracts(spark), AS_OF,
                  earnings_responses=earnings(spark, ["2025-01-28", "2025-04-10"]))
    days = {r["underlying"]: r["days_to_earnings"] for r in run.earnings_days.collect()}
    assert days == {"ABC": 97}


def test_exposure(book):
    (row,) = book.exposure.collect()
    assert (row["delta"], row["gamma"], row["vega"], row["theta"], row["covered_call_capacity"]) == (
        D("13.6"), D("-0.5"), D("-1.0"), D("1.8"), D("10"),
    )


def test_exposure_with_stock(spark):
    run = BookRun(positions(spark), contracts(spark), AS_OF, include_stock=True)
    rows = {r["underlying"]: r for r in run.exposure.collect()}
    assert rows["ABC"]["delta"] == D("263.6")
    assert rows["ABC"]["covered_call_capacity"] == D("12")


def test_stock_counts_only_beside_options(spark):
    rows = [("holdings", AS_OF, FILE, 90, "FAB", "XYZ", "STOCK", D("-150"), D("1"))]
    alone = spark.createDataFrame(rows, positions(spark).schema)
    run = BookRun(positions(spark).unionByName(alone), contracts(spark), AS_OF, include_stock=True)
    assert "XYZ" not in {r["underlying"] for r in run.exposure.collect()}


def test_stock_capacity_rounds_down_and_missing_quantity_is_zero(spark):
    from fundlens.operators import exposure as X

    stock = spark.createDataFrame(
        [("holdings", AS_OF, FILE, "XYZ", "FAB", D("-150")), ("holdings", AS_OF, FILE, "XYZ", "FAB", None)],
        "book string, snapshot_date date, source_file string, symbol string, fund string, quantity decimal(18,4)",
    )
    run = BookRun(positions(spark), contracts(spark), AS_OF)
    book = X.combined_book(run.priced, stock)
    assert book.filter("quantity is null").count() == 0
    (row,) = X.greek_exposure(book).filter("underlying = 'XYZ'").collect()
    assert row["covered_call_capacity"] == D("-2")


def test_exact_strike_prices_the_written_strike(spark):
    # a listed 12.25 call: the one-decimal cut looks it up at 12.2 and misses
    extra = [(dt.date(2025, 2, 7), "CALL", "12.25", "89.50", "89.90", 35, True, "0.99", "0.00", "-0.01", "0.01")]
    rows = [
        (n, dt.datetime(2025, 1, 3, 10), AS_OF, "ABC", e, s, D(k), 0, D("102.00"), D(b), D(a), days, itm,
         D(de), D(g), D(t), D(v), 100, D("30"))
        for n, (e, s, k, b, a, days, itm, de, g, t, v) in enumerate(CHAIN + extra)
    ]
    chains = spark.createDataFrame(
        rows,
        "response_id bigint, requested_at timestamp, as_of date, underlying string, expiry date, "
        "call_put string, strike decimal(12,4), seq int, underlying_price decimal(12,4), bid decimal(12,4), "
        "ask decimal(12,4), days_to_expiry int, in_the_money boolean, delta decimal(12,4), gamma decimal(12,4), "
        "theta decimal(12,4), vega decimal(12,4), open_interest bigint, volatility decimal(12,4)",
    )
    listed = R.first_contract(chains)
    cut = BookRun(positions(spark), listed, AS_OF)
    assert {r["symbol"]: r["reason"] for r in cut.rejected.collect()} == {BOOK[4][1]: "no_quote"}
    exact = BookRun(positions(spark), listed, AS_OF, exact_strike=True)
    assert {r["symbol"]: r["reason"] for r in exact.rejected.collect()} == {BOOK[1][1]: "no_quote"}
    got = by_symbol(exact.priced, "strike", "price", "intrinsic", "extrinsic")
    assert got[BOOK[4][1]] == (D("12.25"), D("89.7"), D("89.75"), D("-0.05"))
    # the other options carry whole strikes, so they price the same either way,
    # except 100.01 which now looks for a 100.01 put that is not listed
    assert BOOK[1][1] not in got
    assert set(got) == {BOOK[0][1], BOOK[2][1], BOOK[4][1]}
    # exposure of the positions the cut misprices: only the 12.25 call
    from fundlens.operators import exposure as X

    cut_only = exact.priced.filter(F.col("strike_cut") != F.col("strike"))
    (row,) = X.greek_exposure(cut_only).collect()
    assert (row["delta"], row["theta"], row["covered_call_capacity"]) == (D("4.95"), D("-0.05"), D("5"))


def test_mid_price_rounds_half_even(spark):
    # half-cent ties go to the even cent: 1.005 -> 1.00, 1.015 -> 1.02
    rows = [("A", D("1.00"), D("1.01")), ("B", D("1.01"), D("1.02")), ("C", D("2.00"), D("2.03"))]
    df = spark.createDataFrame(rows, "symbol string, bid decimal(12,4), ask decimal(12,4)").select(
        "symbol", "bid", "ask", F.lit(D("10")).cast("decimal(12,4)").alias("underlying_price"),
        F.lit(D("12")).cast("decimal(12,4)").alias("strike"), F.lit("CALL").alias("call_put"),
    )
    got = {r["symbol"]: r["price"] for r in R.option_valuation(df).collect()}
    assert got == {"A": D("1.00"), "B": D("1.02"), "C": D("2.02")}


def test_manifest_requests_the_strikes_the_book_prices(spark):
    from fundlens.operators import contracts as C

    def requests(book):
        return {(r["contract_type"], r["strike_text"], r["from_date"]) for r in C.chain_request_manifest(book.unexpired).collect()}

    cut = requests(BookRun(positions(spark), contracts(spark), AS_OF))
    exact = requests(BookRun(positions(spark), contracts(spark), AS_OF, exact_strike=True))
    feb = dt.date(2025, 2, 7)
    assert ("CALL", "12.2", feb) in cut and ("PUT", "100", feb) in cut
    assert ("CALL", "12.25", feb) in exact and ("PUT", "100.01", feb) in exact
    assert ("CALL", "100", feb) in cut & exact
