"""Jobs over a small landed folder, with rows worked out by hand.

All lines, responses and accounts below are made up for the test.  Two
snapshot days are landed; the second is the newest.
"""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from fundlens.operators import audits as A
from fundlens.operators import reports as T
from fundlens.plans import jobs, runs
from tests.test_history import RAW

D1, D2 = dt.date(2025, 1, 2), dt.date(2025, 1, 3)
EXPIRY = dt.date(2025, 1, 17)
OPTION = "XYZ   250117C00050000"
INTRADAY = "Fund_Intraday - intraday.csv"


def at(day, hour=10):
    return dt.datetime(day.year, day.month, day.day, hour)


def holding(day, file, row, date, account, ticker, shares, weight):
    return (day, file, row, date, account, ticker, None, None, shares, None, None, weight)


HOLDINGS = [
    holding(D1, "A.csv", 1, "2025-01-02", "AAAA", "XYZ", 100.0, "5%"),
    holding(D1, "A.csv", 2, "2025-01-02", "AAAA", "912797KX4", 50.0, "40.5%"),
    holding(D1, "A.csv", 3, "2025-01-02", "AAAA", OPTION, -10.0, "-0.4%"),
    holding(D1, "A.csv", 4, "2025-01-02", "AAAA", "OLD", 7.0, "1%"),
    holding(D1, "B.csv", 1, "2025-01-02", "BBBB", "QQQ", 5.0, "2%"),
    holding(D1, "C.csv", 1, "2025-01-02", "CCCC", "QQQ", 1.0, "1%"),
    holding(D2, "A.csv", 5, "01/03/2025", "AAAA", "XYZ", 70.0, " 6%"),
    holding(D2, "A.csv", 5, "01/03/2025", "AAAA", "XYZ", 70.0, " 6%"),  # landed twice
    holding(D2, "A.csv", 6, "2025-01-03", "AAAA", "XYZ", 30.0, "1"),  # a second lot
    holding(D2, "A.csv", 7, "2025-01-03", "AAAA", "912797KX4", 60.0, "41.5%"),
    holding(D2, "A.csv", 8, "no date", "AAAA", OPTION, -15.0, "x"),
    holding(D2, "A.csv", 9, "2025-01-03", "AAAA", None, None, None),
    holding(D2, "B.csv", 1, "2025-01-02", "BBBB", "QQQ", 5.0, "2%"),  # a stale download
]
TRADES = [
    (D2, INTRADAY, 1, "01/03/2025", "AAAA", "XYZ", "B", 10.0, 1.0, "r1", "k"),
    (D2, INTRADAY, 2, "01/03/2025", "BBBB", "XYZ", "S", 4.0, 1.0, "r2", "k"),
    (D2, INTRADAY, 3, None, None, None, None, None, None, None, None),
    (D2, INTRADAY, 4, "01/03/2025", "AAAA", OPTION, "S", 5.0, 1.0, "r3", "k"),
    (D2, INTRADAY, 5, "01/03/2025", "BBBB ", OPTION, "X", 2.0, 1.0, "r4", "k"),  # sells, as the line before
    (D2, INTRADAY.lower(), 1, "01/03/2025", "AAAA", "XYZ", "B", 1.0, 1.0, "r5", "k"),
    (D1, INTRADAY, 1, "01/02/2025", "AAAA", "QQQ", "S", 1.0, 1.0, "r6", "k"),
]


def chain(number, day, bid, ask, spot, delta, volatility):
    contract = {"bid": bid, "ask": ask, "daysToExpiration": (EXPIRY - day).days, "inTheMoney": True, "delta": delta,
                "gamma": 0.05, "theta": -0.03, "vega": 0.08, "volatility": volatility}
    body = {"symbol": "XYZ", "underlyingPrice": spot, "putExpDateMap": {},
            "callExpDateMap": {f"{EXPIRY}:14": {"50.0": [contract]}}}
    return (number, at(day), day, "XYZ", "CALL", "50", EXPIRY, EXPIRY, 200, json.dumps(body))


def quote(number, day, symbol, status, fields):
    body = None if fields is None else json.dumps({symbol: {"symbol": symbol, "quote": fields}} if fields else {})
    return (number, at(day), symbol, "EQUITY", status, body)


def position(kind, symbol, long, short):
    return {"instrument": {"assetType": kind, "symbol": symbol}, "longQuantity": long, "shortQuantity": short}


ACCOUNT = json.dumps({"securitiesAccount": {
    "positions": [position("OPTION", OPTION, 0, 3), position("COLLECTIVE_INVESTMENT", "FUND", 9, 0),
                  position("EQUITY", "XYZ", 250, 0), position("EQUITY", "QQQ", 40, 0)],
    "initialBalances": {"cashBalance": 123.45}}})
OTHER = json.dumps({"securitiesAccount": {"positions": [position("EQUITY", "ZZZ", 1, 0)],
                                          "initialBalances": {"cashBalance": 1}}})
PAGE = '<a class="elementor-button elementor-button-link elementor-size-sm" href="/files/AAAA_holdings.csv">CSV</a>'


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    tables = {
        "holding_rows": (HOLDINGS, RAW),
        "trade_rows": (TRADES, "snapshot_date date, source_file string, row_no bigint, trade_date string, fund string, "
                               "ticker string, type string, quantity double, price double, order_ref string, broker string"),
        "chain_responses": (
            [chain(1, D1, 2.0, 2.2, 51.0, 0.6, 30.0), chain(2, D2, 2.4, 2.6, 51.5, 0.7, 31.0)],
            "response_id bigint, requested_at timestamp, as_of date, symbol string, contract_type string, "
            "strike_text string, from_date date, to_date date, status int, body string"),
        "earnings_responses": ([], "response_id bigint, requested_at timestamp, symbol string, from_date date, "
                                   "to_date date, status int, body string"),
        "quote_responses": (
            [quote(1, D2, "XYZ", 200, {"bidPrice": 1.5, "askPrice": 2}), quote(2, D2, OPTION, 200, {"bidPrice": 3.5}),
             quote(3, D2, "QQQ", 500, None), quote(4, D2, "QQQ", 200, {}),
             quote(5, D2 + dt.timedelta(days=1), "XYZ", 200, {"bidPrice": 9})],
            "response_id bigint, requested_at timestamp, request_symbol string, asset_type string, status int, body string"),
        "broker_accounts": (
            [(1, at(D1), "me", 0, "h0", None), (2, at(D2, 9), "me", 0, "h0", OTHER), (3, at(D2, 11), "me", 0, "h0", ACCOUNT),
             (4, at(D2, 12), "me", 1, "h1", OTHER)],
            "fetch_id bigint, fetched_at timestamp, login_id string, account_seq int, account_hash string, body string"),
        "site_pages": (
            [(1, at(D2), "AAAA", "fund_page", "u1", 200, PAGE), (2, at(D2), "BBBB", "fund_page", "u2", 404, None),
             (3, at(D2), "CCCC", "fund_page", "u3", None, None), (4, at(D2, 11), "AAAA", "holdings_csv", "u4", 500, None),
             (5, at(D2, 12), "AAAA", "holdings_csv", "u5", 200, None)],
            "fetch_id bigint, fetched_at timestamp, fund string, kind string, url string, status int, body string"),
        "fund_roster": (
            [("AAAA", True), ("CCCC", True), ("DDDD", True), ("EEEE", False)], "fund string, active boolean"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, expected):
    assert rows(df) == sorted(expected, key=repr)


def test_newest_day_and_its_lines(spark, landed):
    same(jobs.latest_snapshot(spark, landed), [(D2,)])
    same(jobs.latest_holdings(spark, landed), [
        (D2, "A.csv", 5, D2, "AAAA", "XYZ", D("70.0000"), D("6.0000")),
        (D2, "A.csv", 6, D2, "AAAA", "XYZ", D("30.0000"), D("1.0000")),
        (D2, "A.csv", 7, D2, "AAAA", "912797KX4", D("60.0000"), D("41.5000")),
        (D2, "A.csv", 8, None, "AAAA", OPTION, D("-15.0000"), None),
        (D2, "A.csv", 9, D2, "AAAA", None, None, None),
        (D2, "B.csv", 1, D1, "BBBB", "QQQ", D("5.0000"), D("2.0000")),
    ])


def test_catalog_marks_only_the_exact_intraday_name(spark, landed):
    same(jobs.snapshot_catalog(spark, landed), [
        (D1, "A.csv", "holdings", 4), (D1, "B.csv", "holdings", 1), (D1, "C.csv", "holdings", 1),
        (D1, INTRADAY, "intraday", 1), (D2, "A.csv", "holdings", 5), (D2, "B.csv", "holdings", 1),
        (D2, INTRADAY, "intraday", 5), (D2, INTRADAY.lower(), "holdings", 1),
    ])


def test_intraday_lines_keep_blank_ones(spark, landed):
    got = jobs.intraday_trades(spark, landed).orderBy("row_no").select("row_no", "fund", "symbol", "side", "quantity")
    assert [tuple(r) for r in got.collect()] == [
        (1, "AAAA", "XYZ", "B", D(10)), (2, "BBBB", "XYZ", "S", D(4)), (3, None, None, None, None),
        (4, "AAAA", OPTION, "S", D(5)), (5, "BBBB ", OPTION, "X", D(2)),
    ]
    same(jobs.multi_fund_symbols(spark, landed), [("XYZ", 2, "AAAA"), (OPTION, 2, "AAAA")])


def test_stock_and_cash_tables(spark, landed):
    same(jobs.stock_report(spark, landed), [
        ("A.csv", "XYZ", "AAAA", D("6.0000"), D("100.0000"), 1, 1, "STOCK"),
        ("B.csv", "QQQ", "BBBB", D("2.0000"), D("5.0000"), 1, 1, "STOCK"),
    ])
    zero = D("0.0000")
    same(jobs.cash_report(spark, landed), [
        ("A.csv", "912797KX4", "AAAA", D("41.5000"), D("40.5000"), zero, zero, D("60.0000"))
    ])


def test_lookback_drops_other_symbols_before_the_window(spark, landed):
    plan = jobs.cash_report(spark, landed)._jdf.queryExecution().optimizedPlan().toString()
    window = plan.index("Window [dense_rank")
    assert "LeftSemi" in plan[window:]


def test_archive_checks(spark, landed):
    same(jobs.stale_holdings_files(spark, landed), [(D2, "B.csv", D1, D1)])
    same(jobs.fund_coverage_gaps(spark, landed), [("CCCC", D1), ("DDDD", None)])
    same(jobs.position_changes(spark, landed), [
        (D2, "AAAA", "912797KX4", D("60.0000"), D("50.0000"), D("10.0000")),
        (D2, "AAAA", OPTION, D("-15.0000"), D("-10.0000"), D("-5.0000")),
        (D2, "AAAA", "OLD", D("0.0000"), D("7.0000"), D("-7.0000")),
    ])


def test_changes_follow_each_funds_own_days(spark):
    day = lambda n: dt.date(2025, 1, n)
    held = [(day(1), "F", "X", D(5)), (day(1), "F", "Y", D(1)), (day(3), "F", "Y", D(1)), (day(4), "F", "X", D(5)),
            (day(4), "F", "Y", None), (day(2), "G", "X", D(2)), (day(4), "G", "X", D(3))]
    history = spark.createDataFrame(held, "snapshot_date date, fund string, symbol string, quantity decimal(18,4)")
    same(A.position_changes(history), [
        (day(3), "F", "X", D("0.0000"), D("5.0000"), D("-5.0000")),  # gone on the fund's next day
        (day(4), "F", "X", D("5.0000"), D("0.0000"), D("5.0000")),  # and back: new again
        (day(4), "F", "Y", D("0.0000"), D("1.0000"), D("-1.0000")),
        (day(4), "G", "X", D("3.0000"), D("2.0000"), D("1.0000")),
    ])


def test_quotes_and_their_positions(spark, landed):
    same(jobs.quotes(spark, landed), [
        (1, "XYZ", {"bidPrice": "1.5", "askPrice": "2"}), (2, OPTION, {"bidPrice": "3.5"}), (5, "XYZ", {"bidPrice": "9"}),
    ])
    same(jobs.position_quotes(spark, landed), [
        ("A.csv", "XYZ", "XYZ", {"bidPrice": "1.5", "askPrice": "2"}), ("A.csv", "912797KX4", "912797KX4", None),
        ("A.csv", OPTION, OPTION, {"bidPrice": "3.5"}), ("B.csv", "QQQ", "QQQ", None),
    ])


def test_broker_accounts(spark, landed):
    zero = D("0.0000")
    book = [("XYZ_250117C50.0", "OPTION", D("-3.0000"), 0), ("XYZ", "STOCK", D("250.0000"), 2), ("QQQ", "STOCK", D("40.0000"), 3)]
    other = [(n, 0, "me", h, "ZZZ", "STOCK", D("1.0000"), zero) for n, h in ((2, "h0"), (4, "h1"))]
    same(jobs.broker_positions(spark, landed), other + [(3, n, "me", "h0", s, c, q, zero) for s, c, q, n in book])
    same(jobs.broker_book(spark, landed), [("me", 3, n, s, c, q, zero) for s, c, q, n in book] + [
        ("me", 3, 4, "CASH", "CASH", D("123.4500"), zero)])
    got = [tuple(r) for r in runs.broker_report_run(spark, landed).orderBy("underlying").collect()]
    assert got == [
        ("me", D2, "QQQ", D(40), D(0), D(0), D(0), D(0), D(0)),
        ("me", D2, "XYZ", D(250), D("-2.1"), D("-0.15"), D("-0.24"), D("0.09"), D(-1)),
    ]


def test_crawled_pages(spark, landed):
    pages = jobs.fund_page_manifest(spark, landed, host="https://h", fund_path="/p/").filter("fund = 'AAAA' or fund is null")
    same(pages, [("AAAA", "fund_page", "https://h/p/aaaa/"), (None, "intraday_page", "https://h/ym/intraday-file")])
    usable = jobs.fetch_audit(spark, landed).orderBy("fetch_id").select("usable").collect()
    assert [r[0] for r in usable] == [True, False, False, False, True]
    same(jobs.snapshot_download_run(spark, landed), [
        (D2, "AAAA", "holdings", "https://www.incomefunds.example/files/AAAA_holdings.csv", "AAAA_holdings.csv", 200)
    ])


def test_exposure_counts_lines_without_date_or_weight(spark, landed):
    expected = ("A.csv", "XYZ", "AAAA", D("-10.5"), D("-0.75"), D("-1.2"), D("0.45"), D(-15))
    assert [tuple(r) for r in runs.holdings_report_run(spark, landed).collect()] == [expected]
    history = runs.exposure_history(spark, landed).filter(f"snapshot_date = '{D2}'")
    assert [tuple(r)[1:] for r in history.collect()] == [expected]


def test_past_days_can_be_priced_by_name(spark, landed):
    row = jobs.greek_exposure(spark, landed, as_of=D1).first()
    assert row["delta"] == D("-9.0")  # the latest 15 written calls at the first day's delta


def test_exposure_after_trades(spark, landed):
    got = [tuple(r) for r in runs.exposure_after_trades(spark, landed).orderBy("fund").collect()]
    assert got == [
        ("AAAA", "XYZ", D("-10.5"), D("-3.5"), D(-14), D(-1), D("-1.6"), D("0.6"), D(-20)),
        ("BBBB", "XYZ", D(0), D("-1.4"), D("-1.4"), D("-0.1"), D("-0.16"), D("0.06"), D(-2)),
    ]


def test_gain_attribution(spark, landed):
    [row] = jobs.gain_attribution(spark, landed).collect()
    assert tuple(row)[:5] == (D1, "AAAA", OPTION, D2, D(-10))
    assert tuple(row)[5:] == pytest.approx((-4.0, -3.0, -0.0625, 0.3, -0.8))


def test_views_of_the_option_table(spark):
    report = spark.createDataFrame([
        ("b", D2, "f", "in", "F", "U", D(1), D(2), 1, 5, 0, 1, True, False),
        ("b", D2, "f", "low", "F", "U", D(1), D(0), 0, 6, 7, 1, False, True),
        ("b", D2, "f", "calm", "G", "U", D(1), D(2), 0, 30, -1, 0, False, False),
    ], "book string, snapshot_date date, source_file string, option_symbol string, fund string, underlying string, "
       "quantity decimal(18,4), extrinsic decimal(12,4), itm int, days_to_expiry int, days_to_earnings int, "
       "action_needed int, rule_expiry boolean, rule_extrinsic boolean")
    marks = ["option_symbol", "hl_itm", "hl_expiry", "hl_earnings"]
    same(T.report_highlights(report).select(*marks), [("in", True, True, True), ("low", False, False, False), ("calm", False, False, False)])
    same(T.action_watchlist(report).select("option_symbol", "rule"), [("in", "expiry"), ("low", "extrinsic")])
    same(T.earnings_before_expiry(report).select("option_symbol"), [("in",)])


def test_drift_and_unpriced_sums(spark):
    columns = "book string, snapshot_date date, source_file string, symbol string, fund string, weight decimal(12,4), weight_5 decimal(12,4)"
    moved = spark.createDataFrame([("b", D2, "f", "X", "F", D(3), D(5)), ("b", D2, "f", "Y", "F", D(3), D(0))], columns)
    same(T.weight_drift(moved).select("symbol", "drift"), [("X", D("-2.0000"))])
    rejected = spark.createDataFrame(
        [("F", "no_quote", D(2)), ("F", "no_quote", D(-5)), ("F", "blank_symbol", None)],
        "fund string, reason string, quantity decimal(18,4)")
    same(A.unpriced_exposure_by_fund(rejected), [("F", "no_quote", 2, D("-3.0000"))])
