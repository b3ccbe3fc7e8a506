"""Expiry outcomes, rolls and volatility ranks on rows made up for the test."""

import datetime as dt
from decimal import Decimal

from fundlens.operators import outcomes as O

D = lambda day: dt.date(2025, 1, day)
HOLDINGS = (
    "snapshot_date date, source_file string, row_no long, date_text string, account string, stock_ticker string, "
    "shares double, weightings string"
)
CALL_10TH = "ABC  250110C00100000"  # strike 100
PUT_10TH = "ABC  250110P00100000"
SOLD_EARLY = "ABC  250110C00090000"
LATER = "ABC  250124C00100000"
NO_PRICE = "XYZ  250110C00050000"


def test_options_held_into_expiry(spark):
    line = lambda day, no, symbol, shares, fund="F1": (D(day), "h.csv", no, "2025-01-01", fund, symbol, shares, "1%")
    rows = [
        line(8, 1, SOLD_EARLY, -5.0), line(8, 2, CALL_10TH, -9.0),
        line(9, 1, CALL_10TH, -2.0), line(9, 1, CALL_10TH, -2.0),  # a copy of one line
        line(9, 2, CALL_10TH, -1.0), line(9, 3, PUT_10TH, None), line(9, 4, LATER, -4.0), line(9, 5, NO_PRICE, 3.0, " F1 "),
        line(13, 1, LATER, -4.0), line(13, 2, CALL_10TH, -7.0),  # still listed after expiry
        line(6, 1, CALL_10TH, -6.0, "F2"), line(6, 2, CALL_10TH, 1.0, None),
    ]
    held = O.held_into_expiry(spark.createDataFrame(rows, HOLDINGS), D(13))
    at = lambda hour: dt.datetime(2025, 1, 10, hour)
    spots = spark.createDataFrame(
        [(1, at(9), D(10), "ABC", Decimal(90)), (2, at(16), D(10), "ABC", Decimal("103.5")), (3, at(17), D(9), "ABC", Decimal(80))],
        "response_id long, requested_at timestamp, as_of date, underlying string, underlying_price decimal(12,4)",
    )
    got = {(r["fund"], r["symbol"]): (r["quantity"], r["intrinsic"], r["outcome"], r["value"]) for r in O.expiry_outcomes(held, spots).collect()}
    assert got == {
        ("F1", CALL_10TH): (-3, Decimal("3.5"), "in_the_money", Decimal("-10.5")),
        ("F1", PUT_10TH): (0, 0, "worthless", 0),
        ("F1", NO_PRICE): (3, None, "unknown", None),
        ("F2", CALL_10TH): (-6, Decimal("3.5"), "in_the_money", -21),
    }


def test_a_roll_needs_a_closed_and_an_opened_contract(spark):
    trade = lambda symbol, side, quantity, price, fund="F1": (D(9), fund, symbol, side, quantity, price)
    rows = [
        trade(CALL_10TH, "BC", 3.0, 2.0), trade(SOLD_EARLY, "BC", 1.0, 4.0),
        trade(LATER, "SS", 5.0, 3.0), trade(LATER, "BC", 1.0, 1.0),
        trade(LATER, "B", 50.0, 3.0), trade(LATER, "SS", None, 3.0), trade(LATER, "SS", 9.0, None), trade("ABC", "SS", 9.0, 1.0),
        trade(PUT_10TH, "SS", 5.0, 3.0),  # opened only
        trade(CALL_10TH, "BC", 5.0, 3.0, "F2"),  # closed only
    ]
    schema = "snapshot_date date, fund string, ticker string, type string, quantity double, price double"
    [roll] = O.option_rolls(spark.createDataFrame(rows, schema)).collect()
    assert tuple(roll) == (D(9), "F1", "ABC", "CALL", 4, 4, 97.5, 100.0, D(10), D(24), 15 - 1 - 6 - 4)


def test_volatility_rank_looks_back_one_year(spark):
    quote = lambda day, strike, volatility, side="CALL", spot=100: (
        day, "ABC", D(31), side, Decimal(strike), None if spot is None else Decimal(spot), None if volatility is None else Decimal(volatility)
    )
    rows = [
        quote(dt.date(2024, 1, 9), 100, 1),  # 366 days before the 9th: a leap year
        quote(dt.date(2024, 1, 10), 100, 20),
        quote(D(7), 100, 30), quote(D(7), 100, 99, "PUT"), quote(D(7), 90, 98),
        quote(D(8), 100, 40), quote(D(9), 99, 30), quote(D(9), 101, 5), quote(D(9), 100, 0), quote(D(9), 100, 7, spot=None),
    ]
    schema = (
        "as_of date, underlying string, expiry date, call_put string, strike decimal(12,4), underlying_price decimal(12,4), "
        "volatility decimal(12,4)"
    )
    got = {r["as_of"]: (r["volatility"], r["past_days"], r["volatility_rank"]) for r in O.volatility_rank(spark.createDataFrame(rows, schema)).collect()}
    assert got[dt.date(2024, 1, 9)] == (1, 0, None)
    assert got[D(7)] == (30, 2, 1.0)
    assert got[D(8)] == (40, 3, 1.0)
    assert got[D(9)] == (30, 3, 1 / 3)
