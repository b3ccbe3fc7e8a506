"""Symbol grammars: classification, contract terms and crosswalks."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from fundlens.functions import symbols as S


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("v")).first()["v"]


def test_holding_classes(spark):
    cases = {
        "FGXXX": "CASH",
        "Cash&Other": "CASH",
        "912797AB1": "CASH",
        "CASH": "STOCK",
        "ABC1 250207C00100000": "STOCK",
        "2ABCDE250207C00100000": "STOCK",
        "ABC   250207C00100000": "OPTION",
        "AAAA  241122|00285000": "OPTION",
        "aaab  241018C00017500": "OPTION",
        None: None,
    }
    for symbol, expected in cases.items():
        assert one(spark, S.classify_holding_symbol, symbol) == expected, symbol


def test_trades_have_no_cash_class(spark):
    assert one(spark, S.classify_trade_symbol, "912797AB1") == "STOCK"
    assert one(spark, S.classify_trade_symbol, "ABC   250207C00100000") == "OPTION"


def test_terms_cut_and_exact_strike(spark):
    df = spark.createDataFrame([("2ABC  250207P00100010",), ("AAAA  241122|00285000",), ("ABC  251345C00100000",)], "s string")
    terms = S.fund_option_terms(F.col("s"))
    rows = df.select(*[terms[k].alias(k) for k in ("underlying", "expiry", "call_put", "strike", "strike_exact")]).collect()
    assert tuple(rows[0]) == ("ABC", dt.date(2025, 2, 7), "PUT", D("100.0000"), D("100.0100"))
    assert tuple(rows[1]) == ("AAAA", dt.date(2024, 11, 22), "PUT", D("285.0000"), D("285.0000"))
    assert rows[2]["expiry"] is None and rows[2]["strike"] == D("100.0000")


def test_broker_unified_round_trip(spark):
    assert one(spark, S.unified_from_broker, "JD    240524C00032000") == "JD_240524C32.0"
    assert one(spark, S.unified_from_broker, "AB1   240524P00012250") == "AB1_240524P12.25"
    assert one(spark, S.broker_from_unified, "JD_240524C32.0") == "JD    240524C00032000"
    assert one(spark, S.broker_from_unified, "AB1_240524P12.25") == "AB1   240524P00012250"


def test_broker_symbol_of_fund_symbol(spark):
    assert one(spark, S.broker_from_fund, "2ABC  250207P00100010") == "ABC   250207P00100000"


def test_strike_text(spark):
    assert one(spark, lambda c: S.strike_text(c.cast("decimal(12,4)")), "100") == "100"
    assert one(spark, lambda c: S.strike_text(c.cast("decimal(12,4)")), "12.2") == "12.2"


def test_unified_crosswalk_takes_whole_symbols_only(spark):
    from fundlens.operators import crosswalks

    listed = ["JD    240524C00032000", "JD    2405C00032000", "JD    240524|00032000", "JD1   240524P00032500"]
    df = spark.createDataFrame([(s,) for s in listed], "broker_symbol string")
    got = {r["broker_symbol"]: r["unified_symbol"] for r in crosswalks.unified_symbols(df).collect()}
    assert got == {"JD    240524C00032000": "JD_240524C32.0", "JD1   240524P00032500": "JD1_240524P32.5"}
