"""Intraday trade lines: blank-line removal, the newest file and typing.

The trade file has no cash class and no weights; its quantity is the file's
fifth column, always unsigned, and its side code gives the sign.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import values as V

# Name of the one intraday file in a download folder; any other file is holdings.
INTRADAY_FILE = "Fund_Intraday - intraday.csv"

LANDED_SCHEMA = (
    "snapshot_date date, source_file string, row_no long, trade_date string, fund string, ticker string, "
    "type string, quantity double, price double, order_ref string, broker string"
)

# The fields a trade file carries; a line with all of them missing is blank.
TRADE_FILE_FIELDS = ["trade_date", "fund", "ticker", "type", "quantity", "price", "order_ref", "broker"]


def drop_blank_trades(trade_rows: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Lines with at least one file field present; an empty string counts."""
    present = F.lit(False)
    for name in fields or TRADE_FILE_FIELDS:
        present = present | F.col(name).isNotNull()
    return trade_rows.filter(present)


def intraday_lines(trade_rows: DataFrame, day: dt.date | None, file_name: str = INTRADAY_FILE) -> DataFrame:
    """Every line of one day's intraday file, blank lines included."""
    return trade_rows.filter((F.col("snapshot_date") == F.lit(day)) & (F.col("source_file") == file_name))


def intraday_trades(trade_rows: DataFrame, day: dt.date | None, file_name: str = INTRADAY_FILE) -> DataFrame:
    """The newest day's intraday file with the fifth-column quantity typed."""
    return intraday_lines(trade_rows, day, file_name).select(
        "snapshot_date",
        "source_file",
        "row_no",
        "fund",
        F.col("ticker").alias("symbol"),
        F.col("type").alias("side"),
        V.quantity(F.col("quantity")).alias("quantity"),
    )


def typed_trades(trade_rows: DataFrame) -> DataFrame:
    """Non-blank lines typed: fields as landed, quantity unsigned, trade day
    parsed, ``valid`` false when fund, symbol or quantity is missing."""
    lines = drop_blank_trades(trade_rows)
    typed = lines.select(
        "snapshot_date",
        "source_file",
        "row_no",
        V.try_date(F.col("trade_date"), V.TRADE_DATE_FORMAT).alias("trade_day"),
        "fund",
        F.col("ticker").alias("symbol"),
        F.col("type").alias("side"),
        V.quantity(F.col("quantity")).alias("quantity"),
    )
    reason = F.concat_ws(
        ",",
        F.when(F.col("fund").isNull(), F.lit("missing_fund")),
        F.when(F.col("symbol").isNull(), F.lit("missing_symbol")),
        F.when(F.col("quantity").isNull(), F.lit("bad_quantity")),
    )
    return typed.withColumn("reason", F.when(reason != "", reason)).withColumn("valid", F.col("reason").isNull())


TRADE_COLUMNS = ["snapshot_date", "source_file", "row_no", "trade_day", "fund", "symbol", "side", "quantity", "valid"]
