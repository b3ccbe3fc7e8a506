"""Holdings lines: typing, the latest snapshot and the full history.

A landed holdings line is keyed by (snapshot_date, source_file, row_no).
Lines landed twice are identical copies, so every reader keeps one per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import values as V

LANDED_SCHEMA = (
    "snapshot_date date, source_file string, row_no long, date_text string, account string, stock_ticker string, "
    "cusip string, security_name string, shares double, price double, market_value double, weightings string"
)

LINE_KEY = ["snapshot_date", "source_file", "row_no"]

HOLDING_COLUMNS = [
    "snapshot_date",
    "source_file",
    "row_no",
    "holding_date",
    "fund",
    "symbol",
    "quantity",
    "weight",
]


def typed_holdings(holding_rows: DataFrame, trim_fund: bool = False) -> DataFrame:
    """The fields the monitor reads, typed.  Symbols stay exactly as landed:
    their blanks decide classification."""
    fund = F.trim(F.col("account")) if trim_fund else F.col("account")
    return holding_rows.select(
        "snapshot_date",
        "source_file",
        "row_no",
        V.holding_date(F.col("date_text")).alias("holding_date"),
        fund.alias("fund"),
        F.col("stock_ticker").alias("symbol"),
        V.quantity(F.col("shares")).alias("quantity"),
        V.percent_weight(F.col("weightings")).alias("weight"),
    )


def distinct_lines(lines: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per line key.  Rows equal on the key are copies of one line,
    so which copy survives does not matter."""
    return lines.dropDuplicates(key or LINE_KEY)


def latest_snapshot_date(holding_rows: DataFrame, trade_rows: DataFrame | None = None) -> dt.date | None:
    """The newest download day over both books.

    Resolved to a value on the driver (one row) so that later filters on it
    are literals: Parquet row groups and partitions of other days are skipped.
    """
    days = holding_rows.select("snapshot_date")
    if trade_rows is not None:
        days = days.unionByName(trade_rows.select("snapshot_date"))
    row = days.agg(F.max("snapshot_date").alias("d")).first()
    return row["d"] if row else None


def latest_snapshot(holding_rows: DataFrame, trade_rows: DataFrame) -> DataFrame:
    """One row: the newest snapshot_date over holdings and trades together."""
    return (
        holding_rows.select("snapshot_date")
        .unionByName(trade_rows.select("snapshot_date"))
        .agg(F.max("snapshot_date").alias("snapshot_date"))
    )


def holdings_history(holding_rows: DataFrame) -> DataFrame:
    """Every holdings line of every snapshot day, one row per line key."""
    return distinct_lines(typed_holdings(holding_rows)).select(*HOLDING_COLUMNS)


def holdings_on(holding_rows: DataFrame, day: dt.date | None) -> DataFrame:
    """The distinct typed lines of one download day."""
    day_rows = holding_rows.filter(F.col("snapshot_date") == F.lit(day))
    return distinct_lines(typed_holdings(day_rows)).select(*HOLDING_COLUMNS)


def latest_holdings(holding_rows: DataFrame, trade_rows: DataFrame, as_of_day: dt.date | None = None) -> DataFrame:
    """Holdings lines of the newest snapshot day only, files kept apart."""
    day = as_of_day or latest_snapshot_date(holding_rows, trade_rows)
    return holdings_on(holding_rows, day)


def line_validity(lines: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``reason``: a line is usable when date, fund,
    symbol, quantity and weight are all present and typed."""
    checks = [
        ("holding_date", "bad_holding_date"),
        ("fund", "missing_fund"),
        ("symbol", "missing_symbol"),
        ("quantity", "bad_quantity"),
        ("weight", "bad_weight"),
    ]
    failed = [F.when(F.col(c).isNull(), F.lit(r)) for c, r in checks]
    reason = F.concat_ws(",", *failed)
    return lines.withColumn("reason", F.when(reason != "", reason)).withColumn(
        "valid", F.col("reason").isNull()
    )
