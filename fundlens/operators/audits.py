"""Checks on the archive and the day's books that the report would hide."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import values as V
from fundlens.sources import trades as TS


def snapshot_catalog(holding_rows: DataFrame, trade_rows: DataFrame,
                     intraday_file: str = TS.INTRADAY_FILE) -> DataFrame:
    """Every landed file with its day, kind and count of distinct lines."""
    files = holding_rows.select("snapshot_date", "source_file", "row_no").unionByName(
        trade_rows.select("snapshot_date", "source_file", "row_no")
    )
    return files.groupBy("snapshot_date", "source_file").agg(
        F.countDistinct("row_no").alias("line_count")
    ).select(
        "snapshot_date",
        "source_file",
        F.when(F.col("source_file") == intraday_file, F.lit("intraday")).otherwise(F.lit("holdings")).alias("kind"),
        "line_count",
    )


def fund_coverage_gaps(fund_roster: DataFrame, holding_rows: DataFrame, latest_day: dt.date) -> DataFrame:
    """Active roster funds with no holdings line on the latest day (accounts
    compared without surrounding blanks), with the last day they were seen."""
    seen = holding_rows.select(F.trim("account").alias("fund"), "snapshot_date").filter(
        F.col("fund").isNotNull()
    ).groupBy("fund").agg(F.max("snapshot_date").alias("last_seen"))
    return fund_roster.filter(F.col("active")).select("fund").join(seen, "fund", "left").filter(
        F.col("last_seen").isNull() | (F.col("last_seen") < F.lit(latest_day))
    )


def stale_holdings_files(history: DataFrame) -> DataFrame:
    """Files whose newest holding date is not newer than the same file's on
    the nearest earlier snapshot day holding it (a stale download).

    The window runs per file name over its snapshot days, one row per day.
    """
    per_file = history.groupBy("snapshot_date", "source_file").agg(
        F.max("holding_date").alias("file_date")
    )
    prev = Window.partitionBy("source_file").orderBy("snapshot_date")
    return per_file.withColumn("previous_file_date", F.lag("file_date").over(prev)).filter(
        F.col("file_date") <= F.col("previous_file_date")
    )


def multi_fund_symbols(intraday_lines: DataFrame) -> DataFrame:
    """Symbols traded by two or more funds in one intraday file, which netting
    merges under the fund of the first line."""
    lines = intraday_lines.filter(F.col("fund").isNotNull() & F.col("symbol").isNotNull())
    return lines.groupBy("symbol").agg(
        F.countDistinct("fund").alias("funds"),
        F.min_by("fund", "row_no").alias("first_fund"),
    ).filter(F.col("funds") >= 2)


def unpriced_exposure_by_fund(rejected: DataFrame) -> DataFrame:
    """Rejected options per (fund, reason): how many and how much quantity."""
    options = rejected.filter(F.col("reason") != "blank_symbol")
    return options.groupBy("fund", "reason").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("quantity").cast(V.QTY).alias("quantity"),
    )


def position_changes(history: DataFrame) -> DataFrame:
    """Net quantity change per fund and symbol between a fund's consecutive
    snapshot days, lots summed, symbols that appear or vanish included.

    The lines are summed once per day, fund and symbol.  Each daily total then
    looks at the symbol's neighbouring totals and at the fund's calendar (one
    row per fund and day): a neighbour that is not on the fund's previous day
    means the symbol is new, and one that is not on its next day means that it
    vanished then.  A day whose lines of the fund all lack a symbol counts too:
    everything held before has vanished.
    """
    lines = history.filter(F.col("fund").isNotNull() & F.col("symbol").isNotNull())
    totals = lines.groupBy("snapshot_date", "fund", "symbol").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast(V.QTY).alias("quantity")
    )
    by_day = Window.partitionBy("fund").orderBy("snapshot_date")
    calendar = history.filter(F.col("fund").isNotNull()).select("fund", "snapshot_date").distinct().select(
        "fund", "snapshot_date",
        F.lag("snapshot_date").over(by_day).alias("day_before"),
        F.lead("snapshot_date").over(by_day).alias("day_after"),
    )
    of_symbol = Window.partitionBy("fund", "symbol").orderBy("snapshot_date")
    near = totals.select(
        "*",
        F.lag(F.struct("snapshot_date", "quantity")).over(of_symbol).alias("last"),
        F.lead("snapshot_date").over(of_symbol).alias("next_held"),
    ).join(calendar, ["fund", "snapshot_date"])
    zero = F.lit(0).cast(V.QTY)
    held = F.struct(
        F.when(F.col("day_before").isNotNull(), F.col("snapshot_date")).alias("snapshot_date"),
        F.col("quantity"),
        F.when(F.col("last.snapshot_date") == F.col("day_before"), F.col("last.quantity")).otherwise(zero)
        .alias("previous_quantity"),
    )
    vanished = F.struct(
        F.when(~F.col("next_held").eqNullSafe(F.col("day_after")), F.col("day_after")).alias("snapshot_date"),
        zero.alias("quantity"),
        F.col("quantity").alias("previous_quantity"),
    )
    change = (F.col("c.quantity") - F.col("c.previous_quantity")).cast(V.QTY)
    return near.select("fund", "symbol", F.explode(F.array(held, vanished)).alias("c")).select(
        "c.snapshot_date", "fund", "symbol", "c.quantity", "c.previous_quantity", change.alias("change")
    ).filter(F.col("snapshot_date").isNotNull() & (F.col("change") != 0))
