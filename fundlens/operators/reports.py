"""The report tables of a book: options, stock and cash, and views on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import values as V
from fundlens.operators.ordering import numbered_within

PORTFOLIO = ["book", "snapshot_date", "source_file"]

OPTION_REPORT_COLUMNS = [
    "source_file",
    "option_symbol",
    "underlying",
    "fund",
    "weight",
    "weight_1",
    "weight_2",
    "weight_5",
    "itm",
    "price",
    "days_to_expiry",
    "days_to_earnings",
    "quantity",
    "quantity_1",
    "quantity_2",
    "quantity_5",
    "extrinsic",
    "call_put",
    "strike",
    "underlying_price",
    "expiry",
    "delta",
    "gamma",
    "theta",
    "vega",
    "open_interest",
    "volatility",
]

# Highlight rules of the option table: in the money, and the inclusive day ranges.
HIGHLIGHT_DAYS = (0, 5)


def option_report(flagged: DataFrame, earnings_days: DataFrame) -> DataFrame:
    """One row per priced option with look-backs, valuation and days to
    earnings.  ``flagged`` carries the look-back columns already."""
    joined = flagged.join(
        earnings_days.select("underlying", "days_to_earnings"), "underlying", "left"
    )
    return joined.withColumnRenamed("symbol", "option_symbol")


def ordered_option_report(report: DataFrame) -> DataFrame:
    """``report_order``: 1-based position within each portfolio sorted by
    fund, underlying, days to expiry, then the position's first line.

    Rows are numbered within each (fund, underlying, days to expiry) of a portfolio and
    offset by the sizes of the blocks before it, so no task sorts a whole
    file's report."""
    return numbered_within(
        report,
        PORTFOLIO,
        [F.col("fund"), F.col("underlying"), F.col("days_to_expiry")],
        [F.col("first_row_no")],
        "report_order",
    )


def stock_report(netted: DataFrame) -> DataFrame:
    """Netted stock with the constants delta 1, unit 1 and call_put STOCK."""
    return netted.filter(F.col("asset_class") == "STOCK").select(
        *PORTFOLIO, "symbol", "fund", "weight", "quantity", "first_row_no",
        F.lit(1).alias("delta"), F.lit(1).alias("unit"), F.lit("STOCK").alias("call_put"),
    )


def cash_report(cash_with_history: DataFrame) -> DataFrame:
    """Netted cash with weight look-backs; there is no quantity look-back."""
    return cash_with_history.filter(F.col("asset_class") == "CASH").select(
        *PORTFOLIO, "symbol", "fund", "weight", "weight_1", "weight_2", "weight_5", "quantity",
        "first_row_no",
    )


def report_highlights(report: DataFrame) -> DataFrame:
    lo, hi = HIGHLIGHT_DAYS
    return report.select(
        *PORTFOLIO,
        "option_symbol",
        (F.col("itm") == 1).alias("hl_itm"),
        F.coalesce(F.col("days_to_expiry").between(lo, hi), F.lit(False)).alias("hl_expiry"),
        F.coalesce(F.col("days_to_earnings").between(lo, hi), F.lit(False)).alias("hl_earnings"),
    )


def action_watchlist(report: DataFrame) -> DataFrame:
    """Priced options that need action, with the rule that fired."""
    rule = (
        F.when(F.col("rule_expiry") & F.col("rule_extrinsic"), F.lit("both"))
        .when(F.col("rule_expiry"), F.lit("expiry"))
        .otherwise(F.lit("extrinsic"))
    )
    return report.filter(F.col("action_needed") == 1).select(
        *PORTFOLIO, "option_symbol", "fund", "underlying", "quantity", "extrinsic",
        "days_to_expiry", "days_to_earnings", rule.alias("rule"),
    )


def earnings_before_expiry(report: DataFrame) -> DataFrame:
    """Options whose underlying reports earnings on or before expiry."""
    return report.filter(
        (F.col("days_to_earnings") >= 0) & (F.col("days_to_earnings") <= F.col("days_to_expiry"))
    ).select(*PORTFOLIO, "option_symbol", "fund", "days_to_expiry", "days_to_earnings")


def weight_drift(with_history: DataFrame) -> DataFrame:
    """Option and cash positions whose weight moved against five observations back."""
    return with_history.filter((F.col("weight_5") != 0) & (F.col("weight") != 0)).select(
        *PORTFOLIO, "symbol", "fund", "weight", "weight_5",
        (F.col("weight") - F.col("weight_5")).cast(V.PRICE).alias("drift"),
    )
