"""Choosing each underlying's earnings date and the days until it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.sources import feeds

# Window of listed dates that count, relative to the pricing day (inclusive).
EARNINGS_FROM_DAYS = -1
EARNINGS_TO_DAYS = 100
# Date used when an underlying has no usable earnings date.
NO_EARNINGS_DATE = dt.date(2099, 12, 31)


def latest_responses(earnings_responses: DataFrame, as_of: dt.date) -> DataFrame:
    """Per symbol, the newest response requested on or before ``as_of``
    (ties broken by the higher response_id)."""
    eligible = earnings_responses.filter(F.to_date("requested_at") <= F.lit(as_of))
    pick = F.max_by(F.struct(*eligible.columns), F.struct("requested_at", "response_id"))
    return eligible.groupBy("symbol").agg(pick.alias("r")).select("r.*")


def earnings_pick(earnings_responses: DataFrame, as_of: dt.date) -> DataFrame:
    """Per underlying, among listed dates from as_of-1 to as_of+100 in its
    latest response, the one listed last -- which need not be the nearest.

    Underlyings whose latest response failed or lists no such date give no row.
    """
    chosen = latest_responses(earnings_responses, as_of)
    entries = feeds.earnings_calendar(chosen).filter(
        F.col("earnings_date").between(
            F.date_add(F.lit(as_of), EARNINGS_FROM_DAYS), F.date_add(F.lit(as_of), EARNINGS_TO_DAYS)
        )
    )
    return entries.groupBy("underlying").agg(
        F.max_by(F.struct("seq", "earnings_date"), "seq").alias("e")
    ).select("underlying", "e.seq", "e.earnings_date")


def days_to_earnings(underlyings: DataFrame, picks: DataFrame, as_of: dt.date) -> DataFrame:
    """Days from ``as_of`` to each underlying's chosen date, or to 2099-12-31."""
    joined = underlyings.select("underlying").distinct().join(
        picks.select("underlying", "earnings_date"), "underlying", "left"
    )
    date = F.coalesce(F.col("earnings_date"), F.lit(NO_EARNINGS_DATE))
    return joined.select(
        "underlying",
        date.alias("earnings_date"),
        F.datediff(date, F.lit(as_of)).cast("int").alias("days_to_earnings"),
    )


def days_to_earnings_by_day(asked: DataFrame, earnings_responses: DataFrame) -> DataFrame:
    """``asked`` (``as_of``, ``underlying``) with the days to earnings as a run on
    each ``as_of`` gives them.

    Questions and responses of an underlying are sorted by day together, and each
    question takes the last response before it."""
    entries = feeds.earnings_calendar(earnings_responses).groupBy("response_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "earnings_date"))).alias("entries")
    )
    by_request = earnings_responses.groupBy(F.col("symbol").alias("underlying"), F.to_date("requested_at").alias("day")).agg(
        F.max_by("response_id", F.struct("requested_at", "response_id")).alias("response_id")
    )
    known = by_request.join(entries, "response_id", "left").select(
        "underlying", "day", F.struct(F.coalesce("entries", F.array()).alias("entries")).alias("response")
    )
    questions = asked.select("underlying", F.col("as_of").alias("day")).distinct()
    order = Window.partitionBy("underlying").orderBy("day", F.col("response").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest = F.last("response", ignorenulls=True).over(order)
    answered = known.unionByName(questions, allowMissingColumns=True).withColumn("latest", latest).filter(F.col("response").isNull())
    near = F.filter(
        "latest.entries",
        lambda e: e["earnings_date"].between(F.date_add("day", EARNINGS_FROM_DAYS), F.date_add("day", EARNINGS_TO_DAYS)),
    )
    chosen = F.coalesce(F.try_element_at(near, F.lit(-1))["earnings_date"], F.lit(NO_EARNINGS_DATE))
    return answered.select("underlying", F.col("day").alias("as_of"), F.datediff(chosen, "day").cast("int").alias("days_to_earnings"))
