"""Trades over the whole archive: what they realised, and whether they explain
how holdings changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import values as V
from fundlens.operators import contracts as C
from fundlens.operators import positions as P
from fundlens.sources import holdings as HS
from fundlens.sources import trades as TS

GAIN = "decimal(38,8)"
BLOCK_ROWS = 1 << 16


def archive_trades(trade_rows: DataFrame) -> DataFrame:
    """Every non-blank trade line with the sign of :func:`positions.carry_direction`."""
    lines = TS.drop_blank_trades(trade_rows).select(
        "snapshot_date", "source_file", "row_no", "fund", F.col("ticker").alias("symbol"), F.col("type").alias("side"),
        V.quantity(F.col("quantity")).alias("quantity"), V.price(F.col("price")).alias("price"),
    )
    return P.carry_direction(lines)


def realized_gains(signed: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Realised gain and open quantity per fund and symbol, first in, first out.

    The n-th unit sold closes the n-th unit bought, so only the totals decide how
    many units are closed, and a line's closed part follows from the units before
    it.  Those are summed within blocks of lines and then over the blocks, so the
    trades of one busy instrument spread over many tasks."""
    key = ["fund", "symbol"]
    side = [*key, "sign"]
    block = [*side, "snapshot_date", "block"]
    lines = signed.filter(
        F.col("fund").isNotNull() & F.col("symbol").isNotNull() & F.col("price").isNotNull()
        & (F.col("quantity") > 0) & F.col("sign").isNotNull()
    ).withColumn("block", F.floor(F.col("row_no") / F.lit(block_rows)))
    units = lambda c: c.cast("decimal(28,4)")
    sizes = lines.groupBy(*block).agg(units(F.sum("quantity")).alias("size"))
    earlier = Window.partitionBy(*side).orderBy("snapshot_date", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("before_block", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    of_side = lambda sign: F.coalesce(F.sum(F.when(F.col("sign") == sign, F.col("size"))), F.lit(0))
    totals = sizes.groupBy(*key).agg(units(of_side(1)).alias("bought"), units(of_side(-1)).alias("sold")).withColumn(
        "closed", F.least("bought", "sold")
    )
    in_block = Window.partitionBy(*block).orderBy("row_no", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.withColumn("before_line", F.coalesce(F.sum("quantity").over(in_block), F.lit(0))).join(
        before.drop("size"), block
    ).join(totals, key)
    left = F.col("closed") - units(F.col("before_block") + F.col("before_line"))
    part = F.greatest(F.least(left, F.col("quantity")), F.lit(0)).cast(V.QTY)
    gains = placed.groupBy(*key).agg(F.sum(-F.col("sign") * (part * F.col("price")).cast("decimal(30,8)")).cast(GAIN).alias("realized"))
    return totals.join(gains, key).select(
        *key, F.col("closed").cast(V.QTY).alias("closed_quantity"), "realized",
        (F.col("bought") - F.col("sold")).cast(V.QTY).alias("open_quantity"),
    )


def reconcile_trades(holding_rows: DataFrame, signed: DataFrame) -> DataFrame:
    """Per fund, holding date and symbol: how far the quantity moved since the
    fund's previous holding date, and how much of that its trades explain.

    A quantity counts for its own date and against the fund's next one, so one
    sum gives the change.  Each day with trades is given its holding date by a
    pass over the fund's days, not by comparing every trade with every interval."""
    zero = F.lit(0).cast(V.QTY)
    lines = HS.typed_holdings(holding_rows, trim_fund=True).filter(F.col("fund").isNotNull() & F.col("holding_date").isNotNull())
    landed = lines.groupBy("fund", "holding_date").agg(F.max("snapshot_date").alias("snapshot_date"))
    dates = Window.partitionBy("fund").orderBy("holding_date")
    calendar = landed.withColumn("next_date", F.lead("holding_date").over(dates)).withColumn(
        "first_date", F.row_number().over(dates) == 1
    )
    held = HS.distinct_lines(lines.join(calendar, ["fund", "holding_date", "snapshot_date"])).filter(F.col("symbol").isNotNull())
    sums = held.groupBy("fund", "holding_date", "next_date", "first_date", "symbol").agg(F.sum("quantity").alias("held"))
    own = F.when(~F.col("first_date"), F.struct(F.col("holding_date").alias("date"), F.col("held")))
    against = F.when(F.col("next_date").isNotNull(), F.struct(F.col("next_date").alias("date"), (-F.col("held")).alias("held")))
    changes = sums.select("fund", "symbol", F.explode(F.array(own, against)).alias("c")).filter(F.col("c").isNotNull()).select(
        "fund", "symbol", F.col("c.date").alias("holding_date"), F.col("c.held").cast(V.QTY).alias("held_change"), zero.alias("traded")
    )

    trades = signed.filter(F.col("sign").isNotNull() & F.col("symbol").isNotNull()).groupBy(
        F.trim("fund").alias("fund"), "symbol", "snapshot_date"
    ).agg(F.sum("signed_quantity").alias("traded"))
    trade_days = trades.select("fund", "snapshot_date").distinct()
    known = calendar.select("fund", F.col("holding_date").alias("day"), F.when(~F.col("first_date"), F.col("holding_date")).alias("date"), F.lit(True).alias("is_date"))
    days = known.unionByName(trade_days.select("fund", F.col("snapshot_date").alias("day"), F.lit(None).cast("date").alias("date"), F.lit(False).alias("is_date")))
    coming = Window.partitionBy("fund").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    next_known = F.min(F.when(F.col("is_date"), F.struct("day", "date"))).over(coming)
    intervals = days.withColumn("next", next_known).filter(~F.col("is_date")).select(
        "fund", F.col("day").alias("snapshot_date"), F.col("next.date").alias("holding_date")
    ).filter(F.col("holding_date").isNotNull())
    traded = trades.join(intervals, ["fund", "snapshot_date"]).select(
        "fund", "symbol", "holding_date", zero.alias("held_change"), F.col("traded").cast(V.QTY).alias("traded")
    )

    total = lambda c: F.coalesce(F.sum(c), zero).cast(V.QTY).alias(c)
    both = changes.unionByName(traded).groupBy("fund", "holding_date", "symbol").agg(total("held_change"), total("traded"))
    moved = C.with_terms(both.filter((F.col("held_change") != 0) | (F.col("traded") != 0)))
    return moved.select(
        "fund", "holding_date", "symbol", "held_change", "traded", (F.col("held_change") - F.col("traded")).cast(V.QTY).alias("unexplained"),
        F.coalesce(F.col("expiry") <= F.col("holding_date"), F.lit(False)).alias("expired"),
    )


def holding_spells(holding_rows: DataFrame) -> DataFrame:
    """Unbroken periods in which a fund held a symbol, counted in the fund's own
    days: a day with lines of the fund but not of the symbol ends a spell.

    Days are numbered per fund; along a spell, the number less the symbol's own
    row number stays the same."""
    lines = HS.distinct_lines(HS.typed_holdings(holding_rows, trim_fund=True).filter(F.col("fund").isNotNull()))
    daily = lines.groupBy("fund", "snapshot_date", "symbol").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast(V.QTY).alias("quantity"))
    by_day = Window.partitionBy("fund").orderBy("snapshot_date")
    calendar = daily.select("fund", "snapshot_date").distinct().select(
        "fund", "snapshot_date", F.row_number().over(by_day).alias("day_no"), F.lead("snapshot_date").over(by_day).isNull().alias("newest")
    )
    held = daily.filter(F.col("symbol").isNotNull()).join(calendar, ["fund", "snapshot_date"])
    own = Window.partitionBy("fund", "symbol").orderBy("day_no")
    spells = held.withColumn("spell", F.col("day_no") - F.row_number().over(own))
    return spells.groupBy("fund", "symbol", "spell").agg(
        F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"), F.count(F.lit(1)).alias("days"),
        F.min_by("quantity", "snapshot_date").alias("first_quantity"), F.max_by("quantity", "snapshot_date").alias("last_quantity"),
        F.max("newest").alias("still_held"),
    ).drop("spell")
