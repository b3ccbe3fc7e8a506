"""Temperature mixing of sources.

A source with share ``p`` of all tokens gets the weight ``p ** t``, normalised.
``t`` is bisected to meet the target: the smallest exponent (the flattest mix)
in which no source repeats more than ``max_repeats`` times, or the largest one
(the mildest change) whose weights reach ``least_entropy``.
The token budget is the smallest in which every source appears at least once
in full, so no document is lost and small sources repeat.

A source's documents are dealt into ``BLOCKS`` blocks by hash, and each pass
over the source takes the blocks in a new order.  The last pass stops with the
block that fills the budget.  ``position`` runs from 0 to 1 over the whole mix:
rows sorted by it interleave the sources in their weights.

Defined cases: a null source is a source of its own; sources without tokens
appear once; repeated rows are dealt alike; an empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.components import stored

MAX_REPEATS = 2.0
BLOCKS = 1024
_SECTIONS = 16


def tokens() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")


def _block(key: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(BLOCKS))


def _order(epoch: Column) -> Column:
    """The place of a block in one pass over its source, from 0 to 1."""
    return F.pmod(F.xxhash64("source", "_block", epoch.cast("int")), F.lit(1 << 40)) / float(1 << 40)


def temperature(shares: DataFrame, max_repeats: float | None = MAX_REPEATS, least_entropy: float | None = None) -> float:
    """The exponent from 0 to 1 that meets the target, for ``shares`` with one
    positive ``share`` per source.

    Repeats and entropy both fall as the exponent grows, so the bracket can be
    narrowed; each pass over the table tests several exponents at once."""
    low, high = 0.0, 1.0
    for _ in range(5):
        grid = [low + (high - low) * i / _SECTIONS for i in range(_SECTIONS + 1)]
        weighed = [F.pow("share", F.lit(t)) for t in grid]
        row = shares.agg(
            F.max("share"), F.min("share"), *[F.sum(w) for w in weighed], *[F.sum(w * F.log(w)) for w in weighed]
        ).first()
        if row[0] is None:
            return 1.0
        sums, logs = row[2 : 3 + _SECTIONS], row[3 + _SECTIONS :]
        fits = [
            ((row[0] / row[1]) ** (1 - t) <= max_repeats + 1e-9 if max_repeats else True)
            if least_entropy is None else math.log(s) - g / s >= least_entropy - 1e-9
            for t, s, g in zip(grid, sums, logs)
        ]
        if least_entropy is None:  # repeats fall with the exponent: the smallest that fits flattens most
            if not any(fits):
                return 1.0
            first = fits.index(True)
            if first == 0:
                return grid[0]
            low, high = grid[first - 1], grid[first]
        else:
            if fits[-1]:
                return grid[-1]
            last = max((i for i, ok in enumerate(fits) if ok), default=0)
            low, high = grid[last], grid[last + 1]
    return high if least_entropy is None else low


def mixing_plan(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, least_entropy: float | None = None) -> DataFrame:
    """Per source: ``tokens``, ``weight``, ``repeats`` (budget over tokens), the
    number of full passes, and how far the last pass goes."""
    blocks = docs.select("source", _block().alias("_block"), tokens().alias("tokens")).groupBy("source", "_block").agg(F.sum("tokens").alias("tokens"))
    blocks = stored(blocks, "mixture")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens"), F.max("tokens")).first()
    all_tokens, largest = total[0] or 1, total[1] or 1
    shares = sources.where("tokens > 0").select((F.col("tokens") / all_tokens).alias("share"))
    t = temperature(shares, max_repeats, least_entropy)
    weight_sum = shares.agg(F.sum(F.pow("share", F.lit(t)))).first()[0] or 1.0
    planned = sources.select(
        F.col("source").alias("_source"), F.col("tokens").alias("_tokens"),
        (F.pow(F.col("tokens") / all_tokens, F.lit(t)) / weight_sum).alias("weight"),
        F.when(F.col("tokens") > 0, F.pow(largest / F.col("tokens"), F.lit(1 - t))).otherwise(1.0).alias("repeats"),
    ).withColumn("passes", F.floor(F.col("repeats") + 1e-9).cast("int"))
    joined = blocks.join(planned, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_place", _order(F.col("passes")))
    so_far = F.sum("tokens").over(Window.partitionBy("source").orderBy("_place", "_block"))
    left = (F.col("repeats") - F.col("passes")) * F.col("_tokens")
    reached = F.when(so_far - F.col("tokens") / 2 < left, F.col("_place"))  # the block that comes closest to the budget
    cut = joined.select("*", reached.alias("_reached")).groupBy("source").agg(
        F.first("_tokens").alias("tokens"), F.first("weight").alias("weight"), F.first("repeats").alias("repeats"),
        F.first("passes").alias("passes"), F.coalesce(F.max("_reached"), F.lit(-1.0)).alias("last_pass"),
    )
    return stored(cut, "mixture")


def mix_sources(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, least_entropy: float | None = None) -> DataFrame:
    """One row for each time that a document is drawn: ``docs`` with ``epoch``
    (from 0) and ``position``."""
    plan = mixing_plan(docs, max_repeats, least_entropy).select(F.col("source").alias("_source"), "repeats", "passes", "last_pass")
    kept = [c for c in docs.columns if c.lower() not in ("epoch", "position")]
    dealt = docs.select(*kept, _block().alias("_block")).join(plan, F.col("source").eqNullSafe(F.col("_source")))
    extra = (_order(F.col("passes")) <= F.col("last_pass")).cast("int")
    drawn = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("passes") + extra - 1)).alias("epoch"))
    return drawn.select(*kept, "epoch", ((F.col("epoch") + _order(F.col("epoch"))) / F.greatest("repeats", F.col("epoch") + 1)).alias("position"))
