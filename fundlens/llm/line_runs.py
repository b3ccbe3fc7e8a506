"""Repeated runs of lines, found through a suffix array and cut out.

Every later copy of a run of lines that holds at least ``min_words`` words goes;
the first one (in order of ``doc_id`` and line) stays.  A single long line is a
run of one.

Lines that occur once cannot be part of a repeated run, so only the others are
ranked.  Prefix doubling gives each position the rank of the 1, 2, 4, ... lines
that start there, until the longest run in question is covered; each step sorts
the pairs of ranks of the step before over the cluster.  The ranks of two
overlapping power-of-two stretches name a run of any length, and the positions
that share a name are one longest-common-prefix interval of the suffix array:
its smallest member is the first copy.

It is enough to look at the shortest runs of ``min_words`` words that start,
and that end, at each line: together they cover every longer repeated run.

Defined cases: null and empty texts and rows without a ``doc_id`` stay as they
are; equal rows are one document; rows that share a ``doc_id`` but not the text
are different documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.components import stored

MIN_WORDS = 50
DOC = ["doc_id", "text_id"]


def _ranked(keys: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Distinct ``columns`` with ``name``, a number that follows their order.
    The sort spreads over range partitions; numbers have gaps between them."""
    ordered = keys.select(*columns).distinct().orderBy(*columns)
    return stored(ordered.withColumn(name, F.monotonically_increasing_id()), "line_runs")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line, and one more behind the last line of each text."""
    texts = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_id"),
        F.posexplode(F.concat(F.split("text", "\n"), F.array(F.lit(None).cast("string")))).alias("pos", "line"),
    )
    return texts.select(
        *DOC, "pos", F.xxhash64("line").alias("line_a"), F.xxhash64("line", F.lit(1)).alias("line_b"),
        F.coalesce(F.regexp_count("line", F.lit(r"\S+")), F.lit(0)).cast("long").alias("words"), F.col("line").isNull().alias("behind"),
    ).distinct()


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``[start, stop)`` of the shortest runs of ``min_words`` words that start
    or stop at each line and hold repeated lines only."""
    in_text = Window.partitionBy(*DOC).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.select(
        *DOC, "pos",
        F.coalesce(F.sum("words").over(in_text), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.col("rank_0").isNull().cast("int")).over(in_text), F.lit(0)).alias("unique_before"),
    )
    by_words = Window.partitionBy(*DOC).orderBy("before")
    here = F.struct("pos", "unique_before")
    ends = placed.select(
        *DOC, here.alias("here"),
        F.min(here).over(by_words.rangeBetween(min_words, Window.unboundedFollowing)).alias("stop"),
        F.max(here).over(by_words.rangeBetween(Window.unboundedPreceding, -min_words)).alias("start"),
    )
    both = ends.select(
        *DOC, F.explode(F.array(F.struct(F.col("here").alias("a"), F.col("stop").alias("b")), F.struct(F.col("start").alias("a"), F.col("here").alias("b")))).alias("run")
    )
    return both.where("run.a.unique_before = run.b.unique_before").select(
        *DOC, F.col("run.a.pos").alias("start"), F.col("run.b.pos").alias("stop")
    ).distinct()


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, text_id, start, stop)``: the line ranges of later copies,
    joined where they overlap or touch."""
    lines = _lines(docs)
    again = lines.where("not behind").groupBy("line_a", "line_b").agg(F.count("*").alias("n")).where("n > 1")
    ranks = _ranked(again, ["line_a", "line_b"], "rank_0")
    lines = stored(lines.join(ranks, ["line_a", "line_b"], "left").select(*DOC, "pos", "words", "rank_0"), "line_runs")
    runs = stored(_shortest_runs(lines, min_words), "line_runs")
    longest = runs.agg(F.max(F.col("stop") - F.col("start"))).first()[0] or 0

    positions = lines.where("rank_0 is not null").select(*DOC, "pos", "rank_0")
    levels = max(longest.bit_length() - 1, 0)
    in_text = Window.partitionBy(*DOC).orderBy("pos")
    for level in range(levels):
        step = 1 << level
        follows = F.lead("pos", step).over(in_text) == F.col("pos") + step
        second = F.when(follows, F.lead(f"rank_{level}", step).over(in_text))
        paired = positions.withColumn("second", F.coalesce(second, F.lit(-1)))
        pair = [f"rank_{level}", "second"]
        positions = stored(paired.join(_ranked(paired, pair, f"rank_{level + 1}"), pair).drop("second"), "line_runs")

    level = F.floor(F.log2(F.col("stop") - F.col("start") + F.lit(0.5))).cast("int")
    rank = F.element_at(F.array(*[f"rank_{k}" for k in range(levels + 1)]), F.col("level") + 1)
    stretches = runs.withColumn("level", level).withColumn("tail", F.col("stop") - F.pow(F.lit(2), "level").cast("int"))
    head = positions.withColumnRenamed("pos", "start")
    named = stretches.join(head, [*DOC, "start"]).select(*DOC, "start", "stop", "level", "tail", rank.alias("head_rank"))
    named = named.join(positions.withColumnRenamed("pos", "tail"), [*DOC, "tail"]).select(
        *DOC, "start", "stop", (F.col("stop") - F.col("start")).alias("size"), "head_rank", rank.alias("tail_rank")
    )
    named = stored(named, "line_runs")
    name, place = ["size", "head_rank", "tail_rank"], F.struct(*DOC, "start")
    intervals = named.groupBy(*name).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = named.join(intervals, name).where(place != F.col("first"))

    earlier = Window.partitionBy(*DOC).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.max("stop").over(earlier) < F.col("start"), F.lit(True)).cast("int")
    groups = later.withColumn("begins", begins).withColumn("run", F.sum("begins").over(Window.partitionBy(*DOC).orderBy("start")))
    return groups.groupBy(*DOC, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("run")


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies cut from ``text``, and ``lines_removed``."""
    cuts = repeated_runs(docs, min_words).groupBy(*DOC).agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("cuts"))
    kept = [c for c in docs.columns if c.lower() != "lines_removed"]
    found = docs.select(*kept).withColumn("text_id", F.xxhash64("text")).join(cuts, DOC, "left")
    lines, count = F.split("text", "\n"), F.size("cuts")
    piece = lambda i: F.slice(
        F.col("lines"), F.coalesce(F.get("cuts", i - 1)["stop"], F.lit(0)) + 1,
        F.coalesce(F.get("cuts", i)["start"], F.size("lines")) - F.coalesce(F.get("cuts", i - 1)["stop"], F.lit(0)),
    )
    rest = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), count), piece)), "\n")
    removed = F.aggregate("cuts", F.lit(0), lambda n, c: n + c["stop"] - c["start"])
    return found.withColumn("lines", F.when(F.col("cuts").isNotNull(), lines)).select(
        *[F.when(F.col("cuts").isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text" else F.col(c) for c in kept],
        F.coalesce(F.when(F.col("cuts").isNotNull(), removed), F.lit(0)).alias("lines_removed"),
    )
