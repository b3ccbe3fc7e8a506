"""Look-backs: values 1, 2 and 5 observations before the newest history row.

History rows count observations, not days: gaps are skipped, and a holding
date landed on two snapshot days counts twice.  Identical re-landed copies of
a line count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import values as V

# Observations back that the reports show, as (suffix, offset) pairs.
LOOKBACKS = ((1, 1), (2, 2), (5, 5))
HISTORY_KEY = ["fund", "symbol"]
LINE_ORDER = ["holding_date", "snapshot_date", "row_no", "source_file"]
DEPTH = max(offset for _, offset in LOOKBACKS) + 1


def lookbacks(history: DataFrame, value_cols: dict[str, str]) -> DataFrame:
    """One row per (fund, symbol) with ``<name>_1``, ``<name>_2``, ``<name>_5``.

    ``value_cols`` maps an output name to the history column and its type name
    is kept.  Lines are ranked newest first by holding_date, snapshot_date,
    row_no with ``dense_rank``: copies of one line share a rank, so no separate
    de-duplication shuffle is needed.  The ``rank <= 6`` filter is planned as a
    window group limit that also runs before the shuffle, so even a (fund,
    symbol) with millions of lines sends at most six ranks per map task.
    """
    h = history.filter(
        F.col("holding_date").isNotNull() & F.col("fund").isNotNull() & F.col("symbol").isNotNull()
    )
    order = Window.partitionBy(*HISTORY_KEY).orderBy(
        F.col("holding_date").desc(),
        F.col("snapshot_date").desc(),
        F.col("row_no").desc(),
        F.col("source_file").desc(),
    )
    ranked = h.withColumn("obs", F.dense_rank().over(order)).filter(F.col("obs") <= DEPTH)
    aggs = [F.max("obs").alias("observations")]
    for name, col in value_cols.items():
        for suffix, offset in LOOKBACKS:
            aggs.append(F.max(F.when(F.col("obs") == offset + 1, F.col(col))).alias(f"_{name}_{suffix}"))
    grouped = ranked.groupBy(*HISTORY_KEY).agg(*aggs)
    out = [*HISTORY_KEY, "observations"]
    for name, col in value_cols.items():
        dtype = dict(history.dtypes)[col]
        for suffix, offset in LOOKBACKS:
            out.append(
                F.when(F.col("observations") > offset, F.col(f"_{name}_{suffix}"))
                .otherwise(F.lit(0))
                .cast(dtype)
                .alias(f"{name}_{suffix}")
            )
    return grouped.select(*out)


def history_lookbacks(history: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """Weight and quantity look-backs of every (fund, symbol) in the archive, or
    only of those in ``positions``: other lines are then dropped before the
    window, so a day's report does not sort the whole archive."""
    if positions is not None:
        held = positions.select(*HISTORY_KEY).distinct()
        history = history.join(held, HISTORY_KEY, "left_semi")
    return lookbacks(history, {"weight": "weight", "quantity": "quantity"})


def lookbacks_by_day(history: DataFrame, days: int) -> DataFrame:
    """Weight and quantity look-backs per fund, symbol and snapshot day, as that
    day's run sees them: still ordered by holding date, but only over lines that
    had landed by then.  ``days`` is at least the number of snapshot days.

    Each day keeps its ``DEPTH`` newest lines; those of all earlier days are
    merged in over spans of 1, 2, 4 ... days.  So a symbol needs a few passes over
    its short rows, all in one sort order, however long its history."""
    key = [*HISTORY_KEY, "snapshot_date"]
    in_day = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in ("holding_date", "row_no", "source_file")])
    lines = history.filter(F.col("fund").isNotNull() & F.col("symbol").isNotNull()).withColumn("_rank", F.dense_rank().over(in_day))
    line = F.struct("holding_date", "snapshot_date", "row_no", "source_file", "weight", "quantity")
    table = lines.filter(F.col("_rank") <= DEPTH).groupBy(*key).agg(
        F.sort_array(F.collect_set(F.when(F.col("holding_date").isNotNull(), line)), asc=False).alias("newest")
    )
    by_day = Window.partitionBy(*HISTORY_KEY).orderBy("snapshot_date")
    span = 1
    while span < days:
        earlier = F.lag("newest", span).over(by_day)
        both = F.sort_array(F.concat("newest", earlier), asc=False)
        table = table.withColumn("newest", F.when(earlier.isNull(), F.col("newest")).otherwise(F.slice(both, 1, DEPTH)))
        span *= 2
    back = lambda name, offset: F.when(F.size("newest") > offset, F.get("newest", F.lit(offset))[name]).otherwise(F.lit(0))
    columns = [
        back(name, offset).cast(dict(history.dtypes)[name]).alias(f"{name}_{suffix}")
        for name in ("weight", "quantity") for suffix, offset in LOOKBACKS
    ]
    return table.select(*key, F.size("newest").alias("observations"), *columns)


def newest_lines(history: DataFrame) -> DataFrame:
    """``newest`` per (fund, symbol): its ``DEPTH`` newest lines in order, all
    that look-backs need.  Copies of a line count once."""
    key = HISTORY_KEY
    newest_first = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in LINE_ORDER])
    present = [F.col(c).isNotNull() for c in ("holding_date", *key)]
    lines = history.filter(present[0] & present[1] & present[2]).withColumn("_rank", F.dense_rank().over(newest_first))
    line = F.struct(*LINE_ORDER, "weight", "quantity")
    return lines.filter(F.col("_rank") <= DEPTH).groupBy(*key).agg(F.sort_array(F.collect_set(line), asc=False).alias("newest"))


def merged_newest(state: DataFrame, added: DataFrame) -> DataFrame:
    """Two tables of :func:`newest_lines` as one: equal to that of all their
    lines together, since a line outside the newest of its part is outside
    those of the whole."""
    both = F.array_distinct(F.flatten(F.collect_list("newest")))  # at most one list from either side
    return state.unionByName(added).groupBy(*HISTORY_KEY).agg(F.slice(F.sort_array(both, asc=False), 1, DEPTH).alias("newest"))


def lookbacks_of_newest(state: DataFrame) -> DataFrame:
    """Weight and quantity look-backs from a table of :func:`newest_lines`."""
    back = lambda name, offset: F.when(F.size("newest") > offset, F.get("newest", F.lit(offset))[name]).otherwise(F.lit(0))
    types = {"weight": V.PRICE, "quantity": V.QTY}
    columns = [back(name, offset).cast(kind).alias(f"{name}_{suffix}") for name, kind in types.items() for suffix, offset in LOOKBACKS]
    return state.select(*HISTORY_KEY, *columns)


LOOKBACK_COLUMNS = [
    f"{name}_{suffix}" for name in ("weight", "quantity") for suffix, _ in LOOKBACKS
]


def position_history(positions: DataFrame, table: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Attach look-backs to positions on exact fund and symbol (or ``key``).  Positions
    with no history get 0, and all look-backs are 0 when the position's own
    weight is 0."""
    joined = positions.join(table.withColumnRenamed("observations", "_observations"), key or HISTORY_KEY, "left")
    no_lookback = (F.col("weight") == 0) | F.col("_observations").isNull()
    for name in LOOKBACK_COLUMNS:
        dtype = V.PRICE if name.startswith("weight") else V.QTY
        joined = joined.withColumn(
            name, F.when(no_lookback, F.lit(0)).otherwise(F.col(name)).cast(dtype)
        )
    return joined.drop("_observations")
