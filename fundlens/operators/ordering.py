"""Row numbers within groups that may be very large.

A plain ``row_number`` over ``Window.partitionBy(group)`` sorts a whole group
in one task.  Here a group is cut into blocks that lead its sort order (for
example the fund and underlying of an option report): a small table of block
sizes gives each block its offset inside the group, and rows are numbered
within their block only.  The largest sort any task does is one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered_within(
    df: DataFrame,
    group: list[str],
    blocks: list[Column],
    order: list[Column],
    name: str,
) -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row within
    ``group`` sorted by ``blocks`` (ascending, nulls first) and then by
    ``order``.  Equal to ``row_number`` over the whole group sorted that way.
    """
    block_names = [f"_block_{i}" for i in range(len(blocks))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(blocks, block_names)])
    sizes = tagged.groupBy(*group, *block_names).agg(F.count(F.lit(1)).alias("_block_rows"))
    before = Window.partitionBy(*group).orderBy(*[F.col(n).asc_nulls_first() for n in block_names]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    renamed = {c: f"_o_{c}" for c in [*group, *block_names]}
    offsets = sizes.select(
        *[F.col(c).alias(renamed[c]) for c in [*group, *block_names]],
        F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_offset"),
    )
    on = [tagged[c].eqNullSafe(offsets[renamed[c]]) for c in [*group, *block_names]]
    joined = tagged.join(offsets, on, "inner")
    within = Window.partitionBy(*group, *block_names).orderBy(*order)
    return joined.withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int")).drop(
        *block_names, *renamed.values(), "_offset"
    )
