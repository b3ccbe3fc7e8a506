"""Shards of nearly equal bytes by best-fit-decreasing bin packing.

Documents with equal texts form a group that enters one shard whole, unless it
is larger than a shard.  Packing decides item by item, so what it packs is
bounded: texts of little weight share ``CRATES`` crates by hash, and only
groups of over ``1 / HEAVY_PARTS`` of a shard are items of their own (at most
``shards * HEAVY_PARTS``).  Items go by falling size into the bin with the
tightest room, found by binary search in the ordered list of rooms.  The
smallest capacity that needs no more than the wanted number of shards is used.

Defined cases: a null text has no bytes; nulls count as equal texts; an empty
table gives no rows; repeated rows each take a slot.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_BYTES = 8
CRATES = 8192
HEAVY_PARTS = 20
SPLITS = 64


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item; a bin is opened only when no other has room."""
    rooms: list[tuple[int, int]] = []
    bins, opened = [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        spot = bisect_left(rooms, (sizes[item], -1))
        if spot < len(rooms):
            room, chosen = rooms.pop(spot)
        else:
            room, chosen = max(capacity, sizes[item]), opened
            opened += 1
        bins[item] = chosen
        insort(rooms, (room - sizes[item], chosen))
    return bins


def pack(sizes: list[int], shards: int) -> list[int]:
    """Best-fit-decreasing bins at the smallest capacity (found by bisection)
    that fits ``shards`` bins."""
    if not sizes:
        return []
    low = max(-(-sum(sizes) // shards), max(sizes)) - 1
    high = low + max(sizes) + 1  # always enough: every full bin leaves less than one item's room
    while high - low > 1:
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle)) < shards:
            high = middle
        else:
            low = middle
    return best_fit_decreasing(sizes, high)


def _sized(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    return docs.withColumns({"_size": size, "_text_a": F.xxhash64("text"), "_text_b": F.xxhash64("text", F.lit(1))})


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``shard`` and the columns ``_size``, ``_item``, ``_part``
    and ``_first_slot`` that :func:`with_slots` numbers rows by.  The texts are
    not shuffled."""
    spark = docs.sparkSession
    sized = _sized(docs.select(*[c for c in docs.columns if c.lower() != "shard"]))
    slim = sized.select("doc_id", "_size", "_text_a", "_text_b")
    total = slim.agg(F.sum("_size")).first()[0] or 0
    heavy = slim.groupBy("_text_a", "_text_b").agg(F.sum("_size").alias("bytes")).where(F.col("bytes") > total / shards / HEAVY_PARTS)
    groups = [(r["_text_a"], r["_text_b"], CRATES + i) for i, r in enumerate(heavy.orderBy("_text_a", "_text_b").collect())]
    heavy = F.broadcast(spark.createDataFrame(groups, "_text_a long, _text_b long, _heavy int"))

    def placed(df: DataFrame) -> DataFrame:
        own = F.col("_heavy").isNotNull()
        return df.join(heavy, ["_text_a", "_text_b"], "left").withColumns({
            "_item": F.coalesce("_heavy", F.pmod("_text_a", F.lit(CRATES)).cast("int")),
            "_part": F.when(own, F.pmod(F.xxhash64("doc_id"), F.lit(SPLITS)).cast("int")).otherwise(0),
        }).drop("_heavy", "_text_a", "_text_b")

    parts = placed(slim).groupBy("_item", "_part").agg(F.count("*").alias("rows"), F.sum("_size").alias("bytes")).collect()
    whole: dict[int, int] = {}
    for p in parts:
        whole[p["_item"]] = whole.get(p["_item"], 0) + p["bytes"]
    items: dict[tuple, list] = {}
    for p in sorted(parts, key=lambda p: (p["_item"], p["_part"])):
        alone = whole[p["_item"]] > total / shards
        items.setdefault((p["_item"], p["_part"] if alone else None), []).append(p)
    chosen = pack([sum(p["bytes"] for p in members) for members in items.values()], shards)
    plan, used = [], [0] * shards
    for shard, members in zip(chosen, items.values()):
        for p in members:
            plan.append((p["_item"], p["_part"], shard, used[shard]))
            used[shard] += p["rows"]
    plan = F.broadcast(spark.createDataFrame(plan, "_item int, _part int, shard int, _first_slot long"))
    return placed(sized).join(plan, ["_item", "_part"])


def with_slots(sharded: DataFrame) -> DataFrame:
    """Adds ``slot``: the gapless place of each row in its shard, from 0."""
    within = Window.partitionBy("_item", "_part").orderBy("doc_id", "_size")
    return sharded.withColumn("slot", F.col("_first_slot") + F.row_number().over(within) - 1)


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs`` with ``shard``."""
    return with_shards(docs, shards).drop("_item", "_part", "_first_slot", "_size")
