"""Near-duplicate documents by Order MinHash and banded alignment.

A document is its sequence of word shingles (runs of ``SHINGLE`` words), each
labelled with how often it occurred before, so every element is unique.  One
sketch takes the few labelled shingles with the smallest hashes and keeps them
in text order: two documents share a sketch with a probability that falls both
with missing shingles and with reordered ones.  Documents that share one of
several sketches are candidates.

Candidates are verified by aligning the shingle sequences inside the band that
the similarity allows.  With ``m`` aligned shingles, similarity is
``m / (n1 + n2 - m)``: the Jaccard similarity of the shingles that keep their
order.  One minus it obeys the triangle inequality, which the search uses: the
documents of a bucket are compared with one centre of the bucket, not with each
other, and only documents that the inequality leaves open are compared further.

Those are found by their rarest shingles.  Two documents within the least
similarity lack so few of each other's shingles that they share one of the
rarest of each, whatever the order of rarity, so this step loses no pair.  In a
large group of near copies the rarest shingles are each copy's own changes: a
copy with too many of them shares none with others and is finished at once.
Only documents of different classes are compared, and a bucket whose documents
all belong to one class is finished.

Defined cases: documents with equal word sequences are one node and never
expanded into pairs; texts without any word belong together only when they are
equal and not empty; null and empty texts are classes of their own; rows with
one ``doc_id`` are one document; a null ``doc_id`` gets no class.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from fundlens.llm.components import components, stored
from fundlens.llm.textscan import Words, grams, mix, text_slices, with_text_results

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 16
PICKS = 3
MATRIX_CELLS = 500_000
# with these, sketches alone miss hardly any pair at the least similarity
FINE_SKETCHES = 512
FINE_PICKS = 16
COMMON_FROM = 8
MOST_COMMON = 500_000
BROADCAST_IDS = 2_000_000
BROADCAST_BUCKETS = 500_000
BUCKET = ["band", "sketch"]

_SEEDS = mix(np.arange(1, 1001, dtype=np.uint64)) | np.uint64(1)


def labelled(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Shingle hashes made unique within each row by their occurrence number."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    order = np.lexsort((values, row))
    first = np.ones(len(order), dtype=bool)
    first[1:] = (values[order][1:] != values[order][:-1]) | (row[order][1:] != row[order][:-1])
    if first.all():
        return values
    place = np.arange(len(order))
    occurrence = np.empty(len(order), dtype=np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return np.where(occurrence > 0, mix(values + occurrence), values)


def order_sketches(shingles: np.ndarray, count: int, picks: int) -> np.ndarray:
    """``count`` sketches of one document's labelled shingles."""
    seeds = _SEEDS[:count, None]
    if len(shingles) <= picks:
        chosen = np.tile(np.arange(len(shingles)), (count, 1))
    elif len(shingles) * count <= MATRIX_CELLS:
        chosen = np.sort(np.argpartition(shingles[None, :] * seeds, picks - 1, axis=1)[:, :picks], axis=1)
    else:
        chosen = np.stack([np.sort(np.argpartition(shingles * s, picks - 1)[:picks]) for s in _SEEDS[:count]])
    sketch = seeds[:, 0].copy()
    for column in range(chosen.shape[1]):
        sketch = mix(sketch + shingles[chosen[:, column]])
    return sketch


def _signatures(docs: DataFrame, count: int, picks: int) -> DataFrame:
    """Per row: a 128-bit digest of its words, the number of shingles, and the
    sketches (none for texts too short to have a near copy that is not equal)."""

    def compute(column: pa.Array) -> list[pa.Array]:
        digests, sizes, sketches = [[], []], [], []
        for _, _, data, offsets in text_slices(column):
            words = Words(data, offsets)
            values, rows = grams(words, SHINGLE)
            values = labelled(values, rows)
            for row in range(len(offsets) - 1):
                own = words.hashes[words.rows[row] : words.rows[row + 1]]
                if not len(own):
                    own = data[offsets[row] : offsets[row + 1]].astype(np.uint64)
                place = np.arange(1, len(own) + 1, dtype=np.uint64)
                for half, salt in enumerate((0x1D8E4E27, 0x7F4A7C15)):
                    total = mix(own + mix(place + np.uint64(salt))).sum(dtype=np.uint64)
                    digests[half].append(int(total.astype(np.int64)) if len(own) else None)
                shingles = values[rows[row] : rows[row + 1]]
                sizes.append(len(shingles))
                sketches.append(order_sketches(shingles, count, picks).astype(np.int64) if len(shingles) > 3 else None)
        return [
            pa.array(digests[0], pa.int64()), pa.array(digests[1], pa.int64()), pa.array(sizes, pa.int64()),
            pa.array(sketches, pa.list_(pa.int64())),
        ]

    fields = [StructField(n, LongType()) for n in ("digest_a", "digest_b", "shingles")]
    return with_text_results(docs, compute, [*fields, StructField("sketches", ArrayType(LongType()))]).drop("text")


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The most shingles that two documents hold in the same order, with
    positions at most ``band`` apart.

    Every labelled shingle is unique, so the longest common subsequence is the
    longest increasing run of matched positions."""
    order = np.argsort(b)
    place = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    match = order[place]
    at = np.flatnonzero((b[match] == a) & (np.abs(match - np.arange(len(a))) <= band))
    match = match[at]
    if np.all(match[1:] > match[:-1]):
        return len(match)
    ends: list[int] = []
    for position in match.tolist():
        spot = bisect_left(ends, position)
        ends[spot : spot + 1] = [position]
    return len(ends)


def _distances(pairs: DataFrame) -> DataFrame:
    """``(a, b, distance)`` of pairs that carry both texts."""

    def run(batches):
        for batch in batches:
            found = []
            for a, b in zip(_shingles(batch.column(2)), _shingles(batch.column(3))):
                both = len(a) + len(b)
                same = aligned(a, b, both // 4 + 1) if len(a) and len(b) else 0
                found.append(1 - same / max(both - same, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], ["a", "b", "distance"])

    schema = StructType([pairs.schema["a"], pairs.schema["b"], StructField("distance", DoubleType())])
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, schema)


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)``, one row per row of ``docs``; ``class_id`` is the
    smallest ``doc_id`` of the class."""
    texts = docs.select("doc_id", "text")
    signed = stored(_signatures(texts, SKETCHES, PICKS), "near_duplicates")
    digest = ["digest_a", "digest_b"]
    copies = signed.where("digest_a is not null and doc_id is not null").groupBy(*digest).agg(F.min("doc_id").alias("node"))
    nodes = signed.where("sketches is not null").join(
        copies.select(F.col("node").alias("doc_id"), *digest), ["doc_id", *digest], "left_semi"
    )
    again = signed.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    labels = _linked(texts, nodes, similarity, repeated=not again.isEmpty())
    own = F.col("doc_id")
    classes = copies.join(labels, copies.node == labels.id, "left").select(*digest, F.coalesce("root", "node").alias("class_id"))
    return signed.join(classes, digest, "left").select("doc_id", F.when(own.isNotNull(), F.coalesce("class_id", own)).alias("class_id"))


def _linked(texts: DataFrame, nodes: DataFrame, similarity: float, repeated: bool) -> DataFrame:
    """``(id, root)`` of the nodes that are near copies of one with a smaller id.
    ``repeated``: some rows share an id."""
    reach = 1 - similarity + 1e-9
    pool = _shared_buckets(nodes, repeated)
    candidates = stored(_only(texts, pool.select("doc_id")), "near_duplicates")

    def compared(pairs: DataFrame, least_ratio: float) -> DataFrame:
        """Distances of ``(a, b)``; pairs of too different length are left out."""
        near = stored(pairs.where(F.col("ratio") >= least_ratio).select("a", "b").distinct(), "near_duplicates")
        held = _only(candidates, near.select(F.col("a").alias("doc_id")).distinct().union(near.select("b").distinct()))
        side = lambda name: held.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
        return stored(_distances(near.join(side("a"), "a").join(side("b"), "b")), "near_duplicates")

    # first, every member of a bucket meets the one with most company in all its buckets
    heaviest = F.min(F.struct((-F.col("company")).alias("order"), F.col("doc_id").alias("b"), F.col("shingles").alias("size_b")))
    centre = pool.groupBy(*BUCKET).agg(heaviest.alias("c")).select(*BUCKET, "c.b", "c.size_b")
    met = pool.join(centre, BUCKET).where("doc_id <> b").select(*BUCKET, F.col("doc_id").alias("a"), "b", _ratio().alias("ratio"))
    met = stored(met, "near_duplicates")
    measured = compared(met, 2 * similarity - 1)
    labels = components(measured.where(F.col("distance") <= reach))
    left = stored(_left_open(met, measured, pool, reach), "near_duplicates")

    # then those that are still open meet others that share one of their rarest
    # shingles, the members of the largest class with the fewest rare ones first
    pool = _rare_buckets(_only(candidates, left.select("doc_id")), similarity, repeated)
    centres = 8
    while True:
        alive = pool.join(labels, pool.doc_id == labels.id, "left").select(*pool.columns, F.coalesce("root", "doc_id").alias("root"))
        sizes = alive.groupBy("shingle", "root").agg(F.count("*").alias("n"))
        largest = sizes.groupBy("shingle").agg(F.max(F.struct("n", "root")).alias("m"), F.count("*").alias("classes"))
        alive = stored(alive.join(largest.where("classes > 1").select("shingle", F.col("m.root").alias("main")), "shingle"), "near_duplicates")
        if alive.isEmpty():
            return labels
        main_first = Window.partitionBy("shingle").orderBy(F.col("root") != F.col("main"), "place", "doc_id")
        ranked = alive.withColumn("r", F.row_number().over(main_first))
        centre = ranked.where(F.col("r") <= centres).select(
            "shingle", F.col("doc_id").alias("b"), F.col("root").alias("root_b"), F.col("shingles").alias("size_b"),
            F.col("place").alias("place_b"), F.col("r").alias("r_b"),
        )
        # at the first shingle that two documents share, all that they have in common is still to come
        common = F.least(F.col("shingles") - F.col("place"), F.col("size_b") - F.col("place_b"))
        enough = common >= similarity / (1 + similarity) * (F.col("shingles") + F.col("size_b")) - 1e-6
        open_pair = (F.col("root") != F.col("root_b")) & (F.col("r_b") < F.col("r")) & enough
        met = ranked.join(centre, [ranked.shingle == centre.shingle, open_pair]).select(
            F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b"), _ratio().alias("ratio")
        )
        found = compared(met, similarity - 1e-9).where(F.col("distance") <= reach).select("a", "b")
        if not found.isEmpty():
            labels = components(labels.select(F.col("id").alias("a"), F.col("root").alias("b")).union(found))
        met_all = centre.select("shingle", F.col("b").alias("doc_id"))
        pool = stored(alive.join(met_all, ["shingle", "doc_id"], "left_anti").select(*pool.columns), "near_duplicates")
        centres *= 64


def _only(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` with one of ``ids``.  Few ids are broadcast, so that
    the texts stay where they are."""
    ids = stored(ids.distinct(), "near_duplicates")
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _ratio():
    return F.least("shingles", "size_b") / F.greatest("shingles", "size_b")


def _shared_buckets(nodes: DataFrame, repeated: bool) -> DataFrame:
    """One row per node and sketch that it shares with others; ``company`` is
    how many rows the node's buckets hold together."""
    once = nodes.dropDuplicates(["doc_id", "shingles", "sketches"]) if repeated else nodes
    pool = _with_others(once.select("doc_id", "shingles", F.posexplode("sketches").alias(*BUCKET)), BUCKET)
    return stored(pool.join(pool.groupBy("doc_id").agg(F.sum("n").alias("company")), "doc_id").drop("n"), "near_duplicates")


def _with_others(pool: DataFrame, bucket: list[str]) -> DataFrame:
    """The rows of ``pool`` whose bucket holds others too; ``n`` is their number."""
    shared = stored(pool.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1"), "near_duplicates")
    return stored(pool.join(F.broadcast(shared) if shared.count() <= BROADCAST_BUCKETS else shared, bucket), "near_duplicates")


def _shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """The labelled shingles of each text."""
    for _, _, data, offsets in text_slices(column):
        values, rows = grams(Words(data, offsets), SHINGLE)
        values = labelled(values, rows)
        for row in range(len(rows) - 1):
            yield values[rows[row] : rows[row + 1]]


def _common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order, at most ``MOST_COMMON``, and
    how often each occurs."""

    def run(batches):
        for batch in batches:
            own = list(_shingles(batch.column(0)))
            found, n = np.unique(np.concatenate(own) if own else np.empty(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["shingle", "n"])

    counted = texts.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    common = stored(counted.where(F.col("n") >= COMMON_FROM).withColumn("level", F.floor(F.log2("n"))), "near_duplicates")
    least, total = 64, 0
    for level, count in sorted(common.groupBy("level").count().collect(), reverse=True):
        total += count
        if total > MOST_COMMON:
            break
        least = level
    kept = common.where(F.col("level") >= least).select("shingle", "n").toPandas().sort_values("shingle")
    return kept["shingle"].to_numpy(np.int64), kept["n"].to_numpy(np.int64)


def rarest(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, similarity: float) -> np.ndarray:
    """The rarest of one document's shingles, rarest first: as many as it takes to
    share one with every document of at least ``similarity``.  Shingles that are
    not in ``common`` count as equally rare."""
    often = np.zeros(len(shingles), dtype=np.int64)
    if len(common):
        place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        often = np.where(common[place] == shingles, counts[place], 0)
    order = np.lexsort((shingles, often))
    return shingles[order[: int((1 - similarity) * len(shingles) + 1e-6) + 1]]


def _rare_buckets(texts: DataFrame, similarity: float, repeated: bool) -> DataFrame:
    """One row per document and rare shingle that it shares with others; ``place``
    counts the document's shingles that are rarer."""
    common = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts))

    def compute(column: pa.Array) -> list[pa.Array]:
        own = [shingles.view(np.int64) for shingles in _shingles(column)]
        rare = [rarest(shingles, *common.value, similarity) if len(shingles) else None for shingles in own]
        return [pa.array([len(shingles) for shingles in own], pa.int64()), pa.array(rare, pa.list_(pa.int64()))]

    fields = [StructField("shingles", LongType()), StructField("rare", ArrayType(LongType()))]
    rare = stored(with_text_results(texts, compute, fields).drop("text"), "near_duplicates")
    if repeated:
        rare = rare.dropDuplicates(["doc_id", "rare"])
    return _with_others(rare.select("doc_id", "shingles", F.posexplode("rare").alias("place", "shingle")), ["shingle"]).drop("n")


def _left_open(met: DataFrame, measured: DataFrame, pool: DataFrame, reach: float) -> DataFrame:
    """The bucket rows that may still have an unfound link after every member
    was compared with the bucket's centre.

    A member near the centre can only match one that is not when their
    distances to the centre differ by at most ``reach``."""
    judged = met.join(measured, ["a", "b"], "left").select(
        *BUCKET, F.col("a").alias("doc_id"), F.coalesce("distance", 1 - F.col("ratio")).alias("distance")
    )
    unmatched = judged.where(F.col("distance") > reach).groupBy(*BUCKET).agg(F.min("distance").alias("nearest"))
    still = judged.join(unmatched, BUCKET).where(F.col("nearest") - F.col("distance") <= reach)
    return pool.join(still.select(*BUCKET, "doc_id"), [*BUCKET, "doc_id"], "left_semi")
