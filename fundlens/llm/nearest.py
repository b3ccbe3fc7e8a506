"""Exact top-k search by inner product over a pivot-distance index.

Every vector gets one more component that makes all lengths equal.  Then the
largest inner product is the smallest distance, and distances obey the triangle
inequality.  The index keys each vector by its nearest pivot and its distance
to it, and keeps it sorted by that key: neighbours in the order form annuli
around a pivot.  A query visits annuli by their least possible distance and
stops when that can no longer beat its k-th best hit.

Queries and index rows meet in blocks.  The index is cut into shelves of about
``SHELF_ROWS`` sorted rows, and a small broadcast table says which annuli each
shelf holds.  A query first goes to its most promising shelf only; a small
broadcast sample gives it a first bar there.  Its k-th best hit is the bar for
all other shelves: it is sent only to those whose annuli can still reach it.
One task searches one shelf for up to about ``QUERY_ROWS`` queries.

Scores are exact: components are whole numbers (:func:`quantized`).
Defined cases: vectors that are null, empty or hold null or non-finite
components take no part, nor do rows without an id; shorter vectors count as
filled up with zeros; equal scores go to the smaller id; a query with fewer than
k candidates gets all.  Repeated rows are candidates each, but a query id asks
once, with its largest vector.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from fundlens.llm.components import stored

LEAST_PIVOTS, MOST_PIVOTS = 64, 1024  # between them, the square root of the number of vectors
SAMPLE_ROWS = 2048
SHELF_ROWS = 65_536
LEAST_SHELVES = 12
QUERY_ROWS = 16_384
ANNULUS_ROWS = 2048
CHUNK_ROWS = 256
NO_SCORE = -(1 << 62)  # below every product, and safe to negate


def quantized(vectors: DataFrame, scale: float = 64.0, vector: str = "embedding") -> DataFrame:
    """``(vec_id, v)`` with each component as ``floor(scale * x)``, usable
    vectors only."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    held = F.col(vector).isNotNull() & (F.size(vector) > 0)
    return vectors.where(held).where(usable).select("vec_id", whole.alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(np.asarray(column.offsets))
    if len(flat) == len(column) * width and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(column), width), dtype=np.int64)
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole numbers, by the fastest arithmetic that is exact."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


class Pivots:
    """Pivots, the common length of all vectors, and the sample that gives
    queries their first bound."""

    def __init__(self, sample_ids: np.ndarray, sample: np.ndarray, width: int, longest: float, pivots: int = LEAST_PIVOTS):
        self.width, self.longest = width, longest
        self.ids, self.sample = sample_ids, sample
        self.pivots = self._lifted(sample[:pivots], True)

    def _lifted(self, rows: np.ndarray, indexed: bool) -> np.ndarray:
        rows = rows.astype(np.float64)
        last = np.sqrt(np.maximum(self.longest - (rows**2).sum(axis=1), 0)) if indexed else np.zeros(len(rows))
        return np.hstack([rows, last[:, None]])

    def distances(self, rows: np.ndarray, indexed: bool) -> np.ndarray:
        lifted = self._lifted(rows, indexed)
        square = (lifted**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * lifted @ self.pivots.T
        return np.sqrt(np.maximum(square, 0))

    def reach(self, rows: np.ndarray, pivot: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
        """The largest product of each query with any vector of each annulus."""
        slack = 1e-6 * (1 + self.longest**0.5)
        to_pivot = self.distances(rows, False)[:, pivot]
        least = np.maximum(np.maximum(nearest - to_pivot, to_pivot - farthest) - slack, 0)
        return ((rows.astype(np.float64) ** 2).sum(axis=1)[:, None] + self.longest - least**2) / 2 + slack

    def first_bars(self, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        """A score that at least k vectors of the sample reach, for each query."""
        if len(self.sample) <= k:
            return np.full(len(rows), NO_SCORE)
        scores = exact_products(rows, self.sample)
        scores[ids[:, None] == self.ids] = NO_SCORE
        return np.partition(scores, -k, axis=1)[:, -k]


class Shelves:
    """The annuli on each shelf, from rows ``(shelf, pivot, nearest, farthest)``.
    Shelves are cut from one sorted order, so there are no more of these rows
    than shelves and pivots together."""

    def __init__(self, annuli: list[tuple]):
        shelf, pivot, nearest, farthest = zip(*sorted(annuli))
        self.annuli = np.array(pivot), np.array(nearest), np.array(farthest)
        self.numbers, self._first = np.unique(shelf, return_index=True)

    def reach(self, rows: np.ndarray, known: Pivots) -> np.ndarray:
        """The largest product of each query with any vector of each shelf."""
        return np.maximum.reduceat(known.reach(rows, *self.annuli), self._first, axis=1)


def _keyed(vectors: DataFrame, pivots) -> DataFrame:
    """Adds ``pivot``, the nearest one, and the ``distance`` to it."""

    def run(batches):
        known = pivots.value
        for batch in batches:
            distance = known.distances(_matrix(batch.column(1), known.width), True)
            near = distance.argmin(axis=1)
            keys = [pa.array(near, pa.int32()), pa.array(distance[np.arange(len(near)), near], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *keys], names=names)

    fields = [*vectors.schema.fields, StructField("pivot", IntegerType()), StructField("distance", DoubleType())]
    names = [f.name for f in fields]
    return vectors.mapInArrow(run, StructType(fields))


def _chunks(batches, width: int):
    for batch in batches:
        for first in range(0, batch.num_rows, CHUNK_ROWS):
            chunk = batch.slice(first, CHUNK_ROWS)
            yield chunk, _matrix(chunk.column(1), width)


def first_shelf(queries: DataFrame, pivots, shelves, k: int) -> DataFrame:
    """Queries (``vec_id``, ``v``) with ``floor``, the score that a hit must
    reach, and ``shelf``, the one that can hold the best hit."""

    def run(batches):
        known = pivots.value
        for chunk, rows in _chunks(batches, known.width):
            floor = known.first_bars(chunk.column(0).to_numpy(), rows, k)
            best = shelves.value.numbers[shelves.value.reach(rows, known).argmax(axis=1)]
            columns = [*chunk.columns, pa.array(floor, pa.int64()), pa.array(best, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "v", "floor", "shelf"])

    return queries.mapInArrow(run, "vec_id long, v array<long>, floor long, shelf int")


def further_shelves(asked: DataFrame, pivots, shelves) -> DataFrame:
    """Queries with ``shelves``: all but their first ``shelf`` that can hold a
    vector reaching their ``floor``."""

    def run(batches):
        known, numbers = pivots.value, shelves.value.numbers
        for chunk, rows in _chunks(batches, known.width):
            floor, seen = (chunk.column(i).to_numpy() for i in (2, 3))
            wanted = (shelves.value.reach(rows, known) >= floor[:, None]) & (numbers != seen[:, None])
            ends = np.append(0, wanted.sum(axis=1).cumsum()).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers[np.nonzero(wanted)[1]], pa.int32()))
            yield pa.RecordBatch.from_arrays([*chunk.columns[:3], listed], names=["vec_id", "v", "floor", "shelves"])

    return asked.select("vec_id", "v", "floor", "shelf").mapInArrow(run, "vec_id long, v array<long>, floor long, shelves array<int>")


def search_shelf(index: pa.Table, queries: pa.Table, known: Pivots, k: int) -> pa.Table:
    """The hits of one shelf for one group of queries."""
    index = index.combine_chunks().sort_by([("pivot", "ascending"), ("distance", "ascending"), ("vec_id", "ascending")])
    column = lambda table, name: table.column(name).to_numpy()
    rows = _matrix(index.column("v").combine_chunks(), known.width)
    ids, pivot, distance = column(index, "vec_id"), column(index, "pivot"), column(index, "distance")
    breaks = np.flatnonzero(np.diff(pivot)) + 1
    edges = np.unique(np.concatenate([np.arange(0, len(ids), ANNULUS_ROWS), breaks, [len(ids)]]))
    begins, stops = edges[:-1], edges[1:]

    found = {name: [] for name in ("query_id", "vec_id", "score")}
    wanted = _matrix(queries.column("v").combine_chunks(), known.width)
    query_ids = column(queries, "vec_id")
    floors = column(queries, "floor")
    for first in range(0, len(wanted), CHUNK_ROWS):
        asked, own, floor = (x[first : first + CHUNK_ROWS] for x in (wanted, query_ids, floors))
        reach = known.reach(asked, pivot[begins], distance[begins], distance[stops - 1])
        best_ids = np.empty((len(asked), 0), dtype=np.int64)
        best = np.empty((len(asked), 0), dtype=np.int64)
        for annulus in np.argsort(-reach.max(axis=0)):
            bar = np.maximum(floor, best[:, -1]) if best.shape[1] >= k else floor
            if not (reach[:, annulus] >= bar).any():
                if (reach.max(axis=0)[annulus] < bar).all():
                    break
                continue
            part = slice(begins[annulus], stops[annulus])
            scores = exact_products(asked, rows[part])
            scores[own[:, None] == ids[part]] = NO_SCORE
            best = np.hstack([best, scores])
            best_ids = np.hstack([best_ids, np.broadcast_to(ids[part], scores.shape)])
            best, best_ids = largest(best, best_ids, k)
        hit = (best >= floor[:, None]) & (best > NO_SCORE)
        found["query_id"].append(np.broadcast_to(own[:, None], best.shape)[hit])
        found["vec_id"].append(best_ids[hit])
        found["score"].append(best[hit])
    return pa.table({name: pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64), pa.int64()) for name, parts in found.items()})


def largest(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's k largest scores in order, ties to the smaller id."""
    if scores.shape[1] > 4 * k:  # rows at the k-th score are all kept for the tie rule
        bar = np.partition(scores, -k, axis=1)[:, -k]
        width = int((scores >= bar[:, None]).sum(axis=1).max())
        chosen = np.argpartition(-scores, width - 1, axis=1)[:, :width] if width < scores.shape[1] else None
        if chosen is not None:
            scores, ids = np.take_along_axis(scores, chosen, 1), np.take_along_axis(ids, chosen, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


class VectorIndex:
    """``vectors`` (``vec_id``, whole-number ``v``) on shelves, for queries of up
    to ``width`` components and a squared length of up to ``longest``."""

    def __init__(self, vectors: DataFrame, count: int, width: int, longest: float, shelf_rows: int = SHELF_ROWS):
        context = vectors.sparkSession.sparkContext
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
        pivots = min(max(isqrt(count), LEAST_PIVOTS), MOST_PIVOTS)
        rows = _matrix(sample.column(1).combine_chunks(), width)
        self.pivots = context.broadcast(Pivots(sample.column(0).to_numpy(), rows, width, longest, pivots))
        shelves = max(LEAST_SHELVES, -(-count // shelf_rows))
        laid = _keyed(vectors.select("vec_id", "v"), self.pivots).repartitionByRange(shelves, "pivot", "distance", "vec_id")
        self.rows = stored(laid.withColumn("shelf", F.spark_partition_id()), "nearest")
        annuli = self.rows.groupBy("shelf", "pivot").agg(F.min("distance"), F.max("distance"))
        self.shelves = context.broadcast(Shelves([tuple(r) for r in annuli.collect()]))

    def hits(self, asked: DataFrame, k: int) -> DataFrame:
        """Up to k hits of each of ``asked`` on the ``shelf`` it names.  A shelf
        that many queries name is searched by several tasks."""
        pivots = self.pivots

        def search(left: pa.Table, right: pa.Table) -> pa.Table:
            if not left.num_rows or not right.num_rows:
                return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
            return search_shelf(left, right, pivots.value, k)

        loads = asked.groupBy("shelf").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("parts")).collect()
        parts = F.broadcast(self.rows.sparkSession.createDataFrame(loads, "shelf int, parts int"))  # one row for each shelf
        asked = asked.join(parts, "shelf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
        copies = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        laid = self.rows.join(parts.withColumnRenamed("parts", "copies"), "shelf").withColumn("part", copies).drop("copies")
        return laid.groupBy("shelf", "part").cogroup(asked.groupBy("shelf", "part")).applyInArrow(
            search, "query_id long, vec_id long, score long"
        )

    def search(self, queries: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
        """``(hits, routes)``: hits that hold each query's k best, and the
        ``shelves`` that each query still had to visit after its first."""
        asked = stored(first_shelf(queries, self.pivots, self.shelves, k), "nearest")
        first = stored(self.hits(asked, k), "nearest")
        bars = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("bar"))
        raised = asked.join(bars, "vec_id", "left").withColumn("floor", F.greatest("floor", "bar"))
        routes = stored(further_shelves(raised, self.pivots, self.shelves), "nearest")
        further = routes.select("vec_id", "v", "floor", F.explode("shelves").alias("shelf"))
        return first.union(self.hits(further, k)), routes


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each of ``queries`` the ``k``
    largest products with ``vectors``, its own row left out.  Both have
    ``vec_id`` and whole-number ``v`` (:func:`quantized`)."""
    vectors = vectors.where(F.col("vec_id").isNotNull())
    queries = queries.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.max("v").alias("v"))
    square = F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    count, width, longest = vectors.agg(F.count("*"), F.max(F.size("v")), square).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    asked_width, asked_longest = queries.agg(F.max(F.size("v")), square).first()
    index = VectorIndex(vectors, count, max(width, asked_width or 0), max(longest, asked_longest or 0.0))
    hits, _ = index.search(queries, k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
