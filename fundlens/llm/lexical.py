"""Ranked lexical search over bit-sliced Bloom signatures.

The index cuts the documents into blocks.  A block holds a matrix of bits: its
columns are documents, its rows (slices) are the slots of a Bloom filter, and a
document sets the slots of each of its terms.  The slices of a term, combined
with AND, are a bitmap of the documents that may hold it: never too few, seldom
too many.  Further slices say whether a term occurs at least 2, 3, 4, 6 ...
times.  Summed with the terms' weights they bound every document's score from
above, and only a query's own slices are touched.

A search first scores the documents with the highest bounds exactly.  The k-th
best of them is a bar for each query; every document whose bound reaches it is
scored exactly from its text, all others are proven to rank below.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z as
a-z, known by a 64-bit hash.  The score is BM25 in whole numbers, see
:func:`impact`.

Defined cases: texts that are null or hold no term count nowhere and are never
found; rows that share an item's id are one query; repeated documents are
ranked each; a document without an id counts in the statistics but cannot be
returned; equal scores go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.llm.components import stored
from fundlens.llm.nearest import largest
from fundlens.llm.textscan import Words, mix, text_slices

# occurrences of a term that slices tell apart
LEVELS = np.array([1, 2, 3, 4, 6, 9, 14, 21, 32, 48, 72, 108])
HASHES = 6
SLOTS_PER_TERM = 12
MOST_SLOTS = 1 << 22
BLOCK_DOCS = 1024
BLOCK_CELLS = 1 << 25
SLICE_BYTES = 1 << 22
QUERY_TERMS = 20_000  # terms of all queries that search the index together
BOUND_DOCS = 64  # documents of a block that are bounded at a time, a multiple of 8
READ_BLOCKS = {"parquet.block.row.count.limit": 4}  # blocks that a task reads at once

INDEX = (
    "doc_ids array<long>, lengths array<long>, slots int, most int, slices binary, "
    "documents long, words long, terms array<long>, holders array<long>"
)


def term_counts(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of a text column: its first row, each row's number of terms,
    and ``(row, term, occurrences)`` sorted by row and term."""
    for first, _, data, offsets in text_slices(column, max_bytes):
        words = Words(data, offsets)
        row = words.row_of_word()
        order = np.lexsort((words.hashes, row))
        row, term = row[order], words.hashes[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
        starts = np.flatnonzero(new)
        yield first, np.diff(words.rows), row[starts], term[starts], np.diff(np.append(starts, len(order)))


def slots_of(terms: np.ndarray, level: int, slots: int) -> np.ndarray:
    """The ``HASHES`` slots that each term sets when it reaches ``level``."""
    value = mix(terms + mix(np.array([level + 1], dtype=np.uint64)))
    step = (value >> np.uint64(32)) | np.uint64(1)
    return ((value[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) & np.uint64(slots - 1)).astype(np.int64)


def _blocks(ids: np.ndarray, lengths: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray) -> Iterator[dict]:
    """Blocks of documents of similar size, so that one width suits them all."""
    reached = np.searchsorted(LEVELS, count, "right")
    size = np.bincount(row, weights=reached, minlength=len(ids)).astype(np.int64)
    order = np.argsort(size, kind="stable")
    order = order[size[order] > 0]
    bounds = np.searchsorted(row, np.arange(len(ids) + 1))
    while len(order):  # from the largest document down
        slots = min(MOST_SLOTS, 1 << int(size[order[-1]] * SLOTS_PER_TERM - 1).bit_length())
        chosen, order = np.split(order, [-min(BLOCK_DOCS, max(8, BLOCK_CELLS // slots), len(order))])[::-1]
        entries = np.concatenate([np.arange(bounds[d], bounds[d + 1]) for d in chosen])
        column = np.repeat(np.arange(len(chosen)), bounds[chosen + 1] - bounds[chosen])
        bits = np.zeros((slots, len(chosen)), dtype=bool)
        for level in range(int(reached[entries].max())):
            own = reached[entries] > level
            bits[slots_of(term[entries][own], level, slots), column[own, None]] = True
        yield {
            "doc_ids": ids[chosen].tolist(), "lengths": lengths[chosen], "slots": slots, "most": int(count[entries].max()),
            "slices": np.packbits(bits, axis=1).tobytes(), "documents": len(chosen), "words": int(lengths[chosen].sum()),
        }


def index_documents(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (``doc_id``, ``text``), one row per block; the first
    block of a slice also lists how many of the slice's documents hold each term."""
    schema = StructType.fromDDL(INDEX)

    def run(batches):
        for batch in batches:
            ids = np.array(batch.column(0).to_pylist(), dtype=object)
            for first, lengths, row, term, count in term_counts(batch.column(1)):
                terms, holders = np.unique(term, return_counts=True)
                for block in _blocks(ids[first : first + len(lengths)], lengths, row, term, count):
                    block |= {"terms": terms.view(np.int64), "holders": holders}
                    terms, holders = terms[:0], holders[:0]
                    yield pa.RecordBatch.from_pylist([block], schema=arrow)

    longs = pa.list_(pa.int64())
    kinds = {"slots": pa.int32(), "most": pa.int32(), "slices": pa.binary(), "documents": pa.int64(), "words": pa.int64()}
    arrow = pa.schema([(name, kinds.get(name, longs)) for name in schema.names])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term's occurrences are worth in a document of relative ``length``
    (100: average): a whole number below a million."""
    return (1_000_000_000 * count) // (1000 * count + 8 * length)


@dataclass
class Queries:
    """Queries that search together.  ``members`` lists the terms of query ``q``
    from ``starts[q]`` to ``starts[q + 1]``; ``bars`` are the scores, with the
    ids, that a document has to reach."""

    terms: np.ndarray
    weights: np.ndarray
    members: np.ndarray
    starts: np.ndarray
    documents: int
    words: int
    bars: np.ndarray | None = None
    bar_ids: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts) - 1

    def relative_length(self, lengths: np.ndarray) -> np.ndarray:
        return 10 + 90 * lengths * self.documents // self.words

    def of(self, query: int) -> np.ndarray:
        return self.members[self.starts[query] : self.starts[query + 1]]

    def bounds(self, lengths: np.ndarray, slots: int, most: int, slices: bytes) -> np.ndarray:
        """The highest score that each query can have in each document of a block."""
        slices = np.frombuffer(slices, dtype=np.uint8).reshape(slots, -1)
        relative = self.relative_length(lengths)
        holding = np.bitwise_and.reduce(slices[slots_of(self.terms, 0, slots)], axis=1)
        held = np.flatnonzero(holding.any(axis=1))
        alive, holding, below = np.arange(len(held)), holding[held], 0
        steps = []  # per level: the terms that reach it, in which documents, and what that adds
        for level in range(int((LEVELS <= most).sum())):
            if level:
                holding = holding & np.bitwise_and.reduce(slices[slots_of(self.terms[held[alive]], level, slots)], axis=1)
                some = holding.any(axis=1)
                alive, holding = alive[some], holding[some]
            highest = min(most, LEVELS[level + 1] - 1) if level + 1 < len(LEVELS) else most
            value = impact(np.int64(highest), relative)
            steps.append((alive, holding, value - below))
            below = value
        place = np.full(len(self.terms), len(held))
        place[held] = np.arange(len(held))
        places = [place[self.of(q)] for q in range(len(self))]
        out = np.empty((len(self), len(lengths)), dtype=np.int64)
        for first in range(0, len(lengths), BOUND_DOCS):
            some = slice(first, min(first + BOUND_DOCS, len(lengths)))
            worth = np.zeros((len(held) + 1, some.stop - first), dtype=np.int64)  # the last row stands for absent terms
            for alive, holding, more in steps:
                worth[alive] += np.unpackbits(holding[:, first // 8 : -(-some.stop // 8)], axis=1, count=some.stop - first) * more[some]
            worth[:-1] *= self.weights[held, None]
            for q, own in enumerate(places):
                out[q, some] = worth[own].sum(axis=0)
        return out


def _bounded(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``(item, doc_id, bound)``: without bars each task's ``k`` highest bounds
    of every query, with bars all documents that may reach them."""
    shared = index.sparkSession.sparkContext.broadcast(queries)
    names = ["item", "doc_id", "bound"]

    def run(batches):
        asked = shared.value
        best = best_ids = np.empty((len(asked), 0), dtype=np.int64)
        for batch in batches:
            for ids, lengths, slots, most, slices in zip(*batch.columns):
                ids = ids.values
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                ids = ids.fill_null(0).to_numpy()
                bounds = asked.bounds(lengths.values.to_numpy(), slots.as_py(), most.as_py(), slices.as_py())
                bounds[:, ~known] = 0
                if asked.bars is None:
                    best, best_ids = largest(np.hstack([best, bounds]), np.hstack([best_ids, np.broadcast_to(ids, bounds.shape)]), k)
                    continue
                bars, bar_ids = asked.bars[:, None], asked.bar_ids[:, None]
                item, at = np.nonzero((bounds > bars) | ((bounds == bars) & (ids <= bar_ids) & (bounds > 0)))
                yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(ids[at]), pa.array(bounds[item, at])], names=names)
        if asked.bars is None:
            item, at = np.nonzero(best > 0)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(best_ids[item, at]), pa.array(best[item, at])], names=names)

    return index.select("doc_ids", "lengths", "slots", "most", "slices").mapInArrow(run, "item int, doc_id long, bound long")


def _scored(docs: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """``(item, doc_id, score)`` of the candidates with a score, from the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    names = ["item", "doc_id", "score"]

    def run(batches):
        asked = shared.value
        for batch in batches:
            ids, items = batch.column(0).to_numpy(), batch.column(2)
            found = []
            for first, lengths, row, term, count in term_counts(batch.column(1)):
                relative, bounds = asked.relative_length(lengths), np.searchsorted(row, np.arange(len(lengths) + 1))
                for r in np.flatnonzero(lengths).tolist():
                    own, counts = term[bounds[r] : bounds[r + 1]], count[bounds[r] : bounds[r + 1]]
                    place = np.minimum(np.searchsorted(own, asked.terms), len(own) - 1)
                    worth = np.where(own[place] == asked.terms, asked.weights * impact(counts[place], relative[r]), 0)
                    found += [(item, ids[first + r], int(worth[asked.of(item)].sum())) for item in items[first + r].as_py()]
            item, doc, score = zip(*[f for f in found if f[2] > 0]) if any(f[2] > 0 for f in found) else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())], names=names)

    wanted = candidates.groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(wanted, "doc_id").select("doc_id", "text", "items").mapInArrow(run, "item int, doc_id long, score long")


def _best(found: DataFrame, value: str, k: int) -> DataFrame:
    """The ``k`` rows of each item with the highest ``value``, numbered as ``rank``."""
    order = Window.partitionBy("item").orderBy(F.desc(value), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, terms)``: the distinct terms of each item."""

    def run(batches):
        for batch in batches:
            terms = [t.view(np.int64)[a:b] for _, lengths, row, t, _ in term_counts(batch.column(1))
                     for a, b in zip(*(np.searchsorted(row, np.arange(len(lengths)) + side) for side in (0, 1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], names=["item_id", "terms"])

    schema = StructType([items.schema["item_id"], *StructType.fromDDL("terms array<long>").fields])
    rows = items.select("item_id", "text").mapInArrow(run, schema)
    return rows.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def _holders(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """How many documents hold each of ``terms``."""
    shared = index.sparkSession.sparkContext.broadcast(np.sort(terms))

    def run(batches):
        asked = shared.value
        total = np.zeros(len(asked), dtype=np.int64)
        for batch in batches:
            listed, holders = (c.flatten().to_numpy() for c in batch.columns)
            place = np.minimum(np.searchsorted(asked, listed), len(asked) - 1)
            known = asked[place] == listed
            np.add.at(total, place[known], holders[known])
        yield pa.RecordBatch.from_arrays([pa.array(asked[total > 0]), pa.array(total[total > 0])], names=["term", "holders"])

    found = index.select("terms", "holders").mapInArrow(run, "term long, holders long").groupBy("term").agg(F.sum("holders"))
    return dict(map(tuple, found.collect()))


def search(docs: DataFrame, items: DataFrame, k: int = 10, index: DataFrame | None = None) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that match each of
    ``items`` (``item_id``, ``text``) best.  ``index`` is a stored result of
    :func:`index_documents`; without it one is made."""
    spark = docs.sparkSession
    index = stored(index_documents(docs), "lexical", **READ_BLOCKS) if index is None else index
    documents, words = index.agg(F.sum("documents"), F.sum("words")).first()
    asked = stored(_item_terms(items).where(F.size("terms") > 0), "lexical")
    size = asked.agg(F.sum(F.size("terms"))).first()[0]
    id_field = items.schema["item_id"]
    schema = StructType([id_field, *StructType.fromDDL("rank int, doc_id long, score long").fields])
    result = spark.createDataFrame([], schema)
    if not documents or not size:
        return result
    groups = -(-size // QUERY_TERMS)
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        if not rows:
            continue
        holders = _holders(index, np.unique(np.concatenate([r["terms"] for r in rows]).astype(np.int64)))
        terms = np.array(sorted(holders), dtype=np.int64)
        members = [np.searchsorted(terms, [t for t in r["terms"] if t in holders]) for r in rows]
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) for t in terms.tolist()]
        queries = Queries(
            terms.view(np.uint64), np.array(weights, dtype=np.int64), np.concatenate(members).astype(np.int64),
            np.cumsum([0, *map(len, members)]), documents, words,
        )
        first = stored(_best(_bounded(index, queries, k), "bound", k).select("item", "doc_id"), "lexical")
        last = _best(_scored(docs, first, queries), "score", k).where(F.col("rank") == k).collect()
        queries.bars, queries.bar_ids = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for r in last:
            queries.bars[r["item"]], queries.bar_ids[r["item"]] = r["score"], r["doc_id"]
        open_docs = stored(_bounded(index, queries, k).select("item", "doc_id"), "lexical")
        names = spark.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(rows)], StructType([*StructType.fromDDL("item int").fields, id_field])
        )
        best = _best(_scored(docs, open_docs, queries), "score", k).join(F.broadcast(names), "item")
        result = result.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return result
