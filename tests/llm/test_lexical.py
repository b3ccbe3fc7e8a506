"""Lexical search, against scoring every document in plain Python."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from fundlens.llm import jobs, lexical
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, words = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms_of(text))
    found = []
    for item, terms in asked.items():
        scores = []
        for i, c in counts:
            relative = 10 + (90 * sum(c.values()) * n) // words
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * relative))
                for t in terms if t in c
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_search_matches_scoring_every_document(spark, folder):
    root = str(data_dir() / folder)
    read = lambda name, *c: [tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(*c).collect()]
    want = brute_force(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"), 10)
    assert want and rows_of(jobs.benchmark_matches(spark, root)) == want


# made-up texts: ties, repeated rows, a document without an id, a very long one, other scripts
DOCS = [(i, "alpha beta") for i in range(30)] + [
    (30, None), (31, "..."), (None, "gamma gamma"), (40, "Gamma x9 É"), (40, "Gamma x9 É"), (41, "gamma " * 5000 + "delta"),
    (42, "漢字 gamma"), (43, ""), (44, " ".join(f"w{i}" for i in range(30_000)) + " alpha alpha alpha alpha alpha"),
]
ITEMS = [("a", "ALPHA!"), ("a", "beta"), ("a", "beta"), (None, "gamma"), ("b", None), ("c", "nowhere"), ("d", "É é x9"), ("e", "w17 w29999 漢字")]


def test_odd_rows_and_several_groups_of_queries(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame([(*r, 1) for r in ITEMS], "item_id string, text string, score int")
    want = brute_force(DOCS, ITEMS, 5)
    assert rows_of(lexical.search(docs, items, 5)) == want
    monkeypatch.setattr(lexical, "QUERY_TERMS", 2)
    assert rows_of(lexical.search(docs, items, 5)) == want
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0


def test_bounds_never_fall_below_scores():
    rng = np.random.default_rng(5)
    words = [f"t{i}" for i in range(400)]
    texts = [" ".join(rng.choice(words, size=size)) for size in rng.integers(1, 900, size=200)]
    import pyarrow as pa

    (_, lengths, row, term, count), = lexical.term_counts(pa.array(texts))
    terms = np.unique(term)
    queries = lexical.Queries(terms, np.full(len(terms), 7), np.arange(len(terms)), np.arange(len(terms) + 1), 200, int(lengths.sum()))
    exact = np.zeros((len(terms), len(texts)), dtype=np.int64)
    exact[np.searchsorted(terms, term), row] = 7 * lexical.impact(count, queries.relative_length(lengths)[row])
    over = 0
    for block in lexical._blocks(np.arange(len(texts)), lengths, row, term, count):
        bounds = queries.bounds(np.asarray(block["lengths"]), block["slots"], block["most"], block["slices"])
        assert (bounds >= exact[:, block["doc_ids"]]).all()
        over += ((bounds > 0) & (exact[:, block["doc_ids"]] == 0)).sum()
    assert over < 0.02 * exact.size


def test_bounding_a_block_takes_little_memory():
    rng = np.random.default_rng(6)
    terms = np.sort(rng.integers(1, 1 << 63, size=4000, dtype=np.uint64))
    slots, docs = 1 << 12, 1000
    slices = rng.integers(0, 256, size=(slots, docs // 8), dtype=np.uint8) | np.uint8(0xEE)
    members = rng.permutation(4000)
    queries = lexical.Queries(terms, np.full(4000, 3), members, np.arange(0, 4001, 40), docs, docs * 50)
    tracemalloc.start()
    bounds = queries.bounds(np.full(docs, 50), slots, 2, slices.tobytes())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bounds.shape == (100, docs) and bounds.any(axis=1).all()
    assert peak < 4000 * docs * 8 / 2  # less than half of one number for each term and document
