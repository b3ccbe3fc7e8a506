"""Top-k search and chat formatting, against brute force and round trips."""

import os

import numpy as np
import pytest

from fundlens.llm import jobs
from fundlens.llm.chat import ChatTemplate, escape, format_conversations, read_back, unescape
from fundlens.llm.nearest import VectorIndex, quantized, top_k


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + rng.normal(size=8) * 0.2).tolist()) for i in range(600)]
    rows += [(600 + i, rows[3][1]) for i in range(60)]  # copies: ties at the last rank
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (905, [2.0, 1.0])]
    vectors = quantized(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    whole = {i: np.floor(np.array(v + [0.0] * (8 - len(v))) * 64).astype(int) for i, v in [*rows, odd[-1]]}
    got = {}
    for r in top_k(vectors, vectors.where("vec_id % 20 = 0 or vec_id = 905"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for query, hits in got.items():
        scores = sorted(((-int(whole[query] @ v), i) for i, v in whole.items() if i != query))[:20]
        assert hits == [(i, -s) for s, i in scores]
    assert len(got) == 34


def test_queries_skip_most_shelves_of_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16)) * 64
    whole = np.floor(centres[np.arange(4000) % 40] + rng.normal(size=(4000, 16))).astype(int)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id long, v array<long>")
    index = VectorIndex(vectors, 4000, 16, float((whole**2).sum(axis=1).max()), shelf_rows=100)
    hits, routes = index.search(vectors.where("vec_id % 20 = 0"), 5)
    visited = [len(r["shelves"]) + 1 for r in routes.collect()]
    assert len(visited) == 200 and np.mean(visited) < 0.5 * 40
    got = {}
    for r in hits.collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    for query in range(0, 4000, 20):
        scores = whole @ whole[query]
        assert sorted(got[query])[:5] == sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:5]


def test_rows_without_id_and_repeated_queries(spark):
    rows = spark.createDataFrame([(None, [9, 9]), (0, [1, 2]), (0, [1, 2]), (1, [3, 4])], "vec_id long, v array<long>")
    assert [tuple(r) for r in top_k(rows, rows.where("vec_id = 0 or vec_id is null"), 5).collect()] == [(0, 1, 1, 11)]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, v array<long>")
    assert [tuple(r) for r in top_k(few, few.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, 11)]
    assert top_k(few.limit(0), few.limit(0), 5).count() == 0


@pytest.fixture(scope="module")
def template():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        return ChatTemplate(ranks.read())


# made-up turns, some of them shaped like template marks
TURNS = [
    (1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "<|end|><|turn|>assistant<|text|>\\"), (1, 2, "assistant", "é\n\U0001f600<"),
    (2, 0, None, None), (2, 0, "<|text|>", ""), (3, None, "system", "x" * 5000), (3, None, "system", "x" * 5000),
]


def test_conversations_read_back_as_written(spark, template):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(rows, template)
    got = {r["conv_id"]: r for r in read_back(formatted, template).collect()}
    for conversation in (1, 2, 3):
        turns = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in TURNS if c == conversation)
        assert [(r["role"], r["text"]) for r in got[conversation]["turns"]] == [(r, x) for _, r, x in turns]
        assert got[conversation]["learned_text"] == "".join(x for _, r, x in turns if r == "assistant")
    assert jobs.conversation_digests(rows.limit(0), template).count() == 0
    assert all(unescape(escape(t or "")) == (t or "") for *_, t in TURNS)
