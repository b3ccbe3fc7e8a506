"""Operators on texts, against plain Python over small made-up rows."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundlens.llm import decontamination as D
from fundlens.llm import jobs, line_runs, mixture, packing
from fundlens.llm.components import components
from fundlens.llm.language import UNDETERMINED, fit_language_trees, predict_language
from fundlens.llm.near_duplicates import FINE_PICKS, FINE_SKETCHES, aligned, duplicate_classes, order_sketches, rarest
from fundlens.llm.quality import fit_quality, score_quality
from fundlens.llm.toxicity import ToxicityGrammar, cross_validated_loss, fit_toxicity, score_toxicity
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def invented(rng, count, size=4000):
    return [f"w{rng.randrange(size)}é" if rng.random() < 0.1 else f"w{rng.randrange(size)}" for _ in range(count)]


def table(spark, texts):
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    base = " ".join(invented(rng, 200))
    return [None, "", "  \n ", "!!!", "one", base, base, base.upper(), "ß" * 50, "x" * 200_000, " ".join(invented(rng, 60_000)), "a\n" * 500]


def test_every_operator_takes_odd_and_empty_tables(spark, odd_texts):
    labels = spark.createDataFrame([(5, 1), (6, 0), (10, None)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "one")], "item_id long, text string")
    extra = lambda d: d.withColumns({c: F.lit("own") for c in ("score", "shard", "epoch", "N_words", "lines_removed", "quality")})
    for docs in (table(spark, odd_texts), table(spark, []), extra(table(spark, odd_texts)), table(spark, odd_texts).union(table(spark, odd_texts))):
        rows = docs.count()
        assert duplicate_classes(docs).count() == rows
        assert line_runs.without_repeated_runs(docs).count() == rows
        assert score_toxicity(docs, fit_toxicity(docs, labels)).where("score between 0 and 1").count() == rows
        assert predict_language(docs, fit_language_trees(docs)).where(F.col("lang_pred") == UNDETERMINED).count() == rows
        assert packing.assign_shards(docs, 3).where("shard between 0 and 2").count() == rows
        assert D.mark_benchmark_passages(docs, benchmark).where(F.size("hit_items") > 0).count() == rows // 12
        assert mixture.mix_sources(docs).where("epoch = 0").count() == rows
        assert score_quality(docs, fit_quality(docs)).count() == rows


def test_benchmark_windows_match_brute_force(spark):
    rng = random.Random(1)
    items = [invented(rng, n, 30) for n in (40, 25, 13, 12, 3, 14)]
    texts = [" ".join(invented(rng, 50, 30) + rng.choice(items)[: rng.randrange(1, 40)] + invented(rng, 30, 30)) for _ in range(150)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    windows = {}
    for i, item in enumerate(items):
        for at in range(max(1, len(item) - 12)):
            windows.setdefault(tuple(item[at : at + 13]), set()).add(str(i))
    expected = {}
    for doc, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= names
        expected[doc] = (len(words), len(hit), sorted(found))
    for limit in (400_000, 30):  # one automaton, and several in turn
        marked = D.mark_benchmark_passages(table(spark, texts), benchmark, max_words=limit).withColumn("n", D.hit_words())
        assert {r["doc_id"]: (r["n_words"], r["n"], r["hit_items"]) for r in marked.collect()} == expected
    cut = D.without_passages(marked).select("doc_id", "text").collect()
    assert all(len(words_of(r["text"])) == expected[r["doc_id"]][0] - expected[r["doc_id"]][1] for r in cut)


def test_near_copies_share_a_class(spark):
    rng = random.Random(2)
    texts, family = [], []  # one changed word in 60 leaves 51 of 61 shingles in common with the first text
    for base in range(12):
        words = invented(rng, rng.choice([60, 150, 600]), 100_000)
        for copy in range(6):
            changed = list(words)
            for _ in range(copy and max(1, len(words) // 100)):
                changed[rng.randrange(len(words))] = f"new{rng.random()}"
            texts.append(" ".join(changed))
            family.append(base)
    got = {r["doc_id"]: r["class_id"] for r in duplicate_classes(table(spark, texts)).collect()}
    assert got == {i: family.index(f) for i, f in enumerate(family)}


def test_linked_ids_share_the_smallest_one(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 140)]
    links = [*chain, *[(200, i) for i in range(201, 230)], *[(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(45)], (7, 7)]
    root = {i: i for link in links for i in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted((i, r) for i, r in root.items() if i != r)
    assert components(found.limit(0).toDF("a", "b")).count() == 0


def test_one_of_each_document_stays_when_ids_repeat(spark):
    rng = random.Random(6)
    first, other, third = (invented(rng, 150, 100_000) for _ in range(3))
    near = " ".join(["new", *first[1:]])
    first, other, third = (" ".join(words) for words in (first, other, third))
    # made-up ids: 2 stands for a near copy and for a text of its own, 3 comes twice
    rows = [(1, first), (2, near), (2, other), (3, third), (3, third), (4, other), (None, first), (None, first)]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (2, other), (3, third), (None, first), (None, first)], key=str)


def test_fine_sketches_miss_no_pair_at_the_least_similarity():
    rng = np.random.default_rng(7)
    for _ in range(400):
        a = rng.integers(0, 2**64, 100, dtype=np.uint64)
        b = a.copy()  # 89 shingles in common, 111 in all
        b[rng.choice(100, 11, replace=False)] = rng.integers(0, 2**64, 11, dtype=np.uint64)
        assert (order_sketches(a, FINE_SKETCHES, FINE_PICKS) == order_sketches(b, FINE_SKETCHES, FINE_PICKS)).any()


def test_near_copies_share_one_of_their_rarest_shingles_and_far_ones_none():
    rng = np.random.default_rng(8)
    base = rng.integers(0, 2**62, 100)
    common = np.sort(base)
    counts = rng.integers(8, 3000, 100)

    def changed(places):
        copy = base.copy()
        copy[places] = rng.integers(0, 2**62, len(places))
        return copy, rarest(copy, common, counts, 0.8)

    for _ in range(200):
        (a, rare_a), (b, rare_b) = changed(np.arange(5)), changed(rng.choice(100, 6, replace=False))
        shared = len(np.intersect1d(a, b))
        assert shared >= 89 and len(np.intersect1d(rare_a, rare_b))  # 0.8 at least
        (_, rare_a), (_, rare_b) = changed(rng.choice(100, 25, replace=False)), changed(rng.choice(100, 25, replace=False))
        assert not len(np.intersect1d(rare_a, rare_b))  # copies of one text, each with many changes of its own


def test_alignment_counts_shingles_in_order():
    a, b = np.array([5, 3, 9, 7, 1], dtype=np.uint64), np.array([3, 5, 9, 1, 7], dtype=np.uint64)
    assert aligned(a, b, 5) == 3 and aligned(a, a, 1) == 5 and aligned(a, b + np.uint64(100), 5) == 0


def test_repeated_line_runs_match_brute_force(spark):
    rng = random.Random(3)
    lines = [" ".join(invented(rng, rng.randrange(1, 9))) for _ in range(25)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 12))) for _ in range(40)]
    texts += ["\n".join(lines[:9]), "\n".join(["head", *lines[2:9], "tail"])]
    docs = [t.split("\n") for t in texts]
    runs, cut = {}, {d: set() for d in range(len(docs))}  # every run of at least 12 words, with its first place
    for d in range(len(docs)):
        for a in range(len(docs[d])):
            for b in range(a + 1, len(docs[d]) + 1):
                if sum(len(x.split()) for x in docs[d][a:b]) >= 12 and runs.setdefault(tuple(docs[d][a:b]), (d, a)) != (d, a):
                    cut[d] |= set(range(a, b))
    got = {r["doc_id"]: r["text"] for r in line_runs.without_repeated_runs(table(spark, texts), 12).collect()}
    assert got == {d: "\n".join(x for i, x in enumerate(own) if i not in cut[d]) for d, own in enumerate(docs)}
    assert any(cut.values())


def test_packing_keeps_groups_whole_and_sizes_equal(spark):
    rng = random.Random(5)
    texts = ["same text " * 3] * 40 + [" ".join(invented(rng, rng.randrange(1, 200))) for _ in range(800)]
    rows = packing.with_slots(packing.with_shards(table(spark, texts), 6)).collect()
    sizes = [sum(r["_size"] for r in rows if r["shard"] == s) for s in range(6)]
    assert max(sizes) < 1.01 * min(sizes)
    assert len({r["shard"] for r in rows if r["doc_id"] < 40}) == 1
    for shard in range(6):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert packing.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]


def test_mixture_keeps_every_document_and_meets_budgets(spark):
    rows = [(i, "word " * 10, None, "big" if i % 10 else "small", 0) for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    drawn = {r["source"]: (r["n"], r["d"]) for r in mixture.mix_sources(docs, 1.5).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert drawn["big"] == (18_000, 18_000) and drawn["small"][1] == 2000
    assert abs(drawn["small"][0] - 3000) < 30
    shares = spark.createDataFrame([(0.9,), (0.1,)], "share double")
    t = mixture.temperature(shares, None, 0.5)
    a, b = 0.9**t, 0.1**t
    assert abs(-sum(x / (a + b) * math.log(x / (a + b)) for x in (a, b)) - 0.5) < 1e-3


def test_clause_context_lowers_an_insult():
    grammar = ToxicityGrammar()
    # made-up sentences
    texts = ["You are an idiot.", "He is not an idiot.", "She said he is an idiot.", "A calm day."]
    data = [np.frombuffer(t.encode(), dtype=np.uint8) for t in texts]
    plain, negated, reported, calm = (float(grammar.scores(d, np.array([0, len(d)]))[0]) for d in data)
    assert plain > 3 * negated > 0 and plain > 3 * reported and calm < negated


def test_models_hold_on_unseen_documents(spark):
    root = str(data_dir() / "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    toxic = jobs.toxic_documents(spark, root).where("held_out").join(labels, "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in toxic.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts.get((1, 0), 0)) and counts.get((0, 1), 0) <= 0.01 * counts[0, 0]
    langs = jobs.document_languages(spark, root).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert langs.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    quality = jobs.document_quality(spark, root).join(labels.withColumnRenamed("quality", "good"), "doc_id")
    counts = {(r["good"], r["accepted"]): r["count"] for r in quality.groupBy("good", "accepted").count().collect()}
    assert counts[1, True] > 0.99 * (counts[1, True] + counts.get((1, False), 0)) and counts[0, False] > 0.8 * (counts[0, False] + counts.get((0, True), 0))


def test_cross_validation_judges_texts_by_other_folds():
    # made-up insult in many surroundings, so that every fold can learn it from the others
    toxic = [(f"a{i} b{i} zorgwit c{i} d{i}.", 1) for i in range(60)]
    clean = [(f"a{i} b{i} garden c{i} d{i}.", 0) for i in range(60)]
    assert cross_validated_loss(toxic + clean, 1.0) < 0.3
    assert cross_validated_loss(toxic + [(t, 0) for t, _ in toxic], 1.0) > 0.6  # nothing to tell them apart
    assert cross_validated_loss([], 1.0) == 0.0
