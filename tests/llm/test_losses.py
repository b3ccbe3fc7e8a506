"""No document, language or column of the user's own gets lost."""

import tracemalloc

import numpy as np
import pyarrow as pa

import corpus_pipeline
from fundlens.llm.language import fit_language_trees, predict_language
from fundlens.llm.near_duplicates import SHINGLE, aligned, duplicate_classes, labelled
from fundlens.llm.quality import HashedScorer, fit_quality, score_quality
from fundlens.llm.textscan import Words, grams, text_slices
from tests.conftest import data_dir

CLEAN = "The harbour was quiet that morning. Two boats lay at the pier, and a man mended his nets in the sun. " * 3


def test_languages_of_long_texts_only_are_learned(spark):
    words = {"en": "the house stands near the old river ", "xx": "zoru vakla mepi tuno gribal soke "}
    rows = [(i, words["en"] * 20, "en") for i in range(20)] + [(100 + i, words["xx"] * 900, "xx") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = predict_language(docs, fit_language_trees(docs)).select("lang", "lang_pred").distinct().collect()
    assert sorted(map(tuple, got)) == [("en", "en"), ("xx", "xx")]


def test_numbers_are_not_letters(spark):
    docs = spark.createDataFrame([(1, "plain words here", "en"), (2, "½ ² 3", None), (3, "½ é", None)], "doc_id long, text string, lang string")
    got = predict_language(docs, fit_language_trees(docs)).select("doc_id", "lang_pred").collect()
    assert sorted(map(tuple, got)) == [(1, "en"), (2, "und"), (3, "en")]


def test_equal_clean_texts_are_accepted(spark):
    docs = spark.createDataFrame([(i, CLEAN) for i in range(5)], "doc_id long, text string")
    assert score_quality(docs, fit_quality(docs)).where("accepted and quality between 0.5 and 1").count() == 5


def test_a_quality_fit_copies_no_features():
    features = np.random.default_rng(3).random((800, 4097), dtype=np.float32)
    target = (features[:, 0] > 0.5).astype(np.float32)
    tracemalloc.start()
    scorer = HashedScorer().fit(features, target, steps=3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scorer.weights.any() and peak < features.nbytes / 4


def test_pipeline_keeps_own_columns_and_odd_tables(spark, tmp_path):
    own = "quality string, n_words string, epoch int, position string, _key string, hit_items int, `a.b` int"
    rows = [(i, f"{CLEAN} Number {i} of many. " + " ".join(f"w{i}x{n}" for n in range(60)), "web", "q", "n", 77, "p", "k", 5, 6) for i in range(8)]
    docs = spark.createDataFrame([*rows, rows[0], (9, None, None, *rows[0][3:])], f"doc_id long, text string, source string, {own}")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "nothing of this stands anywhere")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*docs.columns, "shard"]
    assert {tuple(r)[:-1] for r in got.collect()} == set(rows)
    empty = tmp_path / "empty"
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0


def test_every_near_pair_shares_a_class(spark):
    docs = spark.read.parquet(f"{data_dir()}/sf0.01/documents.parquet").select("doc_id", "text")
    classes = {r["doc_id"]: r["class_id"] for r in duplicate_classes(docs).collect()}
    rows, shingles = docs.where("text is not null").collect(), []
    for _, _, data, offsets in text_slices(pa.array([r["text"] for r in rows])):
        values, bounds = grams(Words(data, offsets), SHINGLE)
        values = labelled(values, bounds)
        shingles += [values[a:b] for a, b in zip(bounds, bounds[1:])]
    holders: dict[int, list[int]] = {}
    for place, own in enumerate(shingles):
        for value in own.tolist():
            holders.setdefault(value, []).append(place)
    shared = {}
    for places in holders.values():
        for i, a in enumerate(places):
            for b in places[i + 1 :]:
                shared[a, b] = shared.get((a, b), 0) + 1
    near = 0
    for (a, b), common in shared.items():
        both = len(shingles[a]) + len(shingles[b])
        if common >= 0.8 * (both - common):
            same = aligned(shingles[a], shingles[b], both)
            if same >= 0.8 * (both - same):
                near += 1
                assert classes[rows[a]["doc_id"]] == classes[rows[b]["doc_id"]]
    assert near > 50 and len(np.unique(list(classes.values()))) > len(rows) / 2
