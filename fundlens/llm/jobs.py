"""Training-data jobs over a landed folder, each a function of
``(spark, root)``.

Jobs that learn from labels hold back a quarter of the documents, chosen by
``doc_id``, and mark them in ``held_out``, so the result can be judged on
texts that the model has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.byte_pairs import decode_tokens, encode_texts
from fundlens.llm.chat import ChatTemplate, format_conversations, read_back
from fundlens.llm.components import stored
from fundlens.llm.decontamination import hit_words, is_contaminated, mark_benchmark_passages
from fundlens.llm.language import fit_language_trees, predict_language
from fundlens.llm.lexical import search
from fundlens.llm.line_runs import without_repeated_runs
from fundlens.llm.mixture import mix_sources
from fundlens.llm.near_duplicates import duplicate_classes
from fundlens.llm.nearest import quantized, top_k
from fundlens.llm.packing import with_shards, with_slots
from fundlens.llm.quality import fit_quality, score_quality
from fundlens.llm.sampling import held_out
from fundlens.llm.toxicity import fit_toxicity, score_toxicity
from fundlens.llm.whitening import fit_whitening, identity_error, whiten
from fundlens.sources.tables import read_table

QUERY_STEP = 20
TOXIC_FROM = 0.3


def nearest_vectors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most similar vectors of every 20th one, by exact product."""
    vectors = stored(quantized(read_table(spark, root, "embeddings")), "nearest")
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), k)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the smallest id among its near copies."""
    return duplicate_classes(read_table(spark, root, "documents"))


def documents_without_repeated_runs(spark: SparkSession, root: str) -> DataFrame:
    """Documents with later copies of repeated line runs cut out."""
    return without_repeated_runs(read_table(spark, root, "documents")).select("doc_id", "text", "lines_removed")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    grammar = fit_toxicity(docs.where(~held_out()), read_table(spark, root, "labels"))
    return score_toxicity(docs, grammar).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language each document is written in."""
    docs = read_table(spark, root, "documents")
    trees = fit_language_trees(docs.select("doc_id", "text", "lang").where(~held_out()))
    return predict_language(docs.select("doc_id", "text"), trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and place of each document; shards are nearly equal in bytes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    sharded = with_shards(docs, shards).withColumn("text_crc32", F.crc32(F.col("text").cast("binary"))).drop("text")
    return with_slots(sharded).select(
        "doc_id", F.col("_size").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = mark_benchmark_passages(docs, read_table(spark, root, "benchmark")).withColumn("n_hit", hit_words())
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Each draw of each document in the flattened mix of sources."""
    return mix_sources(read_table(spark, root, "documents")).select("doc_id", "source", "epoch", "position")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document and whether it is accepted."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality(docs)).drop("text")


def conversation_digests(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Formats conversations and digests what can be read back from the
    tokens: all turns, and all text that the loss mask covers."""
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(format_conversations(conversations, template), template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"), digest(F.col("learned_text")).alias("loss_sha256"), "formatted_chars",
    )


def whitened_vectors(spark: SparkSession, root: str, components: int = 32) -> DataFrame:
    """Each usable vector along each leading principal component, in units of
    the component's standard deviation."""
    vectors = quantized(read_table(spark, root, "embeddings"))
    model = fit_whitening(vectors, components)
    whitened = whiten(vectors, model)
    error = identity_error(whitened)
    shares = F.array(*[F.lit(share) for share in model.explained()]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def tokenized_documents(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to.
    ``rank_file`` defaults to the vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    tokens = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode_tokens(tokens, ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k)
