"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on every document that the
stage before kept, and returns a DataFrame; ``run`` writes each result as
Parquet below the shared folder and reads it back as the next stage's input.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.components import stored
from fundlens.llm.decontamination import hit_words, is_contaminated, mark_benchmark_passages
from fundlens.llm.mixture import mix_sources
from fundlens.llm.near_duplicates import BROADCAST_IDS, duplicate_classes
from fundlens.llm.packing import assign_shards
from fundlens.llm.quality import fit_quality, score_quality
from fundlens.sources.tables import read_table


def aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with only the ``used`` columns in reach of an operator; the others
    ride along in one column, so none is taken for a result of the same name."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others, F.lit(0).alias("_")).alias("_own"))


def restored(result: DataFrame, columns: list[str]) -> DataFrame:
    """The original ``columns`` of a result of :func:`aside`."""
    own = result.schema["_own"].dataType.names
    return result.select(*[F.col("_own")[c].alias(c) if c in own else F.col(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    scored = score_quality(aside(docs, "doc_id", "text"), fit_quality(docs))
    return restored(scored.where("accepted"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class.
    Rows that repeat an id and its text are one document; different texts under
    one id are documents of their own.  Documents without an id are kept."""
    columns, docs, key = docs.columns, aside(docs, "doc_id", "text"), F.col("doc_id")
    repeated = stored(docs.where(key.isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id"), "corpus")
    if not repeated.isEmpty():
        again = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        docs = stored(docs.join(repeated, "doc_id", "left_anti").unionByName(again), "corpus")
        key = F.when(key.isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text")))
    classes = stored(duplicate_classes(docs.select(key.alias("doc_id"), "text")), "corpus")
    copies = stored(classes.where("doc_id <> class_id").select(F.col("doc_id").alias("_key")).distinct(), "corpus")
    if copies.count() <= BROADCAST_IDS:  # the texts then stay where they are
        copies = F.broadcast(copies)
    return restored(docs.withColumn("_key", key).join(copies, "_key", "left_anti"), columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth."""
    marked = mark_benchmark_passages(aside(docs, "doc_id", "text"), read_table(spark, sf_dir, "benchmark"))
    return restored(marked.where(~is_contaminated(hit_words(), F.col("n_words"))), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources up to their weight in the mix; every
    document appears at least once."""
    return restored(mix_sources(aside(docs, "doc_id", "text", "source")), docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``shard``: 24 shards of nearly equal bytes.  It takes the place of an
    earlier column of that name."""
    kept = [c for c in docs.columns if c.lower() != "shard"]
    sharded = assign_shards(aside(docs, "doc_id", "text"))
    return restored(sharded.select("*", F.col("shard").alias("_shard")), [*kept, "_shard"]).withColumnRenamed("_shard", "shard")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
