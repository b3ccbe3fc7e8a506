"""Landed responses and trade lines ingested as streams into file tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import pricing as R
from fundlens.sources import feeds, store
from fundlens.sources import trades as TS


def landed_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` (a file, or a folder of parts) as a stream.

    The schema is taken from the landed data once; new files appearing under
    the path are picked up by later triggers.
    """
    folder = folder.rstrip("/")
    path = f"{folder}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single landed file: stream its folder, keeping only that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _run(df: DataFrame, out: str, checkpoint: str, day_col: str | None = None) -> None:
    """Run ``df`` into a Parquet file sink until the landed input is used up.

    The sink's log and the checkpoint make the output exactly-once across
    restarts; ``day_col`` partitions the sink by day so readers of a few days
    skip the rest."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if day_col:
        writer = writer.partitionBy(day_col)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_chain_stream(responses: DataFrame, base: str) -> None:
    """Flatten streamed chain responses into ``<base>/chains`` and audit the
    unusable ones into ``<base>/chain_audit``, each with its own checkpoint."""
    base = base.rstrip("/")
    chains = feeds.option_chains(responses).select(*feeds.CHAIN_COLUMNS)
    _run(chains, f"{base}/chains", f"{base}/_checkpoints/chains", "as_of")
    _run(feeds.chain_audit(responses), f"{base}/chain_audit", f"{base}/_checkpoints/chain_audit")


def ingest_trade_stream(trade_rows: DataFrame, base: str) -> None:
    """Type streamed trade lines into ``<base>/trades``; blank lines dropped."""
    base = base.rstrip("/")
    typed = TS.typed_trades(trade_rows).select(*TS.TRADE_COLUMNS)
    _run(typed, f"{base}/trades", f"{base}/_checkpoints/trades", "snapshot_date")


def ingest_first_contracts(responses: DataFrame, base: str) -> None:
    """Keep the contract that prices each key, from streamed chain responses.

    The stream's state holds one contract per key; an earlier request that
    arrives late replaces it.  Each batch appends the keys it touched, with
    their contract as of then, to ``<base>/first_contracts``.  A batch repeated
    after a stop appends equal rows.  Keys are kept for good, as a response may be
    late by any time; with many of them, use Spark's RocksDB state store."""
    base = base.rstrip("/")

    def append(touched: DataFrame, batch: int) -> None:
        touched.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{base}/first_contracts")

    query = (
        R.first_contract(feeds.option_chains(responses))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{base}/_checkpoints/first_contracts")
        .trigger(availableNow=True)
        .foreachBatch(append)
        .start()
    )
    query.awaitTermination()


def first_contracts(spark: SparkSession, base: str) -> DataFrame:
    """The contract of each key after its last change."""
    columns = ["response_id", *R.VENDOR_FIELDS]
    empty = R.first_contract(feeds.option_chains(spark.createDataFrame([], feeds.CHAIN_RESPONSE_SCHEMA)))
    touched = store.read_table(spark, f"{base.rstrip('/')}/first_contracts", empty.withColumn("batch", F.lit(0).cast("long")).schema)
    last = touched.groupBy(*R.CHAIN_KEY).agg(F.max_by(F.struct(*columns), "batch").alias("c"))
    return last.select(*R.CHAIN_KEY, "c.*")


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """The committed output of a file sink (its log decides which files count)."""
    return spark.read.parquet(path)


def streaming_chain_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Chain responses streamed into contract rows.  With a lasting folder
    ``out``, a later run goes on from its checkpoint."""
    from fundlens.session import run_dir

    base = (out or run_dir(spark, "streaming_chain_ingest")).rstrip("/")
    ingest_chain_stream(landed_stream(spark, root, "chain_responses"), base)
    return read_sink(spark, f"{base}/chains").select(
        "response_id", "as_of", "underlying", "expiry", "call_put", "strike", "seq", "bid", "ask", "delta"
    )


def streaming_trades_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trade lines streamed into the typed trades table.  With a lasting folder
    ``out``, a later run goes on from its checkpoint."""
    from fundlens.session import run_dir

    base = (out or run_dir(spark, "streaming_trades_ingest")).rstrip("/")
    ingest_trade_stream(landed_stream(spark, root, "trade_rows"), base)
    return read_sink(spark, f"{base}/trades").select(*TS.TRADE_COLUMNS)


def streaming_first_contract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The contract that prices each key, kept up to date from a stream of chain
    responses in any order.  With a lasting folder ``out``, a later run goes on
    from its checkpoint."""
    from fundlens.session import run_dir

    base = out or run_dir(spark, "streaming_first_contract")
    ingest_first_contracts(landed_stream(spark, root, "chain_responses"), base)
    return first_contracts(spark, base)
