"""Typed archive tables built from landed lines and responses.

* holdings: one row per distinct landed holdings line, typed, with ``valid``
  and the ``reason`` a line is invalid; partitioned by ``snapshot_date``.
* trades: one row per non-blank intraday line, typed; partitioned by
  ``snapshot_date``.
* chains: one row per listed contract of usable chain responses;
  partitioned by ``as_of``, with an outcome row per response whose failures
  form the audit.

The invalid lines (the quarantine) and failed responses (the audit) are kept
in the same day partitions as the good rows, so replacing a day replaces both
together and they can never disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.sources import feeds
from fundlens.sources import holdings as HS
from fundlens.sources import store
from fundlens.sources import trades as TS

HOLDINGS_TABLE_COLUMNS = [*HS.HOLDING_COLUMNS, "valid", "reason"]


def typed_holdings_table(holding_rows: DataFrame) -> DataFrame:
    """Distinct landed lines typed for the archive: fund without surrounding
    blanks, symbol exactly as landed, weight in percent."""
    lines = HS.distinct_lines(HS.typed_holdings(holding_rows, trim_fund=True))
    return HS.line_validity(lines).select(*HOLDINGS_TABLE_COLUMNS)


class HoldingsArchive:
    """The typed holdings table and its progress record below ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.table_path = f"{self.base}/holdings"
        self.progress_path = f"{self.base}/holdings_progress"

    def ingest(self, holding_rows: DataFrame) -> None:
        """Type and write every day present in ``holding_rows``, replacing
        those days only."""
        prints = store.day_fingerprints(holding_rows, "snapshot_date").withColumnRenamed("snapshot_date", "day")
        store.replace_days(
            typed_holdings_table(holding_rows), prints, self.table_path,
            store.Progress(self.spark, self.progress_path), "snapshot_date",
        )

    def refresh(self, holding_rows: DataFrame, batch_days: int = 31):
        """Write the days not yet processed (or landed again with other
        content), a batch of days at a time; a stopped refresh resumes at the
        next unwritten day."""
        return store.incremental_write(
            self.spark, holding_rows, "snapshot_date", lambda rows, _days: typed_holdings_table(rows),
            self.table_path, self.progress_path, "snapshot_date",
            batch_days=batch_days,
        )

    def table(self) -> DataFrame:
        schema = typed_holdings_table(self.spark.createDataFrame([], HS.LANDED_SCHEMA)).schema
        return store.Progress(self.spark, self.progress_path).current(self.table_path, schema, "snapshot_date")

    def quarantine(self) -> DataFrame:
        """Invalid lines with the reason they could not be typed."""
        return self.table().filter(~F.col("valid"))


class TradesArchive:
    """The typed trades table below ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.table_path = f"{base.rstrip('/')}/trades"
        self.progress = store.Progress(spark, f"{base.rstrip('/')}/trades_progress")

    def ingest(self, trade_rows: DataFrame) -> None:
        """Replace every day present in ``trade_rows``, also one that has only
        blank lines now."""
        days = trade_rows.groupBy(F.col("snapshot_date").alias("day")).agg(
            F.count(F.lit(1)).alias("lines"), F.lit(None).alias("fingerprint")
        )
        store.replace_days(self._typed(trade_rows), days, self.table_path, self.progress, "snapshot_date")

    def _typed(self, trade_rows: DataFrame) -> DataFrame:
        return TS.typed_trades(trade_rows).select(*TS.TRADE_COLUMNS, "reason")

    def table(self) -> DataFrame:
        schema = self._typed(self.spark.createDataFrame([], TS.LANDED_SCHEMA)).schema
        return self.progress.current(self.table_path, schema, "snapshot_date")

    def quarantine(self) -> DataFrame:
        return self.table().filter(~F.col("valid"))


class ChainArchive:
    """Flattened chain contracts and per-response outcomes below ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        base = base.rstrip("/")
        self.table_path = f"{base}/chains"
        self.outcome_path = f"{base}/chain_outcomes"

    def ingest(self, chain_responses: DataFrame) -> None:
        """Replace the pricing days present in ``chain_responses``."""
        store.write_days(feeds.option_chains(chain_responses), self.table_path, "as_of")
        outcomes = feeds.response_outcomes(chain_responses, feeds.CHAIN_BODY_SCHEMA, keep=["as_of"])
        store.write_days(outcomes, self.outcome_path, "as_of")

    def table(self) -> DataFrame:
        """Contracts of the responses that their day's outcomes list as usable.
        A day that lands again without any contract has new outcomes only, and
        they leave its earlier contracts out."""
        usable = self._outcomes().filter(F.col("reason").isNull()).select("as_of", "response_id")
        chains = self.spark.read.schema(self._chain_schema()).parquet(self.table_path)
        return chains.join(usable, ["as_of", "response_id"], "left_semi")

    def _outcomes(self) -> DataFrame:
        return self.spark.read.schema("response_id long, status int, reason string, as_of date").parquet(self.outcome_path)

    def _chain_schema(self):
        """Known beforehand, so that a table without rows can be read too."""
        empty = self.spark.createDataFrame([], feeds.CHAIN_RESPONSE_SCHEMA)
        return feeds.option_chains(empty).schema

    def audit(self) -> DataFrame:
        """Responses that gave no contracts, with status and reason."""
        return self._outcomes().filter(F.col("reason").isNotNull())
