"""Loading the landed tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "holding_rows",
    "trade_rows",
    "chain_responses",
    "exact_strike_responses",
    "earnings_responses",
    "quote_responses",
    "broker_accounts",
    "site_pages",
    "fund_roster",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``, or a folder of that name holding Parquet parts."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Landed:
    """Lazy accessor for the landed tables below one folder.  ``tables`` gives
    some of them from elsewhere."""

    def __init__(self, spark: SparkSession, root: str, **tables: DataFrame):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in LANDED_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
