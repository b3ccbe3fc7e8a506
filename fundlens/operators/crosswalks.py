"""Symbol crosswalks between the fund, broker and unified formats, and quote
lookups for positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import symbols as S


def unified_symbols(broker_option_symbols: DataFrame) -> DataFrame:
    """Distinct broker option symbols that match the broker grammar, with
    their unified form."""
    distinct = broker_option_symbols.select(F.col("broker_symbol")).filter(
        F.col("broker_symbol").rlike(S.BROKER_OPTION_SYMBOL)
    ).distinct()
    return distinct.select("broker_symbol", S.unified_from_broker(F.col("broker_symbol")).alias("unified_symbol"))


def broker_symbols(unified: DataFrame) -> DataFrame:
    """Distinct unified symbols with their 21-character broker symbol."""
    return unified.select("unified_symbol").filter(F.col("unified_symbol").isNotNull()).distinct().select(
        "unified_symbol", S.broker_from_unified(F.col("unified_symbol")).alias("broker_symbol")
    )


def latest_quotes(flat_quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """Per quote symbol, the quote of the newest response on or before ``as_of``."""
    eligible = flat_quotes.filter(F.to_date("requested_at") <= F.lit(as_of))
    return eligible.groupBy("quote_symbol").agg(
        F.max_by("quote", F.struct("requested_at", "response_id")).alias("quote")
    )


def position_quotes(netted: DataFrame, flat_quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """Each position with a quote: options by broker symbol, others by ticker."""
    quote_symbol = F.when(F.col("asset_class") == "OPTION", S.broker_from_fund(F.col("symbol"))).otherwise(
        F.col("symbol")
    )
    keyed = netted.withColumn("quote_symbol", quote_symbol)
    return keyed.join(latest_quotes(flat_quotes, as_of), "quote_symbol", "left")
