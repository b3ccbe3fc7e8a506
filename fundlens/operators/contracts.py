"""Contract terms of fund-format option symbols and the filters built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import symbols as S

TERM_COLUMNS = ["underlying", "expiry", "call_put", "strike", "strike_exact"]


def with_terms(df: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Adds underlying, expiry, call_put, strike (one-decimal cut) and
    strike_exact; ``date_digits`` keeps the raw expiry digits."""
    parsed = df.withColumn("_parts", S.fund_option_parts(F.col(symbol_col)))
    terms = S.terms_from_parts(F.col("_parts"))
    return parsed.select(
        *[c for c in df.columns], *[terms[c].alias(c) for c in ["date_digits", *TERM_COLUMNS]]
    )


def contract_master(symbols: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """One row per distinct fund option symbol with a readable expiry."""
    distinct = symbols.select(F.col(symbol_col).alias("symbol")).filter(
        S.is_fund_option(F.col("symbol"))
    ).distinct()
    return with_terms(distinct).filter(F.col("expiry").isNotNull()).select("symbol", *TERM_COLUMNS)


def unexpired_positions(netted: DataFrame, as_of: dt.date) -> DataFrame:
    """CASH and STOCK pass; options pass when their expiry is on or after
    ``as_of``.  Options whose date digits do not read as a date are left out
    (the rejects report lists them)."""
    terms = with_terms(netted)
    is_option = F.col("asset_class") == "OPTION"
    keep = (~is_option) | (F.col("expiry") >= F.lit(as_of))
    return terms.filter(keep).withColumn(
        "expiry", F.when(is_option, F.col("expiry"))
    )


def strike_cut_audit(netted_options: DataFrame) -> DataFrame:
    """Options whose one-decimal cut strike differs from the exact strike, so
    they are priced at another strike or not at all."""
    terms = with_terms(netted_options.filter(F.col("asset_class") == "OPTION"))
    return terms.filter(F.col("strike") != F.col("strike_exact")).select(
        "source_file", "symbol", "strike", "strike_exact"
    )


def chain_request_manifest(unexpired_options: DataFrame) -> DataFrame:
    """The chain requests a book needs: one per (underlying, side, strike, expiry)."""
    return unexpired_options.filter(F.col("asset_class") == "OPTION").select(
        "underlying",
        F.col("call_put").alias("contract_type"),
        S.strike_text(F.col("strike")).alias("strike_text"),
        F.col("expiry").alias("from_date"),
        F.col("expiry").alias("to_date"),
    ).distinct()
