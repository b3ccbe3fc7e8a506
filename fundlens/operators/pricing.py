"""Pricing options against landed chains: contract choice, valuation, flags
and the options that cannot be priced."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import values as V

CHAIN_KEY = ["as_of", "underlying", "expiry", "call_put", "strike"]
VENDOR_FIELDS = [
    "underlying_price",
    "bid",
    "ask",
    "days_to_expiry",
    "in_the_money",
    "delta",
    "gamma",
    "theta",
    "vega",
    "open_interest",
    "volatility",
]

# Order in which responses and their listed contracts are preferred for a
# pricing key: earliest request first, then response id, then list position.
PICK_ORDER = ("requested_at", "response_id", "seq")

# Days to expiry at or under which an in-the-money option needs action, and the
# share of the strike at or under which extrinsic value does.
NEAR_EXPIRY_DAYS = 5
LOW_EXTRINSIC_SHARE = "0.01"


def first_contract(chains: DataFrame) -> DataFrame:
    """One contract per (as_of, underlying, expiry, call_put, strike): the
    seq-0 entry of the earliest response (by requested_at, then response_id).

    ``chains`` are flattened chain rows that still carry ``requested_at``.
    A partial aggregate runs before the shuffle, so a key quoted many times
    sends one row per map task.
    """
    keyed = chains.filter(
        F.col("expiry").isNotNull() & F.col("strike").isNotNull() & F.col("underlying").isNotNull()
    )
    pick = F.min_by(F.struct("response_id", *VENDOR_FIELDS), F.struct(*PICK_ORDER))
    return keyed.groupBy(*CHAIN_KEY).agg(pick.alias("c")).select(
        *CHAIN_KEY, "c.response_id", *[F.col(f"c.{f}").alias(f) for f in VENDOR_FIELDS]
    )


def enrich_options(unexpired: DataFrame, contracts: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Unexpired netted options with the chosen contract's vendor fields.

    ``as_of`` is the pricing day of every row; when it is None the rows must
    already carry an ``as_of`` column (one pricing day per snapshot day).
    Vendor fields are copied, never recomputed.
    """
    options = unexpired.filter(F.col("asset_class") == "OPTION")
    if as_of is not None:
        options = options.withColumn("as_of", F.lit(as_of))
    return options.join(contracts, CHAIN_KEY, "inner")


def is_priced() -> F.Column:
    return F.col("bid").isNotNull() & F.col("ask").isNotNull() & F.col("underlying_price").isNotNull()


def mid_price() -> F.Column:
    """Halfway between bid and ask, rounded half-even to cents."""
    return F.bround((F.col("bid") + F.col("ask")) / 2, 2).cast(V.PRICE)


def option_valuation(enriched: DataFrame) -> DataFrame:
    """Mid price rounded half-even to cents, intrinsic value by side and the
    extrinsic rest, which may be negative.  Rows missing bid, ask or spot are
    left out (the rejects report lists them)."""
    return valued(enriched.filter(is_priced()))


def valued(options: DataFrame) -> DataFrame:
    """Adds ``price``, ``intrinsic`` and ``extrinsic``, null without a price."""
    spot_minus_strike = F.col("underlying_price") - F.col("strike")
    intrinsic = F.when(
        F.col("call_put") == "CALL", F.greatest(spot_minus_strike, F.lit(0))
    ).otherwise(F.greatest(-spot_minus_strike, F.lit(0))).cast(V.PRICE)
    return (
        options.withColumn("price", mid_price())
        .withColumn("intrinsic", intrinsic)
        .withColumn("extrinsic", (F.col("price") - F.col("intrinsic")).cast(V.PRICE))
    )


def action_flags(
    valued: DataFrame,
    near_expiry_days: int = NEAR_EXPIRY_DAYS,
    low_extrinsic_share: str = LOW_EXTRINSIC_SHARE,
) -> DataFrame:
    """``itm`` is the vendor's flag as 0/1.  ``action_needed`` is 1 when the
    option is in the money within ``near_expiry_days`` of expiry, or its
    extrinsic value is at most ``low_extrinsic_share`` of the strike."""
    itm = F.when(F.col("in_the_money"), F.lit(1)).otherwise(F.lit(0))
    near = (F.col("itm") == 1) & (F.col("days_to_expiry") <= near_expiry_days)
    low = F.col("extrinsic") <= F.col("strike") * F.lit(low_extrinsic_share).cast("decimal(10,6)")
    return (
        valued.withColumn("itm", itm)
        .withColumn("rule_expiry", F.coalesce(near, F.lit(False)))
        .withColumn("rule_extrinsic", F.coalesce(low, F.lit(False)))
        .withColumn(
            "action_needed",
            F.when(F.col("rule_expiry") | F.col("rule_extrinsic"), F.lit(1)).otherwise(F.lit(0)),
        )
    )


def rejected_positions(
    lines: DataFrame,
    netted: DataFrame,
    contracts: DataFrame,
    as_of: dt.date,
    exact_strike: bool = False,
) -> DataFrame:
    """Positions left out of the report, each with a reason.

    ``blank_symbol``: a line with no symbol (one row per line).
    ``bad_expiry``: an option whose date digits are not a valid ``yyMMdd``.
    ``no_quote``: an unexpired option with no matching contract.
    ``null_price``: matched, but bid, ask or spot is missing.
    Expired options are not rejects: every netted option is exactly one of
    priced, expired or rejected.  ``exact_strike`` matches contracts on the
    strike written in the symbol, as the book then does.
    """
    from fundlens.operators.contracts import with_terms

    blanks = lines.filter(F.col("symbol").isNull()).select(
        "book", "snapshot_date", "source_file", "symbol", "row_no", "fund",
        F.lit(None).cast(V.QTY).alias("quantity"), F.lit("blank_symbol").alias("reason"),
    )
    options = with_terms(netted.filter(F.col("asset_class") == "OPTION"))
    if exact_strike:
        options = options.withColumn("strike", F.col("strike_exact"))
    bad = options.filter(F.col("expiry").isNull()).select(
        "book", "snapshot_date", "source_file", "symbol", F.col("first_row_no").alias("row_no"),
        "fund", "quantity", F.lit("bad_expiry").alias("reason"),
    )
    live = options.filter(F.col("expiry") >= F.lit(as_of)).withColumn("as_of", F.lit(as_of))
    unpriced = unpriced_options(live, contracts).select(
        "book", "snapshot_date", "source_file", "symbol", F.col("first_row_no").alias("row_no"),
        "fund", "quantity", "reason",
    )
    return blanks.unionByName(bad).unionByName(unpriced)


def unpriced_options(live: DataFrame, contracts: DataFrame) -> DataFrame:
    """Unexpired options (with contract terms and their ``as_of``) that no
    contract prices: ``reason`` is ``no_quote`` when no contract matches the
    key, ``null_price`` when the match lacks bid, ask or spot."""
    matched = live.join(contracts, CHAIN_KEY, "left")
    return matched.filter(~is_priced()).withColumn("reason", unpriced_reason())


def unpriced_reason() -> F.Column:
    return F.when(F.col("response_id").isNull(), F.lit("no_quote")).when(~is_priced(), F.lit("null_price"))


def nearest_listed_contracts(unquoted: DataFrame, contracts: DataFrame) -> DataFrame:
    """For options without a contract at their strike, the nearest listed strikes
    below and above with their deltas, and the delta on the line between them.

    ``unquoted`` carries contract terms and ``as_of``.  Options and contracts of
    one underlying, expiry and side are sorted by strike together, and each
    option looks at its last and next listed neighbour."""
    group = CHAIN_KEY[:-1]
    listed = contracts.filter(F.col("delta").isNotNull()).join(unquoted.select(*group).distinct(), group, "left_semi")
    along = unquoted.unionByName(
        listed.select(*CHAIN_KEY, F.struct("strike", "delta").alias("listed")), allowMissingColumns=True
    )
    by_strike = Window.partitionBy(*group).orderBy("strike")
    below = F.last("listed", ignorenulls=True).over(by_strike.rowsBetween(Window.unboundedPreceding, -1))
    above = F.first("listed", ignorenulls=True).over(by_strike.rowsBetween(1, Window.unboundedFollowing))
    found = along.withColumn("below", below).withColumn("above", above).filter(F.col("listed").isNull())
    low, high = (F.col(f"{side}.delta").cast("double") for side in ("below", "above"))
    share = (F.col("strike") - F.col("below.strike")).cast("double") / (F.col("above.strike") - F.col("below.strike")).cast("double")
    between = F.greatest(F.least(low + (high - low) * share, F.greatest(low, high)), F.least(low, high))
    return found.select(
        *[c for c in unquoted.columns],
        F.col("below.strike").alias("below_strike"), F.col("below.delta").alias("below_delta"),
        F.col("above.strike").alias("above_strike"), F.col("above.delta").alias("above_delta"),
        F.when(low.isNull() | high.isNull(), F.coalesce(low, high)).otherwise(between).alias("estimated_delta"),
    )
