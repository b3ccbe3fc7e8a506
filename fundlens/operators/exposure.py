"""Greek exposure and covered-call capacity per file, underlying and fund."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions import symbols as S
from fundlens.functions import values as V

EXPOSURE_GREEKS = ("delta", "gamma", "vega", "theta")
# Greeks whose sums are rounded (half-even, 4 places); the others stay exact.
ROUNDED_GREEKS = ("delta", "theta")
STOCK_LOT = 100


def combined_book(priced: DataFrame, stock: DataFrame) -> DataFrame:
    """Priced options and netted stock stacked, gaps filled with 0: stock
    rows take their symbol as underlying, delta 1 and call_put STOCK."""
    opts = priced.select(
        "book", "snapshot_date", "source_file", "symbol", "underlying", "fund", "call_put",
        "quantity", "delta", "gamma", "theta", "vega",
    )
    stocks = stock.select(
        "book", "snapshot_date", "source_file", "symbol", F.col("symbol").alias("underlying"), "fund",
        F.lit("STOCK").alias("call_put"), "quantity",
        F.lit(1).cast(V.PRICE).alias("delta"),
    )
    zero = F.lit(0).cast(V.PRICE)
    return opts.unionByName(stocks, allowMissingColumns=True).fillna(0, ["gamma", "theta", "vega"]).select(
        "book", "snapshot_date", "source_file", "symbol", "underlying", "fund", "call_put",
        F.coalesce("quantity", F.lit(0)).cast(V.QTY).alias("quantity"),
        *[F.coalesce(F.col(g), zero).cast(V.PRICE).alias(g) for g in ("delta", "gamma", "theta", "vega")],
    )


def greek_exposure(
    book: DataFrame,
    keys: tuple[str, ...] = ("book", "snapshot_date", "source_file", "underlying", "fund"),
    include_capacity: bool = True,
    also: list[Column] | None = None,
) -> DataFrame:
    """Σ greek × quantity per group, no contract multiplier.  Delta and theta
    are rounded half-even to 4 places; gamma and vega stay exact.

    Covered-call capacity is Σ call quantity plus floor(Σ stock quantity / 100);
    the stock term only counts when stock rows are in ``book`` (see
    ``combined_book``), and floor rounds toward minus infinity (-150 -> -2).
    ``also`` adds aggregates of the same groups.
    """
    aggs = list(also or [])
    for g in EXPOSURE_GREEKS:
        total = F.sum(F.col(g) * F.col("quantity"))
        if g in ROUNDED_GREEKS:
            aggs.append(F.bround(total, 4).cast("decimal(38,4)").alias(g))
        else:
            aggs.append(total.cast("decimal(38,8)").alias(g))
    if include_capacity:
        calls = F.sum(F.when(F.col("call_put") == "CALL", F.col("quantity")).otherwise(F.lit(0)))
        stock = F.sum(F.when(F.col("call_put") == "STOCK", F.col("quantity")).otherwise(F.lit(0)))
        aggs.append(
            (calls + F.floor(stock / STOCK_LOT)).cast(V.QTY).alias("covered_call_capacity")
        )
    return book.groupBy(*keys).agg(*aggs)


def exposure_by_underlying(priced: DataFrame) -> DataFrame:
    """Unrounded Σ greek × quantity per underlying over all funds and files."""
    return priced.groupBy("underlying").agg(
        F.countDistinct("fund").alias("funds"),
        *[F.sum(F.col(g) * F.col("quantity")).cast("decimal(38,8)").alias(g) for g in EXPOSURE_GREEKS],
        F.sum(F.when(F.col("call_put") == "CALL", F.col("quantity")).otherwise(F.lit(0)))
        .cast(V.QTY)
        .alias("covered_call_capacity"),
    )


def book_after_trades(held_lines: DataFrame, trade_positions: DataFrame) -> DataFrame:
    """One row per fund and symbol held or traded: ``held``, ``traded`` (signed)
    and their sum ``quantity``.  Funds are compared without surrounding blanks;
    lines without a fund or symbol are left out."""
    zero = F.lit(0).cast(V.QTY)
    total = lambda c: F.coalesce(F.sum(c), zero).cast(V.QTY).alias(c)
    lines = held_lines.select(F.trim("fund").alias("fund"), "symbol", F.col("quantity").alias("held"), zero.alias("traded"))
    trades = trade_positions.select(F.trim("fund").alias("fund"), "symbol", zero.alias("held"), F.col("quantity").alias("traded"))
    sums = lines.unionByName(trades).dropna(subset=["fund", "symbol"]).groupBy("fund", "symbol").agg(total("held"), total("traded"))
    return sums.withColumn("quantity", (F.col("held") + F.col("traded")).cast(V.QTY)).withColumn(
        "asset_class", S.classify_holding_symbol(F.col("symbol"))
    )


def exposure_after_trades(priced: DataFrame) -> DataFrame:
    """Unrounded exposure per fund and underlying of ``book_after_trades``, with
    the parts of delta that were held and traded.  Missing Greeks count 0."""
    summed = lambda greek, by: F.sum(F.coalesce(F.col(greek), F.lit(0)) * F.col(by)).cast("decimal(38,8)")
    calls = F.sum(F.when(F.col("call_put") == "CALL", F.col("quantity")).otherwise(F.lit(0)))
    return priced.groupBy("fund", "underlying").agg(
        summed("delta", "held").alias("held_delta"),
        summed("delta", "traded").alias("traded_delta"),
        *[summed(g, "quantity").alias(g) for g in EXPOSURE_GREEKS],
        calls.cast(V.QTY).alias("covered_call_capacity"),
    )


def exposure_rollup(priced: DataFrame) -> DataFrame:
    """Exposure in money at every level: fund and underlying, each fund, each
    underlying and all, from one pass over the priced options.

    Money makes underlyings comparable: a contract stands for ``STOCK_LOT`` shares
    and delta counts at the underlying's price.  Missing Greeks count 0.  A null
    fund is a fund of its own, and ``level`` tells it from a total."""
    known = lambda greek: F.coalesce(F.col(greek), F.lit(0))
    shares = (F.col("quantity") * STOCK_LOT).cast("decimal(22,4)")
    sized = lambda greek: (known(greek) * shares).cast("decimal(25,8)")
    money = priced.select(
        F.trim("fund").alias("fund"), "underlying", (sized("delta") * F.col("underlying_price")).alias("delta_value"),
        sized("theta").alias("theta_value"), sized("vega").alias("vega_value"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,8)").alias(c)
    levels = money.groupingSets([["fund", "underlying"], ["fund"], ["underlying"], []], "fund", "underlying").agg(
        F.grouping_id().alias("merged"), F.count(F.lit(1)).alias("options"),
        total("delta_value"), total("theta_value"), total("vega_value"),
    )
    level = F.element_at(F.array(*map(F.lit, ("fund_underlying", "fund", "underlying", "total"))), (F.col("merged") + 1).cast("int"))
    return levels.filter(F.col("options") > 0).select(
        level.alias("level"), "fund", "underlying", "options", "delta_value", "theta_value", "vega_value"
    )
