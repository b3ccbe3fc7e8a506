"""Positions: classification, trade signs and netting within a file.

A position row carries ``book`` (``holdings`` or ``intraday``),
``snapshot_date``, ``source_file``, ``row_no``, ``fund``, ``symbol``,
``asset_class``, ``quantity`` and ``weight``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import symbols as S
from fundlens.functions import values as V

POSITION_COLUMNS = [
    "book",
    "snapshot_date",
    "source_file",
    "row_no",
    "fund",
    "symbol",
    "asset_class",
    "quantity",
    "weight",
]

FILE_KEY = ["snapshot_date", "source_file"]

# Side codes of the intraday file and the sign each one gives (case-sensitive).
BUY_CODES = ("B", "BC")
SELL_CODES = ("S", "SS")


def classify_holdings(lines: DataFrame) -> DataFrame:
    """Holdings lines with ``asset_class``: CASH by prefix, then the fund
    option pattern, else STOCK.  A null symbol gets a null class."""
    return lines.withColumn("asset_class", S.classify_holding_symbol(F.col("symbol")))


def holdings_positions(lines: DataFrame) -> DataFrame:
    """Typed holdings lines as positions of the ``holdings`` book."""
    return classify_holdings(lines).select(
        F.lit("holdings").alias("book"),
        "snapshot_date",
        "source_file",
        "row_no",
        "fund",
        "symbol",
        "asset_class",
        "quantity",
        "weight",
    )


def side_sign(side) -> F.Column:
    return F.when(side.isin(*BUY_CODES), F.lit(1)).when(side.isin(*SELL_CODES), F.lit(-1))


def signed_trades(lines: DataFrame) -> DataFrame:
    """``sign`` from the line's own side code only; unknown codes stay null."""
    sign = side_sign(F.col("side"))
    return lines.withColumn("sign", sign).withColumn(
        "signed_quantity", (F.col("sign") * F.col("quantity")).cast(V.QTY)
    )


def carry_direction(lines: DataFrame, block_rows: int = 1 << 16) -> DataFrame:
    """``sign`` of every trade line: its own code's sign, else that of the
    nearest earlier line in the same file with a known code, whatever its fund.

    Lines with nothing to inherit keep a null sign.  The carry runs in two
    levels so that no task has to hold a whole file: within blocks of
    ``block_rows`` consecutive row numbers, then across the (few) blocks of a
    file, whose last known sign is carried into the following blocks.
    """
    own = side_sign(F.col("side"))
    blocked = lines.withColumn("own_sign", own).withColumn(
        "block", F.floor(F.col("row_no") / F.lit(block_rows))
    )
    in_block = Window.partitionBy(*FILE_KEY, "block").orderBy("row_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    blocked = blocked.withColumn("block_sign", F.last("own_sign", ignorenulls=True).over(in_block))
    tails = blocked.groupBy(*FILE_KEY, "block").agg(
        F.max_by("own_sign", F.when(F.col("own_sign").isNotNull(), F.col("row_no"))).alias("tail_sign")
    )
    before = Window.partitionBy(*FILE_KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.withColumn("carry_in", F.last("tail_sign", ignorenulls=True).over(before)).drop(
        "tail_sign"
    )
    signed = blocked.join(carry, [*FILE_KEY, "block"], "left").withColumn(
        "sign", F.coalesce("block_sign", "carry_in").cast("int")
    )
    return signed.drop("own_sign", "block", "block_sign", "carry_in").withColumn(
        "signed_quantity", (F.col("sign") * F.col("quantity")).cast(V.QTY)
    )


# How a trade line with an unknown side code is signed.
UNKNOWN_SIDE_RULES = ("carry", "reject")


def intraday_positions(trades: DataFrame, block_rows: int = 1 << 16, unknown_side: str = "carry") -> DataFrame:
    """Non-blank intraday lines as positions of the ``intraday`` book: signed,
    classified without a cash class, weight 0.

    ``unknown_side="carry"`` gives a line with an unknown side code the sign
    of the nearest earlier known line of its file (``carry_direction``);
    ``"reject"`` leaves every such line unsigned.  Lines whose sign cannot be
    resolved keep ``sign`` null; ``net_positions`` leaves them out and the
    rejects report lists them.
    """
    if unknown_side not in UNKNOWN_SIDE_RULES:
        raise ValueError(f"unknown_side must be one of {UNKNOWN_SIDE_RULES}, not {unknown_side!r}")
    signed = carry_direction(trades, block_rows) if unknown_side == "carry" else signed_trades(trades)
    return signed.select(
        F.lit("intraday").alias("book"),
        "snapshot_date",
        "source_file",
        "row_no",
        "fund",
        "symbol",
        S.classify_trade_symbol(F.col("symbol")).alias("asset_class"),
        F.col("signed_quantity").alias("quantity"),
        F.lit(0).cast(V.PRICE).alias("weight"),
        "sign",
        "side",
    )


def net_positions(positions: DataFrame, by_fund: bool = False) -> DataFrame:
    """Sum quantity per (book, file, symbol, class); fund and weight come from
    the file's first line of that symbol.  Zero nets stay.

    The fund is not part of the key unless ``by_fund``: in a shared file two
    funds' trades in one symbol merge under the first fund.  Lines with a null
    symbol and trade lines without a sign are left out.
    """
    usable = positions.filter(F.col("symbol").isNotNull())
    if "sign" in positions.columns:
        usable = usable.filter(F.col("sign").isNotNull())
    key = ["book", "snapshot_date", "source_file", "symbol", "asset_class"]
    if by_fund:
        key.append("fund")
    first = F.min_by(F.struct("fund", "weight"), "row_no")
    aggs = [
        F.sum("quantity").cast(V.QTY).alias("quantity"),
        F.min("row_no").alias("first_row_no"),
    ]
    if not by_fund:
        aggs.append(first.alias("first"))
        return usable.groupBy(*key).agg(*aggs).select(
            *key, F.col("first.fund").alias("fund"), F.col("first.weight").alias("weight"),
            "quantity", "first_row_no",
        )
    aggs.append(F.min_by("weight", "row_no").alias("weight"))
    return usable.groupBy(*key).agg(*aggs).select(*key, "weight", "quantity", "first_row_no")
