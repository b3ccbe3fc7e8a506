"""Typing of landed text and numbers into the engine's fixed types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(12,4)"
QTY = "decimal(18,4)"

# Date formats written in the holdings files' Date column.
HOLDING_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")
# Date format of the intraday trade file.
TRADE_DATE_FORMAT = "MM/dd/yyyy"


def try_date(col: Column, *formats: str) -> Column:
    """First format that parses, else null."""
    return F.coalesce(*[F.call_function("try_to_date", col, F.lit(f)) for f in formats])


def holding_date(col: Column) -> Column:
    return try_date(col, *HOLDING_DATE_FORMATS)


def percent_weight(col: Column) -> Column:
    """Weight text in percent: blanks trimmed, one trailing ``%`` removed.

    ``'4.5%'`` and ``'4.5'`` both give 4.5000; anything else that is not a
    number gives null.
    """
    return F.regexp_replace(F.trim(col), "%$", "").try_cast(PRICE)


def quantity(col: Column) -> Column:
    return col.try_cast(QTY)


def price(col: Column) -> Column:
    return col.try_cast(PRICE)
