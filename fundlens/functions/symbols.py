"""Option symbol grammars and the column expressions that parse them.

Three formats appear in the landed data:

* fund format, as written in holdings and trade files:
  ``2ABC  250207P00100010`` -- optional digits (dropped), letters, at least one
  blank, date digits, side, strike digits.  The last two strike digits are
  dropped and the rest divided by ten, so strikes are cut to one decimal.
* broker format, 21 characters: ``JD    240524C00032000`` -- root and its
  digits padded to 6, ``yyMMdd``, side, strike in thousandths over 8 digits.
* unified format: ``JD_240524C32.0``.

The patterns are searched for, not anchored, exactly as the monitor does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search patterns of the three formats (group meaning in the comments below).
# fund: 1 root, 2 date digits, 3 side, 4 strike digits without the last two
FUND_OPTION_PATTERN = r"\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)\d{2}"
# broker: 1 root letters, 2 root digits, 3 date digits, 4 side, 5 strike digits
BROKER_OPTION_PATTERN = r"([a-zA-Z]+)(\d*)\s+(\d+)([C|P])(\d+\.?\d*)"
# the same grammar as a whole symbol: six date digits and C or P
BROKER_OPTION_SYMBOL = r"^[a-zA-Z]+\d*\s+\d{6}[CP]\d+\.?\d*$"
# unified: 1 root letters, 2 root digits, 3 date digits, 4 side, 5 strike
UNIFIED_OPTION_PATTERN = r"([a-zA-Z]+)(\d*)_(\d+)([C|P])(\d+\.?\d*)"

# Prefixes that mark a holdings line as cash (bills, money market, cash line).
CASH_PREFIXES = ("912", "FGXXX", "Cash")

PRICE = "decimal(12,4)"
QTY = "decimal(18,4)"


def _group(col: Column, pattern: str, idx: int) -> Column:
    """Capture group ``idx`` of the first match, null when there is none."""
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, idx))


def is_fund_option(col: Column) -> Column:
    return col.rlike(FUND_OPTION_PATTERN)


# The fund pattern with its last two strike digits captured too (capturing does
# not change what matches), anchored so that one replace packs the leftmost
# match's groups: root, date digits, side, cut strike digits, dropped digits.
_FUND_PACKED = r"(?s)^.*?\d*([a-zA-Z]+)\s+(\d+)([C|P])(\d+\.?\d*)(\d{2}).*$"
_SEP = "#"


def fund_option_parts(col: Column) -> Column:
    """The five groups of the first fund-pattern match as an array, or null.

    One regular-expression replace parses the symbol, instead of one search
    per group.
    """
    packed = F.regexp_replace(col, _FUND_PACKED, _SEP.join(f"${i}" for i in range(1, 6)))
    return F.when(is_fund_option(col), F.split(packed, _SEP))


def terms_from_parts(parts: Column) -> dict[str, Column]:
    """Contract terms from ``fund_option_parts``; all null for a non-option.

    ``expiry`` is null when the date digits are not a valid ``yyMMdd``
    (two-digit years read as 20yy).  ``strike`` is the one-decimal cut the
    monitor prices at; ``strike_exact`` reads all eight digits after the side.
    """
    root, date_digits, side, cut, dropped = (F.get(parts, i) for i in range(5))
    exact_digits = F.substring(F.concat(cut, dropped), 1, 8)
    return {
        "underlying": root,
        "date_digits": date_digits,
        "expiry": F.when(
            F.length(date_digits) == 6, F.call_function("try_to_date", date_digits, F.lit("yyMMdd"))
        ),
        "call_put": F.when(side.isNull(), None).when(side == "C", "CALL").otherwise("PUT"),
        "strike": (cut.try_cast("decimal(20,4)") / 10).try_cast(PRICE),
        "strike_exact": (exact_digits.try_cast("decimal(20,4)") / 1000).try_cast(PRICE),
    }


def fund_option_terms(col: Column) -> dict[str, Column]:
    """Contract terms of a fund-format symbol (see ``terms_from_parts``)."""
    return terms_from_parts(fund_option_parts(col))


def classify_holding_symbol(col: Column) -> Column:
    """CASH, OPTION or STOCK, first match wins; null for a null symbol."""
    is_cash = F.lit(False)
    for prefix in CASH_PREFIXES:
        is_cash = is_cash | col.startswith(prefix)
    return (
        F.when(col.isNull(), None)
        .when(is_cash, "CASH")
        .when(is_fund_option(col), "OPTION")
        .otherwise("STOCK")
    )


def classify_trade_symbol(col: Column) -> Column:
    """OPTION or STOCK; intraday trades have no cash class."""
    return F.when(col.isNull(), None).when(is_fund_option(col), "OPTION").otherwise("STOCK")


def strike_text(strike: Column) -> Column:
    """A decimal strike without trailing zeros or a trailing point (100, 12.2)."""
    s = strike.cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def one_decimal_text(num: Column) -> Column:
    """A decimal written with at least one decimal and no extra zeros (32.0, 12.25)."""
    s = num.cast("string")
    trimmed = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    return F.when(~trimmed.contains("."), F.concat(trimmed, F.lit(".0"))).otherwise(
        F.regexp_replace(trimmed, r"\.$", ".0")
    )


def unified_from_broker(col: Column) -> Column:
    """``JD    240524C00032000`` -> ``JD_240524C32.0``; null when it does not match."""
    letters = _group(col, BROKER_OPTION_PATTERN, 1)
    digits = _group(col, BROKER_OPTION_PATTERN, 2)
    date_digits = _group(col, BROKER_OPTION_PATTERN, 3)
    side = _group(col, BROKER_OPTION_PATTERN, 4)
    strike = F.bround(_group(col, BROKER_OPTION_PATTERN, 5).try_cast("decimal(24,6)") / 1000, 2)
    return F.when(
        strike.isNotNull(),
        F.concat(letters, digits, F.lit("_"), date_digits, side, one_decimal_text(strike)),
    )


def broker_from_unified(col: Column) -> Column:
    """``JD_240524C32.0`` -> ``JD    240524C00032000`` (21 characters)."""
    letters = _group(col, UNIFIED_OPTION_PATTERN, 1)
    digits = _group(col, UNIFIED_OPTION_PATTERN, 2)
    date_digits = _group(col, UNIFIED_OPTION_PATTERN, 3)
    side = _group(col, UNIFIED_OPTION_PATTERN, 4)
    thousandths = (_group(col, UNIFIED_OPTION_PATTERN, 5).try_cast("decimal(24,6)") * 1000).cast("long")
    return F.when(
        thousandths.isNotNull(),
        F.format_string("%-6s%s%s%08d", F.concat(letters, digits), date_digits, side, thousandths),
    )


def broker_from_fund(col: Column) -> Column:
    """Broker symbol of a fund-format option: root padded to 6, ``yyMMdd``, C/P and
    the one-decimal cut strike in thousandths over 8 digits."""
    t = fund_option_terms(col)
    thousandths = (t["strike"] * 1000).cast("long")
    side = F.when(t["call_put"] == "CALL", "C").otherwise("P")
    return F.when(
        thousandths.isNotNull(),
        F.format_string("%-6s%s%s%08d", t["underlying"], t["date_digits"], side, thousandths),
    )
