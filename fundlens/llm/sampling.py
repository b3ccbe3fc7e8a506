"""Bounded samples of labelled rows, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """True for the quarter of rows kept back to judge a model."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


SLICE_CHARS = 20_000  # of a sampled text, so that a fit holds a bounded amount


def text_slice(chars: int = SLICE_CHARS, key: str = "doc_id") -> Column:
    """``text``, or of a longer one ``chars`` characters from a place that a hash
    of ``key`` picks."""
    spare = F.length("text") - chars
    start = F.pmod(F.xxhash64(key, F.lit("slice")), F.greatest(spare, F.lit(0)) + 1) + 1
    return F.when(spare > 0, F.substring(F.col("text"), start.cast("int"), F.lit(chars))).otherwise(F.col("text"))


def labelled_sample(df: DataFrame, label: str, rows: int, key: str = "doc_id", chars: str = "length(text)") -> DataFrame:
    """About ``rows`` rows of each value of ``label`` (all rows of a value
    that has fewer), chosen by a hash of ``key``.  Rows without a label or text
    are not sampled.  Fit on :func:`text_slice` of them.  ``chars`` is the length
    of a row's text, for rows that come without the text itself.

    A fit keeps a model per value of ``label``, so these are few, and one row
    for each is broadcast: the texts are not shuffled."""
    usable = df.where(F.col(label).isNotNull() & (F.expr(chars) > 0))
    shares = usable.groupBy(label).agg((F.lit(float(rows)) / F.count("*")).alias("_share"))
    place = (F.xxhash64(key, F.lit("sample")) % 1_000_000) / 1_000_000.0
    return usable.join(F.broadcast(shares), label).where(F.abs(place) < F.col("_share")).drop("_share")
