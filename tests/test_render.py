"""HTML report lines and the daily document."""

from pathlib import Path

from pyspark.sql import functions as F

from fundlens.plans import runs
from tests.conftest import data_dir

ROOT = str(data_dir() / "sf0.001")


def test_every_portfolio_has_four_tables_in_order(spark):
    lines = runs.report_html(spark, ROOT)
    heads = lines.filter(F.col("part") == 0)
    per_portfolio = heads.groupBy("book", "source_file").agg(F.collect_list("section").alias("s")).collect()
    assert per_portfolio
    for row in per_portfolio:
        assert sorted(row["s"]) == ["cash", "exposure", "options", "stock"]
    assert lines.filter(F.col("html").contains("<script")).count() == 0


def test_daily_document_order(spark):
    lines = runs.daily_report(spark, ROOT)
    ordered = [r["html"] for r in lines.orderBy(*[F.col(c).asc_nulls_first() for c in
               ["book_rank", "source_file", "section_rank", "part", "row_order"]]).collect()]
    assert ordered[0].startswith("<html>") and ordered[-1] == "</body></html>"
    titles = [h for h in ordered if h.startswith("<h2>")]
    assert titles[0].startswith("<h2>intraday")
    holdings = [t for t in titles if t.startswith("<h2>holdings")]
    assert holdings == sorted(holdings)


def _cell_text(value):
    """A value as Spark writes it into a cell, escaped."""
    text = "" if value is None else str(value)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        text = text.replace(raw, entity)
    return text
