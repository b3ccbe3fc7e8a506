"""Plan shape: no Python in the hot path, no Cartesian products, bounded windows."""

import pytest

from fundlens.plans import jobs, runs
from fundlens.plans.desk import Desk
from tests.conftest import data_dir

ROOT = str(data_dir() / "sf0.001")
JOBS = ["greek_exposure", "option_report", "rejected_positions", "carry_direction", "position_changes",
        "weight_lookback", "holdings_links", "broker_book", "position_quotes", "exposure_by_underlying"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian(spark, name):
    text = plan(getattr(jobs, name)(spark, ROOT))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_lookback_limits_before_shuffle(spark):
    df = jobs.weight_lookback(spark, ROOT)
    text = plan(df)
    partial = text.index("WindowGroupLimit", text.index("Exchange hashpartitioning(fund"))
    assert text[partial:].split("\n")[0].rstrip().endswith("Partial")


def test_latest_day_filter_reaches_the_scan(spark):
    df = jobs.latest_holdings(spark, ROOT)
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date" in plan(df)


def test_books_of_a_run_share_contracts_parsed_once(spark, scratch):
    desk = Desk(spark, ROOT)
    books = [runs.IntradayReportRun(spark, ROOT, desk=desk), runs.HoldingsReportRun(spark, ROOT, desk=desk)]
    assert "from_json" in plan(books[0].book.rejected)
    for n, run in enumerate(books):
        run.run(f"{scratch}/{n}")
        assert "from_json" not in plan(run.book.rejected) and "from_json" not in plan(run.book.enriched)
    assert books[0].book.contracts is books[1].book.contracts
