"""Jobs against their DuckDB statements over the landed tables."""

import pytest

from fundlens.plans import jobs, runs
from fundlens.plans.oracle import oracle_queries
from fundlens.streaming import ingest as streams
from tests.compare import diff, duck
from tests.conftest import data_dir

QUERIES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, name, folder):
    root = str(data_dir() / folder)
    job = getattr(jobs, name, None) or getattr(runs, name, None) or getattr(streams, name)
    got = job(spark, root).collect()
    want = duck(root).sql(QUERIES[name]).fetchall()
    assert not diff(got, want), diff(got, want)


def test_cut_strikes_are_priced_at_their_written_strike(spark):
    """Only the larger folder holds such options on its newest day."""
    root = str(data_dir() / "sf0.1")
    got = jobs.strike_cut_exposure(spark, root).collect()
    want = duck(root).sql(QUERIES["strike_cut_exposure"]).fetchall()
    assert got and not diff(got, want), diff(got, want)
