"""The command-line runner finds every job and runs one into a folder."""

import os

import pyspark.sql.functions as F

from fundlens.__main__ import main, named_jobs
from tests.conftest import data_dir


def test_every_job_module_function_is_listed(capsys):
    names = named_jobs()
    for name in ("greek_exposure", "holdings_report_run", "streaming_trades_ingest", "chain_coverage"):
        assert name in names
    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(names)


def test_job_written_to_a_folder(spark, scratch):
    out = os.path.join(scratch, "exposure")
    main(["greek_exposure", str(data_dir() / "sf0.001"), "--out", out])
    got = spark.read.parquet(out)
    assert got.columns == ["source_file", "underlying", "fund", "delta", "gamma", "vega", "theta"]
    assert got.count() > 0 and got.filter(F.col("underlying").isNull()).count() == 0


def test_job_settings_are_passed_and_checked(spark, scratch):
    import pytest

    out = os.path.join(scratch, "manifest")
    main(["chain_request_manifest", str(data_dir() / "sf0.001"), "--option", "exact_strike=true", "--out", out])
    assert spark.read.parquet(out).columns == ["underlying", "contract_type", "strike_text", "from_date", "to_date"]
    with pytest.raises(SystemExit):
        main(["greek_exposure", str(data_dir() / "sf0.001"), "--option", "exact_strike=true"])
