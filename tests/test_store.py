"""Stored tables: day replacement, resume after a stop, and archive merges."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlens.sources import feeds
from fundlens.sources.ingest import ChainArchive, HoldingsArchive, TradesArchive
from fundlens.sources.tables import read_table
from tests.conftest import data_dir

ROOT = str(data_dir() / "sf0.001")


def rows_of(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_relanded_day_is_replaced_alone(spark, scratch):
    raw = read_table(spark, ROOT, "holding_rows")
    store = HoldingsArchive(spark, scratch)
    store.refresh(raw)
    last = raw.agg(F.max("snapshot_date")).first()[0]
    changed = raw.withColumn(
        "shares", F.when(F.col("snapshot_date") == last, F.col("shares") + 1).otherwise(F.col("shares"))
    )
    assert store.refresh(changed) == [last]
    table = store.table()
    old_day = table.filter(F.col("snapshot_date") != last)
    assert old_day.count() == raw.filter(F.col("snapshot_date") != last).dropDuplicates(
        ["snapshot_date", "source_file", "row_no"]).count()
    assert store.quarantine().filter(F.col("reason").isNull()).count() == 0


def test_trades_and_chains_rerun_replace_their_day(spark, scratch):
    trades = read_table(spark, ROOT, "trade_rows")
    t = TradesArchive(spark, scratch)
    t.ingest(trades)
    before = t.table().count()
    day = trades.agg(F.max("snapshot_date")).first()[0]
    t.ingest(trades.filter(F.col("snapshot_date") == day))
    assert t.table().count() == before
    chains = read_table(spark, ROOT, "chain_responses")
    c = ChainArchive(spark, scratch)
    c.ingest(chains)
    n = c.table().count()
    c.ingest(chains.filter(F.col("as_of") == chains.agg(F.max("as_of")).first()[0]))
    assert c.table().count() == n
    assert c.audit().filter(F.col("status") == 200).filter(F.col("reason") == "failed_status").count() == 0


def test_exposure_history_takes_in_late_chains(spark, scratch):
    from fundlens.plans import runs

    landed, late = f"{scratch}/landed", f"{scratch}/late"
    days = [dt.date(2024, 6, 3), dt.date(2024, 6, 4)]
    lines = read_table(spark, ROOT, "holding_rows").filter(F.col("snapshot_date").isin(days))
    chains = read_table(spark, ROOT, "chain_responses").filter(F.col("as_of").isin(days))
    for folder, seen in ((landed, chains.filter(F.col("as_of") == days[0])), (late, chains)):
        lines.write.parquet(f"{folder}/holding_rows.parquet")
        seen.write.parquet(f"{folder}/chain_responses.parquet")
    runs.exposure_history(spark, landed, out=f"{scratch}/out")
    after = runs.exposure_history(spark, late, out=f"{scratch}/out")
    fresh = runs.exposure_history(spark, late, out=f"{scratch}/fresh")
    assert rows_of(after, fresh.columns) == rows_of(fresh, fresh.columns)
    written = spark.read.parquet(f"{scratch}/out/progress").groupBy("day").count().collect()
    assert {r["day"]: r["count"] for r in written} == {days[0]: 1, days[1]: 2}


def test_chain_day_without_contracts_leaves_no_old_ones(spark, scratch):
    body = '{"underlyingPrice": 102.0, "callExpDateMap": {"2025-02-07:35": {"100.0": [{"bid": 3.1, "ask": 3.3, "delta": "NaN"}]}}}'
    day = dt.datetime(2025, 1, 3)
    row = lambda i, status, text: (i, day, day.date(), "ABC", "CALL", "100", day.date(), day.date(), status, text)
    schema = feeds.CHAIN_RESPONSE_SCHEMA
    chains = ChainArchive(spark, scratch)
    chains.ingest(spark.createDataFrame([row(1, 200, body)], schema))
    (contract,) = chains.table().collect()
    assert contract["bid"] == Decimal("3.1") and contract["delta"] is None
    chains.ingest(spark.createDataFrame([row(2, 500, None)], schema))
    assert chains.table().count() == 0 and chains.audit().count() == 1
    empty = ChainArchive(spark, f"{scratch}/empty")
    empty.ingest(spark.createDataFrame([row(3, 500, None)], schema))
    assert empty.table().count() == 0


def test_emptied_days_leave_no_old_rows(spark, scratch):
    from fundlens.plans import runs

    landed, failed = f"{scratch}/landed", f"{scratch}/failed"
    days = [dt.date(2024, 6, 3), dt.date(2024, 6, 4)]
    lines = read_table(spark, ROOT, "holding_rows").filter(F.col("snapshot_date").isin(days))
    chains = read_table(spark, ROOT, "chain_responses").filter(F.col("as_of").isin(days))
    gone = chains.withColumn("status", F.when(F.col("as_of") == days[0], 500).otherwise(F.col("status")))
    for folder, seen in ((landed, chains), (failed, gone)):
        lines.write.parquet(f"{folder}/holding_rows.parquet")
        seen.write.parquet(f"{folder}/chain_responses.parquet")
    before = runs.exposure_history(spark, landed, out=f"{scratch}/out")
    assert {r[0] for r in before.select("snapshot_date").distinct().collect()} == set(days)
    after = runs.exposure_history(spark, failed, out=f"{scratch}/out")
    fresh = runs.exposure_history(spark, failed, out=f"{scratch}/fresh")
    assert rows_of(after, fresh.columns) == rows_of(fresh, fresh.columns) != []
    assert {r[0] for r in after.select("snapshot_date").distinct().collect()} == {days[1]}

    trades = read_table(spark, ROOT, "trade_rows").filter(F.col("snapshot_date").isin(days))
    archive_of_trades = TradesArchive(spark, scratch)
    archive_of_trades.ingest(trades)
    blank = [F.lit(None).cast(t).alias(c) if c not in ("snapshot_date", "source_file", "row_no") else F.col(c) for c, t in trades.dtypes]
    archive_of_trades.ingest(trades.filter(F.col("snapshot_date") == days[0]).select(*blank))
    assert {r[0] for r in archive_of_trades.table().select("snapshot_date").distinct().collect()} == {days[1]}


def test_stored_jobs_give_empty_tables_for_empty_input(spark, scratch):
    from fundlens.plans import jobs, runs
    from fundlens.sources.tables import LANDED_TABLES

    for name in LANDED_TABLES:
        read_table(spark, ROOT, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.holdings_ingest, jobs.incremental_archive_refresh, jobs.trades_ingest, jobs.market_data_ingest,
                jobs.snapshot_download_run, runs.exposure_history):
        full = job(spark, ROOT)
        empty = job(spark, scratch)
        assert empty.count() == 0 and empty.dtypes == full.dtypes
