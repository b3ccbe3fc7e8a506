"""Streams end equal to the batch jobs, and a restart adds nothing."""

from fundlens.operators import pricing as R
from fundlens.sources import feeds
from fundlens.sources import trades as TS
from fundlens.sources.tables import read_table
from fundlens.streaming import ingest as streams
from tests.conftest import data_dir

ROOT = str(data_dir() / "sf0.01")


def bag(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_chain_stream_equals_batch(spark, scratch):
    streams.ingest_chain_stream(streams.landed_stream(spark, ROOT, "chain_responses"), scratch)
    got = streams.read_sink(spark, f"{scratch}/chains")
    want = feeds.option_chains(read_table(spark, ROOT, "chain_responses"))
    assert bag(got, feeds.CHAIN_COLUMNS) == bag(want, feeds.CHAIN_COLUMNS)
    audit = streams.read_sink(spark, f"{scratch}/chain_audit")
    assert audit.count() == feeds.chain_audit(read_table(spark, ROOT, "chain_responses")).count()


def test_trade_stream_restart_neither_repeats_nor_loses(spark, scratch):
    for _ in range(2):
        streams.ingest_trade_stream(streams.landed_stream(spark, ROOT, "trade_rows", max_files=1), scratch)
    got = streams.read_sink(spark, f"{scratch}/trades")
    want = TS.typed_trades(read_table(spark, ROOT, "trade_rows"))
    assert bag(got, TS.TRADE_COLUMNS) == bag(want, TS.TRADE_COLUMNS)


def test_later_run_adds_newly_landed_files_only(spark, scratch):
    rows = read_table(spark, ROOT, "trade_rows")
    landed = f"{scratch}/landed/trade_rows.parquet"
    newest = "snapshot_date >= '2024-12-30'"
    rows.filter(f"not ({newest})").write.parquet(landed)
    first = streams.streaming_trades_ingest(spark, f"{scratch}/landed", out=f"{scratch}/out").count()
    rows.filter(newest).write.mode("append").parquet(landed)
    got = streams.streaming_trades_ingest(spark, f"{scratch}/landed", out=f"{scratch}/out")
    want = TS.typed_trades(rows)
    assert 0 < first < want.count() and bag(got, TS.TRADE_COLUMNS) == bag(want, TS.TRADE_COLUMNS)


def test_an_earlier_request_that_arrives_late_replaces_the_contract(spark, scratch):
    rows = read_table(spark, ROOT, "chain_responses")
    landed = f"{scratch}/landed/chain_responses.parquet"
    repeated = rows.selectExpr("* except (response_id, requested_at)", "response_id + 1000000 response_id", "requested_at + interval 1 day requested_at")
    repeated.select(*rows.columns).write.parquet(landed)  # the same requests a day later, landed first
    first = streams.streaming_first_contract(spark, f"{scratch}/landed", out=f"{scratch}/out")
    assert first.count() and first.filter("response_id < 1000000").count() == 0
    rows.write.mode("append").parquet(landed)
    want = bag(R.first_contract(feeds.option_chains(read_table(spark, ROOT, "chain_responses"))), first.columns)
    for _ in range(2):  # the second run finds nothing new
        assert bag(streams.streaming_first_contract(spark, f"{scratch}/landed", out=f"{scratch}/out"), first.columns) == want
