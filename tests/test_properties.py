"""Properties over whole landed folders, and of the symbol crosswalks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlens.operators import positions as P
from fundlens.operators.contracts import with_terms
from fundlens.plans.desk import Desk
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_netting_conserves_quantity(spark, folder):
    desk = Desk(spark, str(data_dir() / folder))
    lines = desk.latest_positions.filter(F.col("symbol").isNotNull())
    netted = P.net_positions(desk.latest_positions)
    assert lines.agg(F.sum("quantity")).first()[0] == netted.agg(F.sum("quantity")).first()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_option_priced_expired_or_rejected(spark, folder):
    desk = Desk(spark, str(data_dir() / folder))
    book = desk.holdings_book()
    options = book.netted.filter(F.col("asset_class") == "OPTION").select("source_file", "symbol")
    priced = book.priced.select("source_file", "symbol")
    rejected = book.rejected.filter(F.col("reason") != "blank_symbol").select("source_file", "symbol")
    expired = with_terms(book.netted.filter(F.col("asset_class") == "OPTION")).filter(
        F.col("expiry") < F.lit(desk.as_of)
    ).select("source_file", "symbol")
    union = priced.unionByName(rejected).unionByName(expired)
    assert union.count() == options.count()
    assert union.distinct().count() == options.count()
    assert options.subtract(union).count() == 0


def test_price_is_intrinsic_plus_extrinsic(spark):
    book = Desk(spark, str(data_dir() / "sf0.01")).holdings_book()
    bad = book.priced.filter(F.col("price") != F.col("intrinsic") + F.col("extrinsic"))
    assert bad.count() == 0


def test_repartitioning_changes_nothing(spark):
    desk = Desk(spark, str(data_dir() / "sf0.01"))
    a = sorted(tuple(r) for r in desk.holdings_book().exposure.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        desk2 = Desk(spark, str(data_dir() / "sf0.01"))
        desk2.__dict__["latest_positions"] = desk2.latest_positions.repartition(5, "symbol")
        b = sorted(tuple(r) for r in desk2.holdings_book().exposure.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_broker_unified_round_trip_on_whole_cent_strikes(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from fundlens.functions import symbols as S

    # roots of up to five characters leave at least one blank before the date
    contract = st.tuples(
        st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ", min_size=1, max_size=4),
        st.sampled_from(["", "1", "2"]),
        st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2039, 12, 31)),
        st.sampled_from(["C", "P"]),
        st.integers(min_value=1, max_value=9_999_999),
    )

    @settings(max_examples=5, deadline=None)
    @given(st.lists(contract, min_size=1, max_size=300))
    def check(batch):
        rows = []
        for letters, digits, day, side, cents in batch:
            root = letters + digits
            broker = f"{root:<6}{day:%y%m%d}{side}{cents * 10:08d}"
            rows.append((broker,))
        df = spark.createDataFrame(rows, "broker string")
        unified = S.unified_from_broker(F.col("broker"))
        back = df.select("broker", S.broker_from_unified(unified).alias("back"), unified.alias("u"))
        bad = back.filter(~F.col("back").eqNullSafe(F.col("broker")))
        assert bad.count() == 0, bad.limit(5).collect()

    check()


def test_archive_options_priced_or_rejected(spark):
    from fundlens.operators import pricing as R
    from fundlens.plans import runs
    from fundlens.sources import feeds
    from fundlens.sources.tables import Landed

    root = str(data_dir() / "sf0.01")
    t = Landed(spark, root)
    netted = P.net_positions(runs.reported_positions(t.holding_rows))
    options = with_terms(netted.filter(F.col("asset_class") == "OPTION"))
    live = options.filter(F.col("expiry") >= F.col("snapshot_date")).withColumn("as_of", F.col("snapshot_date"))
    contracts = R.first_contract(feeds.option_chains(t.chain_responses))
    key = ["snapshot_date", "source_file", "symbol"]
    priced = R.enrich_options(live, contracts).filter(R.is_priced()).select(*key)
    rejected = runs.rejected_history(spark, root).filter(F.col("reason") != "bad_expiry").select(*key)
    def keys(df):
        rows = [tuple(r) for r in df.collect()]
        assert len(rows) == len(set(rows))
        return set(rows)

    priced_keys, rejected_keys, live_keys = keys(priced), keys(rejected), keys(live.select(*key))
    assert not priced_keys & rejected_keys
    assert priced_keys | rejected_keys == live_keys
    assert rejected_keys
