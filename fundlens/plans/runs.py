"""End-to-end runs that store their tables: the daily holdings and intraday
reports, the daily HTML document and Greek exposure over the whole archive."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions import values as V
from fundlens.operators import broker as B
from fundlens.operators import contracts as C
from fundlens.operators import exposure as X
from fundlens.operators import history as H
from fundlens.operators import positions as P
from fundlens.operators import pricing as R
from fundlens.operators import render as RD
from fundlens.plans.book import BookRun
from fundlens.plans.desk import Desk
from fundlens.session import run_dir
from fundlens.sources import archive, feeds, store
from fundlens.sources import holdings as HS
from fundlens.sources.tables import Landed

EXPOSURE_COLUMNS = ["underlying", "fund", "delta", "gamma", "vega", "theta", "covered_call_capacity"]


def reported_positions(holding_rows: DataFrame) -> DataFrame:
    """Positions of the distinct lines, funds as landed; a missing quantity
    counts 0."""
    positions = P.holdings_positions(HS.holdings_history(holding_rows))
    return positions.withColumn("quantity", F.coalesce("quantity", F.lit(0)).cast(V.QTY))


def portfolios_of(book: BookRun) -> DataFrame:
    return book.netted.select(*RD.PORTFOLIO).distinct()


def book_lines(book: BookRun, highlight: bool = False) -> DataFrame:
    return RD.report_lines(
        portfolios_of(book), book.exposure, book.option_report, book.stock_report, book.cash_report,
        highlight=highlight,
    )


def write_book(book: BookRun, desk: Desk, out: str, highlight: bool = False) -> None:
    """Store the book's report tables, rejects and HTML section lines; the
    HTML lines are built from the stored tables, not recomputed.  Options are
    priced with the contracts that ``desk`` stores once for all its books."""
    spark = book.positions.sparkSession
    book.contracts = desk.stored_contracts(f"{out}/work/contracts")
    book.materialize(f"{out}/work")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    options = stored(book.option_report, "options")
    stock = stored(book.stock_report, "stock")
    cash = stored(book.cash_report, "cash")
    exposure = stored(book.exposure, "exposure")
    book.rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    portfolios = book.netted.select(*RD.PORTFOLIO).distinct()
    RD.report_lines(portfolios, exposure, options, stock, cash, highlight=highlight).write.mode(
        "overwrite"
    ).parquet(f"{out}/html_lines")


class HoldingsReportRun:
    """The latest snapshot's holdings files, reported per file."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | None = None,
                 by_fund: bool = False, include_stock: bool = False, exact_strike: bool = False,
                 desk: Desk | None = None):
        self.spark = spark
        self.desk = desk or Desk(spark, root, as_of)
        day_rows = self.desk.landed.holding_rows.filter(F.col("snapshot_date") == F.lit(self.desk.latest_day))
        self.book = BookRun(
            reported_positions(day_rows),
            self.desk.contracts,
            self.desk.as_of,
            earnings_responses=self.desk.landed.earnings_responses,
            lookback_table=self.desk.lookback_table,
            by_fund=by_fund,
            include_stock=include_stock,
            exact_strike=exact_strike,
        )

    def run(self, out: str, highlight: bool = False) -> DataFrame:
        write_book(self.book, self.desk, out, highlight)
        return self.spark.read.parquet(f"{out}/exposure")


class IntradayReportRun:
    """The newest intraday file, netted across funds and reported as one book."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | None = None,
                 by_fund: bool = False, include_stock: bool = False, exact_strike: bool = False,
                 unknown_side: str = "carry", desk: Desk | None = None):
        self.spark = spark
        self.desk = desk or Desk(spark, root, as_of)
        self.book = self.desk.intraday_book(
            by_fund=by_fund, include_stock=include_stock, exact_strike=exact_strike, unknown_side=unknown_side
        )

    def rejected_trades(self) -> DataFrame:
        """Trade lines with no resolvable sign, and lines without a ticker."""
        lines = self.book.positions
        return lines.filter(F.col("sign").isNull() & F.col("symbol").isNotNull()).select(
            "book", "snapshot_date", "source_file", "symbol", "row_no", "fund", "quantity",
            F.lit("no_direction").alias("reason"),
        )

    def run(self, out: str, highlight: bool = False) -> DataFrame:
        write_book(self.book, self.desk, out, highlight)
        self.rejected_trades().write.mode("overwrite").parquet(f"{out}/rejected_trades")
        return self.spark.read.parquet(f"{out}/exposure")


def holdings_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Daily holdings run; stores its tables and returns the exposure."""
    out = run_dir(spark, "holdings_report_run")
    exposure = HoldingsReportRun(spark, root).run(out)
    return exposure.select("source_file", *EXPOSURE_COLUMNS)


def intraday_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Intraday run; stores its tables and returns the exposure."""
    out = run_dir(spark, "intraday_report_run")
    return IntradayReportRun(spark, root).run(out).select(*EXPOSURE_COLUMNS)


def csv_folder_report(spark: SparkSession, root: str, folder: str, out: str | None = None) -> DataFrame:
    """Both exposure reports of a folder of dated CSV files (``folder``), priced
    with the landed responses below ``root``.

    The files are read once.  Below ``out``, each book's option, stock and cash
    tables are stored with the lines and options left out, and why."""
    out = out or run_dir(spark, "csv_folder_report")
    desk = Desk(spark, root, landed=Landed(spark, root, **archive.land_csv_folder(spark, folder, f"{out}/landed")))
    holdings = HoldingsReportRun(spark, root, desk=desk).run(f"{out}/holdings")
    intraday = IntradayReportRun(spark, root, desk=desk).run(f"{out}/intraday")
    return holdings.unionByName(intraday).select("book", "source_file", *EXPOSURE_COLUMNS)


def report_html(spark: SparkSession, root: str) -> DataFrame:
    """HTML lines of every portfolio's four tables (exposure, options, stock,
    cash): the newest intraday file and each latest holdings file, with the
    highlight rules on.  Both books are stored first, so each table is built
    from stored rows."""
    out = run_dir(spark, "report_html")
    desk = Desk(spark, root)
    write_book(IntradayReportRun(spark, root, desk=desk).book, desk, f"{out}/intraday", highlight=True)
    write_book(HoldingsReportRun(spark, root, desk=desk).book, desk, f"{out}/holdings", highlight=True)
    lines = spark.read.parquet(f"{out}/intraday/html_lines").unionByName(
        spark.read.parquet(f"{out}/holdings/html_lines")
    )
    return lines.select("book", "source_file", "section", "part", "row_order", "html")


def daily_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily document: the intraday section, then every holdings file;
    written as text in document order and returned as ordered lines."""
    out = run_dir(spark, "daily_report")
    desk = Desk(spark, root)
    write_book(IntradayReportRun(spark, root, desk=desk).book, desk, f"{out}/intraday")
    write_book(HoldingsReportRun(spark, root, desk=desk).book, desk, f"{out}/holdings")
    sections = spark.read.parquet(f"{out}/intraday/html_lines").unionByName(
        spark.read.parquet(f"{out}/holdings/html_lines")
    )
    lines = RD.document_lines(sections)
    RD.write_document(lines, f"{out}/document")
    return lines.select(*RD.DOCUMENT_ORDER, "html")


# ---------------------------------------------------------------- archive-wide exposure
EXPOSURE_HISTORY_KEY = ("snapshot_date", "source_file", "underlying", "fund")


def exposure_for_days(holding_rows: DataFrame, chain_responses: DataFrame, days: list | None = None) -> DataFrame:
    """Greek exposure of every snapshot day's holdings files, each day priced
    with its own chains (as_of = snapshot_date)."""
    rows = holding_rows if days is None else holding_rows.filter(F.col("snapshot_date").isin(days))
    chains = chain_responses if days is None else chain_responses.filter(F.col("as_of").isin(days))
    netted = P.net_positions(reported_positions(rows))
    options = C.with_terms(netted.filter(F.col("asset_class") == "OPTION")).filter(
        F.col("expiry") >= F.col("snapshot_date")
    ).withColumn("as_of", F.col("snapshot_date"))
    priced = R.enrich_options(options, R.first_contract(feeds.option_chains(chains))).filter(R.is_priced())
    return X.greek_exposure(priced, keys=EXPOSURE_HISTORY_KEY)


def options_left_out(options: DataFrame, contracts: DataFrame) -> DataFrame:
    """Options (with their terms and ``as_of``) that cannot be priced, with the
    reason: ``bad_expiry`` (date digits that are no date), ``no_quote`` or
    ``null_price``.  Expired options are not among them."""
    bad = options.filter(F.col("expiry").isNull()).withColumn("reason", F.lit("bad_expiry"))
    unpriced = R.unpriced_options(options.filter(F.col("expiry") >= F.col("as_of")), contracts)
    return bad.unionByName(unpriced.select(*bad.columns))


def rejected_history(spark: SparkSession, root: str) -> DataFrame:
    """Options left out of the archive-wide exposure, per snapshot day and
    file, with the reason against the day's own chains.  Together with
    ``exposure_history`` this accounts for every unexpired option of every day."""
    t = Landed(spark, root)
    netted = P.net_positions(reported_positions(t.holding_rows))
    options = C.with_terms(netted.filter(F.col("asset_class") == "OPTION")).withColumn("as_of", F.col("snapshot_date"))
    contracts = R.first_contract(feeds.option_chains(t.chain_responses))
    return options_left_out(options, contracts).select(
        "snapshot_date", "source_file", "fund", "symbol", "quantity", "reason"
    )


def exposure_after_trades(spark: SparkSession, root: str) -> DataFrame:
    """Each fund's exposure as it stands now: the latest holdings plus the
    day's trades.  Options that cannot be priced are stored with the reason."""
    d = Desk(spark, root)
    options = C.with_terms(
        X.book_after_trades(d.latest_lines, d.intraday_positions).filter(F.col("asset_class") == "OPTION")
    ).withColumn("as_of", F.lit(d.as_of))
    out = run_dir(spark, "exposure_after_trades")
    contracts = d.stored_contracts(f"{out}/contracts")
    options_left_out(options, contracts).write.parquet(f"{out}/rejected")
    live = options.filter(F.col("expiry") >= F.col("as_of"))
    return X.exposure_after_trades(R.enrich_options(live, contracts).filter(R.is_priced()))


def broker_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Exposure of the user's own accounts per login, day and underlying.  The
    options that cannot be priced and each day's cash are stored beside it."""
    t = Landed(spark, root)
    accounts = B.daily_accounts(t.broker_accounts)
    positions = feeds.broker_positions(accounts).withColumn("day", F.to_date("fetched_at"))
    options = B.option_terms(positions.filter(F.col("asset_class") == "OPTION"))
    days = F.broadcast(options.select("as_of").distinct())  # the accounts' days, one row each
    contracts = R.first_contract(feeds.option_chains(t.chain_responses.join(days, "as_of", "left_semi")))
    out = run_dir(spark, "broker_report_run")
    contracts.write.parquet(f"{out}/contracts")
    contracts = spark.read.parquet(f"{out}/contracts")
    options_left_out(options, contracts).write.parquet(f"{out}/rejected")
    feeds.account_cash(accounts).select("login_id", F.to_date("fetched_at").alias("day"), "cash_balance").write.parquet(
        f"{out}/cash"
    )
    live = options.filter(F.col("expiry") >= F.col("as_of"))
    priced = R.enrich_options(live, contracts).filter(R.is_priced())
    return B.account_exposure(priced, positions.filter(F.col("asset_class") == "STOCK"))


def exposure_history(spark: SparkSession, root: str, out: str | None = None,
                     batch_days: int = 92) -> DataFrame:
    """Exposure over the whole archive, written per snapshot day; a restart
    skips the days already written, unless their holdings or chains have changed.

    Each batch of ``batch_days`` days is one pass over the landed rows and
    chains of those days; a quarter per batch keeps the number of passes low
    on a first run over a long archive while a stop loses at most one
    quarter's work."""
    out = out or run_dir(spark, "exposure_history")
    t = Landed(spark, root)
    store.incremental_write(
        spark, t.holding_rows, "snapshot_date",
        lambda rows, days: exposure_for_days(rows, t.chain_responses, days),
        f"{out}/exposure", f"{out}/progress", "snapshot_date",
        batch_days=batch_days, also_read=t.chain_responses.withColumn("day", F.col("as_of")),
    )
    schema = exposure_for_days(t.holding_rows, t.chain_responses).schema
    stored = store.Progress(spark, f"{out}/progress").current(f"{out}/exposure", schema, "snapshot_date")
    return stored.select(*EXPOSURE_HISTORY_KEY, *EXPOSURE_COLUMNS[2:])


def lookback_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Weight and quantity look-backs of every fund and symbol, from a stored
    state of their newest lines.

    With a lasting folder ``out``, a later run reads the lines of newly landed
    days only and merges them into the state.  A known day that lands again with
    another number of lines makes the run read all landed days once more; one
    rewritten with as many lines is not noticed.  Until then, days that are no
    longer landed stay in the state.  Each run that finds something new writes a new version
    beside the old ones; the last recorded version counts, so a stopped run
    changes nothing."""
    base = (out or run_dir(spark, "lookback_state")).rstrip("/")
    versions = store.read_table(spark, f"{base}/versions", "version int, folder string, day date, lines long")
    newest = versions.agg(F.max("version")).first()[0] or 0
    recorded = versions.filter(F.col("version") == newest).collect()  # one row for each day
    known = {r["day"]: r["lines"] for r in recorded}
    rows = Landed(spark, root).holding_rows
    landed = {r["snapshot_date"]: r["count"] for r in rows.groupBy("snapshot_date").count().collect()}
    changed = [day for day, lines in landed.items() if known.get(day) != lines]
    folder = recorded[0]["folder"] if recorded else None
    if changed or not recorded:
        whole = not recorded or None in changed or any(day in known for day in changed)
        state = H.newest_lines(HS.typed_holdings(rows if whole else rows.filter(F.col("snapshot_date").isin(changed))))
        if not whole:
            state = H.merged_newest(spark.read.parquet(f"{base}/{folder}"), state)
        folder = f"state-{uuid.uuid4().hex}"
        state.write.parquet(f"{base}/{folder}")
        days = landed if whole else {**known, **landed}
        record = [(newest + 1, folder, day, lines) for day, lines in days.items()]
        spark.createDataFrame(record, versions.schema).coalesce(1).write.mode("append").parquet(f"{base}/versions")
    return H.lookbacks_of_newest(spark.read.parquet(f"{base}/{folder}"))
