"""Named jobs over a folder of landed tables.

Each job takes ``(spark, root)``: ``root`` holds the landed tables as
``<name>.parquet``.  Jobs return a DataFrame with a fixed column order; the
ones that store tables write below ``spark.checkpoint.dir`` and return what
they wrote, read back.

Jobs on the latest holdings take ``as_of``, the day they are priced on (the
newest snapshot day by default), and ``by_fund``, which nets each fund's
positions apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions import symbols as S
from fundlens.functions import values as V
from fundlens.operators import audits as A
from fundlens.operators import contracts as C
from fundlens.operators import coverage as CV
from fundlens.operators import crosswalks as W
from fundlens.operators import earnings as E
from fundlens.operators import exposure as X
from fundlens.operators import history as H
from fundlens.operators import ledger as L
from fundlens.operators import outcomes as O
from fundlens.operators import positions as P
from fundlens.operators import pricing as R
from fundlens.operators import reports as T
from fundlens.plans.desk import Desk
from fundlens.sources import feeds
from fundlens.sources import holdings as HS
from fundlens.sources import pages as PG
from fundlens.sources import trades as TS
from fundlens.sources.tables import Landed


# ---------------------------------------------------------------- snapshots
def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest folder day over holdings and trades, shared by both books."""
    t = Landed(spark, root)
    return HS.latest_snapshot(t.holding_rows, t.trade_rows)


def latest_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed holdings lines of the newest snapshot day."""
    return Desk(spark, root).latest_lines.select(*HS.HOLDING_COLUMNS)


def holdings_history(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed holdings lines of every snapshot day."""
    return HS.holdings_history(Landed(spark, root).holding_rows)


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file with its folder day, kind and line count."""
    t = Landed(spark, root)
    return A.snapshot_catalog(t.holding_rows, t.trade_rows)


# ---------------------------------------------------------------- trades
def drop_blank_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trade lines with at least one file field present."""
    return TS.drop_blank_trades(Landed(spark, root).trade_rows).select(
        "snapshot_date", "source_file", "row_no", "fund", "ticker", "type", "quantity"
    )


def intraday_trades(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the newest day's intraday file, quantity typed."""
    d = Desk(spark, root)
    return TS.intraday_trades(d.landed.trade_rows, d.latest_day)


def classify_trades(spark: SparkSession, root: str) -> DataFrame:
    """Newest intraday lines classified OPTION or STOCK with weight 0."""
    lines = Desk(spark, root).intraday_lines
    return lines.select(
        "row_no", "fund", "symbol",
        S.classify_trade_symbol(F.col("symbol")).alias("asset_class"),
        "quantity", F.lit(0).cast(V.PRICE).alias("weight"),
    )


def _all_trade_lines(spark: SparkSession, root: str) -> DataFrame:
    return TS.drop_blank_trades(Landed(spark, root).trade_rows).select(
        "snapshot_date", "source_file", "row_no", "fund",
        F.col("ticker").alias("symbol"), F.col("type").alias("side"),
        V.quantity(F.col("quantity")).alias("quantity"),
    )


def signed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Sign of every non-blank trade line from its own side code only."""
    return P.signed_trades(_all_trade_lines(spark, root)).select(
        "snapshot_date", "row_no", "side", "sign", "signed_quantity"
    )


def carry_direction(spark: SparkSession, root: str) -> DataFrame:
    """Sign of every non-blank trade line, unknown codes inheriting the
    nearest earlier known sign in the same file."""
    return P.carry_direction(_all_trade_lines(spark, root)).select(
        "snapshot_date", "row_no", "side", "sign", "signed_quantity"
    )


def multi_fund_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols several funds traded in the newest intraday file."""
    return A.multi_fund_symbols(Desk(spark, root).intraday_lines).select("symbol", "funds", "first_fund")


# ---------------------------------------------------------------- positions
def classify_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Latest holdings lines classified CASH, OPTION or STOCK."""
    return P.classify_holdings(Desk(spark, root).latest_lines).select(
        "source_file", "row_no", "fund", "symbol", "asset_class", "quantity", "weight"
    )


def net_positions(spark: SparkSession, root: str) -> DataFrame:
    """Both books netted per file, symbol and class."""
    d = Desk(spark, root)
    netted = P.net_positions(d.latest_positions).unionByName(P.net_positions(d.intraday_positions))
    return netted.select("book", "source_file", "symbol", "asset_class", "fund", "weight", "quantity", "first_row_no")


def contract_master(spark: SparkSession, root: str) -> DataFrame:
    """Terms of every distinct fund option symbol in holdings and trades."""
    t = Landed(spark, root)
    symbols = t.holding_rows.select(F.col("stock_ticker").alias("symbol")).unionByName(
        t.trade_rows.select(F.col("ticker").alias("symbol"))
    )
    return C.contract_master(symbols)


def unexpired_positions(spark: SparkSession, root: str,
                        as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """Latest netted holdings without options that expired before as_of."""
    b = Desk(spark, root, as_of).holdings_book(by_fund=by_fund)
    return b.unexpired.select("source_file", "symbol", "asset_class", "fund", "expiry", "quantity")


def strike_cut_audit(spark: SparkSession, root: str) -> DataFrame:
    """Latest options whose cut strike differs from the exact strike."""
    return C.strike_cut_audit(Desk(spark, root).holdings_book().netted)


def strike_cut_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Greek exposure per file, underlying and fund of the latest options
    whose one-decimal cut strike differs from the written strike, priced at
    the written strike: what the daily report misses or misprices."""
    t = Landed(spark, root)
    responses = t.chain_responses.unionByName(t.exact_strike_responses)
    priced = Desk(spark, root, landed=Landed(spark, root, chain_responses=responses)).holdings_book(exact_strike=True).priced
    return X.greek_exposure(priced.filter(F.col("strike_cut") != F.col("strike"))).select(
        "source_file", "underlying", "fund", "delta", "gamma", "vega", "theta", "covered_call_capacity"
    )


def chain_request_manifest(spark: SparkSession, root: str, exact_strike: bool = False) -> DataFrame:
    """The chain requests both books need; with ``exact_strike`` the strikes
    written in the symbols, as books priced that way look them up."""
    d = Desk(spark, root)
    unexpired = d.holdings_book(exact_strike=exact_strike).unexpired.unionByName(
        d.intraday_book(exact_strike=exact_strike).unexpired, allowMissingColumns=True
    )
    return C.chain_request_manifest(unexpired)


# ---------------------------------------------------------------- market data
def option_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every listed contract of the usable chain responses."""
    return feeds.option_chains(Landed(spark, root).chain_responses).select(*feeds.CHAIN_COLUMNS)


def first_contract(spark: SparkSession, root: str) -> DataFrame:
    """The contract each pricing key is priced with."""
    return R.first_contract(feeds.option_chains(Landed(spark, root).chain_responses)).select(
        *R.CHAIN_KEY, "response_id", *R.VENDOR_FIELDS
    )


def late_chain_responses(spark: SparkSession, root: str) -> DataFrame:
    """Pricing keys priced from a chain response that landed after the pricing day."""
    return CV.late_chain_responses(feeds.option_chains(Landed(spark, root).chain_responses))


def chain_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Requested chain keys that no landed response can price, with why."""
    return CV.chain_coverage(Landed(spark, root).chain_responses)


def earnings_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar entry of the usable earnings responses."""
    return feeds.earnings_calendar(Landed(spark, root).earnings_responses)


def earnings_pick(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Each underlying's chosen earnings date for the pricing day."""
    d = Desk(spark, root, as_of)
    return E.earnings_pick(d.landed.earnings_responses, d.as_of)


def days_to_earnings(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Days to earnings of every option underlying in the latest holdings."""
    return Desk(spark, root, as_of).holdings_book().earnings_days


def quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol of the usable quote responses with its quote fields."""
    return feeds.quotes(Landed(spark, root).quote_responses).select("response_id", "quote_symbol", "quote")


def position_quotes(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Latest netted positions with their newest quote."""
    d = Desk(spark, root, as_of)
    flat = feeds.quotes(d.landed.quote_responses)
    return W.position_quotes(d.holdings_book().netted, flat, d.as_of).select(
        "source_file", "symbol", "quote_symbol", "quote"
    )


# ---------------------------------------------------------------- pricing
def enrich_options(spark: SparkSession, root: str,
                   as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """Unexpired latest options with their contract's vendor fields."""
    b = Desk(spark, root, as_of).holdings_book(by_fund=by_fund)
    return b.enriched.select(
        "source_file", "symbol", "fund", "underlying", "expiry", "call_put", "strike", "quantity",
        *R.VENDOR_FIELDS,
    )


def option_valuation(spark: SparkSession, root: str,
                     as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """Mid price, intrinsic and extrinsic value of each priced latest option."""
    b = Desk(spark, root, as_of).holdings_book(by_fund=by_fund)
    return b.priced.select("source_file", "symbol", "underlying", "strike", "price", "intrinsic", "extrinsic")


def action_flags(spark: SparkSession, root: str, as_of: dt.date | None = None, by_fund: bool = False,
                 near_expiry_days: int = R.NEAR_EXPIRY_DAYS,
                 low_extrinsic_share: str = R.LOW_EXTRINSIC_SHARE) -> DataFrame:
    """In-the-money flag and action flag of each priced latest option, with the
    thresholds of the two rules as settings."""
    valued = R.option_valuation(Desk(spark, root, as_of).holdings_book(by_fund=by_fund).enriched)
    return R.action_flags(valued, near_expiry_days, low_extrinsic_share).select(
        "source_file", "symbol", "itm", "days_to_expiry", "extrinsic", "action_needed"
    )


def rejected_positions(spark: SparkSession, root: str,
                       as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """Latest holdings positions the report leaves out, with a reason."""
    return Desk(spark, root, as_of).holdings_book(by_fund=by_fund).rejected.select("source_file", "symbol", "row_no", "fund", "reason")


def nearest_listed_contract(spark: SparkSession, root: str,
                            as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """The listed strikes around each latest option without a quote, and the
    delta they suggest."""
    b = Desk(spark, root, as_of).holdings_book(by_fund=by_fund)
    live = b.unexpired.filter(F.col("asset_class") == "OPTION").withColumn("as_of", F.lit(b.as_of))
    unquoted = live.join(b.contracts, R.CHAIN_KEY, "left_anti").select(
        *R.CHAIN_KEY, "source_file", "symbol", "fund", "quantity"
    )
    return R.nearest_listed_contracts(unquoted, b.contracts).select(
        "source_file", "symbol", "fund", "underlying", "expiry", "call_put", "strike", "quantity",
        "below_strike", "below_delta", "above_strike", "above_delta", "estimated_delta",
    )


def unpriced_exposure_by_fund(spark: SparkSession, root: str,
                              as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """Rejected latest options per fund and reason."""
    return A.unpriced_exposure_by_fund(Desk(spark, root, as_of).holdings_book(by_fund=by_fund).rejected).select(
        "fund", "reason", "positions", "quantity"
    )


# ---------------------------------------------------------------- history
def weight_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Weight 1, 2 and 5 observations back for every fund and symbol."""
    h = HS.typed_holdings(Landed(spark, root).holding_rows)
    return H.lookbacks(h, {"weight": "weight"}).select("fund", "symbol", "weight_1", "weight_2", "weight_5")


def quantity_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Quantity 1, 2 and 5 observations back for every fund and symbol."""
    h = HS.typed_holdings(Landed(spark, root).holding_rows)
    return H.lookbacks(h, {"quantity": "quantity"}).select(
        "fund", "symbol", "quantity_1", "quantity_2", "quantity_5"
    )


def position_history(spark: SparkSession, root: str) -> DataFrame:
    """Latest option and cash positions with weight and quantity look-backs."""
    d = Desk(spark, root)
    b = d.holdings_book()
    positions = b.netted.filter(F.col("asset_class").isin("OPTION", "CASH"))
    return H.position_history(positions, d.lookback_table).select(
        "source_file", "symbol", "fund", *H.LOOKBACK_COLUMNS
    )


def weight_drift(spark: SparkSession, root: str) -> DataFrame:
    """Latest option and cash positions whose weight moved over five observations."""
    d = Desk(spark, root)
    b = d.holdings_book()
    positions = b.netted.filter(F.col("asset_class").isin("OPTION", "CASH"))
    return T.weight_drift(H.position_history(positions, d.lookback_table)).select(
        "source_file", "symbol", "fund", "weight", "weight_5", "drift"
    )


def stale_holdings_files(spark: SparkSession, root: str) -> DataFrame:
    """Holdings files that repeat an earlier file's holding date."""
    h = HS.typed_holdings(Landed(spark, root).holding_rows)
    return A.stale_holdings_files(h).select("snapshot_date", "source_file", "file_date", "previous_file_date")


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Quantity changes per fund and symbol between consecutive snapshot days."""
    return A.position_changes(HS.holdings_history(Landed(spark, root).holding_rows))


def fund_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Active funds missing from the latest snapshot."""
    d = Desk(spark, root)
    return A.fund_coverage_gaps(d.landed.fund_roster, d.landed.holding_rows, d.latest_day).select(
        "fund", "last_seen"
    )


def expiry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How the options that funds held into expiry ended, and at what value."""
    t = Landed(spark, root)
    held = O.held_into_expiry(t.holding_rows, HS.latest_snapshot_date(t.holding_rows))
    return O.expiry_outcomes(held, feeds.underlying_prices(t.chain_responses))


def gain_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Why held options gained or lost by the next snapshot day."""
    t = Landed(spark, root)
    return O.gain_attribution(t.holding_rows, R.first_contract(feeds.option_chains(t.chain_responses)))


def option_rolls(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a fund replaced written options by others."""
    return O.option_rolls(Landed(spark, root).trade_rows)


def volatility_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each underlying's option volatility against its own past year."""
    return O.volatility_rank(R.first_contract(feeds.option_chains(Landed(spark, root).chain_responses)))


def realized_trade_gains(spark: SparkSession, root: str) -> DataFrame:
    """Realised gain and open quantity per fund and instrument, first in, first out."""
    return L.realized_gains(L.archive_trades(Landed(spark, root).trade_rows))


def trade_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Whether each fund's trades explain how its holdings changed."""
    t = Landed(spark, root)
    return L.reconcile_trades(t.holding_rows, L.archive_trades(t.trade_rows))


def holding_spells(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken periods in which a fund held an instrument."""
    return L.holding_spells(Landed(spark, root).holding_rows)


# ---------------------------------------------------------------- exposure and reports
def greek_exposure(spark: SparkSession, root: str, as_of: dt.date | None = None, by_fund: bool = False,
                   include_stock: bool = False) -> DataFrame:
    """Greek exposure of the latest holdings per file, underlying and fund."""
    return Desk(spark, root, as_of).holdings_book(by_fund=by_fund, include_stock=include_stock).exposure.select(
        "source_file", "underlying", "fund", "delta", "gamma", "vega", "theta"
    )


def covered_call_capacity(spark: SparkSession, root: str, as_of: dt.date | None = None, by_fund: bool = False,
                          include_stock: bool = False) -> DataFrame:
    """Covered-call capacity of the latest holdings per file, underlying and fund."""
    return Desk(spark, root, as_of).holdings_book(by_fund=by_fund, include_stock=include_stock).exposure.select(
        "source_file", "underlying", "fund", "covered_call_capacity"
    )


def exposure_by_underlying(spark: SparkSession, root: str,
                           as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """Latest Greek exposure per underlying over all funds and files."""
    return X.exposure_by_underlying(Desk(spark, root, as_of).holdings_book(by_fund=by_fund).priced).select(
        "underlying", "funds", "delta", "gamma", "vega", "theta", "covered_call_capacity"
    )


def exposure_rollup(spark: SparkSession, root: str,
                    as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """Latest option exposure in money per fund and underlying, with all totals."""
    return X.exposure_rollup(Desk(spark, root, as_of).holdings_book(by_fund=by_fund).priced)


def combined_book(spark: SparkSession, root: str,
                  as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """Priced options and netted stock of the latest holdings stacked."""
    b = Desk(spark, root, as_of).holdings_book(by_fund=by_fund)
    return X.combined_book(b.priced, b.netted.filter(F.col("asset_class") == "STOCK")).select(
        "source_file", "symbol", "underlying", "fund", "call_put", "quantity", "delta", "gamma", "theta", "vega"
    )


def option_report(spark: SparkSession, root: str,
                  as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """The option table of the latest holdings."""
    return Desk(spark, root, as_of).holdings_book(by_fund=by_fund).option_rows.select(*T.OPTION_REPORT_COLUMNS)


def ordered_option_report(spark: SparkSession, root: str,
                          as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """Option table rows numbered in report order per file.

    The unnumbered rows (one day's priced options) are checkpointed to the
    shared folder first, so the block sizes and the numbered rows both read
    stored rows instead of netting and pricing the day twice."""
    from fundlens.session import shared_dir

    shared_dir(spark)
    shown = ["option_symbol", "fund", "underlying", "days_to_expiry"]
    rows = Desk(spark, root, as_of).holdings_book(by_fund=by_fund).option_rows.select(
        *T.PORTFOLIO, *shown, "first_row_no"
    ).checkpoint(eager=True)
    return T.ordered_option_report(rows).select("source_file", *shown, "report_order")


def stock_report(spark: SparkSession, root: str, as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """The stock table of the latest holdings."""
    return Desk(spark, root, as_of).holdings_book(by_fund=by_fund).stock_report.select(
        "source_file", "symbol", "fund", "weight", "quantity", "delta", "unit", "call_put"
    )


def cash_report(spark: SparkSession, root: str, as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """The cash table of the latest holdings."""
    d = Desk(spark, root, as_of)
    cash = d.holdings_book(by_fund=by_fund).netted.filter(F.col("asset_class") == "CASH")
    return T.cash_report(H.position_history(cash, d.lookbacks_of("CASH"))).select(
        "source_file", "symbol", "fund", "weight", "weight_1", "weight_2", "weight_5", "quantity"
    )


def report_highlights(spark: SparkSession, root: str,
                      as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """Option table rows marked by the three highlight rules."""
    return T.report_highlights(Desk(spark, root, as_of).holdings_book(by_fund=by_fund).option_rows).select(
        "source_file", "option_symbol", "hl_itm", "hl_expiry", "hl_earnings"
    )


def action_watchlist(spark: SparkSession, root: str,
                     as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """Latest priced options that need action, across all funds."""
    return T.action_watchlist(Desk(spark, root, as_of).holdings_book(by_fund=by_fund).option_rows).select(
        "source_file", "option_symbol", "fund", "underlying", "quantity", "extrinsic",
        "days_to_expiry", "days_to_earnings", "rule",
    )


def earnings_before_expiry(spark: SparkSession, root: str,
                           as_of: dt.date | None = None, by_fund: bool = False) -> DataFrame:
    """Latest priced options with earnings on or before expiry."""
    return T.earnings_before_expiry(Desk(spark, root, as_of).holdings_book(by_fund=by_fund).option_rows).select(
        "source_file", "option_symbol", "fund", "days_to_expiry", "days_to_earnings"
    )


# ---------------------------------------------------------------- broker
def broker_positions(spark: SparkSession, root: str) -> DataFrame:
    """Options and equities of every broker account snapshot."""
    return feeds.broker_positions(Landed(spark, root).broker_accounts).select(
        "fetch_id", "position_no", "login_id", "account_hash", "symbol", "asset_class", "quantity", "weight"
    )


def broker_book(spark: SparkSession, root: str) -> DataFrame:
    """Per login, the first account's positions plus its cash row."""
    from fundlens.operators.broker import broker_book as build

    return build(Landed(spark, root).broker_accounts)


def _broker_option_symbols(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    held = feeds.broker_positions(t.broker_accounts).filter(F.col("asset_class") == "OPTION").select("broker_symbol")
    asked = t.quote_responses.filter(F.col("asset_type") == "OPTION").select(
        F.col("request_symbol").alias("broker_symbol")
    )
    return held.unionByName(asked)


def unified_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Broker option symbols with their unified form."""
    return W.unified_symbols(_broker_option_symbols(spark, root))


def broker_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Unified option symbols with their broker form."""
    return W.broker_symbols(W.unified_symbols(_broker_option_symbols(spark, root)))


# ---------------------------------------------------------------- crawl
def fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every crawled response marked usable or failed."""
    return PG.fetch_audit(Landed(spark, root).site_pages)


def fund_page_manifest(spark: SparkSession, root: str, host: str = PG.SITE_HOST,
                       fund_path: str = PG.FUND_PAGE_PATH) -> DataFrame:
    """The pages a download run fetches."""
    return PG.fund_page_manifest(Landed(spark, root).fund_roster, host, fund_path)


def holdings_links(spark: SparkSession, root: str) -> DataFrame:
    """Holdings download links found on the fund pages."""
    return PG.holdings_links(Landed(spark, root).site_pages).select("fetch_id", "link_no", "fund", "url", "file_name")


def redirect_targets(spark: SparkSession, root: str) -> DataFrame:
    """The intraday file target of each intraday page."""
    return PG.redirect_targets(Landed(spark, root).site_pages).select("fetch_id", "target_url", "reason")


# ---------------------------------------------------------------- stored tables
def holdings_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type every landed holdings day into the archive table and return it.
    With a lasting folder ``out``, only new and changed days are written, and a
    stopped run resumes at the first unwritten day."""
    from fundlens.session import run_dir
    from fundlens.sources.ingest import HoldingsArchive

    archive = HoldingsArchive(spark, out or run_dir(spark, "holdings_ingest"))
    archive.refresh(Landed(spark, root).holding_rows, batch_days=92)
    return archive.table().select(*HS.HOLDING_COLUMNS, "valid")


def incremental_archive_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the typed holdings archive up to date a batch of days at a time."""
    from fundlens.session import run_dir
    from fundlens.sources.ingest import HoldingsArchive

    archive = HoldingsArchive(spark, out or run_dir(spark, "incremental_archive_refresh"))
    archive.refresh(Landed(spark, root).holding_rows)
    return archive.table().select(*HS.HOLDING_COLUMNS, "valid")


def trades_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type every landed intraday line into the trades table and return it."""
    from fundlens.session import run_dir
    from fundlens.sources.ingest import TradesArchive

    archive = TradesArchive(spark, out or run_dir(spark, "trades_ingest"))
    archive.ingest(Landed(spark, root).trade_rows)
    return archive.table().select(*TS.TRADE_COLUMNS)


def market_data_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten every landed chain response into the chains table and return it."""
    from fundlens.session import run_dir
    from fundlens.sources.ingest import ChainArchive

    archive = ChainArchive(spark, out or run_dir(spark, "market_data_ingest"))
    archive.ingest(Landed(spark, root).chain_responses)
    return archive.table().select(*feeds.CHAIN_COLUMNS)


def snapshot_download_run(spark: SparkSession, root: str) -> DataFrame:
    """The files each day's download saves, with the status of each fund's file.

    Stored beside the day's manifest: failed fetches, usable pages without a
    link or target, and roster funds whose page was not fetched that day."""
    from fundlens.session import run_dir
    from fundlens.sources import store

    out = run_dir(spark, "snapshot_download_run")
    t = Landed(spark, root)
    pages = t.site_pages.withColumn("fetch_day", F.to_date("fetched_at"))
    found, targets = PG.holdings_links(pages), PG.redirect_targets(pages)
    fetch_day = F.to_date("fetched_at").alias("fetch_day")
    links = found.select(fetch_day, "fund", F.lit("holdings").alias("kind"), "url", "file_name")
    intraday = targets.filter(F.col("target_url").isNotNull()).select(
        fetch_day, F.lit(None).cast("string").alias("fund"),
        F.lit("intraday").alias("kind"), F.col("target_url").alias("url"), F.lit(None).cast("string").alias("file_name"),
    )
    files = pages.filter(F.col("kind") == "holdings_csv").groupBy("fetch_day", "fund").agg(
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("file_status")
    )
    manifest = links.unionByName(intraday).dropDuplicates(["fetch_day", "fund", "kind", "url"])
    manifest = manifest.join(files, ["fetch_day", "fund"], "left")
    store.write_days(manifest, f"{out}/manifest", "fetch_day")

    pages.filter(~F.col("status").eqNullSafe(200)).select("fetch_day", "fetch_id", "fund", "kind", "url", "status").write.parquet(
        f"{out}/failed_fetches"
    )
    fund_pages = pages.filter(F.col("kind") == "fund_page")
    linkless = fund_pages.filter(F.col("status") == 200).join(found.select("fetch_id"), "fetch_id", "left_anti")
    linkless.select("fetch_id", fetch_day, F.lit("no_link").alias("reason")).unionByName(
        targets.filter(F.col("reason").isNotNull()).select("fetch_id", fetch_day, "reason")
    ).write.parquet(f"{out}/rejected_pages")
    days = [row["fetch_day"] for row in pages.select("fetch_day").dropna().distinct().collect()]
    if days:
        t.fund_roster.select("fund", F.explode(F.array(*map(F.lit, days))).alias("fetch_day")).join(
            fund_pages, ["fund", "fetch_day"], "left_anti"
        ).write.parquet(f"{out}/funds_without_page")
    return store.read_table(spark, f"{out}/manifest", manifest.schema).select("fetch_day", "fund", "kind", "url", "file_name", "file_status")
