"""The shared inputs of a monitoring day, resolved once from the landed tables."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import history as H
from fundlens.operators import positions as P
from fundlens.operators import pricing as R
from fundlens.plans.book import BookRun
from fundlens.sources import feeds
from fundlens.sources import holdings as HS
from fundlens.sources import trades as TS
from fundlens.sources.tables import Landed


class Desk:
    """Landed tables below ``root`` and the day's derived inputs.

    ``as_of`` defaults to the newest snapshot day over both books, which is
    also the day whose files are reported.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | None = None,
                 intraday_file: str = TS.INTRADAY_FILE, landed: Landed | None = None):
        self.spark = spark
        self.root = root
        self.landed = landed or Landed(spark, root)
        self._as_of = as_of
        self.intraday_file = intraday_file
        self._contracts_stored = False

    @cached_property
    def latest_day(self) -> dt.date | None:
        return HS.latest_snapshot_date(self.landed.holding_rows, self.landed.trade_rows)

    @property
    def as_of(self) -> dt.date | None:
        return self._as_of or self.latest_day

    # holdings -------------------------------------------------------------
    @cached_property
    def latest_lines(self) -> DataFrame:
        return HS.holdings_on(self.landed.holding_rows, self.latest_day)

    @cached_property
    def latest_positions(self) -> DataFrame:
        return P.holdings_positions(self.latest_lines)

    @cached_property
    def history_lines(self) -> DataFrame:
        """Typed lines of every day, copies included: the look-back ranking
        treats copies of a line as one observation."""
        return HS.typed_holdings(self.landed.holding_rows)

    def lookbacks_of(self, *asset_classes: str) -> DataFrame:
        """Look-backs of the latest positions of these classes."""
        held = self.latest_positions.filter(F.col("asset_class").isin(*asset_classes))
        return H.history_lookbacks(self.history_lines, held)

    @cached_property
    def lookback_table(self) -> DataFrame:
        """Look-backs of the latest options and cash, the classes whose reports show them."""
        return self.lookbacks_of("OPTION", "CASH")

    # intraday -------------------------------------------------------------
    @cached_property
    def intraday_lines(self) -> DataFrame:
        """Non-blank lines of the newest day's intraday file."""
        raw = TS.intraday_lines(self.landed.trade_rows, self.latest_day, self.intraday_file)
        return TS.drop_blank_trades(raw).select(
            "snapshot_date", "source_file", "row_no", "fund",
            F.col("ticker").alias("symbol"), F.col("type").alias("side"),
            F.col("quantity").try_cast("decimal(18,4)").alias("quantity"),
        )

    @cached_property
    def intraday_positions(self) -> DataFrame:
        return P.intraday_positions(self.intraday_lines)

    def intraday_positions_with(self, unknown_side: str = "carry") -> DataFrame:
        if unknown_side == "carry":
            return self.intraday_positions
        return P.intraday_positions(self.intraday_lines, unknown_side=unknown_side)

    # market data ----------------------------------------------------------
    def chains_on(self, day: dt.date | None) -> DataFrame:
        responses = self.landed.chain_responses.filter(F.col("as_of") == F.lit(day))
        return feeds.option_chains(responses)

    @cached_property
    def contracts(self) -> DataFrame:
        return R.first_contract(self.chains_on(self.as_of))

    def stored_contracts(self, path: str) -> DataFrame:
        """``contracts``, written to ``path`` by the first call.  All books and
        reports of a run read them there, so each chain response is parsed once."""
        if not self._contracts_stored:
            self.contracts.write.mode("overwrite").parquet(path)
            self.contracts, self._contracts_stored = self.spark.read.parquet(path), True
        return self.contracts

    # books ----------------------------------------------------------------
    def holdings_book(self, by_fund: bool = False, include_stock: bool = False,
                      exact_strike: bool = False) -> BookRun:
        return BookRun(
            self.latest_positions, self.contracts, self.as_of,
            earnings_responses=self.landed.earnings_responses,
            lookback_table=self.lookback_table,
            by_fund=by_fund, include_stock=include_stock, exact_strike=exact_strike,
        )

    def intraday_book(self, by_fund: bool = False, include_stock: bool = False,
                      exact_strike: bool = False, unknown_side: str = "carry") -> BookRun:
        return BookRun(
            self.intraday_positions_with(unknown_side), self.contracts, self.as_of,
            earnings_responses=self.landed.earnings_responses,
            lookback_table=None,
            by_fund=by_fund, include_stock=include_stock, exact_strike=exact_strike,
        )
