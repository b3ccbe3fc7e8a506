"""One book run: positions netted, priced, looked back and summed.

``BookRun`` is the daily report's plan for one book (the latest holdings
files, or the newest intraday file).  Each attribute is a lazy DataFrame; the
plan shares the netted and priced positions across the report tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import values as V
from fundlens.operators import contracts as C
from fundlens.operators import earnings as E
from fundlens.operators import exposure as X
from fundlens.operators import history as H
from fundlens.operators import positions as P
from fundlens.operators import pricing as R
from fundlens.operators import reports as T


class BookRun:
    """The report plan of one book.

    positions: position rows (see ``fundlens.operators.positions``).
    contracts: ``first_contract`` rows of the pricing day.
    earnings_responses: landed earnings responses, or None for no earnings.
    lookback_table: ``history_lookbacks`` of the archive, or None when the
    book has no history (the intraday book): every look-back is then 0.
    by_fund: net per fund as well as per symbol (recommended for files
    shared by several funds).
    include_stock: let netted stock count toward delta and covered-call
    capacity.
    exact_strike: price each option at the strike written in its symbol
    instead of the one-decimal cut, so a 12.25 strike is not looked up at
    12.2.
    """

    def __init__(
        self,
        positions: DataFrame,
        contracts: DataFrame,
        as_of: dt.date,
        earnings_responses: DataFrame | None = None,
        lookback_table: DataFrame | None = None,
        by_fund: bool = False,
        include_stock: bool = False,
        exact_strike: bool = False,
    ):
        self.positions = positions
        self.contracts = contracts
        self.as_of = as_of
        self.earnings_responses = earnings_responses
        self.lookback_table = lookback_table
        self.by_fund = by_fund
        self.include_stock = include_stock
        self.exact_strike = exact_strike

    def materialize(self, path: str) -> None:
        """Write the netted and priced positions, the look-back table and the
        earnings days below ``path`` and read them back, so every report table
        starts from stored rows instead of recomputing (and, after a lost
        executor, re-reading) the whole input.  The look-back table is the
        costliest step of a run (a window over the whole archive); stored, it
        is computed once however many tables use it."""
        spark = self.positions.sparkSession

        def stored(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{path}/{name}")
            return spark.read.parquet(f"{path}/{name}")

        self.__dict__["netted"] = stored(self.netted, "netted")
        if self.lookback_table is not None:
            self.lookback_table = stored(self.lookback_table, "lookbacks")
        self.__dict__["earnings_days"] = stored(self.earnings_days, "earnings_days")
        for name in ("unexpired", "enriched", "priced", "option_rows", "option_report", "cash_report",
                     "exposure_input", "exposure", "rejected"):
            self.__dict__.pop(name, None)
        self.__dict__["priced"] = stored(self.priced, "priced")

    @cached_property
    def netted(self) -> DataFrame:
        return P.net_positions(self.positions, self.by_fund)

    @cached_property
    def unexpired(self) -> DataFrame:
        unexpired = C.unexpired_positions(self.netted, self.as_of)
        if self.exact_strike:
            return unexpired.withColumn("strike_cut", F.col("strike")).withColumn("strike", F.col("strike_exact"))
        return unexpired

    @cached_property
    def enriched(self) -> DataFrame:
        return R.enrich_options(self.unexpired, self.contracts, self.as_of)

    @cached_property
    def priced(self) -> DataFrame:
        """Options with price, intrinsic, extrinsic and action flags."""
        return R.action_flags(R.option_valuation(self.enriched))

    @cached_property
    def rejected(self) -> DataFrame:
        lines = self.positions
        if "sign" in lines.columns:
            lines = lines.filter(F.col("sign").isNotNull() | F.col("symbol").isNull())
        return R.rejected_positions(lines, self.netted, self.contracts, self.as_of, self.exact_strike)

    def with_history(self, df: DataFrame) -> DataFrame:
        if self.lookback_table is None:
            out = df
            for name in H.LOOKBACK_COLUMNS:
                dtype = V.PRICE if name.startswith("weight") else V.QTY
                out = out.withColumn(name, F.lit(0).cast(dtype))
            return out
        return H.position_history(df, self.lookback_table)

    @cached_property
    def earnings_days(self) -> DataFrame:
        underlyings = C.with_terms(
            self.positions.filter(F.col("asset_class") == "OPTION")
        ).select("underlying").filter(F.col("underlying").isNotNull())
        if self.earnings_responses is None:
            picks = underlyings.limit(0).select("underlying", F.lit(None).cast("date").alias("earnings_date"))
        else:
            picks = E.earnings_pick(self.earnings_responses, self.as_of)
        return E.days_to_earnings(underlyings, picks, self.as_of)

    @cached_property
    def option_rows(self) -> DataFrame:
        """The option table without its report order, for views that do not
        show it (numbering costs a second pass over the priced options)."""
        return T.option_report(self.with_history(self.priced), self.earnings_days)

    @cached_property
    def option_report(self) -> DataFrame:
        """The option table with ``report_order``."""
        return T.ordered_option_report(self.option_rows)

    @cached_property
    def stock_report(self) -> DataFrame:
        return T.stock_report(self.netted)

    @cached_property
    def cash_report(self) -> DataFrame:
        return T.cash_report(self.with_history(self.netted.filter(F.col("asset_class") == "CASH")))

    @cached_property
    def exposure_input(self) -> DataFrame:
        if self.include_stock:
            # stock counts only beside options: it adds to their groups and forms none
            groups = self.priced.select("book", "snapshot_date", "source_file", F.col("underlying").alias("symbol"), "fund")
            stock = self.netted.filter(F.col("asset_class") == "STOCK")
            return X.combined_book(self.priced, stock.join(groups.distinct(), groups.columns, "left_semi"))
        return self.priced

    @cached_property
    def exposure(self) -> DataFrame:
        return X.greek_exposure(self.exposure_input)
