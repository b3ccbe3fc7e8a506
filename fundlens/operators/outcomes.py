"""What became of options over the archive: how they ended at expiry, when a
fund rolled them, and how their volatility stood against the past year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import symbols as S
from fundlens.functions import values as V
from fundlens.operators import contracts as C
from fundlens.operators import positions as P
from fundlens.operators import pricing as R
from fundlens.sources import holdings as HS

GAIN = "decimal(38,8)"
YEAR_DAYS = 365


def held_into_expiry(holding_rows: DataFrame, newest_day: dt.date | None) -> DataFrame:
    """``(fund, symbol, expiry, call_put, underlying, strike, quantity)`` of
    options that a fund still listed on its last snapshot day up to their
    expiry, for expiries up to ``newest_day``.

    A snapshot day is that last one when the fund's next day is after the
    expiry, so the lines are filtered against the fund's short calendar before
    copies are removed and lots are summed."""
    lines = HS.typed_holdings(holding_rows, trim_fund=True).filter(F.col("fund").isNotNull())
    by_day = Window.partitionBy("fund").orderBy("snapshot_date")
    calendar = lines.select("fund", "snapshot_date").distinct().withColumn(
        "next_day", F.lead("snapshot_date").over(by_day)
    )
    options = C.with_terms(P.classify_holdings(lines).filter(F.col("asset_class") == "OPTION"))
    ended = options.filter((F.col("expiry") <= F.lit(newest_day)) & (F.col("snapshot_date") <= F.col("expiry")))
    last = ended.join(calendar, ["fund", "snapshot_date"]).filter(
        F.col("next_day").isNull() | (F.col("next_day") > F.col("expiry"))
    )
    terms = ["fund", "symbol", "expiry", "call_put", "underlying", "strike"]
    return HS.distinct_lines(last).groupBy(*terms).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast(V.QTY).alias("quantity")
    )


def expiry_outcomes(held: DataFrame, spots: DataFrame) -> DataFrame:
    """Value at expiry of ``held_into_expiry`` rows, from the underlying's
    latest price requested for that day (``feeds.underlying_prices``).
    ``outcome`` is ``unknown`` without a price."""
    latest = spots.groupBy(F.col("as_of").alias("expiry"), "underlying").agg(
        F.max_by("underlying_price", F.struct("requested_at", "response_id")).alias("spot")
    )
    above = F.col("spot") - F.col("strike")
    inside = F.greatest(F.when(F.col("call_put") == "CALL", above).otherwise(-above), F.lit(0)).cast(V.PRICE)
    valued = held.join(latest, ["expiry", "underlying"], "left").withColumn(
        "intrinsic", F.when(F.col("spot").isNotNull(), inside)
    )
    outcome = F.when(F.col("intrinsic") > 0, "in_the_money").when(F.col("intrinsic") == 0, "worthless").otherwise("unknown")
    return valued.select(
        "fund", "symbol", "expiry", "quantity", "spot", "intrinsic", outcome.alias("outcome"),
        (F.col("intrinsic") * F.col("quantity")).cast(GAIN).alias("value"),
    )


def option_rolls(trade_rows: DataFrame) -> DataFrame:
    """Days on which a fund bought written contracts back (``BC``) and wrote
    others (``SS``) on the same underlying and side.

    A contract counts as closed or opened by its net of the day.  The premium
    is what all the group's writing brought in less what buying back cost.
    Trades are summed per contract before symbols are parsed."""
    lines = trade_rows.select(
        "snapshot_date", "fund", F.col("ticker").alias("symbol"), F.col("type").alias("side"),
        V.quantity(F.col("quantity")).alias("quantity"), V.price(F.col("price")).alias("price"),
    ).filter(
        F.col("side").isin("BC", "SS") & S.is_fund_option(F.col("symbol"))
        & F.col("fund").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull()
    )
    written = F.when(F.col("side") == "SS", F.col("quantity")).otherwise(-F.col("quantity"))
    per_contract = lines.groupBy("snapshot_date", "fund", "symbol").agg(
        F.sum(written).cast(V.QTY).alias("net"), F.sum((written * F.col("price")).cast(GAIN)).alias("premium")
    )
    traded = C.with_terms(per_contract).filter(F.col("expiry").isNotNull())
    net, strike = F.col("net"), F.col("strike")
    closed, opened = F.when(net < 0, -net), F.when(net > 0, net)
    rolls = traded.groupBy("snapshot_date", "fund", "underlying", "call_put").agg(
        F.sum(closed).cast(V.QTY).alias("closed_quantity"),
        F.sum(opened).cast(V.QTY).alias("opened_quantity"),
        F.sum(closed * strike).cast("double").alias("closed_strikes"),
        F.sum(opened * strike).cast("double").alias("opened_strikes"),
        F.min(F.when(net < 0, F.col("expiry"))).alias("from_expiry"),
        F.max(F.when(net > 0, F.col("expiry"))).alias("to_expiry"),
        F.sum("premium").cast(GAIN).alias("net_premium"),
    ).filter(F.col("closed_quantity").isNotNull() & F.col("opened_quantity").isNotNull())
    return rolls.select(
        "snapshot_date", "fund", "underlying", "call_put", "closed_quantity", "opened_quantity",
        (F.col("closed_strikes") / F.col("closed_quantity").cast("double")).alias("from_strike"),
        (F.col("opened_strikes") / F.col("opened_quantity").cast("double")).alias("to_strike"),
        "from_expiry", "to_expiry", "net_premium",
    )


def volatility_rank(contracts: DataFrame, past_days: int = YEAR_DAYS) -> DataFrame:
    """Per pricing day and underlying, the volatility of the contract nearest
    the money, and the share of the underlying's days in the ``past_days``
    before on which it was lower (null without such a day).

    ``contracts`` are ``first_contract`` rows.  The window holds one value per
    day, so at most ``past_days`` of them."""
    quoted = contracts.filter(F.col("underlying_price").isNotNull() & (F.col("volatility") > 0))
    nearness = F.struct(F.abs(F.col("strike") - F.col("underlying_price")), "expiry", "strike", "call_put")
    daily = quoted.groupBy("as_of", "underlying").agg(F.min_by("volatility", nearness).alias("volatility"))
    year = Window.partitionBy("underlying").orderBy(F.unix_date("as_of")).rangeBetween(-past_days, -1)
    ranked = daily.withColumn("past", F.collect_list("volatility").over(year))
    lower = F.size(F.filter("past", lambda v: v < F.col("volatility")))
    return ranked.select(
        "as_of", "underlying", "volatility", F.size("past").cast("bigint").alias("past_days"),
        F.when(F.size("past") > 0, lower / F.size("past")).alias("volatility_rank"),
    )


def gain_attribution(holding_rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """What each held option gained by the next snapshot day, and the parts of it
    that the underlying's move, time and volatility explain.

    Options need a price on both days.  The Greeks are those of the first day,
    and a part with a missing input is null."""
    lines = HS.holdings_history(holding_rows).withColumn("fund", F.trim("fund")).filter(F.col("fund").isNotNull())
    options = lines.filter(S.classify_holding_symbol(F.col("symbol")) == "OPTION")
    held = options.groupBy("snapshot_date", "fund", "symbol").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    # one row per snapshot day, so a single window task holds no more than the calendar
    days = holding_rows.select("snapshot_date").distinct().withColumn(
        "next_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    )
    terms = ["underlying", "expiry", "call_put", "strike"]
    quoted = contracts.filter(R.is_priced()).withColumn("price", R.mid_price())
    first = quoted.withColumnRenamed("as_of", "snapshot_date")
    then = quoted.select(
        F.col("as_of").alias("next_date"), *terms,
        *[F.col(c).alias(f"next_{c}") for c in ("price", "underlying_price", "volatility")],
    )
    both = C.with_terms(held.join(days, "snapshot_date")).join(first, ["snapshot_date", *terms]).join(then, ["next_date", *terms])
    number = lambda name: F.col(name).cast("double")
    step = lambda name: number(f"next_{name}") - number(name)
    quantity, move = number("quantity"), step("underlying_price")
    return both.select(
        "snapshot_date", "fund", "symbol", "next_date", F.col("quantity").cast(V.QTY).alias("quantity"),
        (quantity * step("price")).alias("gain"),
        (quantity * number("delta") * move).alias("delta_part"),
        (quantity * number("gamma") * move * move / 2).alias("gamma_part"),
        (quantity * number("theta") * F.datediff("next_date", "snapshot_date")).alias("theta_part"),
        (quantity * number("vega") * step("volatility")).alias("vega_part"),
    )
