"""Coverage of the landed market data: which pricing keys a report cannot
price, and which it prices only thanks to responses that landed late.

Both checks work on the contract rows of ``option_chains`` and on the
requests themselves, so missing or late market data shows before a report
run silently drops or re-prices positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import values as V
from fundlens.operators import pricing as R
from fundlens.sources import feeds

REQUEST_KEY = ["as_of", "underlying", "contract_type", "strike_text", "expiry"]


def chosen_responses(chains: DataFrame) -> DataFrame:
    """Per pricing key, the response ``first_contract`` prices it with, and
    when that response was requested."""
    keyed = chains.filter(
        F.col("expiry").isNotNull() & F.col("strike").isNotNull() & F.col("underlying").isNotNull()
    )
    pick = F.min_by(F.struct("response_id", "requested_at"), F.struct(*R.PICK_ORDER))
    return keyed.groupBy(*R.CHAIN_KEY).agg(pick.alias("c")).select(*R.CHAIN_KEY, "c.response_id", "c.requested_at")


def late_chain_responses(chains: DataFrame) -> DataFrame:
    """Pricing keys whose chosen contract comes from a response requested
    after its pricing day: a run on the day itself could not have priced
    them, and a rerun later prices them differently.  ``days_late`` counts
    calendar days from the pricing day to the request."""
    chosen = chosen_responses(chains)
    late = F.to_date("requested_at") > F.col("as_of")
    return chosen.filter(late).select(
        *R.CHAIN_KEY, "response_id", "requested_at",
        F.datediff(F.to_date("requested_at"), F.col("as_of")).alias("days_late"),
    )


def chain_coverage(chain_responses: DataFrame) -> DataFrame:
    """Requested chain keys that no landed response lets the report price.

    A request key is (pricing day, underlying, side, strike text, expiry);
    it is covered when ``first_contract`` has a contract for the same pricing
    key.  Uncovered keys carry how often they were requested, how many of
    those responses were usable, and ``reason``: ``failed`` when no response
    was usable (failed status, no body, unreadable body), ``not_listed`` when
    usable responses list no contract at that expiry and strike.
    """
    requests = feeds.response_outcomes(
        chain_responses, feeds.CHAIN_BODY_SCHEMA,
        keep=["as_of", "symbol", "contract_type", "strike_text", "from_date", "requested_at"],
    ).withColumnRenamed("symbol", "underlying").withColumnRenamed("from_date", "expiry")
    per_key = requests.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("reason").isNull(), F.lit(1)).otherwise(F.lit(0))).alias("usable_responses"),
        F.min("requested_at").alias("first_requested_at"),
    )
    priced = R.first_contract(feeds.option_chains(chain_responses)).select(
        "as_of", "underlying", "expiry", F.col("call_put").alias("contract_type"), "strike"
    )
    keyed = per_key.withColumn("strike", F.col("strike_text").try_cast(V.PRICE))
    missing = keyed.join(priced, ["as_of", "underlying", "expiry", "contract_type", "strike"], "left_anti")
    return missing.select(
        *REQUEST_KEY, "requests", "usable_responses", "first_requested_at",
        F.when(F.col("usable_responses") == 0, F.lit("failed")).otherwise(F.lit("not_listed")).alias("reason"),
    )
