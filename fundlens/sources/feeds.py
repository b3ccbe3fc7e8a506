"""Landed market-data and broker responses, flattened into rows.

Each response is one row holding its request key, HTTP status and JSON body.
Bodies are decoded with ``from_json`` against a fixed schema; a body that does
not decode (truncated, or an error document) is caught through a corrupt-record
column and sent to the audit instead of crashing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions import symbols as S
from fundlens.functions import values as V

CORRUPT = "_corrupt_record"
_JSON_OPTS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}

CHAIN_RESPONSE_SCHEMA = (
    "response_id long, requested_at timestamp, as_of date, symbol string, contract_type string, strike_text string, "
    "from_date date, to_date date, status int, body string"
)
# Fields are read as text and typed one by one: a number that is not one (such
# as "NaN") is null then, and does not make the whole body unreadable.
CONTRACT_SCHEMA = (
    "struct<bid:string, ask:string, last:string, daysToExpiration:string, inTheMoney:string, delta:string, "
    "gamma:string, theta:string, vega:string, openInterest:string, volatility:string>"
)
CHAIN_BODY_SCHEMA = (
    "struct<underlyingPrice:string, "
    f"callExpDateMap:map<string, map<string, array<{CONTRACT_SCHEMA}>>>, "
    f"putExpDateMap:map<string, map<string, array<{CONTRACT_SCHEMA}>>>, "
    f"{CORRUPT}:string>"
)
EARNINGS_BODY_SCHEMA = f"struct<earningsCalendar:array<struct<date:string>>, {CORRUPT}:string>"
QUOTE_BODY_SCHEMA = "map<string, struct<quote:map<string,string>>>"
ACCOUNT_BODY_SCHEMA = (
    "struct<securitiesAccount:struct<positions:array<struct<"
    "instrument:struct<assetType:string, cusip:string, symbol:string>, "
    "longQuantity:decimal(18,4), shortQuantity:decimal(18,4)>>, "
    f"initialBalances:struct<cashBalance:decimal(18,4)>>, {CORRUPT}:string>"
)

CHAIN_COLUMNS = [
    "response_id",
    "as_of",
    "underlying",
    "expiry",
    "call_put",
    "strike",
    "seq",
    "underlying_price",
    "bid",
    "ask",
    "days_to_expiry",
    "in_the_money",
    "delta",
    "gamma",
    "theta",
    "vega",
    "open_interest",
    "volatility",
]


def _decoded(body: Column, schema: str) -> Column:
    return F.from_json(body, schema, _JSON_OPTS)


def _usable(status: Column, parsed: Column) -> Column:
    return (status == 200) & parsed.isNotNull() & parsed[CORRUPT].isNull()


def response_outcomes(responses: DataFrame, schema: str, key: str = "response_id",
                      keep: list[str] | None = None) -> DataFrame:
    """Every response with its status and ``reason``: null when it is usable,
    else ``failed_status``, ``no_body`` or ``unreadable_body``.  One pass over
    the responses; ``keep`` names request columns to carry along."""
    keep = keep or []
    parsed = responses.select(key, *keep, "status", "body", _decoded(F.col("body"), schema).alias("j"))
    reason = (
        F.when(F.col("status") != 200, F.lit("failed_status"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("j").isNull() | F.col("j")[CORRUPT].isNotNull(), F.lit("unreadable_body"))
    )
    return parsed.select(key, *keep, "status", reason.alias("reason"))


def response_audit(responses: DataFrame, schema: str, key: str = "response_id") -> DataFrame:
    """Responses that give no rows: a failed status, no body, or a body that
    does not decode.  One row per response with its status and a reason."""
    return response_outcomes(responses, schema, key).filter(F.col("reason").isNotNull())


def option_chains(chain_responses: DataFrame) -> DataFrame:
    """One row per listed contract of every usable chain response.

    Both sides are exploded in one pass over the decoded body, so each body is
    parsed once: side -> expiry key (``yyyy-MM-dd:days``) -> strike key -> list.
    """
    j = _decoded(F.col("body"), CHAIN_BODY_SCHEMA)
    decoded = chain_responses.filter(F.col("status") == 200).select(
        "response_id", "requested_at", "as_of", F.col("symbol").alias("underlying"), "status", j.alias("j")
    )
    # An unusable body explodes to no rows; testing it inside the generator
    # (not in a filter) keeps the JSON parse to one per response.
    sides = F.when(
        _usable(F.col("status"), F.col("j")),
        F.array(
            F.struct(F.lit("CALL").alias("call_put"), F.col("j.callExpDateMap").alias("m")),
            F.struct(F.lit("PUT").alias("call_put"), F.col("j.putExpDateMap").alias("m")),
        ),
    )
    keep = ["response_id", "requested_at", "as_of", "underlying", F.col("j.underlyingPrice").try_cast(V.PRICE).alias("underlying_price")]
    by_side = decoded.select(*keep, F.explode(sides).alias("side"))
    by_expiry = by_side.select(
        "response_id", "requested_at", "as_of", "underlying", "underlying_price",
        F.col("side.call_put").alias("call_put"),
        F.explode("side.m").alias("expiry_key", "strikes"),
    )
    by_strike = by_expiry.select(
        "response_id", "requested_at", "as_of", "underlying", "underlying_price", "call_put", "expiry_key",
        F.explode("strikes").alias("strike_key", "contracts"),
    )
    listed = by_strike.select(
        "response_id", "requested_at", "as_of", "underlying", "underlying_price", "call_put", "expiry_key",
        "strike_key", F.posexplode("contracts").alias("seq", "c"),
    )
    return listed.select(
        "response_id",
        "as_of",
        "underlying",
        F.call_function("try_to_date", F.substring_index("expiry_key", ":", 1)).alias("expiry"),
        "call_put",
        F.col("strike_key").try_cast(V.PRICE).alias("strike"),
        F.col("seq").cast("int").alias("seq"),
        "underlying_price",
        F.col("c.bid").try_cast(V.PRICE).alias("bid"),
        F.col("c.ask").try_cast(V.PRICE).alias("ask"),
        F.col("c.daysToExpiration").try_cast("int").alias("days_to_expiry"),
        F.col("c.inTheMoney").try_cast("boolean").alias("in_the_money"),
        F.col("c.delta").try_cast(V.PRICE).alias("delta"),
        F.col("c.gamma").try_cast(V.PRICE).alias("gamma"),
        F.col("c.theta").try_cast(V.PRICE).alias("theta"),
        F.col("c.vega").try_cast(V.PRICE).alias("vega"),
        F.col("c.openInterest").try_cast("bigint").alias("open_interest"),
        F.col("c.volatility").try_cast(V.PRICE).alias("volatility"),
        "requested_at",
    )


def underlying_prices(chain_responses: DataFrame) -> DataFrame:
    """The underlying's price in every usable chain response that states one,
    whether or not it lists contracts."""
    decoded = chain_responses.filter(F.col("status") == 200).select(
        "response_id", "requested_at", "as_of", F.col("symbol").alias("underlying"), "status",
        _decoded(F.col("body"), CHAIN_BODY_SCHEMA).alias("j"),
    )
    price = F.when(_usable(F.col("status"), F.col("j")), F.col("j.underlyingPrice").try_cast(V.PRICE))
    return decoded.select("response_id", "requested_at", "as_of", "underlying", price.alias("underlying_price")).filter(
        F.col("underlying_price").isNotNull()
    )


def chain_audit(chain_responses: DataFrame) -> DataFrame:
    return response_audit(chain_responses, CHAIN_BODY_SCHEMA)


def earnings_calendar(earnings_responses: DataFrame) -> DataFrame:
    """One row per calendar entry of every usable earnings response."""
    j = _decoded(F.col("body"), EARNINGS_BODY_SCHEMA)
    decoded = earnings_responses.filter(F.col("status") == 200).select(
        "response_id", "requested_at", F.col("symbol").alias("underlying"), "status", j.alias("j")
    )
    entries = F.when(_usable(F.col("status"), F.col("j")), F.col("j.earningsCalendar"))
    return decoded.select(
        "response_id", "requested_at", "underlying",
        F.posexplode(entries).alias("seq", "e"),
    ).select(
        "response_id",
        "requested_at",
        "underlying",
        F.col("seq").cast("int").alias("seq"),
        F.call_function("try_to_date", F.col("e.date")).alias("earnings_date"),
    )


def quotes(quote_responses: DataFrame) -> DataFrame:
    """One row per top-level symbol of every usable quote response, with the
    quote object's fields as text (numbers keep their JSON spelling)."""
    j = F.from_json(F.col("body"), QUOTE_BODY_SCHEMA)
    decoded = quote_responses.filter(F.col("status") == 200).select(
        "response_id", "requested_at", j.alias("j")
    ).filter(F.col("j").isNotNull())
    return decoded.select(
        "response_id", "requested_at", F.explode("j").alias("quote_symbol", "q")
    ).select("response_id", "requested_at", "quote_symbol", F.col("q.quote").alias("quote"))


def broker_positions(broker_accounts: DataFrame) -> DataFrame:
    """Account positions flattened: options under their unified symbol, equities
    as STOCK, every other asset type dropped; quantity is long minus short."""
    j = _decoded(F.col("body"), ACCOUNT_BODY_SCHEMA)
    decoded = broker_accounts.select(
        "fetch_id", "fetched_at", "login_id", "account_seq", "account_hash", j.alias("j")
    )
    readable = F.col("j").isNotNull() & F.col("j")[CORRUPT].isNull()
    flat = decoded.select(
        "fetch_id", "fetched_at", "login_id", "account_seq", "account_hash",
        F.posexplode(F.when(readable, F.col("j.securitiesAccount.positions"))).alias("position_no", "p"),
    )
    asset = F.col("p.instrument.assetType")
    raw_symbol = F.col("p.instrument.symbol")
    return flat.filter(asset.isin("OPTION", "EQUITY")).select(
        "fetch_id",
        F.col("position_no").cast("int").alias("position_no"),
        "login_id",
        "account_hash",
        "fetched_at",
        "account_seq",
        F.when(asset == "OPTION", S.unified_from_broker(raw_symbol)).otherwise(raw_symbol).alias("symbol"),
        F.when(asset == "OPTION", F.lit("OPTION")).otherwise(F.lit("STOCK")).alias("asset_class"),
        (F.col("p.longQuantity") - F.col("p.shortQuantity")).cast(V.QTY).alias("quantity"),
        F.lit(0).cast(V.PRICE).alias("weight"),
        raw_symbol.alias("broker_symbol"),
    )


def account_cash(broker_accounts: DataFrame) -> DataFrame:
    """Initial cash balance of each account snapshot."""
    j = _decoded(F.col("body"), ACCOUNT_BODY_SCHEMA)
    return broker_accounts.select(
        "fetch_id", "fetched_at", "login_id", "account_seq", "account_hash",
        j["securitiesAccount"]["initialBalances"]["cashBalance"].cast(V.QTY).alias("cash_balance"),
        F.size(j["securitiesAccount"]["positions"]).alias("positions"),
    )
