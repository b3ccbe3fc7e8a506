"""Market-data coverage on chain responses built by hand.

Every response below is made up for the test.  The pricing day is
2025-01-03; ABC's 100 call expiring 2025-01-17 is requested several ways.
"""

import datetime as dt
import json

from fundlens.operators import coverage as CV
from fundlens.sources import feeds

AS_OF = dt.date(2025, 1, 3)
EXPIRY = dt.date(2025, 1, 17)
SCHEMA = (
    "response_id bigint, requested_at timestamp, as_of date, symbol string, contract_type string, "
    "strike_text string, from_date date, to_date date, status int, body string"
)


def body(strikes):
    """A chain body listing one call contract at each strike in ``strikes``."""
    listed = {s: [{"bid": 1.0, "ask": 1.2, "daysToExpiration": 14, "inTheMoney": False, "delta": 0.5}] for s in strikes}
    return json.dumps({"symbol": "ABC", "underlyingPrice": 101.0,
                       "callExpDateMap": {f"{EXPIRY}:14": listed} if strikes else {}, "putExpDateMap": {}})


def at(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour)


def responses(spark):
    late_day = AS_OF + dt.timedelta(days=2)
    rows = [
        # 100: listed on the day, and again late -> priced on time, covered
        (1, at(AS_OF, 10), AS_OF, "ABC", "CALL", "100", EXPIRY, EXPIRY, 200, body(["100.0"])),
        (2, at(late_day, 9), AS_OF, "ABC", "CALL", "100", EXPIRY, EXPIRY, 200, body(["100.0"])),
        # 105: failed on the day, listed only by a late response -> covered, but late
        (3, at(AS_OF, 11), AS_OF, "ABC", "CALL", "105", EXPIRY, EXPIRY, 500, None),
        (4, at(late_day, 12), AS_OF, "ABC", "CALL", "105", EXPIRY, EXPIRY, 200, body(["105.0"])),
        # 110: two failures (status, truncated body) -> not covered, failed
        (5, at(AS_OF, 12), AS_OF, "ABC", "CALL", "110", EXPIRY, EXPIRY, 404, None),
        (6, at(AS_OF, 13), AS_OF, "ABC", "CALL", "110", EXPIRY, EXPIRY, 200, body(["110.0"])[:40]),
        # 112.5: usable but the strike is not listed -> not covered, not_listed
        (7, at(AS_OF, 14), AS_OF, "ABC", "CALL", "112.5", EXPIRY, EXPIRY, 200, body([])),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_uncovered_requests_and_reasons(spark):
    got = {
        r["strike_text"]: (r["requests"], r["usable_responses"], r["reason"])
        for r in CV.chain_coverage(responses(spark)).collect()
    }
    assert got == {"110": (2, 0, "failed"), "112.5": (1, 1, "not_listed")}


def test_keys_priced_only_from_late_responses(spark):
    late = CV.late_chain_responses(feeds.option_chains(responses(spark))).collect()
    assert [(str(r["strike"]), r["response_id"], r["days_late"]) for r in late] == [("105.0000", 4, 2)]
