"""Crawled pages: download links and the intraday redirect target.

Page markup here is made up for the test.
"""

import datetime as dt

from fundlens.sources import pages as PG

SCHEMA = "fetch_id bigint, fetched_at timestamp, fund string, kind string, url string, status int, body string"
CLS = PG.BUTTON_CLASS
T = dt.datetime(2025, 1, 3, 9)


def test_links(spark):
    body = (
        f'<a class="{CLS}" href="/wp/TFS_ABC_holdings.csv?x=1&amp;y=2">a</a>'
        f'<a class="{CLS}" href="/wp/TFS_ABC_Holdings.csv">capital H does not count</a>'
        f"<!-- <a class=\"{CLS}\" href=\"/wp/ABC_holdings_old.csv\">old</a> -->"
        f"<a href='https://cdn.example/ABC_holdings.csv' class='{CLS}'>b</a>"
        f'<a class="{CLS}" href="/wp/XYZ_holdings.csv">sibling</a>'
        f'<a class="{CLS}" href="/wp/ABC_Prospectus.pdf">p</a>'
        f'<a class="other" href="/wp/ABC_holdings.csv">c</a>'
    )
    pages = spark.createDataFrame(
        [(1, T, "ABC", "fund_page", "u", 200, body), (2, T, "ABC", "fund_page", "u", 500, body)], SCHEMA
    )
    got = [(r["link_no"], r["url"], r["file_name"]) for r in PG.holdings_links(pages).orderBy("link_no").collect()]
    assert got == [
        (0, "https://www.incomefunds.example/wp/TFS_ABC_holdings.csv?x=1&y=2", "TFS_ABC_holdings.csv"),
        (1, "https://cdn.example/ABC_holdings.csv", "ABC_holdings.csv"),
    ]


def test_redirect_target(spark):
    pages = spark.createDataFrame(
        [
            (1, T, None, "intraday_page", "u", 200,
             '<script>const targetUrl = "https://x.example/a?b=1&#038;c=2";</script>'
             '<script>const targetUrl = "decoy";</script>'),
            (2, T, None, "intraday_page", "u", 200, "<script>var a=1;</script><script>const targetUrl = \"late\";</script>"),
        ],
        SCHEMA,
    )
    got = {r["fetch_id"]: (r["target_url"], r["reason"]) for r in PG.redirect_targets(pages).collect()}
    assert got == {1: ("https://x.example/a?b=1&&c=2", None), 2: (None, "no_target")}
