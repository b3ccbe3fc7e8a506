"""Crawled pages: the fetch manifest, fetch outcomes, holdings links and the
intraday redirect target.

Pages are scanned with regular expressions rather than a DOM, so the whole
crawl runs inside Spark's own expression engine.  The scan copes with either
attribute order and quote style, skips HTML comments and decodes ``&amp;`` in
links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Site the fund pages live on, the path of a fund's page, and the intraday page.
SITE_HOST = "https://www.incomefunds.example"
FUND_PAGE_PATH = "/our-etfs/"
INTRADAY_PAGE_PATH = "/ym/intraday-file"
# Class attribute of the download buttons on a fund page.
BUTTON_CLASS = "elementor-button elementor-button-link elementor-size-sm"

_COMMENT = r"(?s)<!--.*?-->"
_ANCHOR = r"(?is)<a\b[^>]*>"
_FIRST_SCRIPT = r"(?is)<script\b[^>]*>(.*?)</script>"
_TARGET = r'const targetUrl = "([^"]+)"'


def fund_page_manifest(fund_roster: DataFrame, host: str = SITE_HOST, fund_path: str = FUND_PAGE_PATH,
                       intraday_path: str = INTRADAY_PAGE_PATH) -> DataFrame:
    """Each fund's page URL (host, path, lower-case ticker, ``/``) plus the
    one intraday page."""
    pages = fund_roster.select(
        "fund",
        F.lit("fund_page").alias("kind"),
        F.concat(F.lit(host + fund_path), F.lower("fund"), F.lit("/")).alias("url"),
    )
    intraday = fund_roster.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("fund"),
        F.lit("intraday_page").alias("kind"),
        F.lit(host + intraday_path).alias("url"),
    )
    return pages.unionByName(intraday)


def fetch_audit(site_pages: DataFrame) -> DataFrame:
    """Every crawled response with ``usable`` true exactly for status 200."""
    return site_pages.select(
        "fetch_id", "fund", "kind", "url", "status", F.col("status").eqNullSafe(200).alias("usable")
    )


def _attr(tag: Column, name: str) -> Column:
    """Value of attribute ``name`` in an opening tag, in double or single quotes."""
    dq = F.regexp_extract(tag, rf'(?is)\s{name}\s*=\s*"([^"]*)"', 1)
    sq = F.regexp_extract(tag, rf"(?is)\s{name}\s*=\s*'([^']*)'", 1)
    has_dq = tag.rlike(rf'(?is)\s{name}\s*=\s*"')
    has_sq = tag.rlike(rf"(?is)\s{name}\s*=\s*'")
    return F.when(has_dq, dq).when(has_sq, sq)


def _path_of(url: Column) -> Column:
    return F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)


def holdings_links(site_pages: DataFrame, host: str = SITE_HOST, button_class: str = BUTTON_CLASS) -> DataFrame:
    """Download links of every usable fund page.

    An anchor counts when it is outside comments, its class attribute equals
    the button class and its ``href`` (``&amp;`` decoded) contains both
    ``holdings`` and the page's fund ticker, case-sensitive.  Relative links
    get the host.  ``link_no`` numbers the counted anchors of a page from 0;
    the anchors are filtered and numbered inside the page's own row, so the
    job needs no shuffle.
    """
    pages = site_pages.filter(
        (F.col("kind") == "fund_page") & (F.col("status") == 200) & F.col("fund").isNotNull()
    )
    clean = F.regexp_replace(F.coalesce(F.col("body"), F.lit("")), _COMMENT, "")
    anchors = F.transform(
        F.regexp_extract_all(clean, F.lit(_ANCHOR), 0),
        lambda tag: F.struct(
            _attr(tag, "class").alias("cls"),
            F.replace(_attr(tag, "href"), F.lit("&amp;"), F.lit("&")).alias("href"),
        ),
    )
    counted = F.filter(
        anchors,
        lambda a: (a["cls"] == button_class) & a["href"].contains("holdings") & a["href"].contains(F.col("fund")),
    )
    links = pages.select("fetch_id", "fetched_at", "fund", F.posexplode(counted).alias("link_no", "a"))
    url = F.when(F.col("a.href").startswith("http"), F.col("a.href")).otherwise(
        F.concat(F.lit(host), F.col("a.href"))
    )
    return links.withColumn("url", url).select(
        "fetch_id",
        F.col("link_no").cast("int").alias("link_no"),
        "fund",
        "url",
        F.substring_index(_path_of(F.col("url")), "/", -1).alias("file_name"),
        "fetched_at",
    )


def redirect_targets(site_pages: DataFrame) -> DataFrame:
    """The download target in each usable intraday page's first script.

    The quoted ``targetUrl`` constant has every ``#038;`` replaced by ``&``
    (so ``&#038;`` becomes ``&&``).  Later scripts are ignored; a first script
    without the constant gives a null target with reason ``no_target``.
    """
    pages = site_pages.filter((F.col("kind") == "intraday_page") & (F.col("status") == 200))
    body = F.regexp_replace(F.coalesce(F.col("body"), F.lit("")), _COMMENT, "")
    script = F.regexp_extract(body, _FIRST_SCRIPT, 1)
    has_target = script.rlike(_TARGET)
    target = F.when(has_target, F.replace(F.regexp_extract(script, _TARGET, 1), F.lit("#038;"), F.lit("&")))
    return pages.select(
        "fetch_id",
        "fetched_at",
        target.alias("target_url"),
        F.when(~has_target, F.lit("no_target")).alias("reason"),
    )
