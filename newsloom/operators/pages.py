"""Article-page operators: one usable page per URL, main text, fallback text, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.html import read_page_column
from newsloom.operators.rows import keep_matching, last_per_key, spread_for_python

OK_STATUS = 200


def usable_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches with a body; anything else counts as a failed fetch."""
    return pages.where((F.col("http_status") == OK_STATUS) & F.col("html").isNotNull())


def _latest(pages: DataFrame, cols: list[str]) -> DataFrame:
    usable = usable_pages(pages).select("url", *cols)
    return last_per_key(usable, ["url"], [F.col("fetched_at"), F.col("page_id")])


def page_latest_per_url(pages: DataFrame) -> DataFrame:
    """Per URL (exact), the usable page fetched last; ties go to the greatest page_id."""
    return _latest(pages, ["page_id", "fetched_at"])


def page_reads(pages: DataFrame) -> DataFrame:
    """Every usable page with its parse (``r.extract``, ``r.fallback``), one parse per page."""
    usable = spread_for_python(usable_pages(pages).select("page_id", "url", "html"), "page_id")
    return usable.select("page_id", "url", read_page_column(F.col("html")).alias("r"))


def main_content_extract(pages: DataFrame) -> DataFrame:
    return page_reads(pages).select("page_id", "url", F.col("r.extract").alias("extract"))


def paragraph_fallback(pages: DataFrame) -> DataFrame:
    return page_reads(pages).select("page_id", "url", F.col("r.fallback").alias("fallback"))


def page_text(pages: DataFrame) -> DataFrame:
    """Article text per URL: the chosen page's main extract, else its paragraph fallback.

    The latest page is chosen before parsing (the HTML rides along with the
    row, cut to one candidate per input partition before the shuffle), so
    each URL is parsed once however often it was fetched.
    """
    chosen = _latest(pages, ["page_id", "fetched_at", "html"])
    r = read_page_column(F.col("html"))
    return chosen.select("url", "page_id", r.alias("r")).select(
        "url", "page_id", F.coalesce(F.col("r.extract"), F.col("r.fallback")).alias("page_text")
    )


def pages_for_items(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Only the pages some item links to, cut before any page is parsed.

    Choosing the latest page per URL commutes with keeping whole URLs, so
    page text for these pages equals page text for all pages, restricted to
    the items' links; a run then parses only the pages it can use. The
    links of one run are few, so the page table is filtered map-side
    against a broadcast of them (size checked first) instead of shuffled.
    """
    links = items.where(F.col("link") != "").select(F.col("link").alias("url"))
    return keep_matching(pages, links, "url")


def page_enrich(items: DataFrame, texts: DataFrame) -> DataFrame:
    """Item content: the page text for its exact link when non-empty, else the RSS description."""
    t = texts.select(F.col("url").alias("_url"), "page_text")
    linked = items.where(F.col("link") != "").join(t, F.col("link") == F.col("_url"), "left").drop("_url")
    # Items without a link would all meet in one task of the join, and find nothing there.
    unlinked = items.where(F.coalesce(F.col("link"), F.lit("")) == "").withColumn("page_text", F.lit(None).cast("string"))
    joined = linked.unionByName(unlinked)
    from_page = F.col("page_text").isNotNull() & (F.col("page_text") != "")
    return joined.withColumns(
        {
            "content": F.when(from_page, F.col("page_text")).otherwise(F.col("description")),
            "from_page": from_page,
        }
    ).drop("page_text")


# The host part of an absolute URL: between "scheme://" and the first / ? or #.
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


def page_fetch_health(pages: DataFrame) -> DataFrame:
    """Per URL host: fetches, usable fetches, failed fetches, distinct URLs and URLs fetched again.

    Explains why few feed items get page text: failed fetches and refetches
    concentrate on some hosts. Two aggregations, per (host, url) then per host,
    both combining map-side.
    """
    usable = (F.col("http_status") == OK_STATUS) & F.col("html").isNotNull()
    per_url = pages.groupBy(F.regexp_extract("url", HOST_PATTERN, 1).alias("host"), "url").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(usable).alias("ok")
    )
    return per_url.groupBy("host").agg(
        F.sum("n").cast("long").alias("fetches"),
        F.sum("ok").cast("long").alias("usable"),
        (F.sum("n") - F.sum("ok")).cast("long").alias("failed"),
        F.count(F.lit(1)).alias("urls"),
        F.count_if(F.col("n") > 1).alias("refetched_urls"),
    )
