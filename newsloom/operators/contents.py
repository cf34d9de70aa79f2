"""Texts for Gold articles that came without one, from fetched pages and feed items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.html import html_clean
from newsloom.functions.text import blank_to_null, space_trim
from newsloom.operators.feeds import feed_items, parse_fetches
from newsloom.operators.pages import page_text
from newsloom.operators.rows import keep_matching, last_per_key
from newsloom.operators.staging import MIN_CONTENT_CHARS


def _lacks_text() -> Column:
    """Whether staging would drop the row for its content, and its address can lead to another."""
    short = F.coalesce(F.length(space_trim(F.col("content"))) <= MIN_CONTENT_CHARS, F.lit(True))
    return short & (F.coalesce(F.col("url"), F.lit("")) != "")


def texts_of_urls(urls: DataFrame, pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per address in ``urls``, clean text long enough for staging: its page's, else its latest feed item's description.

    Only pages and items with such an address are read further than their address.
    """
    from_pages = page_text(keep_matching(pages, urls, "url")).select("url", blank_to_null(F.col("page_text")).alias("page"))
    items = feed_items(parse_fetches(fetches)).where(F.col("description") != "").select(
        F.col("link").alias("url"), "description", "fetched_at", "fetch_id", (-F.col("item_pos")).alias("from_end"))
    latest = last_per_key(keep_matching(items, urls, "url"), ["url"], [F.col(c) for c in ("fetched_at", "fetch_id", "from_end")])
    found = from_pages.join(latest.select("url", "description"), "url", "full")
    cleaned = found.select("url", html_clean(F.coalesce("page", "description")).alias("text"))
    return cleaned.where(F.length("text") > MIN_CONTENT_CHARS)


def with_missing_texts(gold: DataFrame, pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """All rows of ``gold``; those that lack text get one where a page or a feed has it.

    Each row is judged alone. Rows with a text, or without an address, skip the join.
    """
    lacking = gold.where(_lacks_text())
    texts = texts_of_urls(lacking.select("url").distinct(), pages, fetches)
    filled = lacking.join(texts, "url", "left").withColumn("content", F.coalesce("text", "content")).select(*gold.columns)
    return gold.where(~_lacks_text()).unionByName(filled)
