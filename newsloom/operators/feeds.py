"""Feed operators: items of fetched RSS documents, their fields, defaults and run selection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.dates import iso_column
from newsloom.functions.rss import FAILED, NO_ITEMS, UNPARSEABLE, parse_feed
from newsloom.functions.text import blank_to_null
from newsloom.operators.rows import spread_for_python

# Items kept per document in a daily run; the streaming run's cap and its per-document share.
FEED_HEAD = 10
RUN_BUDGET = 20
PER_FEED = 10
# Placeholder title for an item without one, and the category for an item without one.
UNTITLED = "Sans titre"
DEFAULT_CATEGORY = "General"
ITEM_COLUMNS = ["title", "link", "pub_date", "description", "category", "creator", "author"]


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Fetched documents with their parse: ``feed.status`` and ``feed.items``.

    Each document is parsed once, in an Arrow batch; a NULL, malformed or
    Atom document yields no items and does not affect the others.
    """
    docs = spread_for_python(fetches.select("fetch_id", "source", "fetched_at", "xml"), "fetch_id")
    return docs.select("fetch_id", "source", "fetched_at", parse_feed(F.col("xml")).alias("feed"))


def feed_items(parsed: DataFrame, limit: int | None = None) -> DataFrame:
    """One row per item in document order, with its 0-based position and fields.

    With ``limit`` only each document's first items are kept, cut from the
    array before exploding (positions, not dates, decide).
    """
    items = F.col("feed.items")
    if limit is not None:
        items = F.slice(items, 1, limit)
    return parsed.select(
        "fetch_id", "source", "fetched_at", F.posexplode(items).alias("item_pos", "item")
    ).select("fetch_id", "item_pos", "source", "fetched_at", *[F.col(f"item.{c}").alias(c) for c in ITEM_COLUMNS])


def author_fallback():
    """First non-empty of the Dublin Core creator and the RSS author, else the feed name."""
    return F.coalesce(blank_to_null(F.col("creator")), blank_to_null(F.col("author")), F.col("source"))


def title_or_placeholder():
    """The item title, or the placeholder title when it is ''."""
    return F.coalesce(blank_to_null(F.col("title")), F.lit(UNTITLED))


def date_or_run_time(run_ts: datetime | Column):
    """The pubDate text unchanged, or the run time in ISO form when it is ''."""
    return F.coalesce(blank_to_null(F.col("pub_date")), iso_column(run_ts))


def category_or_general():
    """The first category, or General when it is ''."""
    return F.coalesce(blank_to_null(F.col("category")), F.lit(DEFAULT_CATEGORY))


def article_defaults(items: DataFrame, run_ts: datetime) -> DataFrame:
    """Bronze defaults for '' fields: placeholder title, run time as date, General category.

    Defaults apply to '' only; the link stays as it is, possibly ''.
    """
    return items.select(
        "fetch_id", "item_pos",
        title_or_placeholder().alias("title"),
        date_or_run_time(run_ts).alias("date"),
        category_or_general().alias("category"),
        F.col("link").alias("url"),
    )


def article_id():
    """A fresh random UUID (version 4) per row, drawn when the row is first computed.

    Random ids are not reproducible, so a plan that uses them must be written
    (landed) once and read back rather than recomputed.
    """
    return F.expr("uuid()")


def feed_fetch_failures(parsed: DataFrame) -> DataFrame:
    """Per feed: fetches, failed fetches, unparseable documents, item-less documents, items."""
    status = F.col("feed.status")
    return parsed.groupBy("source").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(status == FAILED).alias("failed"),
        F.count_if(status == UNPARSEABLE).alias("unparseable"),
        F.count_if(status == NO_ITEMS).alias("no_items"),
        F.sum(F.size("feed.items")).cast("long").alias("items"),
    )


def run_budget(parsed: DataFrame, registry: DataFrame, budget: int = RUN_BUDGET, per_feed: int = PER_FEED) -> DataFrame:
    """Items of one streaming run: fill ``budget`` in registry order, at most ``per_feed`` per document.

    Documents of registered feeds are walked by (feed_rank, fetched_at,
    fetch_id). Every document with items takes at least one slot, so only
    the first ``budget`` such documents can contribute: a distributed top-k
    keeps them, and the running total is computed over at most ``budget``
    rows.
    """
    docs = (
        parsed.join(registry.select("source", "feed_rank"), "source")
        .select(
            "fetch_id", "source", "feed_rank", "fetched_at",
            F.least(F.size("feed.items"), F.lit(per_feed)).alias("n"),
        )
        .where(F.col("n") > 0)
        .orderBy("feed_rank", "fetched_at", "fetch_id")
        .limit(budget)
    )
    walk = Window.orderBy("feed_rank", "fetched_at", "fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    taken = docs.withColumn("before", F.coalesce(F.sum("n").over(walk), F.lit(0))).withColumn(
        "take", F.least(F.col("n"), F.lit(budget) - F.col("before"))
    )
    return (
        taken.where(F.col("take") > 0)
        .select("fetch_id", "source", "before", F.explode(F.sequence(F.lit(0), F.col("take") - 1)).alias("item_pos"))
        .select(
            "fetch_id", F.col("item_pos").cast("int").alias("item_pos"), (F.col("before") + F.col("item_pos") + 1).cast("int").alias("run_order"), "source"
        )
    )
