"""Replay of kept feed documents: the daily batch of every past day, on layers that last.

All days that are not done yet go through each stage together, as one batch per
day, so a year takes as many Spark jobs as a day. Each stage skips the batches
that it has finished: landed articles keep their ids, cleaned batches are not
cleaned again and loaded ones not loaded again. After a stop the next call
therefore goes on where the last one was, and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.operators import feeds as fd
from newsloom.operators.rows import dense_positions
from newsloom.plans import batch as bt
from newsloom.plans.storage import Layers
from newsloom.schemas import ARTICLE_KEYS
from newsloom.session import checkpoint_root

PREFIX = "batch_"
NAME = "yyyyMMdd_HHmmss"


def _run_time(day: Column) -> Column:
    """A day's run takes place at the midnight that ends it."""
    return F.date_add(day, 1).cast("timestamp_ntz")


def _batch_id(day: Column) -> Column:
    return F.concat(F.lit(PREFIX), F.date_format(_run_time(day), NAME))


def _land(fetches: DataFrame, pages: DataFrame, layers: Layers, limit: int) -> None:
    """Build the articles of the days that have no Bronze batch yet, and land them, one batch per day."""
    batch_id = _batch_id(F.to_date("fetched_at"))
    pending = fetches.join(layers.bronze_names(), batch_id == F.col("batch_id"), "left_anti")
    items = fd.feed_items(fd.parse_fetches(pending), limit).checkpoint()
    if items.isEmpty():
        return
    articles = bt.build_articles(items, pages, _run_time(F.to_date("fetched_at")), keep=("fetched_at",)).checkpoint()
    numbered = dense_positions(articles.withColumn("batch_id", batch_id), ["batch_id", "fetch_id", "item_pos"]).checkpoint()
    # One row per day.
    starts = numbered.groupBy("batch_id").agg(F.min("pos").alias("start"))
    layers.land_bronze(numbered.join(starts, "batch_id").select(
        "batch_id", F.lit("feeds").alias("part"), (F.col("pos") - F.col("start")).alias("pos"), "fetch_id", "item_pos",
        *ARTICLE_KEYS))


def feed_backfill(fetches: DataFrame, pages: DataFrame, layers: Layers, limit: int = fd.FEED_HEAD) -> DataFrame:
    """Run the daily batch for every day with feed documents; returns what each day brought.

    ``layers`` must hold nothing but earlier calls' results. Articles that recur
    on later days are new ones with fresh ids, so a day inserts all its valid
    articles. ``gold_rows`` counts Gold after the day.
    """
    checkpoint_root(fetches.sparkSession)
    days = fetches.groupBy(F.to_date("fetched_at").alias("run_day")).agg(F.count(F.lit(1)).alias("documents")).checkpoint()
    last = days.agg(F.max("run_day")).first()[0]
    if last is not None:
        run_ts = days.select(_run_time(F.lit(last))).first()[0]
        _land(fetches, pages, layers, limit)
        run_of_batch = F.to_timestamp_ntz(F.substring("batch_id", len(PREFIX) + 1, len(NAME)), F.lit(NAME))
        bt.bronze_to_silver(bt.BronzeInput.from_layers(layers), layers.silver(), layers, run_ts, stamp=run_of_batch)
        bt.load_pending(layers.silver(), layers, run_ts, as_of=run_of_batch)
    silver = layers.silver().groupBy("batch_id").agg(F.count(F.lit(1)).alias("bronze_rows"))
    rejected = layers.table("gold_quarantine", bt.QUARANTINE).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejected"))
    counted = days.withColumn("batch_id", _batch_id(F.col("run_day"))).join(silver, "batch_id", "left").join(
        rejected, "batch_id", "left").fillna(0, ["bronze_rows", "rejected"])
    inserted = F.col("bronze_rows") - F.col("rejected")
    # One row per day, so the running total is small.
    return counted.select(
        "run_day", "batch_id", "documents", "bronze_rows", "rejected", inserted.alias("inserted"),
        F.sum(inserted).over(Window.orderBy("run_day")).alias("gold_rows"))
