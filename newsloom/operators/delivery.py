"""Where articles stopped on their way from the topic and Bronze through Silver to Gold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.gold import constraint_reasons


def undelivered_articles(decoded: DataFrame, bronze_rows: DataFrame, silver: DataFrame, gold: DataFrame,
                         run_ts: datetime) -> DataFrame:
    """Ids that never reached Gold, the last layer that holds each, and why it went no further.

    * ``topic``: ``not_landed``.
    * ``bronze``: ``waiting`` while a batch with the id is not cleaned, else
      ``lost``, since cleaned batches are never read again.
    * ``silver``: ``waiting`` if a row with the id can be loaded, else ``rejected``.

    Each layer is cut to its ids and one flag, and summed up before the layers
    meet, so no article text is shuffled and a repeated id stays small.
    """
    cleaned = silver.select("batch_id").distinct().withColumn("cleaned", F.lit(True))
    layers = [
        decoded.select("id", F.lit(1).alias("layer"), F.lit(False).alias("waits")),
        bronze_rows.select("id", "batch_id").join(cleaned, "batch_id", "left").select(
            "id", F.lit(2), F.col("cleaned").isNull()),
        silver.select("id", F.lit(3), F.size(constraint_reasons(run_ts)) == 0),
        gold.select("id", F.lit(4), F.lit(False)),
    ]
    seen = layers[0]
    for layer in layers[1:]:
        seen = seen.union(layer)
    # The greater struct is the later layer, and in it a row that waits.
    last = seen.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(F.struct("layer", "waits")).alias("last"))
    layer, waits = F.col("last.layer"), F.col("last.waits")
    return last.where(layer < 4).select(
        "id", F.element_at(F.array(*map(F.lit, ("topic", "bronze", "silver"))), layer).alias("stopped_at"),
        F.when(layer == 1, "not_landed").when(waits, "waiting").when(layer == 2, "lost").otherwise("rejected").alias("reason"),
    )
