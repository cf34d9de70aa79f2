"""Staging model: the latest version of each Gold article, filtered and normalised.

Order matters: the latest version is chosen first and only then filtered, so an
id whose latest version is unusable disappears even if an older one would pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import space_trim
from newsloom.operators.rows import last_per_key

MIN_CONTENT_CHARS = 10


def dedup_latest(gold: DataFrame) -> DataFrame:
    """Keep the latest row per id: greatest ``processed_at``, a NULL counting as latest."""
    return last_per_key(gold, ["id"], [F.col("processed_at").isNull(), F.col("processed_at")])


def _usable(min_chars: int = MIN_CONTENT_CHARS) -> Column:
    return (
        F.col("id").isNotNull()
        & F.col("title").isNotNull()
        & F.col("content").isNotNull()
        & (F.length(space_trim(F.col("content"))) > min_chars)
    )


def stg_filter(gold: DataFrame, min_chars: int = MIN_CONTENT_CHARS) -> DataFrame:
    """Rows usable for analytics: id, title, content present; trimmed content over ``min_chars``."""
    return gold.where(_usable(min_chars))


def _normalized_columns():
    return [
        F.col("id").alias("article_id"),
        space_trim(F.col("title")).alias("title"),
        space_trim(F.lower(F.col("author"))).alias("author"),
        F.coalesce(F.nullif(space_trim(F.col("category")), F.lit("")), F.lit("General")).alias("category"),
        space_trim(F.col("content")).alias("content"),
        F.col("source"),
        F.col("url"),
    ]


def stg_normalize(gold: DataFrame) -> DataFrame:
    """Rename and tidy Gold columns: trimmed text, lower-cased authors, blank categories as General."""
    return gold.select(*_normalized_columns(), F.col("processed_at").alias("ingested_at"))


def published_at_column():
    """Publication time: the article's date, else its ingestion time."""
    return F.coalesce(F.col("date"), F.col("processed_at"))


def stg_published_at(gold: DataFrame) -> DataFrame:
    return gold.select("id", "processed_at", published_at_column().alias("published_at"))


def stg_articles(gold: DataFrame) -> DataFrame:
    """Latest version per id, filtered for usable content, normalised for the marts.

    Whether a row is usable is settled before the latest version is chosen, so
    a query that doesn't return the content never moves it between executors.
    """
    judged = gold.drop("processed_by").withColumn("_usable", F.coalesce(_usable(), F.lit(False)))
    latest = dedup_latest(judged).where("_usable")
    return latest.select(
        *_normalized_columns(),
        published_at_column().alias("published_at"),
        F.col("processed_at").alias("ingested_at"),
    )
