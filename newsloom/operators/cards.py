"""Dashboard cards. They read raw Gold, so repeated ids and short content count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP_AUTHORS = 10
LATEST_ROWS = 20
LATEST_COLUMNS = ["id", "title", "author", "category", "source", "date", "processed_at"]


def card_total_articles(gold: DataFrame) -> DataFrame:
    return gold.agg(F.count(F.lit(1)).alias("total_articles"))


def card_by_category(gold: DataFrame) -> DataFrame:
    return gold.groupBy("category").agg(F.count(F.lit(1)).alias("article_count"))


def card_by_source(gold: DataFrame) -> DataFrame:
    return gold.groupBy("source").agg(F.count(F.lit(1)).alias("article_count"))


def card_top_authors(gold: DataFrame, top: int = TOP_AUTHORS) -> DataFrame:
    """Top raw authors, NULL included as an author; ties by author with NULL last."""
    return (
        gold.groupBy("author")
        .agg(F.count(F.lit(1)).alias("article_count"))
        .orderBy(F.col("article_count").desc(), F.col("author").asc_nulls_last())
        .limit(top)
    )


def card_daily_volume(gold: DataFrame) -> DataFrame:
    """Rows per calendar day of the publication date; NULL dates form one NULL day."""
    return gold.groupBy(F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias("article_count"))


def card_latest_articles(gold: DataFrame, rows: int = LATEST_ROWS) -> DataFrame:
    """Most recently processed rows, NULL times first as the warehouse sorts them."""
    return (
        gold.select(*LATEST_COLUMNS)
        .orderBy(F.col("processed_at").desc_nulls_first(), F.col("id").asc())
        .limit(rows)
    )
