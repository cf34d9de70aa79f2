"""Data-quality checks. A check passes when it returns no rows.

The declared suite covers staging and the four marts: fifteen checks, each
reported with its number of failures. Failures of ``unique`` and
``accepted_values`` count distinct values, not rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(model: DataFrame, column: str, key: str) -> DataFrame:
    """Rows of ``model`` whose ``column`` is NULL, identified by ``key``."""
    return model.where(F.col(column).isNull()).select(key)


def check_unique(model: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur in more than one row, with their row counts."""
    return (
        model.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(model: DataFrame, column: str, accepted: DataFrame) -> DataFrame:
    """Non-null values of ``column`` outside the single-column ``accepted`` list (exact match).

    The accepted list is joined, not collected: Spark broadcasts it when its
    measured size is small and shuffles it otherwise.
    """
    allowed = accepted.select(F.col(accepted.columns[0]).cast("string").alias("value")).distinct()
    return (
        model.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(allowed, "value", "left_anti")
    )


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    check: str


# The declared checks, model by model, in the order they are reported.
SUITE: tuple[Rule, ...] = (
    Rule("stg_articles", "article_id", "not_null"),
    Rule("stg_articles", "article_id", "unique"),
    Rule("stg_articles", "title", "not_null"),
    Rule("stg_articles", "source", "not_null"),
    Rule("stg_articles", "source", "accepted_values"),
    Rule("stg_articles", "content", "not_null"),
    Rule("mart_articles_by_source", "source", "not_null"),
    Rule("mart_articles_by_source", "source", "unique"),
    Rule("mart_articles_by_source", "article_count", "not_null"),
    Rule("mart_articles_by_category", "category", "not_null"),
    Rule("mart_articles_by_category", "article_count", "not_null"),
    Rule("mart_daily_volume", "published_date", "not_null"),
    Rule("mart_daily_volume", "article_count", "not_null"),
    Rule("mart_top_authors", "author", "not_null"),
    Rule("mart_top_authors", "article_count", "not_null"),
)


def _report_rows(model: str, parts: DataFrame) -> DataFrame:
    return parts.select(
        F.lit(model).alias("model"), "column_name", "check_name", F.col("failures").cast("long").alias("failures")
    )


def quality_suite(models: Mapping[str, DataFrame], accepted: DataFrame, rules: Sequence[Rule] = SUITE) -> DataFrame:
    """Evaluate ``rules`` against the published ``models``; one report row per rule.

    All not-null checks of a model share a single aggregation pass; each
    unique and accepted-values check is one grouped aggregation.
    """
    parts = []
    for model in dict.fromkeys(r.model for r in rules):
        df = models[model]
        nn = [r.column for r in rules if r.model == model and r.check == "not_null"]
        if nn:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
            stacked = counts.select(
                F.explode(
                    F.array(*[
                        F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("check_name"),
                                 F.col(c).alias("failures"))
                        for c in nn
                    ])
                ).alias("r")
            ).select("r.*")
            parts.append(_report_rows(model, stacked))
        for r in rules:
            if r.model != model or r.check == "not_null":
                continue
            failing = check_unique(df, r.column) if r.check == "unique" else check_accepted_values(df, r.column, accepted)
            parts.append(
                _report_rows(
                    model,
                    failing.agg(F.count(F.lit(1)).alias("failures")).select(
                        F.lit(r.column).alias("column_name"), F.lit(r.check).alias("check_name"), "failures"
                    ),
                )
            )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)
