"""What changes for readers when one Gold table replaces another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.schemas import GOLD

COMPARED = [name for name in GOLD.fieldNames() if name != "id"]


def _narrow(gold: DataFrame) -> DataFrame:
    """Gold with a digest for each article text, so that texts are compared without moving them."""
    return gold.withColumn("content", F.sha2("content", 256))


def gold_changes(live: DataFrame, new: DataFrame) -> DataFrame:
    """One row per id that is ``added``, ``removed`` or ``changed`` when ``new`` replaces ``live``.

    ``new`` holds an id once, ``live`` may repeat it. ``changed_columns`` names
    the columns whose new value occurs in no live row of the id; null counts as
    a value. ``live_rows`` counts the id's live rows.
    """
    new_values = _narrow(new).select(F.col("id").alias("_id"), *[F.col(c).alias(f"_{c}") for c in COMPARED])
    same = [F.max(F.col(c).eqNullSafe(F.col(f"_{c}"))).alias(c) for c in COMPARED]
    # A fresh key, so that the join may split an id with very many live rows.
    by_id = F.when(F.col("id").isNotNull(), F.col("id")).alias("id")
    compared = _narrow(live).join(new_values, F.col("id") == F.col("_id"), "left").groupBy(by_id).agg(
        F.count(F.lit(1)).alias("live_rows"), F.count("_id").alias("kept"), *same)
    changed = F.array_compact(F.array(*[F.when(~F.col(c), F.lit(c)) for c in COMPARED]))
    none = F.array().cast("array<string>")
    stored = compared.select(
        "id", F.when(F.col("kept") == 0, "removed").otherwise("changed").alias("change"),
        F.when(F.col("kept") == 0, none).otherwise(changed).alias("changed_columns"), "live_rows",
    ).where((F.col("change") == "removed") | (F.size("changed_columns") > 0))
    added = new.select("id").join(live.select("id").distinct(), "id", "left_anti").select(
        "id", F.lit("added").alias("change"), none.alias("changed_columns"), F.lit(0).cast("long").alias("live_rows"))
    return stored.unionByName(added)
