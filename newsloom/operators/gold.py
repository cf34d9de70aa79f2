"""Silver to Gold: date parsing, projection, constraint checks, insert-if-absent, audit.

Gold has no enforced key, so uniqueness of inserted ids is the loader's job:
a load inserts, for each id absent from Gold, the first valid Silver row in
``(batch_id, pos)`` order, and never updates a stored row. Rows are validated
before the first-copy choice, so a rejected early copy cannot hide a later
valid one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.dates import parse_pubdate, pubdate_valid
from newsloom.functions.text import too_long
from newsloom.operators.rows import BROADCAST_BYTES, first_per_key, fits_broadcast, in_batches, keep_matching
from newsloom.session import checkpoint_root

# Column limits of the Gold table (VARCHAR lengths), in reason order.
LENGTH_LIMITS = (
    ("id", "id", 255),
    ("author", "author", 255),
    ("category", "category", 100),
    ("source", "source", 100),
    ("processed_by", "processing_layer", 100),
)


def pubdate_parse(silver: DataFrame, run_ts: datetime) -> DataFrame:
    """Parsed publication time of each Silver row, and whether its text was acceptable."""
    ts = parse_pubdate(F.col("date"), run_ts)
    return silver.select("batch_id", "pos", ts.alias("date_ts"), pubdate_valid(F.col("date"), ts).alias("date_valid"))


def _projection(run_ts: datetime) -> list[Column]:
    return [
        F.col("batch_id"), F.col("pos"), F.col("id"), F.col("title"), F.col("author"), F.col("category"),
        F.col("content"), F.col("source"), F.col("url"),
        parse_pubdate(F.col("date"), run_ts).alias("date"),
        parse_pubdate(F.col("processed_at"), run_ts).alias("processed_at"),
        F.col("processing_layer").alias("processed_by"),
    ]


def gold_project(silver: DataFrame, run_ts: datetime) -> DataFrame:
    """Silver rows on the ten typed Gold columns (plus batch_id and pos); nothing is trimmed."""
    return silver.select(*_projection(run_ts))


def constraint_reasons(run_ts: datetime) -> Column:
    """Every Gold constraint a Silver row breaks, in a fixed order; empty when valid."""
    date_ts = parse_pubdate(F.col("date"), run_ts)
    proc_ts = parse_pubdate(F.col("processed_at"), run_ts)
    checks = [
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(F.col("title").isNull(), F.lit("null_title")),
        *[F.when(too_long(F.col(src), n), F.lit(f"{name}_too_long")) for name, src, n in LENGTH_LIMITS],
        F.when(~pubdate_valid(F.col("date"), date_ts), F.lit("bad_date")),
        F.when(~pubdate_valid(F.col("processed_at"), proc_ts), F.lit("bad_processed_at")),
    ]
    return F.array_compact(F.array(*checks))


def validate(silver: DataFrame, run_ts: datetime) -> DataFrame:
    """Projected Silver rows with their constraint ``reasons`` (one pass over Silver)."""
    return silver.select(*_projection(run_ts), constraint_reasons(run_ts).alias("reasons"))


def gold_constraints(silver: DataFrame, run_ts: datetime) -> DataFrame:
    """Rejected Silver rows with all their reasons; valid rows are absent."""
    return (
        silver.select("batch_id", "pos", "id", constraint_reasons(run_ts).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def first_valid_copies(validated: DataFrame, order: list[str]) -> DataFrame:
    """Valid rows only, then the first row per id in ``order``."""
    valid = validated.where(F.size("reasons") == 0).drop("reasons")
    return first_per_key(valid, ["id"], [F.col(c) for c in order])


LOAD_ORDER = ["batch_id", "pos"]


def stored_already(gold: DataFrame, ids: DataFrame, broadcast_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Distinct Gold ids that a load has to know of, to leave out the articles it need not insert.

    A load brings few rows against a very large Gold. Its ids of up to
    ``broadcast_limit`` bytes are broadcast, so Gold's id column is filtered
    where it is read and never shuffled. Above the limit these are all of
    Gold's ids, combined map-side first, so that an id stored many times
    cannot make one partition hot.
    """
    stored = gold.select("id")
    if fits_broadcast(ids, "id", broadcast_limit):
        stored = stored.join(F.broadcast(ids.select("id")), "id", "left_semi")
    return stored.distinct()


def gold_insert_if_absent(validated: DataFrame, gold: DataFrame, broadcast_limit: int = BROADCAST_BYTES,
                          checked: DataFrame | None = None) -> DataFrame:
    """The rows a load appends: first valid copy per id, for ids not yet in Gold.

    The choice is made on ids and positions alone and materialized; whole
    articles are then read only from the batches that hold a chosen one.
    ``checked`` may give those columns of ``validated`` where a caller has
    them at hand.
    """
    checkpoint_root(validated.sparkSession)
    checked = checked or validated.select("id", *LOAD_ORDER, "reasons")
    stored = stored_already(gold, checked, broadcast_limit)
    new = first_valid_copies(checked, LOAD_ORDER).join(stored, "id", "left_anti").checkpoint()
    return first_valid_copies(keep_matching(in_batches(validated, new), new, "id", broadcast_limit), LOAD_ORDER)


def load_audit(validated: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per batch: processed, inserted, skipped (valid but already present or repeated), rejected."""
    per_batch = validated.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.size("reasons") > 0).alias("rejected"),
    )
    ins = inserted.groupBy("batch_id").agg(F.count(F.lit(1)).alias("inserted"))
    return (
        per_batch.join(ins, "batch_id", "left")
        .select(
            "batch_id", "processed",
            F.coalesce(F.col("inserted"), F.lit(0)).alias("inserted"),
            "rejected",
        )
        .withColumn("skipped", F.col("processed") - F.col("inserted") - F.col("rejected"))
        .select("batch_id", "processed", "inserted", "skipped", "rejected")
    )


def silver_reject_reasons(validated: DataFrame) -> DataFrame:
    """Per constraint: how many Silver rows break it and in how many batches.

    A row breaking several constraints counts once under each; this is the
    quarantine seen by reason, the first thing to read when a load rejects rows.
    """
    return (
        validated.where(F.size("reasons") > 0)
        .select("batch_id", F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("batch_id").alias("batches"))
    )
