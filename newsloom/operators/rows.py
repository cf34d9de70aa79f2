"""Row-choice helpers that reduce hot keys before the shuffle.

Picking one row per key is written as ``row_number() == 1`` over a window.
Spark plans it with a partial group limit on each input partition before the
shuffle and a final one after it, so a key holding a third of all rows
arrives at its reducer as at most one candidate per input partition; no task
ever sorts all of a hot key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is smallest (ties: any one)."""
    return _pick(df, keys, [c.asc() for c in order])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (ties: any one)."""
    return _pick(df, keys, [c.desc() for c in order])


def null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on one key where NULL matches NULL (a NULL group is a group)."""
    r = right.withColumnRenamed(key, "_k")
    return left.join(r, left[key].eqNullSafe(r["_k"]), how).drop("_k")


def dense_positions(df: DataFrame, order: Sequence[str], name: str = "pos") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without moving them all into one task.

    ``order`` should identify a row (ties on it would share one range).

    The rows are range-partitioned and sorted; each row's index inside its
    partition comes from ``monotonically_increasing_id`` (partition id in the
    upper bits), and each partition's offset is a running total over the
    per-partition counts, a table with one row per partition (its broadcast
    is bounded by the partition count, not the data).
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Checkpointed once, so the counts and the numbered rows see the very same
    # partitions even if a task is retried or an executor is lost.
    tagged = sorted_df.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return (
        tagged.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("int"))
        .drop("_pid", "_mid", "_off", "_first")
    )


def spread_for_python(df: DataFrame, *keys: str) -> DataFrame:
    """Give a Python-heavy step at least one partition per core.

    A small input often arrives as one file split, which would run a whole
    parse in a single Python worker. Such inputs are hash-partitioned over
    ``keys`` into the default parallelism first; inputs that already have
    that many partitions (any large input) are returned unchanged, so no
    shuffle is added where the scan already spreads the work.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


# Keys are broadcast up to this many bytes, with their overhead in the broadcast table.
BROADCAST_BYTES = 256 << 20
KEY_OVERHEAD = 100


def fits_broadcast(keys: DataFrame, key: str, limit: int = BROADCAST_BYTES) -> bool:
    """Whether the values of ``key`` are small enough, in bytes, to send to every executor."""
    size = F.sum(F.coalesce(F.octet_length(key), F.lit(0)) + KEY_OVERHEAD)
    return (keys.agg(size).first()[0] or 0) <= limit


def keep_matching(large: DataFrame, keys: DataFrame, key: str, broadcast_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Rows of ``large`` whose ``key`` occurs in ``keys``.

    The keys are measured first; up to ``broadcast_limit`` bytes they are
    broadcast, so the large table is filtered where it is read and never
    shuffled. Above the limit it is an ordinary (sort-merge) semi-join.
    """
    distinct_keys = keys.select(key).distinct()
    if fits_broadcast(distinct_keys, key, broadcast_limit):
        return large.join(F.broadcast(distinct_keys), key, "left_semi")
    return large.join(distinct_keys, key, "left_semi")


def in_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows of the batches named in ``batches``, as a filter that prunes partitions and row groups.

    There is one name per run, fewer than the files the scan itself lists.
    """
    names = [r.batch_id for r in batches.select("batch_id").distinct().collect()]
    wanted = F.col("batch_id").isin([n for n in names if n is not None])
    return rows.where(wanted | F.col("batch_id").isNull() if None in names else wanted)
