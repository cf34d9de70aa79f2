"""Joins of topic messages with the offset ranges that consumer runs have read.

A range is cut into blocks whose sizes are powers of 16, as few as possible
(at most 30 of each size), and a message lies in one block of each size. Both
therefore meet on equal blocks: no offset of a range is listed, and a block's
messages can be summed up once for all ranges that contain it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 4
BLOCK = ["partition", "level", "block"]


def _levels(ranges: DataFrame) -> int:
    """How many block sizes the longest range needs."""
    longest = ranges.agg(F.max(F.col("last_offset") - F.col("first_offset") + 1)).first()[0] or 1
    return max(1, -(-int(longest).bit_length() // BITS))


def _numbers(start: Column, end: Column) -> Column:
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _of_level(level: int, blocks: Column) -> Column:
    return F.transform(blocks, lambda block: F.struct(F.lit(level).alias("level"), block.alias("block")))


def range_blocks(ranges: DataFrame, levels: int) -> DataFrame:
    """``ranges`` once per block that they are cut into; those without offsets are left out."""
    first, end = F.col("first_offset"), F.col("last_offset") + 1
    parts = []
    for level in range(levels):
        # Whole blocks of this size, and of the next one, within the range.
        start, stop = -F.shiftright(-first, BITS * level), F.shiftright(end, BITS * level)
        wider, narrower = -F.shiftright(-first, BITS * (level + 1)), F.shiftright(end, BITS * (level + 1))
        edges = F.concat(_numbers(start, F.shiftleft(wider, BITS)), _numbers(F.shiftleft(narrower, BITS), stop))
        blocks = F.when(wider < narrower, edges).otherwise(_numbers(start, stop))
        parts.append(_of_level(level, blocks))
    return ranges.where(first <= F.col("last_offset")).select("*", F.explode(F.concat(*parts)).alias("_b")).select(
        *ranges.columns, "_b.level", "_b.block")


def message_blocks(messages: DataFrame, levels: int) -> DataFrame:
    """``messages`` once per block size, with the block that they lie in."""
    blocks = [F.struct(F.lit(n).alias("level"), F.shiftright("offset", BITS * n).alias("block")) for n in range(levels)]
    return messages.select("*", F.explode(F.array(*blocks)).alias("_b")).select(*messages.columns, "_b.level", "_b.block")


def lag_by_run(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per consumer run and partition, how many messages it read and how long they had waited when it was finished.

    A message that several runs read counts in each. Runs without a finish
    have no delays.
    """
    ranges = runs.select("run_id", "partition", "first_offset", "last_offset")
    levels = _levels(ranges)
    micros = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', timestamp)").cast("decimal(20, 0)")
    sums = message_blocks(messages.select("partition", "offset", "timestamp"), levels).groupBy(*BLOCK).agg(
        F.count(F.lit(1)).alias("n"), F.sum(micros).alias("micros"), F.min("timestamp").alias("oldest"))
    read = range_blocks(ranges, levels).join(sums, BLOCK).groupBy("run_id", "partition").agg(
        F.sum("n").alias("messages"), F.sum("micros").alias("micros"), F.min("oldest").alias("oldest"))
    finished = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', finished_at)").cast("decimal(20, 0)")
    waited = F.col("messages").cast("decimal(20, 0)") * finished - F.col("micros")
    return runs.select("run_id", "partition", "finished_at").join(read, ["run_id", "partition"], "left").select(
        "run_id", "partition", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        (waited.cast("double") / F.col("messages") / 1e6).alias("avg_delay_s"),
        (F.expr("timestampdiff(MICROSECOND, oldest, finished_at)") / F.lit(1e6)).alias("max_delay_s"),
    )


def lost_messages(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """``partition`` and ``offset`` of messages that crashed runs had read and no finished run has stored.

    ``lost_by`` is the smallest run that had read the message. Messages that no
    run has read are still waiting and not lost.
    """
    places = messages.select("partition", "offset")
    crashed, finished = runs.where("finished_at IS NULL"), runs.where("finished_at IS NOT NULL")
    levels = _levels(runs)
    # One row per block and kind of run, however often runs have read it. Few runs crash, so few messages go on.
    taken = range_blocks(crashed, levels).groupBy(*BLOCK).agg(F.min("run_id").alias("run_id"))
    stored = range_blocks(finished, levels).select(*BLOCK).distinct()
    touched = message_blocks(places, levels).join(taken, BLOCK).groupBy("partition", "offset").agg(
        F.min("run_id").alias("lost_by"))
    safe = message_blocks(touched.select("partition", "offset"), levels).join(stored, BLOCK, "left_semi")
    return touched.join(safe.select("partition", "offset"), ["partition", "offset"], "left_anti")


def publish_run_audit(log: DataFrame, messages: DataFrame, budget: int, per_feed: int) -> DataFrame:
    """Per producer run: its sends, those acknowledged and those of them that the topic lacks, and broken limits.

    The limits count acknowledged messages, in all and per source, null being
    a source.
    """
    acknowledged = F.col("partition").isNotNull() & F.col("offset").isNotNull()
    held = messages.select("partition", "offset", F.lit(True).alias("held")).distinct()
    per_source = log.join(held, ["partition", "offset"], "left").groupBy("run_id", "source").agg(
        F.count(F.lit(1)).alias("sends"), F.count_if(acknowledged).alias("acknowledged"),
        F.count_if(acknowledged & F.col("held").isNull()).alias("missing"))
    return per_source.groupBy("run_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("sends", "acknowledged", "missing")],
        F.count_if(F.col("acknowledged") > per_feed).alias("feeds_over_limit"),
    ).select("run_id", "sends", "acknowledged", "missing", (F.col("acknowledged") > budget).alias("over_budget"),
             "feeds_over_limit")
