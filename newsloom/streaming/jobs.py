"""Streaming jobs over the article topic.

Every job runs with ``trigger(availableNow=True)``: it drains what is
available, commits its offsets in the checkpoint and stops, so an hourly
schedule gets micro-batch semantics and a restart resumes from the stored
offsets. Each micro-batch is written by ``foreachBatch`` into a folder named
by its epoch with overwrite, so a batch replayed after a failure replaces
its own earlier output instead of duplicating it.

Running results (per-source counts, first message per story or id) keep
their state in the streaming state store with no watermark, so keys never
expire, and are read from there.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from newsloom.functions.dates import parse_pubdate
from newsloom.operators import bronze as bz
from newsloom.operators import gold as gd
from newsloom.operators.offsets import lost_messages
from newsloom.operators.rows import dense_positions
from newsloom.plans.batch import batch_name
from newsloom.plans.storage import Layers
from newsloom.schemas import ARTICLE_KEYS
from newsloom.session import checkpoint_root
from newsloom.streaming import decode as dc


# The parts of Bronze batches that hold recovered messages, and the table of those that could not be decoded.
RECOVERED = "recovered"
REFUSED = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("timestamp", TimestampNTZType()),
    StructField("reason", StringType()),
])


def _epoch_path(base: str, epoch: int) -> str:
    return f"{base.rstrip('/')}/epoch={epoch}"


def write_epoch(df: DataFrame, base: str, epoch: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own epoch folder, replacing any earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(_epoch_path(base, epoch))


def read_epochs(spark: SparkSession, base: str, schema: StructType, fmt: str = "parquet",
                part: str = "epoch") -> DataFrame:
    """All epochs of a per-micro-batch table, with the ``epoch`` column."""
    full = StructType(schema.fields + [StructField(part, LongType())])
    spark.createDataFrame([], full).write.mode("append").partitionBy(part).format(fmt).save(base)
    return spark.read.schema(full).format(fmt).load(base)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Drain everything available through ``handler`` and stop."""
    q = (
        stream.writeStream
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(handler)
        .start()
    )
    q.awaitTermination()


# -- Stateless: decode, quarantine, drain ---------------------------------------

def decode_to_table(messages: DataFrame, layers: Layers, name: str = "decoded") -> DataFrame:
    """Decoded messages, written per micro-batch; returns the table read back."""
    out = layers.path(name)

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(dc.stream_decode(batch), out, epoch)

    run_available(messages, layers.path(f"_checkpoints/{name}"), handle)
    schema = dc.stream_decode(messages.sparkSession.createDataFrame([], messages.schema)).schema
    return read_epochs(layers.spark, out, schema).drop("epoch")


def bad_messages_to_table(messages: DataFrame, layers: Layers, name: str = "stream_quarantine") -> DataFrame:
    out = layers.path(name)

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(dc.stream_bad_messages(batch), out, epoch)

    run_available(messages, layers.path(f"_checkpoints/{name}"), handle)
    schema = dc.stream_bad_messages(messages.sparkSession.createDataFrame([], messages.schema)).schema
    return read_epochs(layers.spark, out, schema).drop("epoch")


def land_messages(rows: DataFrame, layers: Layers, consumer: str, epoch: int | str, batch_id: str) -> str:
    """Land one micro-batch of decoded messages as a part of a Bronze batch; returns the batch's name.

    A micro-batch replayed after a failure replaces its earlier part, under
    the batch name it had then. Positions go on from the batch's other parts.
    """
    part = f"{consumer}-{epoch}"
    batch_id = layers.batch_of_part(part, batch_id)
    last = layers.bronze(batch_id).where(F.col("part") != part).agg(F.max("pos")).first()[0]
    start = 0 if last is None else last + 1
    landed = dense_positions(rows, ["timestamp", "partition", "offset"]).withColumns({
        "pos": F.col("pos") + start, "batch_id": F.lit(batch_id), "part": F.lit(part)})
    layers.land_bronze(landed.select("batch_id", "part", "pos", "partition", "offset", *ARTICLE_KEYS))
    return batch_id


def drain_to_bronze(messages: DataFrame, layers: Layers, run_ts: datetime) -> DataFrame:
    """Land all available messages as one Bronze batch named by the run time.

    The batch lies beside those of the feeds, so the next Silver run cleans
    it. Malformed messages are quarantined with their reason instead of
    stopping the consumer. An empty drain writes no rows. Returns the batch.
    """
    batch_id = batch_name("streaming", run_ts)
    landed = {batch_id}

    def handle(batch: DataFrame, epoch: int) -> None:
        tagged = dc.with_reason(batch).persist()
        good = dc.decoded_rows(tagged)
        # A micro-batch without decodable messages lands nothing (and no quarantine without bad ones).
        if not good.isEmpty():
            landed.add(land_messages(good, layers, "drain", epoch, batch_id))
        bad = dc.bad_rows(tagged)
        if not bad.isEmpty():
            write_epoch(bad, layers.path("drain_quarantine"), epoch)
        tagged.unpersist()

    run_available(messages, layers.path("_checkpoints/drain"), handle)
    return layers.bronze().where(F.col("batch_id").isin(landed)).select(
        "partition", "offset", "batch_id", *ARTICLE_KEYS)


def recover_lost_messages(messages: DataFrame, runs: DataFrame, layers: Layers, run_ts: datetime) -> DataFrame:
    """Land the messages that crashed consumer runs had taken but never stored; returns the landed rows.

    Their offsets are committed, so no later run reads them again. They become
    one Bronze batch, or part of the batch that was drained at the same time;
    without any, nothing is landed. Lost messages that cannot be decoded go to
    ``recovery_quarantine``. What an earlier recovery has settled is left out.
    """
    batch_id, key = batch_name("streaming", run_ts), ["partition", "offset"]
    checkpoint_root(messages.sparkSession)
    landed = layers.bronze().where(F.col("part").startswith(f"{RECOVERED}-")).select(*key)
    refused = layers.table("recovery_quarantine", REFUSED).select(*key)
    lost = lost_messages(messages, runs).join(landed.unionByName(refused), key, "left_anti").checkpoint()
    tagged = dc.with_reason(messages.join(lost, key)).checkpoint()
    bad = dc.bad_rows(tagged)
    if not bad.isEmpty():
        layers.append("recovery_quarantine", bad)
    good = dc.decoded_rows(tagged)
    if not good.isEmpty():
        land_messages(good, layers, RECOVERED, batch_id, batch_id)
    part = (F.col("batch_id") == batch_id) & (F.col("part") == f"{RECOVERED}-{batch_id}")
    return layers.bronze().where(part).join(lost, key).select(*key, "lost_by", "batch_id", *ARTICLE_KEYS)


# -- Stateful: running counts and first-seen -----------------------------------

def running_totals(stream: DataFrame, layers: Layers, name: str) -> DataFrame:
    """Bring a stateful aggregation up to date and read its groups: their keys and the state of their aggregates.

    The totals live in the stream's state store alone, so a run writes only
    what has changed.
    """
    checkpoint = layers.path(f"_checkpoints/{name}")
    stream.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    return layers.spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")


# What ``min_by`` keeps of the first message, as the state names it.
FIRST = "valueWithExtremumOrdering"


def _arrival_order():
    return F.struct("timestamp", "partition", "offset")


def stream_source_counts(messages: DataFrame, layers: Layers) -> DataFrame:
    """Per key: decoded messages, distinct non-null ids and the last message time.

    State is kept per (key, id), so a hot feed spreads over many state keys.
    """
    per_id = dc.stream_decode(messages).groupBy("key_text", "id").agg(
        F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_message_at")
    )
    return running_totals(per_id, layers, "source_id_counts").groupBy("key_text").agg(
        F.sum("count").cast("long").alias("messages"),
        F.count("id").alias("articles"),
        F.max("max").alias("last_message_at"),
    )


def first_message_per_id(messages: DataFrame, layers: Layers) -> DataFrame:
    """For every non-null id, the date and source of its first message (state without expiry)."""
    firsts = (
        dc.stream_decode(messages)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.struct("date", "source"), _arrival_order()))
    )
    return running_totals(firsts, layers, "first_per_id").select("id", f"{FIRST}.*")


def stream_daily_volume(messages: DataFrame, layers: Layers, run_ts: datetime) -> DataFrame:
    """Distinct ids per publication day of their first message; late messages still count."""
    firsts = first_message_per_id(messages, layers)
    day = F.to_date(parse_pubdate(F.col("date"), run_ts))
    return (
        firsts.where(day.isNotNull())
        .groupBy(day.alias("published_date"))
        .agg(F.count(F.lit(1)).alias("article_count"), F.count_distinct("source").alias("active_sources"))
    )


def stream_rescrape_dedup(messages: DataFrame, layers: Layers) -> DataFrame:
    """One row per (source, url): the first message's id and time, and the number of copies."""
    per_story = (
        dc.stream_decode(messages)
        .where(F.col("url").isNotNull() & (F.col("url") != ""))
        .groupBy("source", "url")
        .agg(
            F.min_by(F.struct("id", "timestamp"), _arrival_order()), F.count(F.lit(1)),
        )
    )
    return running_totals(per_story, layers, "story_firsts").select(
        "source", "url", f"{FIRST}.id", F.col(f"{FIRST}.timestamp").alias("first_seen"), F.col("count").alias("copies"))


# -- Hourly run: topic to Gold --------------------------------------------------

def streaming_hourly_run(messages: DataFrame, layers: Layers, clock: Callable[[], datetime] = datetime.now) -> DataFrame:
    """Topic messages through Bronze and Silver into Gold, insert-if-absent; no marts, no checks.

    Per micro-batch: quarantine malformed messages, land the decoded ones in
    Bronze, clean and stamp them into Silver with the micro-batch's
    processing time, then append to Gold the first valid row of every id
    Gold does not hold, in (timestamp, partition, offset) order. Offsets are
    committed after the Gold write; a replayed batch finds its ids in Gold.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        now = clock()
        tagged = dc.with_reason(batch).persist()
        write_epoch(dc.bad_rows(tagged), layers.path("hourly_quarantine"), epoch)
        batch_id = f"{batch_name('streaming', now)}_{epoch}"
        landed = land_messages(dc.decoded_rows(tagged), layers, "hourly", epoch, batch_id)
        tagged.unpersist()
        layers.write_silver(bz.to_silver(layers.bronze(landed), now))
        stored = layers.silver(landed)
        layers.append_gold(gd.gold_insert_if_absent(gd.validate(stored, now), layers.gold()).checkpoint())

    run_available(messages, layers.path("_checkpoints/hourly"), handle)
    return layers.gold()
