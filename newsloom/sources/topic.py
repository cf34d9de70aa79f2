"""The article topic and the warehouse as Spark connectors.

These need the Spark Kafka connector and a JDBC driver on the classpath,
which this package does not bundle; the jobs read the topic as a table of
messages with the same columns instead (``read_stream_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARTICLE_TOPIC = "news_articles_raw"


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = ARTICLE_TOPIC,
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Topic messages as a stream with the message table's columns.

    A new checkpoint starts from the earliest offsets; afterwards the
    checkpoint's offsets decide, so a restarted job resumes where it stopped.
    A run takes its whole backlog at once, unless ``max_offsets_per_trigger`` splits it.
    """
    limit = {"maxOffsetsPerTrigger": str(max_offsets_per_trigger)} if max_offsets_per_trigger else {}
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
        .options(**limit)
        .load()
        .select("topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
                "key", "value")
    )


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = ARTICLE_TOPIC) -> None:
    """Send messages (``key``, ``value``) to the topic, acknowledged by all in-sync replicas, retried up to 3 times."""
    (
        messages.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("kafka.retries", "3")
        .option("topic", topic)
        .save()
    )


def export_gold_jdbc(rows: DataFrame, url: str, table: str = "articles_gold",
                     properties: dict[str, str] | None = None, partitions: int = 8) -> None:
    """Append Gold rows to a warehouse table over JDBC, with a bounded number of connections."""
    rows.coalesce(partitions).write.mode("append").jdbc(url, table, properties=properties or {})
