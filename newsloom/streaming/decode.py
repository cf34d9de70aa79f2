"""Decoding of topic messages: UTF-8 JSON objects keyed by feed name.

Works on a streaming or a static DataFrame of messages. Every check is a
built-in expression: ``is_valid_utf8`` on the raw bytes, ``json_object_keys``
(NULL unless the text is a JSON object) and ``try_parse_json`` /
``json_array_length`` for other valid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.json import is_one_value
from newsloom.schemas import ARTICLE_KEYS, ARTICLE_OBJECT

NOT_UTF8, NOT_JSON, NOT_OBJECT = "not_utf8", "not_json", "not_object"


def _text() -> Column:
    return F.col("value").cast("string")


def reject_reason() -> Column:
    """Why a message cannot be decoded as an article object; NULL when it can."""
    text = _text()
    is_object = F.json_object_keys(text).isNotNull()
    read = is_object | F.try_parse_json(text).isNotNull() | F.json_array_length(text).isNotNull()
    is_json = read & is_one_value(text)
    return (
        F.when(F.col("value").isNull(), F.lit(NOT_JSON))
        .when(~F.is_valid_utf8(text), F.lit(NOT_UTF8))
        .when(~is_json, F.lit(NOT_JSON))
        .when(~is_object, F.lit(NOT_OBJECT))
    )


def with_reason(messages: DataFrame) -> DataFrame:
    return messages.withColumn("reason", reject_reason())


def decoded_rows(tagged: DataFrame) -> DataFrame:
    """Rows of decodable messages: position, time, key text and the eight article fields."""
    return tagged.where(F.col("reason").isNull()).select(
        "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.from_json(_text(), ARTICLE_OBJECT).alias("a"),
    ).select("partition", "offset", "timestamp", "key_text", *[F.col(f"a.{k}").alias(k) for k in ARTICLE_KEYS])


def bad_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "reason")


def stream_decode(messages: DataFrame) -> DataFrame:
    return decoded_rows(with_reason(messages))


def stream_bad_messages(messages: DataFrame) -> DataFrame:
    return bad_rows(with_reason(messages))


def encode_messages(articles: DataFrame) -> DataFrame:
    """Articles to topic messages: key = source bytes (NULL for ''), value = UTF-8 JSON object.

    ``to_json`` writes non-ASCII characters unescaped; every object carries
    all eight keys, a missing value as JSON null.
    """
    value = F.to_json(F.struct(*[F.col(k) for k in ARTICLE_KEYS]), {"ignoreNullFields": "false"})
    return articles.select(
        "fetch_id", "item_pos",
        F.encode(F.nullif(F.col("source"), F.lit("")), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def partition_health(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, decodable and malformed ones, offset span and gaps.

    ``missing_offsets`` counts offsets inside the span that hold no message
    (compaction or loss); a repeated offset counts once.
    """
    tagged = with_reason(messages)
    return tagged.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("decoded"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count_distinct("offset")).alias("missing_offsets"),
        F.max("timestamp").alias("last_message_at"),
    )
