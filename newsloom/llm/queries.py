"""Runnable jobs over a folder of tables: one function per job, ``(spark, base)``.

``base`` holds ``documents``, ``embeddings``, ``pages`` and ``labels`` as
``<base>/<name>.parquet``. Jobs that learn hold out a share of the documents by
a checksum of their id, so that the rest shows how well they do.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import (
    digests, embeddings, host_rules, language_id, language_model, licenses, mixing, packing, quality, simhash, urls,
)
from newsloom.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def remainder(doc_id: str, by: int) -> Column:
    """CRC-32 of the id's decimal digits, modulo ``by``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % by


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of documents."""
    return simhash.near_duplicates(_table(spark, base, "documents"))


def learned_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame):
    """A quality scorer, learned from the labels of documents that are not held out."""
    known = labels.where("quality is not null").where(remainder("doc_id", 5) != 0)
    known = known.groupBy("doc_id").agg(F.max("quality").alias("label"))
    # Drawn before the texts are joined: about ``LEARNED_DOCS`` ids, whatever the number of labels.
    share = min(1.0, quality.LEARNED_DOCS / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return quality.scorer(spark, quality.learn(examples))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score and verdict."""
    docs = _table(spark, base, "documents")
    score = learned_quality(spark, docs, _table(spark, base, "labels"))
    scored = docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def document_digests(spark: SparkSession, base: str) -> DataFrame:
    """Every document's digest, compared with its edited text's and the next document's."""
    return digests.digests(_table(spark, base, "documents"))


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of embeddings with equal labels."""
    return embeddings.near_duplicates(_table(spark, base, "embeddings"))


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """License statements in every document."""
    return licenses.detect(_table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences; the tokenizer lies in the folder ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack(_table(spark, base, "documents"), path, with_ids=False)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return urls.judge(_table(spark, base, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's log-probability, learned from those that are not held out."""
    scored = language_model.score(_table(spark, base, "documents"), remainder("doc_id", 5) != 1)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte",
    )


def learned_languages(spark: SparkSession, docs: DataFrame):
    """A language identifier, learned from the documents that are not held out."""
    return language_id.identifier(spark, language_id.learn(docs.where(remainder("doc_id", 4) != 2), F.col("lang")))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language."""
    docs = _table(spark, base, "documents")
    found = docs.select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), learned_languages(spark, docs)("text").alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix(_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "times"
    )


def host_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which documents to keep by quality rules, applied to each document and to its source as a whole."""
    return host_rules.judge(_table(spark, base, "documents"), F.col("source"))
