"""From raw documents to packed training sequences, in stages that are each written to storage.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the input
tables, and returns what it keeps with the columns of ``documents``; the last
returns pieces of packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import mixing, packing, quality, simhash
from newsloom.llm.queries import TOKENIZER, learned_languages, learned_quality
from newsloom.session import new_work_dir
from newsloom.sources.tables import table_path

# Of labelled documents, all but a few of some words score above 0.5; random letters and other languages stay below 0.2.
KNOWN_LANGUAGE = 0.25


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the learned languages, gibberish among them, and those without a letter."""
    return docs.where(learned_languages(spark, docs)("text")["score"] >= KNOWN_LANGUAGE)


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for poor ones."""
    score = learned_quality(spark, docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(score("text") >= quality.GOOD)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents to its target weight, some of them repeatedly."""
    return mixing.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents; the tokenizer lies in the folder ``TOKENIZER_DIR``."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", in_a_known_language),
    ("quality", of_good_quality),
    ("near-duplicates", without_near_duplicates),
    ("mix", mixed_by_source),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written in the session's shared folder and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
