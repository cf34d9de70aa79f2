"""Bronze and Silver operators: landed-file scans, pending batches, cleaning, stamping, union."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.dates import iso_column
from newsloom.functions.html import html_clean
from newsloom.functions.json import is_one_value
from newsloom.schemas import ARTICLE_KEYS, ARTICLE_OBJECT

SILVER_LAYER = "silver"


def batch_file_status(bronze: DataFrame) -> DataFrame:
    """Per landed file: whether its body is a JSON array, and its element count.

    ``json_array_length`` is NULL for a body that is not valid JSON or whose
    top level is not an array, so truncated files are reported, not fatal.
    """
    n = F.when(is_one_value(F.col("body")), F.json_array_length("body"))
    return bronze.select("batch_id", "landed_at", n.isNotNull().alias("is_array"), n.alias("elements"))


def _element_texts():
    # Exact JSON text of every array element (a string element keeps its
    # quotes, so it is never mistaken for an object). Bodies the variant
    # reader refuses (a repeated key inside an object) fall back to plain
    # string elements, where only a string that spells an object is ambiguous.
    exact = F.transform(F.from_json("body", "array<variant>"), lambda v: F.to_json(v))
    return F.coalesce(exact, F.from_json("body", "array<string>"))


def json_batch_scan(bronze: DataFrame) -> DataFrame:
    """One row per article object in every landed JSON-array file, with its array position.

    Each body is split into its elements as JSON text, elements that are not
    objects are dropped, and each object is read against the declared
    article schema (missing keys and JSON nulls give NULL; other keys are
    ignored). All of it is built-in JSON functions; nothing is inferred.
    """
    elements = bronze.where(F.json_array_length("body").isNotNull() & is_one_value(F.col("body"))).select(
        "batch_id", F.posexplode(_element_texts()).alias("pos", "element")
    )
    return elements.where(F.json_object_keys("element").isNotNull()).select(
        "batch_id", "pos", F.from_json("element", ARTICLE_OBJECT).alias("a")
    ).select("batch_id", "pos", *[F.col(f"a.{k}").alias(k) for k in ARTICLE_KEYS])


def unprocessed_batches(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Landed batches whose name does not occur in Silver yet (decided by name only)."""
    done = silver.select("batch_id").distinct()
    return bronze.join(done, "batch_id", "left_anti").select("batch_id", "landed_at")


def silver_stamp(rows: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """Add the run's processing time (ISO text, shared by every row) and the layer name."""
    return rows.withColumns(
        {"processed_at": iso_column(run_ts), "processing_layer": F.lit(SILVER_LAYER)}
    )


def clean_articles(rows: DataFrame) -> DataFrame:
    """Strip markup from ``content`` only; titles and other fields pass through untouched."""
    return rows.withColumn("content", html_clean(F.col("content")))


def to_silver(rows: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """Bronze article rows to Silver rows: clean content, stamp time and layer."""
    return silver_stamp(clean_articles(rows), run_ts).select(
        "batch_id", "pos", *ARTICLE_KEYS, "processed_at", "processing_layer"
    )


def union_ingest(file_rows: DataFrame, stream_rows: DataFrame) -> DataFrame:
    """Bag union of landed-file articles and decoded topic messages; duplicates stay."""
    files = file_rows.select(
        F.lit("file").alias("origin"), F.col("batch_id").alias("ref"), F.col("pos").cast("long").alias("pos"),
        *ARTICLE_KEYS,
    )
    stream = stream_rows.select(
        F.lit("stream").alias("origin"), F.col("partition").cast("string").alias("ref"),
        F.col("offset").alias("pos"), *ARTICLE_KEYS,
    )
    return files.unionByName(stream)
