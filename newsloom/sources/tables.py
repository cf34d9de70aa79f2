"""Scans of the input tables, one Parquet table per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference).

    Column pruning and filter pushdown reach the Parquet scan because the
    callers only ever ``select``/``where`` on the returned DataFrame.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def read_stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream of new Parquet files.

    The table lives as ``<base>/<name>.parquet``, one file or a folder of part
    files. Parts added to the folder later arrive as new data, and so do tables
    of that name in a subfolder (``<base>/2025-03-10/<name>.parquet``). One
    ``availableNow`` run takes its whole backlog as a single micro-batch,
    unless ``max_files_per_trigger`` splits it.
    """
    reader = spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base.rstrip('/')}/{{{name}.parquet,*/{name}.parquet}}")
