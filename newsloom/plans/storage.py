"""Folder layout of the layers a run writes, and their readers and writers.

* Bronze: JSON Lines, partitioned by ``batch_id`` (one batch per run) and
  ``part`` (a stream's micro-batches land as parts of their run's batch). JSON
  Lines splits across tasks, unlike one JSON array per file.
  The batch that a stream's part belongs to is kept in ``bronze_parts``, so that
  landing one finds it without listing what has landed before.
* Silver: Parquet, partitioned by ``batch_id``, written with dynamic partition
  overwrite so a rerun rewrites only its own batches.
* Gold: Parquet, appended. It may start from existing Gold locations (seeds),
  read together with the appended folder until a rebuild replaces both. A rebuild
  is written to a folder of its own and goes live with one record in
  ``gold_versions``, so a reader finds the old Gold or the new one, whole.
* Quarantine: Parquet, partitioned by ``batch_id``; a batch loaded again
  replaces its rejected rows.
* Ledgers, audit and published models: Parquet tables.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from newsloom.schemas import ARTICLE_KEYS, GOLD, SILVER

# One landed Bronze article: its position in the batch, the feed item or the
# topic message it came from, and the eight article fields.
BRONZE = StructType(
    [StructField("pos", IntegerType()), StructField("fetch_id", LongType()), StructField("item_pos", IntegerType()),
     StructField("partition", IntegerType()), StructField("offset", LongType())]
    + [StructField(k, StringType()) for k in (*ARTICLE_KEYS, "batch_id", "part")]
)

# The rebuilds of Gold, each with the folder that holds it; the greatest version is live.
GOLD_VERSIONS = StructType([StructField("version", LongType()), StructField("folder", StringType())])

LEDGER = StructType([
    StructField("batch_id", StringType()), StructField("status", StringType()),
    StructField("rows", LongType()), StructField("archived_at", TimestampNTZType()),
])


@dataclass
class Layers:
    """Locations of one deployment's layers under ``root``."""

    spark: SparkSession
    root: str
    gold_seeds: list[str] = field(default_factory=list)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # -- Bronze ---------------------------------------------------------------
    def land_bronze(self, rows: DataFrame) -> None:
        """Write article rows (with ``batch_id``, ``part`` and ``pos``) as JSON Lines; an empty run writes no batch.

        A part that is landed again, after a crash for example, replaces its first copy.
        """
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "part")
            .option("ignoreNullFields", "false")
            .json(self.path("bronze"))
        )

    def bronze(self, batch_id: str | None = None) -> DataFrame:
        """All landed articles, or those of one batch, of which only its own folder is listed."""
        self._ensure("bronze", BRONZE, "json", "batch_id", "part")
        return self._batch("bronze", BRONZE, "json", batch_id)

    def batch_of_part(self, part: str, batch_id: str) -> str:
        """The batch that a stream's part belongs to: the one it was given first, or from now on ``batch_id``."""
        name = f"bronze_parts/{part}"
        known = self.spark.read.schema("batch_id string").parquet(self.path(name)).first() if self.exists(name) else None
        if known:
            return known.batch_id
        self.overwrite(name, self.spark.createDataFrame([(batch_id,)], "batch_id string").coalesce(1))
        return batch_id

    def bronze_names(self) -> DataFrame:
        names = sorted({re.search("batch_id=([^/]+)", path)[1] for path in self.bronze().inputFiles()})
        return self.spark.createDataFrame([(name,) for name in names], "batch_id string")

    # -- Silver ---------------------------------------------------------------
    def write_silver(self, rows: DataFrame) -> None:
        self.replace_batches("silver", rows)

    def silver(self, batch_id: str | None = None) -> DataFrame:
        """All Silver articles, or those of one batch, of which only its own folder is listed."""
        self._ensure("silver", SILVER, "parquet", "batch_id")
        return self._batch("silver", SILVER, "parquet", batch_id).select(*SILVER.fieldNames())

    # -- Gold -----------------------------------------------------------------
    def _gold_folder(self) -> str | None:
        """The folder of the rebuild that is live; none before the first."""
        if not self.exists("gold_versions"):
            return None
        newest = self.table("gold_versions", GOLD_VERSIONS).agg(F.max_by("folder", "version")).first()
        return newest[0]

    def gold(self, *more: StructField) -> DataFrame:
        """Live Gold; ``more`` names columns that a rebuild kept beside Gold's own (null in rows without them)."""
        folder, reader = self._gold_folder(), self.spark.read.schema(StructType([*GOLD, *more]))
        if folder:
            return reader.parquet(self.path(folder))
        self._ensure("gold", GOLD, "parquet")
        return reader.parquet(*self.gold_seeds, self.path("gold"))

    def append_gold(self, rows: DataFrame) -> None:
        rows.select(*GOLD.fieldNames()).write.mode("append").parquet(self.path(self._gold_folder() or "gold"))

    def stage_gold(self, rows: DataFrame, *more: str) -> str:
        """Write ``rows``, which may read Gold, as a Gold that is not live yet; returns its folder's name."""
        folder = f"gold_{uuid.uuid4().hex}"
        rows.select(*GOLD.fieldNames(), *more).write.parquet(self.path(folder))
        return folder

    def switch_gold(self, folder: str) -> None:
        """Let a staged Gold replace the live one, seeds included, with one small record."""
        last = self.table("gold_versions", GOLD_VERSIONS).agg(F.max("version")).first()[0]
        record = self.spark.createDataFrame([((last or 0) + 1, folder)], GOLD_VERSIONS)
        self.append("gold_versions", record.coalesce(1))

    def overwrite_gold(self, rows: DataFrame, *more: str) -> None:
        """Replace Gold with ``rows``; a stop before the switch leaves the old Gold live."""
        self.switch_gold(self.stage_gold(rows, *more))

    # -- Tables ---------------------------------------------------------------
    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path(name))

    def replace_batches(self, name: str, rows: DataFrame) -> None:
        """Write rows by ``batch_id``; batches among them replace their earlier rows, others stay."""
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path(name))
        )

    def overwrite(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.path(name))

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        if schema is not None:
            self._ensure(name, schema, "parquet")
            return self.spark.read.schema(schema).parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.schema("_ int").parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def _batch(self, name: str, schema: StructType, fmt: str, batch_id: str | None) -> DataFrame:
        reader = self.spark.read.schema(schema).format(fmt)
        if batch_id is None:
            return reader.load(self.path(name))
        folder = f"{name}/batch_id={batch_id}"
        if not self.exists(folder):
            return self.spark.createDataFrame([], schema)
        return reader.option("basePath", self.path(name)).load(self.path(folder))

    def _ensure(self, name: str, schema: StructType, fmt: str, *partition_by: str) -> None:
        # An empty table is a folder holding no rows, so that readers with a
        # declared schema see zero rows instead of a missing path.
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.mode("append").format(fmt).partitionBy(*partition_by).save(
                self.path(name))


def ledger_rows(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("batch_id").cast("string"), F.col("status").cast("string"),
        F.col("rows").cast("long"), F.col("archived_at").cast("timestamp_ntz"),
    )
