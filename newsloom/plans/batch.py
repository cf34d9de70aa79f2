"""Batch runs: feeds to Bronze, Bronze to Silver, Silver to Gold, models, checks, daily run.

Each run takes DataFrames of its inputs and a :class:`Layers` to write to.
Runs are safe to repeat: Silver batches are named by their Bronze batch and
skipped once present, Gold only receives ids it does not hold yet, and
ledgers are written after the data they describe.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from newsloom.functions.dates import ts_literal
from newsloom.operators import bronze as bz
from newsloom.operators import feeds as fd
from newsloom.operators import gold as gd
from newsloom.operators import marts as mt
from newsloom.operators import pages as pg
from newsloom.operators.quality import quality_suite
from newsloom.operators.rows import dense_positions, in_batches
from newsloom.operators.staging import stg_articles
from newsloom.plans.storage import LEDGER, Layers, ledger_rows
from newsloom.session import checkpoint_root
from newsloom.schemas import ARTICLE_KEYS


class QuarantineError(RuntimeError):
    """Raised in strict mode when rows fail the Gold constraints, before anything is written."""


class QualityCheckError(RuntimeError):
    """Raised when a quality check fails and the caller asked for failures to stop the run."""


def batch_name(mode: str, run_ts: datetime) -> str:
    """Bronze batch name: the mode, then the run time as yyyyMMdd_HHmmss."""
    return f"{mode}_{run_ts:%Y%m%d_%H%M%S}"


# -- Feeds to Bronze ------------------------------------------------------------

def build_articles(items: DataFrame, pages: DataFrame, run_ts: datetime | Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze article records from feed items and fetched pages.

    Callers cut the items first (the first N per document, or one run's
    budget) and pass them materialized; only pages some item links to are
    parsed. Content is the page text for the item's exact link when
    non-empty, else the item's description with its markup. ``keep`` names
    further item columns to return.
    """
    enriched = pg.page_enrich(items, pg.page_text(pg.pages_for_items(pages, items)))
    return enriched.select(
        "fetch_id", "item_pos", *keep,
        fd.article_id().alias("id"),
        fd.title_or_placeholder().alias("title"),
        fd.author_fallback().alias("author"),
        fd.date_or_run_time(run_ts).alias("date"),
        fd.category_or_general().alias("category"),
        "content", "source", F.col("link").alias("url"),
    )


def feeds_to_bronze(fetches: DataFrame, pages: DataFrame, layers: Layers, run_ts: datetime,
                    limit: int = fd.FEED_HEAD) -> DataFrame:
    """Land one Bronze batch of this run's articles; returns the landed rows.

    Articles landed per source are recorded in ``bronze_runs``.

    Article ids are random, so the records are checkpointed once (ids drawn
    exactly once) before positions are assigned and the batch is written.
    """
    batch_id = batch_name("batch", run_ts)
    checkpoint_root(fetches.sparkSession)
    # Items are checkpointed so each feed document is parsed once although the
    # items are read twice (their links pick the pages to parse, then the join).
    items = fd.feed_items(fd.parse_fetches(fetches), limit).checkpoint()
    articles = build_articles(items, pages, run_ts).checkpoint()
    landed = dense_positions(articles, ["fetch_id", "item_pos"]).withColumns(
        {"batch_id": F.lit(batch_id), "part": F.lit("feeds")})
    layers.land_bronze(landed.select("batch_id", "part", "pos", "fetch_id", "item_pos", *ARTICLE_KEYS))
    layers.append("bronze_runs", articles.groupBy("source").agg(F.count(F.lit(1)).alias("articles")).select(
        F.lit(batch_id).alias("batch_id"), "source", "articles", ts_literal(run_ts).alias("run_ts")))
    return layers.bronze().where(F.col("batch_id") == batch_id).select(
        "batch_id", "fetch_id", "item_pos", *ARTICLE_KEYS
    )


# -- Bronze to Silver -----------------------------------------------------------

@dataclass
class BronzeInput:
    """Landed batches (``batch_id``, ``landed_at``, ``is_array``) and their article rows."""

    batches: DataFrame
    rows: DataFrame

    @staticmethod
    def from_files(bronze_batches: DataFrame) -> "BronzeInput":
        """Landed JSON-array files (one row per file with its body)."""
        return BronzeInput(
            bz.batch_file_status(bronze_batches).select("batch_id", "landed_at", "is_array"),
            bz.json_batch_scan(bronze_batches),
        )

    @staticmethod
    def from_layers(layers: Layers) -> "BronzeInput":
        """Batches this deployment landed as JSON Lines (always readable), from feeds and from the topic."""
        batches = layers.bronze_names().withColumns(
            {"landed_at": F.lit(None).cast("timestamp_ntz"), "is_array": F.lit(True)})
        return BronzeInput(batches, layers.bronze().select("batch_id", "pos", *ARTICLE_KEYS))

    def union(self, other: "BronzeInput") -> "BronzeInput":
        return BronzeInput(self.batches.unionByName(other.batches), self.rows.unionByName(other.rows))


def bronze_to_silver(bronze: BronzeInput, silver_done: DataFrame, layers: Layers, run_ts: datetime,
                     stamp: Column | None = None) -> DataFrame:
    """Clean every pending Bronze batch into Silver and record the run in the ledger.

    A batch is pending when its name is in neither Silver nor the ledger.
    Pending batches whose file is not a JSON array are set aside as
    ``invalid``; the rest are cleaned and written as Silver batches of the
    same name. Batches already in Silver are recorded as ``skipped``. The
    ledger is appended only after the Silver write succeeds, then the run's
    totals by status (``silver_runs``). Returns the Silver rows this run
    wrote. ``stamp`` may give a processing time by batch instead of ``run_ts``.
    """
    archived = layers.table("bronze_ledger", LEDGER).select("batch_id")
    done = silver_done.select("batch_id").distinct()
    candidates = bronze.batches.join(archived, "batch_id", "left_anti")
    flagged = candidates.join(done.withColumn("_done", F.lit(True)), "batch_id", "left").select(
        "batch_id",
        F.when(F.col("_done"), F.lit("skipped"))
        .when(~F.col("is_array"), F.lit("invalid"))
        .otherwise(F.lit("processed"))
        .alias("status"),
    ).checkpoint()
    pending = flagged.where(F.col("status") == "processed")
    layers.write_silver(bz.to_silver(in_batches(bronze.rows, pending), run_ts if stamp is None else stamp))
    written = in_batches(layers.silver(), pending)
    counts = written.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    ledger = flagged.join(counts, "batch_id", "left").select(
        "batch_id", "status", F.coalesce(F.col("rows"), F.lit(0)).alias("rows"), ts_literal(run_ts).alias("archived_at")
    )
    layers.append("bronze_ledger", ledger_rows(ledger))
    layers.append("silver_runs", layers.table("bronze_ledger").where(F.col("archived_at") == ts_literal(run_ts))
                  .groupBy("status").agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"))
                  .withColumn("run_ts", ts_literal(run_ts)))
    return written


# -- Silver to Gold -------------------------------------------------------------

QUARANTINE = StructType([
    StructField("pos", IntegerType()), StructField("id", StringType()), StructField("reasons", ArrayType(StringType())),
    StructField("rejected_at", TimestampNTZType()), StructField("batch_id", StringType()),
])


def load_gold(silver: DataFrame, layers: Layers, run_ts: datetime, strict: bool = False,
              as_of: Column | None = None) -> DataFrame:
    """Append to Gold the first valid copy of every id it does not hold; returns the audit.

    Writes, besides Gold: the quarantine, the per-batch audit and one row of
    run totals (``gold_load_runs``).

    Rejected rows go to the quarantine table with their reasons (or, in
    strict mode, stop the load before any write). The rows to insert are
    checkpointed before the append, so the audit and later reads never
    re-evaluate a plan over the Gold that the append changed. A rerun after a
    crash anywhere in between inserts nothing twice: the ids are in Gold.
    ``as_of`` may give each row the time from which dates like "yesterday"
    count, instead of ``run_ts``.
    """
    validated = gd.validate(silver, run_ts if as_of is None else as_of)
    # The quarantine, the insert choice and the audit share one validation, kept without the articles' texts.
    checkpoint_root(silver.sparkSession)
    checked = validated.select("batch_id", "pos", "id", "reasons").checkpoint()
    rejected = checked.where(F.size("reasons") > 0)
    if strict and not rejected.isEmpty():
        raise QuarantineError("Silver rows fail the Gold constraints; nothing was written")
    layers.replace_batches("gold_quarantine", rejected.withColumn("rejected_at", ts_literal(run_ts)))
    inserted = gd.gold_insert_if_absent(validated, layers.gold(), checked=checked).checkpoint()
    layers.append_gold(inserted)
    # The audit depends only on the checkpointed validation and inserts, never
    # on Gold, so it stays correct after the append.
    audit = gd.load_audit(checked, inserted).withColumn("loaded_at", ts_literal(run_ts))
    layers.append("gold_load_audit", audit)
    layers.append("gold_load_runs", audit.agg(
        F.count(F.lit(1)).alias("batches"), F.sum("processed").alias("processed"),
        F.sum("inserted").alias("inserted"), F.sum("skipped").alias("skipped"), F.sum("rejected").alias("rejected"),
    ).withColumn("run_ts", ts_literal(run_ts)))
    return audit


def silver_to_gold(silver: DataFrame, layers: Layers, run_ts: datetime, strict: bool = False) -> DataFrame:
    load_gold(silver, layers, run_ts, strict)
    return layers.gold()


def gold_replay_rebuild(silver: DataFrame, layers: Layers, run_ts: datetime) -> DataFrame:
    """Rebuild Gold from nothing by replaying every kept Silver batch in name order."""
    rebuilt = gd.first_valid_copies(gd.validate(silver, run_ts), ["batch_id", "pos"])
    layers.overwrite_gold(rebuilt)
    return layers.gold()


def load_pending(silver: DataFrame, layers: Layers, run_ts: datetime, strict: bool = False,
                 as_of: Column | None = None) -> DataFrame:
    """Load only Silver batches missing from the load ledger, then record them; returns their audit.

    Gold is appended before the batches are recorded; a crash in between
    makes the next run re-read those batches, whose ids are then present,
    so nothing is inserted twice.
    """
    loaded = layers.table("gold_load_ledger", LEDGER).select("batch_id")
    pending = silver.select("batch_id").distinct().join(loaded, "batch_id", "left_anti")
    audit = load_gold(in_batches(silver, pending), layers, run_ts, strict, as_of)
    layers.append("gold_load_ledger", ledger_rows(audit.select(
        "batch_id", F.lit("loaded").alias("status"), F.col("processed").alias("rows"),
        ts_literal(run_ts).alias("archived_at"),
    )))
    return audit


def silver_to_gold_incremental(silver: DataFrame, layers: Layers, run_ts: datetime) -> DataFrame:
    load_pending(silver, layers, run_ts)
    return layers.gold()


# -- Models and checks ----------------------------------------------------------

MODEL_ORDER = ["stg_articles", *mt.MARTS]


def materialize_models(gold: DataFrame, layers: Layers) -> dict[str, DataFrame]:
    """Publish staging and rebuild the four marts in full; returns the published tables.

    Staging is written once and the marts read the written table, so the
    dedup window over Gold runs once per build instead of once per mart.
    """
    layers.overwrite("models/stg_articles", stg_articles(gold))
    published = {"stg_articles": layers.table("models/stg_articles")}
    for name, build in mt.MARTS.items():
        layers.overwrite(f"models/{name}", build(published["stg_articles"]))
        published[name] = layers.table(f"models/{name}")
    return published


def model_row_counts(published: dict[str, DataFrame]) -> DataFrame:
    parts = [published[m].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(m).alias("model"), "row_count")
             for m in MODEL_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_quality(published: dict[str, DataFrame], registry: DataFrame, layers: Layers,
                fail_on_check: bool = False) -> DataFrame:
    """Run the declared checks on the published models; the report is written, marts stay published."""
    layers.overwrite("quality_report", quality_suite(published, registry.select("source")))
    report = layers.table("quality_report")
    if fail_on_check:
        _raise_on_failed_checks(report)
    return report


def _raise_on_failed_checks(report: DataFrame) -> None:
    if report.where(~F.col("passed")).limit(1).count() > 0:
        raise QualityCheckError("data-quality checks failed; see the quality_report table")


def daily_stages(fetches: DataFrame, pages: DataFrame, bronze_files: DataFrame, silver_given: DataFrame,
                 registry: DataFrame, layers: Layers, run_ts: datetime, strict: bool = False,
                 ) -> dict[str, Callable[[], DataFrame]]:
    """The stages of the daily batch by name, in order; each reads what those before it have written.

    Feeds land a new Bronze batch; every pending Bronze batch (landed files
    and this deployment's batches) is cleaned into Silver; all Silver that was
    not loaded before goes into Gold; staging and marts are published; the
    checks run last. They return the landed rows, the Silver rows, the load's
    audit, staging and the report of the checks.
    """
    def clean() -> DataFrame:
        bronze = BronzeInput.from_files(bronze_files).union(BronzeInput.from_layers(layers))
        done = silver_given.select("batch_id").unionByName(layers.silver().select("batch_id"))
        return bronze_to_silver(bronze, done, layers, run_ts)

    def check() -> DataFrame:
        return run_quality({model: layers.table(f"models/{model}") for model in MODEL_ORDER}, registry, layers)

    return {
        "feeds_to_bronze": lambda: feeds_to_bronze(fetches, pages, layers, run_ts),
        "bronze_to_silver": clean,
        "silver_to_gold": lambda: load_pending(silver_given.unionByName(layers.silver()), layers, run_ts, strict),
        "materialize_models": lambda: materialize_models(layers.gold(), layers)["stg_articles"],
        "quality_suite": check,
    }


def daily_batch_run(fetches: DataFrame, pages: DataFrame, bronze_files: DataFrame, silver_given: DataFrame,
                    registry: DataFrame, layers: Layers, run_ts: datetime, fail_on_check: bool = False,
                    strict: bool = False) -> DataFrame:
    """The daily batch in order; any stage's exception stops the run before the next stage.

    With ``strict`` a Silver row failing the Gold constraints stops the run
    at the load, before Gold or any model is written.
    """
    for stage in daily_stages(fetches, pages, bronze_files, silver_given, registry, layers, run_ts, strict).values():
        report = stage()
    if fail_on_check:
        _raise_on_failed_checks(report)
    return report


STAGE_REPORT = StructType([
    StructField("stage_no", IntegerType()), StructField("stage", StringType()), StructField("status", StringType()),
    StructField("rows", LongType()),
])


def run_stages(stages: dict[str, Callable[[], DataFrame]], layers: Layers) -> DataFrame:
    """Run the daily stages and report how each ended: ``succeeded``, ``failed``, or ``not_run`` after a failure.

    ``rows`` counts what a stage wrote; for the load, the inserted rows; for the
    checks, those with failures, of which one fails the stage. The report is
    also kept as ``stage_report``, and the cause of a failure is logged.
    """
    counts = {
        "silver_to_gold": lambda audit: audit.agg(F.sum("inserted")).first()[0] or 0,
        "quality_suite": lambda report: report.where(~F.col("passed")).count(),
    }
    rows, failed = [], False
    for number, (name, stage) in enumerate(stages.items(), 1):
        status, n = "not_run", None
        if not failed:
            try:
                n = counts.get(name, DataFrame.count)(stage())
                failed = name == "quality_suite" and n > 0
            except Exception:
                logging.getLogger(__name__).exception("stage %s failed", name)
                failed = True
            status = "failed" if failed else "succeeded"
        rows.append((number, name, status, n))
    layers.overwrite("stage_report", layers.spark.createDataFrame(rows, STAGE_REPORT).coalesce(1))
    return layers.table("stage_report")


__all__ = [
    "BronzeInput", "QuarantineError", "QualityCheckError", "batch_name", "build_articles", "bronze_to_silver",
    "daily_batch_run", "daily_stages", "feeds_to_bronze", "gold_replay_rebuild", "load_gold", "load_pending", "materialize_models",
    "model_row_counts", "run_quality", "run_stages", "silver_to_gold", "silver_to_gold_incremental",
]
