"""Runs that replace Gold as a whole: a rebuild from everything kept, a reviewed release, and a repair of missing texts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from newsloom.functions.dates import ts_literal
from newsloom.operators import gold as gd
from newsloom.operators.contents import with_missing_texts
from newsloom.operators.releases import gold_changes
from newsloom.plans import batch as bt
from newsloom.plans.storage import Layers
from newsloom.schemas import GOLD
from newsloom.streaming.jobs import drain_to_bronze

BATCH = StructField("batch_id", StringType())


def _replay(silver: DataFrame, layers: Layers, run_ts: datetime) -> DataFrame:
    """The Gold rows that all Silver gives, with the batch each came from; rejected rows are set aside with their reasons."""
    validated = gd.validate(silver, run_ts)
    rejected = validated.where(F.size("reasons") > 0).select("batch_id", "pos", "id", "reasons")
    layers.replace_batches("gold_quarantine", rejected.withColumn("rejected_at", ts_literal(run_ts)))
    return gd.first_valid_copies(validated, gd.LOAD_ORDER)


def warehouse_rebuild(messages: DataFrame, bronze_files: DataFrame, silver_given: DataFrame, layers: Layers,
                      run_ts: datetime) -> DataFrame:
    """Rebuild Gold from the topic, the landed files and all Silver; returns Gold with each article's batch.

    The topic's messages land beside the files as a Bronze batch, every batch
    that isn't in Silver yet is cleaned, and Gold is replaced by the first valid
    copy of each id. Malformed messages, unreadable files and rejected rows are
    set aside. A second run drains and cleans only what is new.
    """
    drain_to_bronze(messages, layers, run_ts)
    bronze = bt.BronzeInput.from_files(bronze_files).union(bt.BronzeInput.from_layers(layers))
    done = silver_given.select("batch_id").unionByName(layers.silver().select("batch_id"))
    bt.bronze_to_silver(bronze, done, layers, run_ts)
    rebuilt = _replay(silver_given.unionByName(layers.silver()), layers, run_ts)
    layers.overwrite_gold(rebuilt, BATCH.name)
    return layers.gold(BATCH).select(BATCH.name, *GOLD.fieldNames())


def gold_release(silver: DataFrame, layers: Layers, run_ts: datetime) -> DataFrame:
    """Put a rebuilt Gold live and return what that changed, one row per id (see ``gold_changes``).

    The new Gold and the list, kept as ``gold_changes``, are written first and
    one small record then switches, so a stop leaves the old Gold or the new
    one, whole.
    """
    live = layers.gold()
    folder = layers.stage_gold(_replay(silver, layers, run_ts))
    layers.overwrite("gold_changes", gold_changes(live, layers.table(folder, GOLD)))
    layers.switch_gold(folder)
    return layers.table("gold_changes")


def content_backfill(pages: DataFrame, fetches: DataFrame, layers: Layers) -> DataFrame:
    """Give Gold articles without a usable text the one of their page or feed item, then rebuild the models; returns Gold.

    A second run finds nothing to change.
    """
    layers.overwrite_gold(with_missing_texts(layers.gold(), pages, fetches))
    bt.materialize_models(layers.gold(), layers)
    return layers.gold()
