"""Runs that share one folder go on from each other's layers, offsets and ledgers."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from newsloom.__main__ import main
from newsloom.plans import batch as bt
from newsloom.plans import runs
from newsloom.plans.storage import Layers
from newsloom.schemas import ARTICLE_KEYS, SILVER
from newsloom.sources.tables import read_stream_table
from newsloom.streaming import jobs as sj

RUN = datetime(2025, 3, 10, 6)
NEXT = datetime(2025, 3, 11, 6)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="shared-")


def test_drained_messages_are_cleaned_and_loaded_with_the_other_batches(spark, data_dir, root):
    base = f"{data_dir}/sf0.001"
    drained = runs.stream_drain_to_bronze(spark, base, RUN, root).count()
    assert drained > 0
    silver = runs.bronze_to_silver(spark, base, RUN, root)
    streamed = silver.where("batch_id = 'streaming_20250310_060000'")
    assert streamed.count() == streamed.select("pos").distinct().count() == drained
    # Later runs find nothing new: offsets and finished batches are kept.
    assert runs.stream_drain_to_bronze(spark, base, NEXT, root).count() == 0
    assert runs.bronze_to_silver(spark, base, NEXT, root).count() == 0
    rebuilt = runs.gold_replay_rebuild(spark, base, RUN, root)
    ids = streamed.where("title IS NOT NULL AND date IS NULL").select("id").distinct()
    assert ids.join(rebuilt, "id", "left_anti").where("id IS NOT NULL").count() == 0
    # Gold that was rebuilt is not mixed with the Gold it replaced.
    assert rebuilt.count() == Layers(spark, root, [f"{base}/gold_articles.parquet"]).gold().count()


def test_hourly_run_keeps_its_rows_in_the_shared_layers(spark, data_dir, root):
    base = f"{data_dir}/sf0.001"
    gold = runs.streaming_hourly_run(spark, base, root).count()
    layers = Layers(spark, root)
    assert layers.silver().count() == layers.bronze().count() == runs.stream_decode(spark, base).count()
    assert runs.streaming_hourly_run(spark, base, root).count() == gold
    assert runs.silver_to_gold_incremental(spark, base, RUN, root).count() >= gold


def test_a_replayed_micro_batch_replaces_its_part(spark, data_dir, root):
    layers = Layers(spark, root)
    # Messages made up for the test.
    rows = spark.range(5).selectExpr(
        "timestamp_ntz'2025-01-01' AS timestamp", "0 AS partition", "id AS offset",
        *[f"CAST(id AS STRING) AS {k}" for k in ("title", "author", "date", "category", "content", "source", "url")],
        "CAST(id AS STRING) AS id")
    sj.land_messages(rows, layers, "drain", 0, "streaming_1")
    sj.land_messages(rows, layers, "drain", 0, "streaming_2")
    sj.land_messages(rows.withColumn("partition", F.lit(1)), layers, "drain", 1, "streaming_1")
    assert sorted(r.pos for r in layers.bronze().where("partition = 1").collect()) == [5, 6, 7, 8, 9]
    assert [r.batch_id for r in layers.bronze_names().collect()] == ["streaming_1"]
    assert layers.bronze().count() == 10


def test_one_batch_is_read_without_the_others(spark, root):
    layers = Layers(spark, root)
    # Articles made up for the test.
    rows = spark.range(6).selectExpr(
        "concat('b', id % 2) AS batch_id", "'0' AS part", "CAST(id AS INT) AS pos", "'silver' AS processing_layer",
        *[f"'x' AS {k}" for k in (*ARTICLE_KEYS, "processed_at")])
    layers.land_bronze(rows.drop("processing_layer", "processed_at"))
    layers.write_silver(rows.select(*SILVER.fieldNames()))
    for read in (layers.bronze, layers.silver):
        assert sorted(r.pos for r in read("b1").collect()) == [1, 3, 5]
        assert all("batch_id=b1/" in path for path in read("b1").inputFiles())
        assert {r.batch_id for r in read("b1").collect()} == {"b1"}
        assert read("b1").columns == read().columns
        assert read("b2").count() == 0


def test_repeated_loads_keep_one_copy_of_the_quarantine(spark, root):
    # Silver rows made up for the test; two break a constraint.
    rows = [("b1", 0, "x", None), ("b1", 1, "y", "Y"), (None, 0, "z", None)]
    silver = spark.createDataFrame(
        [(b, p, i, t, None, None, None, "text", "A", "", None, "silver") for b, p, i, t in rows], SILVER)
    layers = Layers(spark, root)
    for _ in range(2):
        bt.load_gold(silver, layers, RUN)
    assert sorted(r.id for r in layers.table("gold_quarantine").collect()) == ["x", "z"]
    assert [r.id for r in layers.gold().collect()] == ["y"]


def test_incremental_load_reads_only_pending_batches(spark, data_dir, root):
    from newsloom.operators.rows import in_batches

    layers = Layers(spark, root)
    silver = spark.read.schema(SILVER).parquet(f"{data_dir}/sf0.001/silver_articles.parquet")
    layers.write_silver(silver)
    name = silver.agg(F.min("batch_id").alias("batch_id"))
    plan = in_batches(layers.silver(), name)
    scan = plan._jdf.queryExecution().executedPlan().toString()
    assert f"PartitionFilters: [isnotnull(batch_id" in scan
    assert plan.count() == silver.join(name, "batch_id").count()


def test_a_failing_check_fails_the_command_and_leaves_the_marts(spark, data_dir, root):
    base = f"{data_dir}/sf0.01"
    with pytest.raises(bt.QualityCheckError):
        main(["quality_suite", base, "--root", root, "--fail-on-check"])
    assert Layers(spark, root).table("models/mart_articles_by_source").count() > 0


def test_options_a_job_does_not_have_are_refused(root):
    with pytest.raises(SystemExit):
        main(["card_by_source", "tables", "--root", root])
