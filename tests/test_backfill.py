"""The replay of past days, and daily runs that read only what is new."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from newsloom.__main__ import main
from newsloom.operators import pages as pg
from newsloom.plans import backfill as bf
from newsloom.plans import batch as bt
from newsloom.plans import runs
from newsloom.plans.storage import Layers

RUN = datetime(2025, 3, 10, 6)


def test_a_stopped_backfill_goes_on_with_the_same_articles(spark, data_dir, monkeypatch):
    base, root = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="backfill-")
    ids = lambda: sorted(r.id for r in Layers(spark, root).bronze().select("id").collect())

    def stopped(*_, **__):
        raise KeyboardInterrupt

    for stage in ("bronze_to_silver", "load_pending"):
        with monkeypatch.context() as patch:
            patch.setattr(bf.bt, stage, stopped)
            with pytest.raises(KeyboardInterrupt):
                runs.feed_backfill(spark, base, root)
        landed = ids()
    days = sorted(runs.feed_backfill(spark, base, root).collect())
    assert ids() == landed and len(landed) == len(set(landed)) > 0
    gold = Layers(spark, root).gold()
    assert gold.count() == gold.select("id").distinct().count() == days[-1].gold_rows
    assert all(d.bronze_rows == d.rejected + d.inserted for d in days)
    assert [d.gold_rows for d in days] == [sum(d.inserted for d in days[:i + 1]) for i in range(len(days))]
    # A second replay changes nothing.
    assert sorted(runs.feed_backfill(spark, base, root).collect()) == days and ids() == landed


def test_a_backfilled_day_equals_its_daily_batch(spark, data_dir):
    base, root = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="backfill-")
    day = max(runs.feed_backfill(spark, base, root).collect(), key=lambda d: d.bronze_rows)
    fetches = spark.read.parquet(f"{base}/feed_fetches.parquet").where(F.to_date("fetched_at") == F.lit(day.run_day))
    run_ts = datetime.strptime(day.batch_id, "batch_%Y%m%d_%H%M%S")
    one = Layers(spark, tempfile.mkdtemp(prefix="backfill-"))
    bt.feeds_to_bronze(fetches, spark.read.parquet(f"{base}/article_pages.parquet"), one, run_ts)
    rows = lambda layers: sorted(
        layers.bronze().where(F.col("batch_id") == day.batch_id).drop("id").collect(), key=lambda r: r.pos)
    assert rows(Layers(spark, root)) == rows(one)
    silver = Layers(spark, root).silver().where(F.col("batch_id") == day.batch_id)
    assert {r.processed_at for r in silver.collect()} == {run_ts.isoformat()}


def test_a_second_daily_run_validates_only_its_own_batch(spark, data_dir):
    base, root = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="daily-")
    runs.daily_batch_run(spark, base, RUN, root).collect()
    runs.daily_batch_run(spark, base, datetime(2025, 3, 11, 6), root).collect()
    audit = Layers(spark, root).table("gold_load_audit").where("loaded_at > '2025-03-11'").collect()
    assert [r.batch_id for r in audit] == ["batch_20250311_060000"]


def test_a_failing_stage_fails_the_command_and_stops_the_rest(spark, data_dir, monkeypatch):
    base, root = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="strict-")
    with pytest.raises(SystemExit, match="a stage failed"):
        main(["strict_daily_run", base, "--root", root, "--run-ts", "2025-06-01T00:00:00"])
    layers = Layers(spark, root, [f"{base}/gold_articles.parquet"])
    report = [tuple(r) for r in layers.table("stage_report").orderBy("stage_no").collect()]
    # Only the checks fail, and the marts stay published.
    assert [r[2] for r in report] == ["succeeded"] * 4 + ["failed"]
    counts = [
        layers.bronze().count(), layers.silver().count(), layers.gold().count() - spark.read.parquet(layers.gold_seeds[0]).count(),
        layers.table("models/stg_articles").count(), layers.table("quality_report").where("NOT passed").count()]
    assert [r[3] for r in report] == counts

    def broken(*_, **__):
        raise ValueError("broken for the test")

    monkeypatch.setattr(bt, "bronze_to_silver", broken)
    report = runs.strict_daily_run(spark, base).orderBy("stage_no").collect()
    assert [r.status for r in report] == ["succeeded", "failed", "not_run", "not_run", "not_run"]
    assert [r.rows is None for r in report] == [False, True, True, True, True]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_items_without_a_link_skip_the_join(spark):
    items = spark.createDataFrame([(1, "a", "x"), (2, "", "y"), (3, None, "z"), (4, "b", "w")], "n int, link string, description string")
    texts = spark.createDataFrame([("a", "page"), ("", "never"), ("b", "")], "url string, page_text string")
    got = pg.page_enrich(items, texts)
    assert {(r.n, r.content, r.from_page) for r in got.collect()} == {(1, "page", True), (2, "y", False), (3, "z", False), (4, "w", False)}
    assert "Union" in _plan(got)
