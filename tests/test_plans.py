"""Physical plans: one Python evaluation per parser, pruned scans, pushed filters, no pair explosion."""

from datetime import datetime

import pytest

from newsloom.operators import feeds as fd
from newsloom.plans import batch as bt
from newsloom.plans import runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,python_nodes", [
    ("feed_item_scan", 1), ("item_fields", 1), ("run_budget", 1), ("feed_fetch_failures", 1),
    ("page_text", 1), ("main_content_extract", 1), ("html_clean", 1), ("page_enrich", 1),
    ("stg_articles", 0), ("silver_to_gold", 0), ("rescrape_dedup", 0), ("union_ingest", 0),
])
def test_python_evaluations(spark, data_dir, name, python_nodes):
    plan = _plan(getattr(runs, name)(spark, f"{data_dir}/sf0.01"))
    assert plan.count("ArrowEvalPython") == python_nodes
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_feed_articles_parse_each_document_and_page_once(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    items = fd.feed_items(fd.parse_fetches(spark.read.parquet(f"{base}/feed_fetches.parquet")), 10)
    assert _plan(items).count("ArrowEvalPython") == 1
    plan = _plan(bt.build_articles(items.checkpoint(), spark.read.parquet(f"{base}/article_pages.parquet"),
                                   datetime(2025, 1, 1)))
    # Materialized items: only the linked pages are parsed, once.
    assert plan.count("ArrowEvalPython") == 1


def test_scans_are_pruned_and_filtered(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    card = _plan(runs.card_by_source(spark, base))
    assert "ReadSchema: struct<source:string>" in card
    pages = runs.page_text(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(http_status,200)" in pages and "IsNotNull(html)" in pages


@pytest.mark.parametrize("name", ["stg_articles", "dedup_latest", "gold_insert_if_absent", "page_latest_per_url"])
def test_one_row_per_key_is_cut_before_the_shuffle(spark, data_dir, name):
    plan = _plan(getattr(runs, name)(spark, f"{data_dir}/sf0.01"))
    limits = [line for line in plan.split("\n") if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits)


@pytest.mark.parametrize("limit", [0, 10_000])
def test_keep_matching_paths_agree(spark, limit):
    from newsloom.operators.rows import keep_matching

    large = spark.range(0, 5000).selectExpr("CAST(id % 700 AS STRING) AS k", "id")
    keys = spark.range(0, 50).selectExpr("CAST(id * 3 AS STRING) AS k")
    got = keep_matching(large, keys, "k", broadcast_limit=limit)
    plan = _plan(got)
    if limit > 0:
        assert "BroadcastExchange" in plan
    expected = sorted(r.id for r in large.collect() if int(r.k) % 3 == 0 and int(r.k) < 150)
    assert sorted(r.id for r in got.collect()) == expected


def test_spread_only_small_inputs(spark):
    from newsloom.operators.rows import spread_for_python

    target = spark.sparkContext.defaultParallelism
    small = spark.range(0, 100, numPartitions=1)
    assert spread_for_python(small, "id").rdd.getNumPartitions() == target
    wide = spark.range(0, 100, numPartitions=target * 2)
    assert spread_for_python(wide, "id") is wide
