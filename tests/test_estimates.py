"""Approximate queries against exact values, and whole-table laws of queries without SQL."""

import math
import re
import tempfile
from datetime import datetime

import duckdb
import pytest

from newsloom.operators import quality_sql
from newsloom.plans import batch as bt
from newsloom.plans import runs
from newsloom.plans.storage import Layers
from tests.compare import rows_of

RUN = datetime(2025, 3, 10, 6, 0, 0, 250)
SCALES = ["sf0.01", "odd", "sf0.1"]
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def _within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_marts_within_five_percent(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    exact = {r.published_date: r for r in runs.mart_daily_volume(spark, base).collect()}
    approx = {r.published_date: r for r in runs.mart_daily_volume_approx(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for k, r in approx.items():
        assert r.article_count == exact[k].article_count
        assert _within(r.active_sources_est, exact[k].active_sources)
    exact = {r.category: r for r in runs.mart_articles_by_category(spark, base).collect()}
    approx = {r.category: r for r in runs.mart_articles_by_category_approx(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for k, r in approx.items():
        assert (r.article_count, r.last_ingested_at) == (exact[k].article_count, exact[k].last_ingested_at)
        assert _within(r.source_count_est, exact[k].source_count)


@pytest.mark.parametrize("scale", SCALES)
def test_url_reach_within_five_percent(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    gold = spark.read.parquet(f"{base}/gold_articles.parquet").collect()
    rows, urls = {}, {}
    for g in gold:
        rows[g.source] = rows.get(g.source, 0) + 1
        if g.url:
            urls.setdefault(g.source, set()).add(g.url)
    got = {r.source: r for r in runs.source_story_reach_approx(spark, base).collect()}
    assert got.keys() == rows.keys()
    for s, r in got.items():
        assert r.rows == rows[s]
        assert _within(r.distinct_urls_est, len(urls.get(s, ())))


@pytest.mark.parametrize("scale", SCALES)
def test_lag_percentiles_within_rank_tolerance(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    lags = {}
    for g in spark.read.parquet(f"{base}/gold_articles.parquet").collect():
        if g.date is not None and g.processed_at is not None:
            lags.setdefault(g.source, []).append((g.processed_at - g.date).total_seconds() / 3600)
    got = {r.source: r for r in runs.ingestion_lag_by_source(spark, base).collect()}
    assert got.keys() == lags.keys()
    for s, values in lags.items():
        values.sort()
        n, r = len(values), got[s]
        assert r.n == n and math.isclose(r.max_lag_hours, values[-1], rel_tol=1e-9, abs_tol=1e-9)
        for p, est in [(0.5, r.p50_lag_hours), (0.95, r.p95_lag_hours)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, est, rel_tol=1e-9, abs_tol=1e-9)]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_article_ids_fresh_and_distinct(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    first = [r.id for r in runs.article_id(spark, base).collect()]
    second = [r.id for r in runs.article_id(spark, base).collect()]
    assert all(UUID4.match(i) for i in first)
    assert len(set(first)) == len(first) and not set(first) & set(second)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_author_and_defaults_follow_the_rules(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    items = {(r.fetch_id, r.item_pos): r for r in runs.item_fields(spark, base).collect()}
    sources = {r.fetch_id: r.source for r in spark.read.parquet(f"{base}/feed_fetches.parquet").collect()}
    authors = {(r.fetch_id, r.item_pos): r.author for r in runs.author_fallback(spark, base).collect()}
    defaults = {(r.fetch_id, r.item_pos): r for r in runs.article_defaults(spark, base, RUN).collect()}
    assert authors.keys() == items.keys() == defaults.keys()
    for k, it in items.items():
        assert authors[k] == (it.creator or it.author or sources[k[0]])
        d = defaults[k]
        assert d.title == (it.title or "Sans titre") and d.category == (it.category or "General")
        assert d.date == (it.pub_date or "2025-03-10T06:00:00.000250") and d.url == it.link


def test_silver_stamp_text(spark, data_dir):
    rows = runs.silver_stamp(spark, f"{data_dir}/sf0.01", RUN).collect()
    assert rows and {(r.processed_at, r.processing_layer) for r in rows} == {("2025-03-10T06:00:00.000250", "silver")}
    plain = runs.silver_stamp(spark, f"{data_dir}/sf0.01", datetime(2025, 3, 10, 6)).first()
    assert plain.processed_at == "2025-03-10T06:00:00"


def test_daily_run_reports_on_the_gold_it_built(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    t = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in
         ["feed_fetches", "article_pages", "bronze_batches", "silver_articles", "feed_registry"]}
    layers = Layers(spark, tempfile.mkdtemp(prefix="layers-"), [f"{base}/gold_articles.parquet"])
    report = bt.daily_batch_run(t["feed_fetches"], t["article_pages"], t["bronze_batches"], t["silver_articles"],
                                t["feed_registry"], layers, RUN)
    out = tempfile.mkdtemp(prefix="gold-after-")
    layers.gold().write.mode("overwrite").parquet(f"{out}/gold")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW gold_articles AS SELECT * FROM read_parquet('{out}/gold/*.parquet')")
    con.execute(f"CREATE VIEW feed_registry AS SELECT * FROM read_parquet('{base}/feed_registry.parquet')")
    expected = sorted(con.execute(quality_sql.QUALITY_SUITE_SQL).fetchall())
    assert sorted(rows_of(report)) == expected
    # The run added the new feed batch and the pending Bronze batches to Gold.
    assert layers.gold().count() > spark.read.parquet(f"{base}/gold_articles.parquet").count()
