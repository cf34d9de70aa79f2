"""Runs that replace Gold as a whole: rebuild, release and repair of missing texts, against plain Python."""

import tempfile
from datetime import datetime

import pytest

from newsloom.operators import bronze as bz
from newsloom.operators import gold as gd
from newsloom.plans import recovery as rc
from newsloom.plans import runs
from newsloom.plans.storage import Layers
from newsloom.schemas import ARTICLE_PAGES, FEED_FETCHES, GOLD

RUN = datetime(2025, 6, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rebuild_equals_first_valid_copy_by_id(spark, data_dir, scale):
    base, root = f"{data_dir}/{scale}", tempfile.mkdtemp(prefix="rebuild-")
    got = sorted(map(repr, runs.warehouse_rebuild(spark, base, root=root).collect()))
    given = spark.read.parquet(f"{base}/silver_articles.parquet")
    names = {r.batch_id for r in given.select("batch_id").collect()}
    files = bz.json_batch_scan(spark.read.parquet(f"{base}/bronze_batches.parquet"))
    topic = {r.id for r in runs.stream_decode(spark, base).select("id").collect()}
    rows = [r for r in gd.validate(bz.to_silver(files, RUN), RUN).collect() if r.batch_id not in names]
    rows += gd.validate(given, RUN).collect()
    firsts = {}
    for row in sorted(rows, key=lambda r: (r.batch_id, r.pos)):
        if not row.reasons:
            firsts.setdefault(row.id, row)
    rebuilt = {r.id: r for r in Layers(spark, root).gold(rc.BATCH).collect()}
    streamed = {i for i, r in rebuilt.items() if r.batch_id == "streaming_20250601_000000"}
    # Names of streamed batches sort behind the others', so the topic adds only ids that no file holds.
    assert set(rebuilt) - streamed == set(firsts)
    assert streamed <= topic - set(firsts)
    assert all(rebuilt[i].batch_id == r.batch_id and rebuilt[i].content == r.content for i, r in firsts.items())
    # A second run on the same layers lands and cleans nothing, and gives the same Gold.
    silver_rows = Layers(spark, root).silver().count()
    assert sorted(map(repr, runs.warehouse_rebuild(spark, base, root=root).collect())) == got
    assert Layers(spark, root).silver().count() == silver_rows


def test_second_release_changes_nothing(spark, data_dir):
    base, root = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="release-")
    assert runs.gold_release(spark, base, root=root).count() > 0
    assert runs.gold_release(spark, base, root=root).count() == 0


def test_stop_before_the_switch_leaves_the_old_gold(spark, data_dir, monkeypatch):
    base, root = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="release-")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Layers, "switch_gold", stop)
        runs.gold_release(spark, base, root=root)
    live = Layers(spark, root, [f"{base}/gold_articles.parquet"]).gold()
    assert live.exceptAll(spark.read.parquet(f"{base}/gold_articles.parquet").select(live.columns)).isEmpty()


def test_missing_texts_come_from_pages_then_feeds(spark):
    # Articles, a page and a feed made up for the test.
    root = tempfile.mkdtemp(prefix="texts-")
    gold = [("a", "http://p", "short"), ("b", "http://f", None), ("c", "http://none", "  tiny   "), ("d", "", None),
            ("e", "http://p", "a text that is long enough"), ("f", None, "x"), ("a", "http://p", None)]
    seed = f"{root}/seed"
    spark.createDataFrame([(i, "T", None, None, c, None, u, None, None, "silver") for i, u, c in gold], GOLD).write.parquet(seed)
    page = "<html><body><p>Words of the fetched page</p></body></html>"
    pages = spark.createDataFrame([{"page_id": 1, "url": "http://p", "fetched_at": RUN, "http_status": 200, "html": page}], ARTICLE_PAGES)
    item = "<item><title>t</title><link>{}</link><description>{}</description></item>"
    feeds = [(1, item.format("http://f", "an older description")),
             (2, item.format("http://f", "the &lt;b&gt;newest&lt;/b&gt; description") + item.format("http://f", "a later item of it")
              + item.format("http://p", "not needed, has a page"))]
    fetches = spark.createDataFrame([
        {"fetch_id": n, "source": "S", "rss_url": "r", "fetched_at": RUN, "http_status": 200,
         "xml": f"<rss><channel>{items}</channel></rss>"} for n, items in feeds], FEED_FETCHES)
    layers = Layers(spark, root, [seed])
    after = sorted(((r.id, r.content) for r in rc.content_backfill(pages, fetches, layers).collect()), key=repr)
    text = "Words of the fetched page"
    assert after == sorted([("a", text), ("a", text), ("b", "the newest description"), ("c", "  tiny   "), ("d", None),
                            ("e", "a text that is long enough"), ("f", "x")], key=repr)
    assert {r.article_id for r in layers.table("models/stg_articles").collect()} == {"a", "b", "e"}
    again = rc.content_backfill(pages, fetches, layers)
    assert sorted(((r.id, r.content) for r in again.collect()), key=repr) == after
