"""Feed and page queries over whole tables against plain-Python versions of their rules."""

import pytest

from newsloom.functions.html import read_page
from newsloom.functions.rss import read_feed
from newsloom.plans import runs

SCALES = ["sf0.01", "odd"]


def _docs(spark, base):
    return spark.read.parquet(f"{base}/feed_fetches.parquet").collect()


def _page_texts(spark, base):
    latest = {}
    for r in spark.read.parquet(f"{base}/article_pages.parquet").collect():
        if r.http_status != 200 or r.html is None:
            continue
        if r.url not in latest or (r.fetched_at, r.page_id) > (latest[r.url].fetched_at, latest[r.url].page_id):
            latest[r.url] = r
    out = {}
    for url, r in latest.items():
        parsed = read_page(r.html)
        out[url] = parsed["extract"] if parsed["extract"] is not None else parsed["fallback"]
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_page_enrich(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    texts = _page_texts(spark, base)
    expected = {}
    for d in _docs(spark, base):
        for pos, item in enumerate(read_feed(d.xml)["items"]):
            text = texts.get(item["link"]) if item["link"] else None
            expected[(d.fetch_id, pos)] = (text, True) if text else (item["description"], False)
    got = {(r.fetch_id, r.item_pos): (r.content, r.from_page) for r in runs.page_enrich(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_feed_fetch_failures(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    expected = {}
    for d in _docs(spark, base):
        parsed = read_feed(d.xml)
        row = expected.setdefault(d.source, [0, 0, 0, 0, 0])
        row[0] += 1
        row[1] += d.xml is None
        row[2] += parsed["status"] == "unparseable"
        row[3] += parsed["status"] == "no_items"
        row[4] += len(parsed["items"])
    got = {r.source: [r.fetches, r.failed, r.unparseable, r.no_items, r.items]
           for r in runs.feed_fetch_failures(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("budget,per_feed", [(20, 10), (7, 3), (500, 10)])
def test_run_budget(spark, data_dir, scale, budget, per_feed):
    base = f"{data_dir}/{scale}"
    ranks = {r.source: r.feed_rank for r in spark.read.parquet(f"{base}/feed_registry.parquet").collect()}
    docs = sorted((d for d in _docs(spark, base) if d.source in ranks),
                  key=lambda d: (ranks[d.source], d.fetched_at, d.fetch_id))
    expected, left = [], budget
    for d in docs:
        if left == 0:
            break
        take = min(per_feed, left, len(read_feed(d.xml)["items"]))
        expected += [(d.fetch_id, pos) for pos in range(take)]
        left -= take
    got = sorted(runs.run_budget(spark, base, budget, per_feed).collect(), key=lambda r: r.run_order)
    assert [(r.fetch_id, r.item_pos) for r in got] == expected
    assert [r.run_order for r in got] == list(range(1, len(expected) + 1))
