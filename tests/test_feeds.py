"""Feed runs on made-up documents: item order, defaults, page lookup, landing and publishing."""

import json
import re
import tempfile
from datetime import datetime

import pyarrow as pa

from newsloom.functions.pieces import PIECE
from newsloom.functions.rss import _read_feeds, read_feed
from newsloom.operators import feeds as fd
from newsloom.plans import batch as bt
from newsloom.plans import runs
from newsloom.plans.storage import Layers
from newsloom.schemas import ARTICLE_PAGES, FEED_FETCHES
from newsloom.streaming.decode import encode_messages

RUN = datetime(2025, 3, 10, 6, 0, 0, 250)
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")

# Made-up feed documents and pages for the test.
DOC = (
    '<rss xmlns:dc="http://purl.org/dc/elements/1.1/"><channel>'
    + "<item/>"
    + "<item><title>Two</title><link>https://x.example/2</link><dc:creator>Zed</dc:creator>"
      "<description>&lt;p&gt;desc two&lt;/p&gt;</description><pubDate>Mon, 15 Jan 2024 23:30:00 -0500</pubDate>"
      "<category>Tech</category><category>AI</category></item>"
    + "".join(f"<item><title>T{i}</title><link>https://x.example/{i}</link></item>" for i in range(3, 15))
    + "</channel></rss>"
)
PAGE = "<html><body><article><p>" + "é" * 250 + "</p></article></body></html>"


def _inputs(spark):
    fetches = spark.createDataFrame([
        (1, "Feed A", "u", RUN, 200, DOC),
        (2, "Feed B", "u", RUN, 500, None),
        (3, "Feed C", "u", RUN, 200, "<rss><channel><item><title>cut"),  # truncated on purpose
    ], FEED_FETCHES)
    pages = spark.createDataFrame([
        (10, "https://x.example/2", RUN, 200, PAGE),
        (11, "https://x.example/3", RUN, 404, "<p>gone</p>"),
    ], ARTICLE_PAGES)
    return fetches, pages


def test_feeds_to_bronze(spark):
    fetches, pages = _inputs(spark)
    layers = Layers(spark, tempfile.mkdtemp(prefix="layers-"))
    rows = sorted(bt.feeds_to_bronze(fetches, pages, layers, RUN).collect(), key=lambda r: r.item_pos)
    assert [r.item_pos for r in rows] == list(range(10))
    assert {r.batch_id for r in rows} == {"batch_20250310_060000"}
    assert len({r.id for r in rows}) == 10 and all(UUID4.match(r.id) for r in rows)
    empty, two, three = rows[0], rows[1], rows[2]
    assert (empty.title, empty.author, empty.category, empty.url, empty.content) == (
        "Sans titre", "Feed A", "General", "", "")
    assert empty.date == "2025-03-10T06:00:00.000250"
    assert (two.author, two.category, two.date) == ("Zed", "Tech", "Mon, 15 Jan 2024 23:30:00 -0500")
    assert two.content == "é" * 250
    assert three.content is None or three.content == ""
    # A run with no items lands no batch.
    none = fetches.where("fetch_id = 3")
    assert bt.feeds_to_bronze(none, pages, layers, datetime(2025, 3, 11)).count() == 0
    assert layers.bronze().select("batch_id").distinct().count() == 1


def test_messages_decode_back(spark):
    fetches, pages = _inputs(spark)
    items = fd.feed_items(fd.parse_fetches(fetches), 3)
    articles = bt.build_articles(items, pages, RUN).checkpoint()
    msgs = encode_messages(articles).collect()
    arts = {(r.fetch_id, r.item_pos): r for r in articles.collect()}
    for m in msgs:
        obj = json.loads(bytes(m.value).decode("utf-8"))
        assert set(obj) == {"id", "title", "author", "date", "category", "content", "source", "url"}
        a = arts[(m.fetch_id, m.item_pos)]
        assert obj["id"] == a.id and obj["content"] == a.content
        assert bytes(m.key).decode("utf-8") == a.source
    assert "é" in bytes(next(m for m in msgs if m.item_pos == 1).value).decode("utf-8")


def test_feed_fetch_failures(spark):
    fetches, _ = _inputs(spark)
    out = {r.source: (r.fetches, r.failed, r.unparseable, r.no_items, r.items)
           for r in fd.feed_fetch_failures(fd.parse_fetches(fetches)).collect()}
    assert out == {"Feed A": (1, 0, 0, 0, 14), "Feed B": (1, 1, 0, 0, 0), "Feed C": (1, 0, 1, 0, 0)}


def test_stream_publish_whole_tables(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    msgs = runs.stream_publish(spark, base, RUN).collect()
    chosen = runs.run_budget(spark, base).collect()
    assert len(msgs) == len(chosen) <= 20
    for m in msgs:
        assert UUID4.match(json.loads(bytes(m.value).decode("utf-8"))["id"])


def test_items_are_read_at_any_depth():
    nested = "<item><title>Outer</title><x><item><title>Inner</title></item></x></item>"
    assert [i["title"] for i in read_feed(nested)["items"]] == ["Outer", "Inner"]


def test_a_large_batch_of_feeds_is_parsed_a_few_documents_at_a_time():
    parsed = list(_read_feeds.func(iter([pa.array([DOC, None] * PIECE), pa.array([], pa.string()), pa.array([DOC])])))
    assert [len(p) for p in parsed] == [PIECE, PIECE, 1]
    assert pa.concat_arrays(parsed).to_pylist() == [read_feed(DOC), read_feed(None)] * PIECE + [read_feed(DOC)]
