"""HTML, RSS and date rules on hand-written inputs, and Spark columns against the Python rules."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsloom.functions.dates import iso_text, parse_pubdate
from newsloom.functions.html import _clean_markup, _read_pages, clean_text, html_clean, read_page
from newsloom.functions.pieces import PIECE
from newsloom.functions.rss import read_feed
from newsloom.plans import runs

RUN = datetime(2025, 3, 10, 14, 30, 5)


@pytest.mark.parametrize("html,expected", [
    (None, ""), ("", ""), ("un<b>believ</b>able", "un believ able"),
    ("a&nbsp;&amp;  b<!-- c --><script>d</script>", "a & b"), ("&lt;b&gt;x&lt;/b&gt;", "<b>x</b>"),
    ('<a title="1>0">x</a>', "x"), ("<![CDATA[x]]>y", "x y"), ("<html><head><title>T</title><style>p{}</style></head><p>x</p>", "T x"),
])
def test_clean_text(html, expected):
    assert clean_text(html) == expected


def test_page_rules():
    # Page fragments made up for the test.
    assert read_page("<p>Hello <b>big</b> world</p>") == {"extract": None, "fallback": "Hellobigworld"}
    assert read_page("<p>a<p>b</p>")["fallback"] == "ab b"
    assert read_page("<p></p><p></p>")["fallback"] == " "
    assert read_page("<div>no paragraphs</div>")["fallback"] is None
    assert read_page("<article><p>" + "x" * 201 + "</p></article>")["extract"] == "x" * 201
    short_then_main = "<article><p>" + "x" * 200 + "</p></article><main><p>" + "y" * 201 + "</p></main>"
    assert read_page(short_then_main)["extract"] == "y" * 201
    two_articles = "<article><p>short</p></article><article><p>" + "z" * 300 + "</p></article>"
    assert read_page(two_articles)["extract"] is None
    body = "<div class='x post-content y'><p>" + "w" * 250 + "</p></div>"
    assert read_page(body)["extract"] == "w" * 250
    hidden = "<template><div><p>tpl</p></div></template><p>seen</p>"
    assert read_page(hidden)["fallback"] == " seen"
    assert clean_text(hidden) == "seen"
    assert read_page('<div class="a" class="story-body"><p>' + "q" * 201 + "</p></div>")["extract"] == "q" * 201
    many = "".join(f"<p>p{i}</p>" for i in range(25))
    assert read_page(many)["fallback"] == " ".join(f"p{i}" for i in range(20))


def test_feed_rules():
    # Feed documents below are made up for the test; the second one is truncated on purpose.
    doc = (
        '<rss xmlns:x="http://purl.org/dc/elements/1.1/"><channel><item/>'
        "<item><title><![CDATA[ A & B ]]></title><x:creator>  </x:creator><author>Ann</author>"
        "<category>x</category><category>y</category></item></channel></rss>"
    )
    parsed = read_feed(doc)
    assert parsed["status"] == "ok" and len(parsed["items"]) == 2
    assert parsed["items"][0]["title"] == ""
    assert parsed["items"][1]["title"] == "A & B"
    assert parsed["items"][1]["creator"] == "" and parsed["items"][1]["author"] == "Ann"
    assert parsed["items"][1]["category"] == "x"
    assert read_feed("<rss><channel><item><title>cut") == {"status": "unparseable", "items": []}
    assert read_feed('<feed xmlns="http://www.w3.org/2005/Atom"><entry/></feed>')["status"] == "no_items"
    assert read_feed(None)["status"] == "failed"


@pytest.mark.parametrize("text,expected", [
    ("Mon, 15 Jan 2024 23:30:00 -0500", datetime(2024, 1, 15, 23, 30)),
    ("Tue, 2 Jan 2024 01:00:00 GMT", datetime(2024, 1, 2, 1, 0)),
    ("2024-01-15T23:30:00.123456", datetime(2024, 1, 15, 23, 30, 0, 123456)),
    ("2024-01-15T23:30:00+02:00", datetime(2024, 1, 15, 23, 30)),
    ("Sat, 27 Jan 24 20:26 +0200", datetime(2024, 1, 27, 20, 26)),
    ("3 jan 1999 05:06:07 EST", datetime(1999, 1, 3, 5, 6, 7)),
    ("Fri, 01 Mar 75 10:00:00 Z", datetime(1975, 3, 1, 10, 0)),
    ("2024-02-29", datetime(2024, 2, 29)),
    ("YESTERDAY", datetime(2025, 3, 9)), ("now", RUN), ("Epoch", datetime(1970, 1, 1)),
    ("2024-13-45 25:61:00", None), ("N/A", None), ("", None), ("2024", None), ("2023-02-29", None),
])
def test_pubdate(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    got = df.select(parse_pubdate(F.col("d"), RUN).alias("t")).first()["t"]
    assert got == expected


def test_iso_text():
    assert iso_text(datetime(2025, 1, 2, 3, 4, 5)) == "2025-01-02T03:04:05"
    assert iso_text(datetime(2025, 1, 2, 3, 4, 5, 7)) == "2025-01-02T03:04:05.000007"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_html_clean_column_matches_python_rule(spark, data_dir, scale):
    # Whole pages, including the plain-text fast path, against the Python rule.
    pages = spark.read.parquet(f"{data_dir}/{scale}/article_pages.parquet")
    plain = spark.createDataFrame([(-1, " plain  text\t here "), (-2, None), (-3, "")], "page_id long, html string")
    both = pages.select("page_id", "html").unionByName(plain)
    got = {r.page_id: r.c for r in both.select("page_id", html_clean(F.col("html")).alias("c")).collect()}
    for r in both.collect():
        assert got[r.page_id] == clean_text(r.html)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_extract_matches_python_rule(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    got = {r.page_id: r.extract for r in runs.main_content_extract(spark, base).collect()}
    fallback = {r.page_id: r.fallback for r in runs.paragraph_fallback(spark, base).collect()}
    pages = spark.read.parquet(f"{base}/article_pages.parquet").where("http_status = 200 AND html IS NOT NULL")
    expected = {r.page_id: read_page(r.html) for r in pages.collect()}
    assert got == {k: v["extract"] for k, v in expected.items()}
    assert fallback == {k: v["fallback"] for k, v in expected.items()}
    # page_text: the latest usable page per URL, extract else fallback.
    latest = {}
    for r in pages.collect():
        if r.url not in latest or (r.fetched_at, r.page_id) > (latest[r.url].fetched_at, latest[r.url].page_id):
            latest[r.url] = r
    texts = {r.url: (r.page_id, r.page_text) for r in runs.page_text(spark, base).collect()}
    assert texts == {
        u: (r.page_id, expected[r.page_id]["extract"] or expected[r.page_id]["fallback"]) for u, r in latest.items()
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_items_match_python_rule(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    got = {(r.fetch_id, r.item_pos): tuple(r)[2:] for r in runs.item_fields(spark, base).collect()}
    expected = {}
    for doc in spark.read.parquet(f"{base}/feed_fetches.parquet").collect():
        for pos, item in enumerate(read_feed(doc.xml)["items"]):
            expected[(doc.fetch_id, pos)] = tuple(item[c] for c in
                                                  ["title", "link", "pub_date", "description", "category",
                                                   "creator", "author"])
    assert got == expected
    head = runs.feed_head(spark, base).collect()
    assert {(r.fetch_id, r.item_pos) for r in head} == {k for k in expected if k[1] < 10}


def test_a_large_batch_of_pages_is_parsed_a_few_at_a_time():
    # A page made up for the test.
    page = "<p>Hello <b>big</b> world</p>"
    for parse, expected in ((_read_pages, read_page(page)), (_clean_markup, clean_text(page))):
        parsed = list(parse.func(iter([pa.array([page] * (2 * PIECE)), pa.array([page])])))
        assert [len(p) for p in parsed] == [PIECE, PIECE, 1]
        assert pa.concat_arrays(parsed).to_pylist() == [expected] * (2 * PIECE + 1)
