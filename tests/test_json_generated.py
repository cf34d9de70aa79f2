"""Landed-file scans and message decoding on generated JSON, against Python's json module."""

import json
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsloom.operators.bronze import json_batch_scan
from newsloom.schemas import ARTICLE_KEYS, BRONZE_BATCHES, STREAM_MESSAGES
from newsloom.streaming.decode import stream_bad_messages, stream_decode

RUN = datetime(2025, 3, 10)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab é\"\\\n<&ü漢")), max_size=6))
article = st.dictionaries(st.sampled_from(ARTICLE_KEYS + ["extra", "guid"]), text, max_size=6)
element = st.one_of(article, st.integers(0, 9), st.none(), st.just("s"), st.just([1]), st.just('{"id": "str"}'))
body = st.one_of(
    st.lists(element, max_size=5).map(lambda xs: json.dumps(xs, ensure_ascii=False, indent=2)),
    st.lists(article, min_size=1, max_size=3).map(lambda xs: json.dumps(xs)[:-3]),   # truncated on purpose
    st.just("{}"), st.just("[]"), st.just("nope"),
)


def _expected_rows(batch_id, raw):
    try:
        value = json.loads(raw)
    except ValueError:
        return []
    if not isinstance(value, list):
        return []
    return [(batch_id, pos, *[e.get(k) for k in ARTICLE_KEYS]) for pos, e in enumerate(value) if isinstance(e, dict)]


@SETTINGS
@given(bodies=st.lists(body, min_size=1, max_size=8))
def test_json_batch_scan_matches_python(spark, bodies):
    rows = [(f"b{i}", f"k{i}", RUN, b) for i, b in enumerate(bodies)]
    got = sorted(tuple(r) for r in json_batch_scan(spark.createDataFrame(rows, BRONZE_BATCHES)).collect())
    expected = sorted(r for i, b in enumerate(bodies) for r in _expected_rows(f"b{i}", b))
    assert got == expected


message = st.one_of(
    article.map(lambda a: json.dumps(a, ensure_ascii=False).encode("utf-8")),
    st.sampled_from([b"null", b'"ping"', b"[]", b"{}", b'{"id": "x"', b"\xff\xfe{}", b"3"]),
    st.none(),
)


@SETTINGS
@given(values=st.lists(message, min_size=1, max_size=12))
def test_message_decoding_matches_python(spark, values):
    rows = [("t", 0, i, RUN, b"Feed", v) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, STREAM_MESSAGES)
    decoded = {r.offset: tuple(r[k] for k in ARTICLE_KEYS) for r in stream_decode(msgs).collect()}
    bad = {r.offset: r.reason for r in stream_bad_messages(msgs).collect()}
    for i, v in enumerate(values):
        try:
            obj = json.loads(v.decode("utf-8")) if v is not None else None
            reason = None if isinstance(obj, dict) else ("not_json" if v is None else "not_object")
        except UnicodeDecodeError:
            reason = "not_utf8"
        except ValueError:
            reason = "not_json"
        if reason is None:
            assert decoded[i] == tuple(obj.get(k) for k in ARTICLE_KEYS) and i not in bad
        else:
            assert bad[i] == reason and i not in decoded


def test_string_element_spelling_an_object_is_not_an_article(spark):
    bodies = [json.dumps([{"id": "a"}, '{"id": "b"}', {"id": "c", "title": "ü"}]),
              '[{"id": "d", "id": "e"}]']  # a repeated key, made up for the test
    rows = [(f"b{i}", "k", RUN, b) for i, b in enumerate(bodies)]
    got = sorted((r.batch_id, r.pos, r.id, r.title) for r in
                 json_batch_scan(spark.createDataFrame(rows, BRONZE_BATCHES)).collect())
    assert got[:2] == [("b0", 0, "a", None), ("b0", 2, "c", "ü")]
    # As with Python's json module, the last value of a repeated key wins.
    assert [(b, p, i) for b, p, i, _ in got[2:]] == [("b1", 0, "e")]
