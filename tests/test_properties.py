"""Properties on generated rows, checked against brute-force Python versions."""

import tempfile
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_

from newsloom.operators import gold as gd
from newsloom.plans import runs
from newsloom.plans.storage import Layers
from newsloom.schemas import GOLD, SILVER
from newsloom.sources.tables import read_stream_table
from newsloom.streaming import decode as dc
from newsloom.streaming import jobs as sj

RUN = datetime(2025, 3, 10, 6, 0, 0)
T0 = datetime(2024, 5, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

ids = st_.sampled_from(["a", "b", "c", "d"])
times = st_.one_of(st_.none(), st_.integers(0, 3).map(lambda h: T0 + timedelta(hours=h)))
texts = st_.sampled_from([None, "", "  short  ", " exactly10c ", "a long enough body", "x " * 6])
names = st_.sampled_from([None, "", " Ann ", "ANN", "Bo", "Feed A", "feed a"])
gold_rows = st_.lists(st_.tuples(ids, texts, names, names, texts, names, times, times), min_size=0, max_size=12)


def _gold(spark, rows):
    return spark.createDataFrame(
        [(i, title if title is not None else "t", a, c, body, s, "", d, p, "silver")
         for i, title, a, c, body, s, d, p in rows],
        GOLD,
    )


def _staged(row):
    _, title, a, c, body, s, d, p = row
    title = title if title is not None else "t"
    if body is None or len(body.strip(" ")) <= 10:
        return None
    cat = c.strip(" ") if c is not None else None
    return (title.strip(" "), a.lower().strip(" ") if a is not None else None,
            cat if cat else "General", body.strip(" "), s, d if d is not None else p, p)


def _brute_staging_choices(rows):
    """Per id, every acceptable staged result: one per row tied as the latest."""
    def rank(r):
        # A NULL processed_at counts as the latest; among values the greatest wins.
        return (r[7] is None, r[7] or datetime.min)

    choices = {}
    for i in {r[0] for r in rows}:
        versions = [r for r in rows if r[0] == i]
        best = max(rank(r) for r in versions)
        choices[i] = {_staged(r) for r in versions if rank(r) == best}
    return choices


silver_rows = st_.lists(
    st_.tuples(st_.sampled_from(["b1", "b2", "b3"]), st_.one_of(st_.none(), ids), st_.sampled_from([None, "T"]),
               st_.sampled_from([None, "2024-01-02", "junk", "Mon, 15 Jan 2024 23:30:00 GMT"])),
    min_size=0, max_size=12,
)


@SETTINGS
@given(rows=silver_rows, present=st_.sets(ids, max_size=2), broadcast_limit=st_.sampled_from([0, 1000]))
def test_insert_if_absent_matches_brute_force(spark, rows, present, broadcast_limit):
    silver = spark.createDataFrame(
        [(b, pos, i, t, None, d, None, "body", None, None, "2025-01-01T00:00:00", "silver")
         for pos, (b, i, t, d) in enumerate(rows)],
        SILVER,
    )
    gold = spark.createDataFrame([(i, "x", None, None, None, None, None, None, None, "silver") for i in present], GOLD)
    validated = gd.validate(silver, RUN)
    inserted = {r.id: (r.batch_id, r.pos)
                for r in gd.gold_insert_if_absent(validated, gold, broadcast_limit=broadcast_limit).collect()}
    expected = {}
    for pos, (b, i, t, d) in sorted(enumerate(rows), key=lambda x: (x[1][0], x[0])):
        valid = i is not None and t is not None and d != "junk"
        if valid and i not in present and i not in expected:
            expected[i] = (b, pos)
    assert inserted == expected
    audit = gd.load_audit(validated, gd.gold_insert_if_absent(validated, gold)).collect()
    for a in audit:
        assert a.processed == a.inserted + a.skipped + a.rejected
    assert sum(a.inserted for a in audit) == len(inserted)


def test_batch_and_stream_give_the_same_gold(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    gold_before = {r.id for r in spark.read.parquet(f"{base}/gold_articles.parquet").select("id").collect()}
    layers = Layers(spark, tempfile.mkdtemp(prefix="layers-"), [f"{base}/gold_articles.parquet"])
    after = sj.streaming_hourly_run(read_stream_table(spark, base, "stream_messages"), layers, clock=lambda: RUN)
    streamed = {r.id for r in after.select("id").collect()} - gold_before
    # The batch view of the same messages: one Silver batch in arrival order.
    decoded = dc.stream_decode(spark.read.parquet(f"{base}/stream_messages.parquet")).collect()
    ordered = sorted(decoded, key=lambda r: (r.timestamp, r.partition, r.offset))
    silver = spark.createDataFrame(
        [("s", pos, r.id, r.title, r.author, r.date, r.category, r.content, r.source, r.url,
          "2025-03-10T06:00:00", "silver") for pos, r in enumerate(ordered)],
        SILVER,
    )
    batch = gd.gold_insert_if_absent(gd.validate(silver, RUN), spark.read.parquet(f"{base}/gold_articles.parquet"))
    assert streamed == {r.id for r in batch.collect()}
    assert after.count() == len(gold_before_rows(spark, base)) + len(streamed)


def gold_before_rows(spark, base):
    return spark.read.parquet(f"{base}/gold_articles.parquet").collect()


def test_loading_twice_equals_loading_once(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    once = runs.silver_to_gold(spark, base, RUN)
    layers = Layers(spark, tempfile.mkdtemp(prefix="layers-"), [f"{base}/gold_articles.parquet"])
    from newsloom.plans import batch as bt

    silver = spark.read.parquet(f"{base}/silver_articles.parquet")
    bt.load_gold(silver, layers, RUN)
    bt.load_gold(silver, layers, RUN)
    assert sorted(map(tuple, layers.gold().collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
