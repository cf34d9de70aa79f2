"""Job laws: idempotent loads and ledgers, run budget, clusters, stream restarts."""

import shutil
import tempfile
from datetime import datetime

from pyspark.sql import functions as F
from newsloom.operators import feeds as fd
from newsloom.operators import gold as gd
from newsloom.plans import batch as bt
from newsloom.plans import runs
from newsloom.plans.storage import Layers
from newsloom.schemas import BRONZE_BATCHES, FEED_FETCHES, FEED_REGISTRY, GOLD, SILVER
from newsloom.sources.tables import read_stream_table
from newsloom.streaming import jobs as sj

RUN = datetime(2025, 3, 10, 6, 0, 0)


def _layers(spark, seeds=()):
    return Layers(spark, tempfile.mkdtemp(prefix="layers-"), list(seeds))


def _silver(spark, rows):
    full = [(b, p, i, t, None, d, "Tech", "body text long enough", "Feed A", "", "2025-03-01T00:00:00", "silver")
            for b, p, i, t, d in rows]
    return spark.createDataFrame(full, SILVER)


def test_load_first_valid_copy_and_idempotent(spark):
    # Silver rows made up for the test, with deliberately invalid ones.
    silver = _silver(spark, [
        ("b1", 0, "x", None, "2024-01-01"),            # rejected: null title
        ("b1", 1, "y", "Y", "junk"),                   # rejected: bad date
        ("b2", 0, "x", "X late", "2024-01-02"),        # first valid copy of x
        ("b2", 1, "x", "X later", "2024-01-03"),       # skipped: repeat
        ("b2", 2, "g", "G", None),                     # skipped: already in Gold
        ("b3", 0, None, "no id", None),                # rejected
    ])
    gold = spark.createDataFrame([("g", "old", None, None, None, None, None, None, None, "silver")], GOLD)
    layers = _layers(spark)
    gold_path = layers.path("seed")
    gold.write.parquet(gold_path)
    layers.gold_seeds = [gold_path]
    audit = {r.batch_id: r for r in bt.load_gold(silver, layers, RUN).collect()}
    after = {r.id: r.title for r in layers.gold().collect()}
    assert after == {"g": "old", "x": "X late"}
    assert (audit["b1"].processed, audit["b1"].inserted, audit["b1"].skipped, audit["b1"].rejected) == (2, 0, 0, 2)
    assert (audit["b2"].processed, audit["b2"].inserted, audit["b2"].skipped, audit["b2"].rejected) == (3, 1, 2, 0)
    # Loading the same Silver again inserts nothing.
    bt.load_gold(silver, layers, RUN)
    assert layers.gold().count() == 2
    reasons = {(r.batch_id, r.pos): r.reasons for r in gd.gold_constraints(silver, RUN).collect()}
    assert reasons == {("b1", 0): ["null_title"], ("b1", 1): ["bad_date"], ("b3", 0): ["null_id"]}


def test_length_limits_ignore_trailing_spaces(spark):
    silver = spark.createDataFrame(
        [("b", 0, "i", "t", None, None, "c" * 100 + "   ", None, "s" * 101, None, None, "silver")], SILVER
    )
    assert gd.gold_constraints(silver, RUN).first().reasons == ["source_too_long"]


def test_incremental_second_run_reads_nothing(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    silver = spark.read.parquet(f"{base}/silver_articles.parquet")
    layers = _layers(spark, [f"{base}/gold_articles.parquet"])
    first = bt.silver_to_gold_incremental(silver, layers, RUN).count()
    assert bt.silver_to_gold_incremental(silver, layers, RUN).count() == first
    assert layers.table("gold_load_audit").count() == silver.select("batch_id").distinct().count()
    assert first == runs.silver_to_gold(spark, base, RUN).count()


def test_bronze_to_silver_ledger_and_rerun(spark):
    # Landed files made up for the test; batch_2 is truncated JSON on purpose.
    landed = spark.createDataFrame([
        ("batch_1", "k", RUN, '[{"id":"a","content":"<p>x &amp; y</p>"},{"id":"b"}, 3]'),
        ("batch_2", "k", RUN, '[{"id":"c"'),
        ("batch_3", "k", RUN, "[]"),
        ("batch_4", "k", RUN, '[{"id":"d"}]'),
    ], BRONZE_BATCHES)
    done = spark.createDataFrame([("batch_4", 0)], "batch_id string, pos int")
    layers = _layers(spark)
    written = bt.bronze_to_silver(bt.BronzeInput.from_files(landed), done, layers, RUN)
    rows = {(r.batch_id, r.pos): r for r in written.collect()}
    assert set(rows) == {("batch_1", 0), ("batch_1", 1)}
    assert rows[("batch_1", 0)].content == "x & y" and rows[("batch_1", 1)].content == ""
    assert rows[("batch_1", 0)].processed_at == "2025-03-10T06:00:00"
    ledger = {r.batch_id: (r.status, r.rows) for r in layers.table("bronze_ledger").collect()}
    assert ledger == {"batch_1": ("processed", 2), "batch_2": ("invalid", 0), "batch_3": ("processed", 0),
                      "batch_4": ("skipped", 0)}
    again = bt.bronze_to_silver(bt.BronzeInput.from_files(landed), done, layers, RUN)
    assert again.count() == 0 and layers.silver().count() == 2


def test_run_budget_examples(spark):
    def feed(n):
        return "<rss><channel>" + "<item><title>t</title></item>" * n + "</channel></rss>"

    reg = spark.createDataFrame([(1, "A", "u"), (2, "B", "u"), (3, "C", "u")], FEED_REGISTRY)

    def pick(sizes):
        docs = spark.createDataFrame(
            [(i, s, "u", RUN, 200, feed(n)) for i, (s, n) in enumerate(zip("ABC", sizes))], FEED_FETCHES
        )
        out = fd.run_budget(fd.parse_fetches(docs), reg).collect()
        counts = {s: 0 for s in "ABC"}
        for r in out:
            counts[r.source] += 1
        assert sorted(r.run_order for r in out) == list(range(1, len(out) + 1))
        return [counts[s] for s in "ABC"]

    assert pick([12, 12, 12]) == [10, 10, 0]
    assert pick([4, 12, 12]) == [4, 10, 6]
    assert pick([0, 3, 30]) == [0, 3, 10]


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_stream_restart_loses_and_repeats_nothing(spark, data_dir):
    msgs = spark.read.parquet(f"{data_dir}/sf0.01/stream_messages.parquet")
    topic = tempfile.mkdtemp(prefix="topic-")
    first, second = msgs.where("partition < 4"), msgs.where("partition >= 4")
    first.coalesce(1).write.mode("overwrite").parquet(f"{topic}/part1")
    layers = _layers(spark)
    src = tempfile.mkdtemp(prefix="topic-src-")
    shutil.copy(next(p for p in _files(f"{topic}/part1")), f"{src}/stream_messages.parquet")
    stream = read_stream_table(spark, src, "stream_messages")
    sj.drain_to_bronze(stream, layers, RUN)
    counts_once = _counts(spark, msgs)
    sj.stream_source_counts(read_stream_table(spark, src, "stream_messages"), layers)
    # A later file arrives; the restarted queries resume from their checkpoints.
    second.coalesce(1).write.mode("overwrite").parquet(f"{topic}/part2")
    import os

    os.makedirs(f"{src}/later", exist_ok=True)
    shutil.copy(next(p for p in _files(f"{topic}/part2")), f"{src}/later/stream_messages.parquet")
    stream2 = read_stream_table(spark, src, "stream_messages")
    landed = sj.drain_to_bronze(stream2, layers, RUN)
    decoded = runs.stream_decode(spark, f"{data_dir}/sf0.01").count()
    assert landed.count() == decoded
    assert landed.select("partition", "offset").distinct().count() == decoded
    restarted = {r.key_text: (r.messages, r.articles) for r in sj.stream_source_counts(stream2, layers).collect()}
    assert restarted == counts_once


def _files(folder):
    import glob

    return sorted(glob.glob(f"{folder}/*.parquet"))


def _counts(spark, msgs):
    from newsloom.streaming.decode import stream_decode

    return {
        r.key_text: (r.m, r.a)
        for r in stream_decode(msgs).groupBy("key_text").agg(
            F.count(F.lit(1)).alias("m"), F.count_distinct("id").alias("a")).collect()
    }


def test_dense_positions_follow_order(spark):
    from newsloom.operators.rows import dense_positions

    df = spark.range(0, 5000).selectExpr("id % 97 AS a", "id AS b").repartition(7)
    got = dense_positions(df, ["a", "b"]).collect()
    ordered = sorted(got, key=lambda r: (r.a, r.b))
    assert [r.pos for r in ordered] == list(range(5000))


def test_strict_load_stops_before_any_write(spark, data_dir):
    import os

    import pytest

    base = f"{data_dir}/sf0.01"
    t = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in
         ["feed_fetches", "article_pages", "bronze_batches", "silver_articles", "feed_registry"]}
    layers = _layers(spark, [f"{base}/gold_articles.parquet"])
    with pytest.raises(bt.QuarantineError):
        bt.daily_batch_run(t["feed_fetches"], t["article_pages"], t["bronze_batches"], t["silver_articles"],
                           t["feed_registry"], layers, RUN, strict=True)
    # Earlier stages ran; the load and every later stage wrote nothing.
    assert layers.bronze().count() > 0 and layers.silver().count() > 0
    assert layers.gold().count() == t["silver_articles"].sparkSession.read.parquet(
        f"{base}/gold_articles.parquet").count()
    assert not os.path.exists(layers.path("models")) and not os.path.exists(layers.path("quality_report"))
    assert not os.path.exists(layers.path("gold_quarantine"))


def test_stream_state_across_micro_batches_matches_reference(spark, data_dir):
    import os

    from newsloom.streaming import decode_sql
    from tests.compare import assert_same

    base = f"{data_dir}/sf0.01"
    msgs = spark.read.parquet(f"{base}/stream_messages.parquet")
    src = tempfile.mkdtemp(prefix="topic-src-")
    # Split by partition: later files hold messages older than earlier ones.
    for i, cond in enumerate(["partition < 3", "partition >= 3 AND partition < 6", "partition >= 6"]):
        tmp = tempfile.mkdtemp(prefix="topic-part-")
        msgs.where(cond).coalesce(1).write.mode("overwrite").parquet(tmp)
        os.makedirs(f"{src}/f{i}")
        shutil.copy(_files(tmp)[0], f"{src}/f{i}/stream_messages.parquet")
    layers = _layers(spark)
    stream = read_stream_table(spark, src, "stream_messages", max_files_per_trigger=1)
    assert_same(sj.stream_rescrape_dedup(stream, layers), base, decode_sql.STREAM_RESCRAPE_DEDUP_SQL)
    stream = read_stream_table(spark, src, "stream_messages", max_files_per_trigger=1)
    assert_same(sj.stream_source_counts(stream, layers), base, decode_sql.STREAM_SOURCE_COUNTS_SQL)
    batches = spark.read.format("state-metadata").load(layers.path("_checkpoints/story_firsts")).first()
    assert batches.maxBatchId == 2
    # The state is all that is kept.
    assert not layers.exists("story_firsts")


def test_run_totals_are_recorded(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    silver = spark.read.parquet(f"{base}/silver_articles.parquet")
    layers = _layers(spark, [f"{base}/gold_articles.parquet"])
    audit = bt.load_gold(silver, layers, RUN).collect()
    totals = layers.table("gold_load_runs").first()
    assert totals.batches == len(audit)
    assert totals.processed == silver.count() == totals.inserted + totals.skipped + totals.rejected
    bronze = spark.read.parquet(f"{base}/bronze_batches.parquet")
    bt.bronze_to_silver(bt.BronzeInput.from_files(bronze), silver, layers, RUN)
    runs_by_status = {r.status: r.files for r in layers.table("silver_runs").collect()}
    assert sum(runs_by_status.values()) == bronze.count()


def test_empty_topic_lands_nothing(spark, data_dir):
    import os

    src = tempfile.mkdtemp(prefix="topic-empty-")
    msgs = spark.read.parquet(f"{data_dir}/sf0.01/stream_messages.parquet").limit(0)
    tmp = tempfile.mkdtemp(prefix="topic-part-")
    msgs.coalesce(1).write.mode("overwrite").parquet(tmp)
    os.makedirs(f"{src}/f0")
    shutil.copy(_files(tmp)[0], f"{src}/f0/stream_messages.parquet")
    layers = _layers(spark)
    assert sj.drain_to_bronze(read_stream_table(spark, src, "stream_messages"), layers, RUN).count() == 0
    assert layers.bronze_names().count() == 0
    assert sj.stream_source_counts(read_stream_table(spark, src, "stream_messages"), layers).count() == 0


def test_rerun_after_crash_between_writes_gives_the_same_gold(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    silver = spark.read.parquet(f"{base}/silver_articles.parquet")
    clean = _layers(spark, [f"{base}/gold_articles.parquet"])
    bt.load_gold(silver, clean, RUN)
    # A load that stopped right after appending to Gold: no audit, no totals.
    crashed = _layers(spark, [f"{base}/gold_articles.parquet"])
    validated = gd.validate(silver, RUN)
    crashed.append_gold(gd.gold_insert_if_absent(validated, crashed.gold()).checkpoint())
    bt.load_gold(silver, crashed, RUN)
    assert sorted(map(tuple, crashed.gold().collect()), key=repr) == sorted(map(tuple, clean.gold().collect()), key=repr)
    # The rerun found every id present and inserted nothing.
    assert sum(r.inserted for r in crashed.table("gold_load_audit").collect()) == 0


def test_silver_rerun_after_crash_before_the_ledger(spark, data_dir):
    from newsloom.operators import bronze as bz

    base = f"{data_dir}/sf0.01"
    landed = spark.read.parquet(f"{base}/bronze_batches.parquet")
    done = spark.read.parquet(f"{base}/silver_articles.parquet")
    clean = _layers(spark)
    bt.bronze_to_silver(bt.BronzeInput.from_files(landed), done, clean, RUN)
    # A run that stopped after writing Silver, before its ledger.
    crashed = _layers(spark)
    pending = bz.unprocessed_batches(landed, done).select("batch_id")
    rows = bz.json_batch_scan(landed).join(pending, "batch_id", "left_semi")
    crashed.write_silver(bz.to_silver(rows, RUN))
    bt.bronze_to_silver(bt.BronzeInput.from_files(landed), done, crashed, RUN)
    assert sorted(map(tuple, crashed.silver().collect())) == sorted(map(tuple, clean.silver().collect()))
    assert sorted(map(tuple, crashed.table("bronze_ledger").collect())) == sorted(
        map(tuple, clean.table("bronze_ledger").collect()))
