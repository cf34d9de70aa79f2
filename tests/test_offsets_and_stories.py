"""Offset ranges, recovery, Gold switches and story histories on rows made up for the tests."""

import tempfile
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsloom.operators import offsets
from newsloom.operators.stories import article_revisions
from newsloom.plans import batch as bt
from newsloom.plans import runs
from newsloom.plans.storage import Layers
from newsloom.schemas import CONSUMER_RUNS, GOLD, SILVER

RUN = datetime(2025, 3, 10, 6)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="history-")


def test_ranges_of_any_length_meet_each_message_once(spark):
    draw = np.random.default_rng(3)
    when = datetime(2025, 1, 1)
    spans = [(0, 0), (15, 16), (0, 4095), (4090, 70_000), (5, 4), (None, 7)] + [
        (int(a), int(a + n)) for a, n in zip(draw.integers(0, 60_000, 40), draw.integers(0, 9_000, 40))]
    reads = [(i, i % 2, when, when if i % 3 else None, a, b) for i, (a, b) in enumerate(spans)]
    ranges = spark.createDataFrame(reads, CONSUMER_RUNS)
    messages = spark.range(70_000).where("id % 7 != 0").select(
        F.expr("id % 2").cast("int").alias("partition"), F.col("id").alias("offset"), F.lit(when).cast("timestamp_ntz").alias("timestamp"))
    held = {(o % 2, o) for o in range(70_000) if o % 7}
    expected = {
        (i, p): sum((p, o) in held for o in range(a, b + 1)) if a is not None else 0 for i, p, _, _, a, b in reads}
    assert {(r.run_id, r.partition): r.messages for r in offsets.lag_by_run(messages, ranges).collect()} == expected
    by = {}
    for i, p, _, finished, a, b in reads:
        for o in range(a, b + 1) if a is not None else ():
            by.setdefault((p, o), []).append((i, finished))
    lost = {(*m, min(i for i, _ in read)) for m, read in by.items() if m in held and not any(f for _, f in read)}
    assert {tuple(r) for r in offsets.lost_messages(messages, ranges).collect()} == lost and lost
    # No row per message and run: a range of thousands of offsets is cut into a few blocks.
    assert offsets.range_blocks(ranges.where("run_id = 3"), 5).count() < 100


def test_a_second_recovery_lands_nothing(spark, data_dir, root):
    base = f"{data_dir}/sf0.01"
    first = runs.lost_message_recovery(spark, base, RUN, root).collect()
    layers = Layers(spark, root)
    assert layers.bronze().count() == len(first) > 0
    refused = layers.table("recovery_quarantine").count()
    assert runs.lost_message_recovery(spark, base, datetime(2025, 3, 11), root).count() == 0
    assert layers.bronze().count() == len(first) and layers.table("recovery_quarantine").count() == refused
    assert {r.batch_id for r in layers.bronze_names().collect()} == {"streaming_20250310_060000"}


def test_a_stopped_rebuild_leaves_the_old_gold(spark, root, monkeypatch):
    silver = lambda *ids: spark.createDataFrame(
        [("b", n, i, "T", None, None, None, "text", "A", "", None, "silver") for n, i in enumerate(ids)], SILVER)
    seed = f"{root}/seed"
    spark.createDataFrame([], GOLD).write.parquet(seed)
    layers = Layers(spark, root, [seed])
    bt.load_gold(silver("old"), layers, RUN)
    ids = lambda: sorted(r.id for r in layers.gold().collect())

    def stopped(*_):
        raise KeyboardInterrupt

    for rebuilt in (["new"], ["new", "newer"]):
        before = ids()
        with monkeypatch.context() as patch:
            patch.setattr(Layers, "append", stopped)
            with pytest.raises(KeyboardInterrupt):
                bt.gold_replay_rebuild(silver(*rebuilt), layers, RUN)
        assert ids() == before
        bt.gold_replay_rebuild(silver(*rebuilt), layers, RUN)
        assert ids() == rebuilt
    bt.load_gold(silver("new", "last"), layers, RUN)
    assert ids() == ["last", "new", "newer"]


def test_a_text_that_returns_is_a_new_revision(spark):
    day = lambda d, h=0: datetime(2025, 1, d, h)
    texts = [(day(1), "T", "a"), (day(1, 5), "T ", "a "), (day(2), "T", "a"), (day(2), "T", "b"), (day(3), "T", "b"),
             (day(4), "U", "b"), (day(9), "T", "a"), (None, "T", "x")]
    gold = spark.createDataFrame([(f"{i}", t, None, None, c, None, "u", None, p, None) for i, (p, t, c) in enumerate(texts)], GOLD)
    got = [tuple(r)[2:] for r in article_revisions(gold.repartition(5)).orderBy("revision_no").collect()]
    assert got == [
        (1, day(1), day(2), 3, "T", False, False), (2, day(2), day(3), 2, "T", False, True),
        (3, day(4), day(4), 1, "U", True, False), (4, day(9), day(9), 1, "T", True, True)]
