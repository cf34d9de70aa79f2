"""Periodic runs, conversation repair and host rules against plain Python, on small rows made up for the tests."""

import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsloom.llm import conversations, host_rules, periodic_runs, quality

WORD = r"[^\x20\x09-\x0D]+"


def plain_runs(words):
    found, n = [], len(words)
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            end = i
            while end + p < n and words[end] == words[end + p]:
                end += 1
            length = end + p - i
            if length >= max(6, 4 * p) and not any(
                words[i:i + length - q] == words[i + q:i + length] for q in range(1, p)
            ):
                found.append((i, length, p))
            i = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    draw = np.random.default_rng(5)
    for trial in range(1500):
        words = draw.integers(0, draw.integers(1, 6), draw.integers(1, 60)).tolist()
        if trial % 2:
            start = int(draw.integers(0, len(words)))
            period = 1 + (len(words) - start) // (3 + trial % 8)
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
        assert periodic_runs.runs_of(np.array(words)) == plain_runs(words)
        found = periodic_runs.recurring_stretches(np.array(words), np.array([len(words)]))
        again = [(a + s, n, p) for _, a, b in found for s, n, p in periodic_runs.runs_of(np.array(words[a:b]))]
        assert sorted(again, key=lambda run: (run[0], run[2])) == plain_runs(words)


def test_texts_lose_the_repeats_of_their_runs(spark):
    filler = " ".join(f"w{i}" for i in range(70))
    texts = {
        1: "no  run\there", 2: filler + " la" * 9 + " end", 3: "so it goes " * 5 + filler, 4: None, 5: "", 6: " \n\t", 7: "a b " * 6,
        8: "x " * 5, 9: "spam " * 20_000,
    }
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, runs string").repartition(2)
    for r in periodic_runs.periodic_runs(frame).collect():
        words = re.findall(WORD, texts[r.doc_id] or "")
        runs = [tuple(run) for run in r.runs]
        assert r.n_words == len(words) and runs == (plain_runs(words) if len(words) < 1000 else [(0, 20_000, 1)])
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.periodic_runs(frame.limit(0)).count() == 0


def plain_repair(turns):
    @lru_cache(None)
    def best(i, last, inserted):
        due = "a" if last == "u" else "u"
        ways = [(0, "")] if i == len(turns) and last in "-a" else []
        if inserted < 3:
            ways.append((2, "I", i, due, inserted + 1))
        if i < len(turns):
            short, role = turns[i].isupper(), turns[i].lower()
            ways.append((3, "D", i + 1, last, 0))
            if role != "x":
                ways.append((2 + short, "R", i + 1, due, 0))
            if role == due or role == "s" and last == "-":
                ways.append((short, "K", i + 1, role, 0))
        done = []
        for cost, edit, *then in ways:
            rest = best(*then) if then else (0, "")
            done.append((cost + rest[0], edit + rest[1]))
        return min(done, default=(10**6, ""))
    return best(0, "-", 0)


def test_repairs_equal_brute_force():
    draw = np.random.default_rng(6)
    for trial in range(4000):
        if trial % 3:
            turns = list("s" * (trial % 2) + "ua" * draw.integers(0, 14))
            for _ in range(draw.integers(0, 5)):
                turns.insert(draw.integers(0, len(turns) + 1), draw.choice(list("xuaUAo")))
        else:
            turns = draw.choice(list("sSuUaAox"), draw.integers(0, 14))
        assert conversations.cheapest_edits("".join(turns)) == plain_repair("".join(turns))


def test_a_long_conversation_without_order_is_repaired_quickly():
    assert conversations.cheapest_edits("u" * 5000)[0] == 5000


def test_conversations_are_repaired(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"), (1, 3, "assistant", "Hi!"),
        (2, 0, "assistant", "Well."), (2, 3, "user", "and then"), (2, None, None, None), (3, None, "user", " \t"),
        (None, 1, "user", "Who?\n"), (None, 2, "tool", "Me."), (4, 1, "user", "Yes."), (4, 1, "assistant", "No."),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in conversations.repair(frame).collect()}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(got[1]) == (0, 0, 1, 0, 1, 3, "KKKD")
    assert counts(got[2]) == (2, 1, 0, 1, 1, 8, "DIKD")
    assert counts(got[3]) == (0, 1, 0, 0, 0, 3, "D") and got[3].turns == []
    assert counts(got[None]) == (0, 0, 0, 0, 1, 2, "KR")
    # Equal turn numbers are ordered by role.
    assert counts(got[4]) == (0, 0, 0, 0, 0, 4, "IKKI")
    assert [tuple(t) for t in got[2].turns] == [("user", ""), ("assistant", "Well.")]
    assert conversations.repair(frame.limit(0)).count() == 0


def plain_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(repeated))


def test_host_rules(spark):
    draw = np.random.default_rng(7)
    texts = [None, "", " \t\n", "one", "a b c a b c a b c", "x#1 & <b>\n\nx#1 & <b>\n \nsame\nsame\nSame", "la " * 3000,
             "\U0001f600 face d"] + [" ".join(draw.choice(list("abcdefg"), 120)) for _ in range(5)]
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, t, "odd") for i, t in enumerate(texts)] + [(100 + i, good, "odd") for i in range(2)]
    rows += [(200 + i, good if i else "short", h) for h in ("fine", None) for i in range(40)] + [(300, "short", "new"), (301, good, "new")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, failed int").repartition(3)
    got = host_rules.judge(frame, F.col("source")).collect()
    assert len(got) == len(rows)
    by_id = {(i, h): t for i, t, h in rows}
    for r in got:
        n_words, *_, n_repeated = expected = plain_measures(by_id[r.doc_id, r.host])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (n_words < 50 or 100 * n_repeated > 50 * n_words)
        assert r.kept == (not r.base_failed and r.host != "odd")
    # One bad document of two doesn't condemn a small host: its share is drawn towards the others'.
    shares = {r.host: r.host_share for r in got}
    assert shares["fine"] == pytest.approx(shares[None]) and shares["fine"] < shares["new"] < 0.5 < shares["odd"]
    assert host_rules.judge(frame.limit(0), F.col("source")).count() == 0


def test_large_batches_are_scored_in_parts(spark):
    frame = spark.range(0, 2500, 1, 1).select("id", F.concat(F.lit("word "), F.col("id").cast("string")).alias("text"))
    examples = frame.withColumn("label", (F.col("id") % 2).cast("int"))
    score = quality.scorer(spark, quality.learn(examples))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    scores = {}
    try:
        for size in ("10000", "100"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
            scores[size] = [tuple(r) for r in frame.select("id", score("text")).orderBy("id").collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert scores["100"] == scores["10000"] and len(scores["100"]) == 2500
