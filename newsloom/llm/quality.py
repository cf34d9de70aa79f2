"""Document quality: logistic regression over hashed word n-grams, learned with FTRL-proximal.

The follow-the-regularised-leader update (McMahan et al., "Ad Click Prediction:
a View from the Trenches", KDD 2013) keeps a learning rate per weight and sets
rarely useful weights to zero. Shards of the labelled sample are learned from
in parallel and their weights averaged; a document's score is then a sparse
dot product.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.texts import WordTable, number_texts, small_batches, utf8

WEIGHTS = 1 << 18
# Labelled documents to learn from, about; shards that learn in parallel; passes over a shard.
LEARNED_DOCS = 16_000
SHARDS = 8
PASSES = 3
# The update's parameters: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.01
# A score from here on predicts good quality.
GOOD = 0.3

_MARKS = re.compile(rb"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+")
_STOPS = (b",", b".")


def _describe(words: list[bytes]) -> np.ndarray:
    """Per word two hashes: of its letters and digits, and of the punctuation around it (none, a comma, a stop: 0)."""
    out = np.zeros((len(words), 2), np.uint64)
    for i, word in enumerate(words):
        marks = b" ".join(_MARKS.findall(word))
        out[i, 0] = xxhash.xxh3_64_intdigest(_MARKS.sub(b"", word))
        if marks and marks not in _STOPS:
            out[i, 1] = xxhash.xxh3_64_intdigest(marks, 1)
    return out


def features(cores: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A document's weight numbers and values: its word n-grams, counted and divided by its words.

    Single words and pairs of neighbours, each of the words proper and of the
    punctuation around them; a word that repeats its neighbour gives one pair
    for all words.
    """
    again = np.uint64(0x51)
    pairs = np.where(cores[1:] == cores[:-1], again, cores[1:] * np.uint64(3) ^ cores[:-1] * np.uint64(0x9E3779B97F4A7C15))
    mark_pairs = marks[1:] * np.uint64(5) ^ marks[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    grams = np.concatenate([cores, marks, pairs, mark_pairs])
    slots = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)
    slots, counts = np.unique(slots, return_counts=True)
    return slots, np.sqrt(counts / max(len(cores), 1))


def _documents(texts: list[bytes | None], table: WordTable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    numbers, counts = number_texts(table, texts)
    rows, end = table.rows(), 0
    for n in counts:
        own = rows[numbers[end:end + n]]
        end += n
        yield features(own[:, 0], own[:, 1])
    table.forget()


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Learner:
    """FTRL-proximal for logistic regression; the last weight is the intercept."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def see(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        slots, values = np.append(slots, WEIGHTS), np.append(values, 1.0)
        w = self.weights(slots)
        slope = (_sigmoid(w @ values) - label) * values
        n = self.n[slots]
        self.z[slots] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / ALPHA * w
        self.n[slots] = n + slope**2


def learn(examples: DataFrame, learned_docs: int = LEARNED_DOCS) -> np.ndarray:
    """Learn weights from ``text`` and ``label`` (0 or 1); rows with a null in either are left out.

    About ``learned_docs`` rows are read, chosen by a hash of all columns. Without
    examples all weights are zero and every text scores one half.
    """
    place = F.xxhash64(*[examples[f"`{c}`"] for c in examples.columns])
    known = examples.where("text is not null and label is not null").select(
        "text", F.col("label").cast("int"), F.pmod(place, F.lit(1_000_000)).alias("place")
    )
    share = min(1.0, learned_docs / max(known.count(), 1))
    drawn = known.where(F.col("place") < int(share * 1_000_000))

    def learn_shard(shard: pa.Table) -> pa.Table:
        table, learner, seen = WordTable(_describe), Learner(), []
        for batch in shard.to_batches():
            seen.extend(zip(_documents(utf8(batch.column("text")), table), batch.column("label").to_pylist()))
        shuffled = np.random.default_rng(0)
        for _ in range(PASSES):
            for i in shuffled.permutation(len(seen)):
                learner.see(*seen[i][0], seen[i][1])
        weights = learner.weights()
        slots = np.append(np.flatnonzero(weights[:-1]), WEIGHTS)
        return pa.table({"slot": slots, "weight": weights[slots]})

    shards = drawn.groupBy((F.col("place") % SHARDS).alias("shard")).applyInArrow(learn_shard, "slot long, weight double")
    table = shards.groupBy("slot").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n")).toArrow()
    weights, shards_of = np.zeros(WEIGHTS + 1), np.ones(WEIGHTS + 1)
    weights[table["slot"].to_numpy()], shards_of[table["slot"].to_numpy()] = table["weight"], table["n"]
    # Each shard that had examples gives an intercept, so that slot counts them.
    return weights / shards_of[-1]


def scorer(spark: SparkSession, weights: np.ndarray) -> Callable[[Column], Column]:
    """A function from a text column to its quality score, from 0 to 1; null and empty texts get the intercept's."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, table = shared.value, WordTable(_describe)
        for batch in small_batches(batches):
            dots = [weights[slots] @ values for slots, values in _documents(utf8(batch), table)]
            yield pa.array(_sigmoid(np.array(dots, np.float64) + weights[-1]))

    return score
