"""Language-model scores: word counts over the whole corpus, and context mixing over bits.

The base score takes each word by its count in the training texts. The model
predicts frequent words from the words before them (``word_mixing``). Any other
word of the training texts is predicted by its count, however rare it is, and a
new word by spelling it. The spelling predicts every bit of the word's bytes, and of the end behind them, from the bytes before it in the word;
it is learned from all distinct words, each counted once, as new words look like
rare ones. Its weights, chosen by the longest context that is known, mix the
predictions in the logistic domain; a table then refines the mixed probability by
what followed such probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm import word_mixing as wm
from newsloom.llm.texts import small_batches, sums, utf8, word_runs
from newsloom.session import checkpoint_root

# Contexts of the spelling: so many bytes before the current one.
ORDERS = (1, 2, 3, 4)
SLOT_BITS = 19
OFFSETS = np.arange(len(ORDERS), dtype=np.int32) << SLOT_BITS
# The most frequent words, whose counts and codes every task holds; other words' counts are joined.
HEAD_WORDS = 300_000
# A task learns the spelling's weights and refinement from at least so many words, where there are as many.
TASK_WORDS = 30_000
BATCH_WORDS, RATE = 100, 0.3
STEPS = 33
LOG10_2 = np.log10(2)


def _bits(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counters' slots for each bit (a column per context), the bits, and each word's number of bits."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    data = np.frombuffer(b"\n".join(words) + b"\n", np.uint8) if words else np.empty(0, np.uint8)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # A byte's first bits, with a leading 1, tell where in the byte a bit stands.
    shifts = np.arange(8, dtype=np.uint8)
    begun = ((data[:, None].astype(np.uint16) | 256) >> (8 - shifts)).astype(np.uint32)
    bits = data[:, None] >> (7 - shifts) & 1
    slots = np.empty((len(data), 8, len(ORDERS)), np.int32)
    hashed, known = np.zeros(len(data), np.uint64), 0
    for column, order in enumerate(ORDERS):
        for back in range(known + 1, order + 1):
            before = np.zeros(len(data), np.uint64)
            before[back:] = data[:-back]
            before[place < back] = 0
            hashed = (hashed + before + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        known = order
        mixed = (hashed >> np.uint64(32)).astype(np.uint32)[:, None] + begun
        slots[:, :, column] = mixed * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOT_BITS)
    return slots.reshape(-1, len(ORDERS)), bits.reshape(-1), lengths * 8


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def _known(seen: np.ndarray) -> np.ndarray:
    """How many contexts, from the shortest on, were seen without a gap."""
    known, unbroken = np.zeros(len(seen), np.int64), np.ones(len(seen), bool)
    for column in seen.T:
        unbroken &= column != 0
        known += unbroken
    return known


def _step(mixed: np.ndarray) -> np.ndarray:
    """Where the refinement of a mixed prediction stands."""
    return np.rint(np.clip((mixed + 8) * ((STEPS - 1) / 16), 0, STEPS - 1)).astype(np.int64)


def first_mixing() -> np.ndarray:
    """By longest known context: a weight for each context, then the refined probabilities."""
    first = np.append(np.full(len(ORDERS), 1 / len(ORDERS)), _squash(np.linspace(-8, 8, STEPS)))
    return np.tile(first, (len(ORDERS) + 1, 1))


def learn_mixing(words: list[bytes], pairs: np.ndarray, learned: np.ndarray, total: np.ndarray) -> None:
    """Adjust ``learned`` to ``words`` that are among those counted; ``total`` counts the bits behind each of its values.

    ``pairs`` has the counts of zeros and ones by context and slot, two float32 in one.
    """
    weights, refined = np.split(learned, [len(ORDERS)], axis=1)
    for start in range(0, len(words), BATCH_WORDS):
        slots, bits, _ = _bits(words[start:start + BATCH_WORDS])
        bits, known, unbroken, inputs = bits.astype(np.float32), np.zeros(len(bits), np.intp), True, []
        for at in np.ascontiguousarray((slots + OFFSETS).T):
            zeros, ones = np.ascontiguousarray(pairs.take(at).view(np.float32).reshape(-1, 2).T)
            # A word doesn't help to predict itself.
            ones, zeros = np.maximum(ones - bits, 0), np.maximum(zeros - (1 - bits), 0)
            unbroken = unbroken & (ones + zeros > 0)
            known += unbroken
            inputs.append(np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4))))
        mixed = sum(values * weights[:, k].astype(np.float32).take(known) for k, values in enumerate(inputs))
        missed, n = bits - _squash(mixed), np.bincount(known, minlength=len(learned))
        for k, values in enumerate(inputs):
            weights[:, k] += RATE * np.bincount(known, missed * values, len(learned)) / np.maximum(n, 1)
        place = known * STEPS + _step(mixed)
        seen, of_ones = (np.bincount(place, w, refined.size).reshape(refined.shape) for w in (None, bits))
        refined += (of_ones - seen * refined) / (seen + 200)
        total += np.concatenate([np.tile(n[:, None], len(ORDERS)), seen], axis=1)


@dataclass
class MixingModel:
    """``predictions``: by context and slot, 0 where nothing was seen; ``weights`` and ``refined`` by longest known context."""

    predictions: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray, learned: np.ndarray) -> MixingModel:
        """From counts of zeros and ones, by context and slot, and what ``learn_mixing`` made of ``first_mixing``."""
        zeros, ones = counts.T.astype(float)
        # The smallest step keeps an even prediction apart from none.
        predictions = np.where(zeros + ones > 0, np.log((ones + 0.4) / (zeros + 0.4)) + 1e-6, 0).astype(np.float32)
        return cls(predictions, *np.split(learned.astype(np.float32), [len(ORDERS)], axis=1))

    def log10(self, words: list[bytes]) -> np.ndarray:
        """The log10 probability of each word with its end."""
        out = np.zeros(len(words))
        for start in range(0, len(words), 1_000):
            slots, bits, counts = _bits(words[start:start + 1_000])
            inputs = self.predictions.take(slots + OFFSETS)
            known = _known(inputs)
            mixed = np.einsum("ij,ij->i", inputs, self.weights.take(known, axis=0))
            p = (_squash(mixed) + self.refined[known, _step(mixed)]) / 2
            out[start:start + 1_000] = sums(np.log10(np.clip(np.where(bits, p, 1 - p), 1e-9, 1)), counts)
        return out


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all of ``text``; the end of a text is a word without characters."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array(list(counts.keys()), pa.binary())
            return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in utf8(batch.column("text")):
                for words in word_runs(text or b""):
                    counts.update(words)
                counts[b""] += 1
                if len(counts) > 500_000:
                    yield rows()
                    counts.clear()
        yield rows()

    return texts.select("text").mapInArrow(of_batches, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


# Counts of zeros and ones travel as rows of so many neighbouring slots.
ROW_SLOTS = 16
ROW_COLUMNS = [f"n{i}" for i in range(2 * ROW_SLOTS)]
SLOT_COUNTS = ", ".join(["row int", *[f"{c} long" for c in ROW_COLUMNS]])


def _slot_rows(counts: np.ndarray) -> pa.RecordBatch:
    """The rows of ``counts``, by slot and bit, that aren't empty."""
    rows = counts.reshape(-1, 2 * ROW_SLOTS)
    used = np.flatnonzero(rows.any(axis=1))
    columns = np.ascontiguousarray(rows[used].T)
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *map(pa.array, columns)], ["row", *ROW_COLUMNS])


def _few_parts(rows: DataFrame, n_words: int) -> DataFrame:
    """``rows`` in so few partitions that each has enough words to be worth a table of counts."""
    return rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, n_words // 4_000_000))


def _summed(parts: DataFrame, slots: int) -> np.ndarray:
    """Counts by slot and bit, summed over tasks; ``slots`` bounds what comes back, whatever the corpus."""
    table = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in ROW_COLUMNS]).toArrow()
    counts = np.zeros((slots // ROW_SLOTS, 2 * ROW_SLOTS), np.int64)
    for i, column in enumerate(ROW_COLUMNS):
        counts[table["row"].to_numpy(), i] = table[column].to_numpy()
    return counts.reshape(slots, 2)


def _averaged(rows: DataFrame, learn: Callable[[Iterator[pa.RecordBatch]], tuple[np.ndarray, np.ndarray]],
              first: np.ndarray) -> np.ndarray:
    """What all tasks learn from their ``rows``, each value weighted by what it was learned from; ``first`` where that is nothing."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, total = learn(batches)
        columns = np.arange(values.size), (values * total).ravel().astype(float), np.broadcast_to(total, values.shape).ravel()
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["place", "weighted", "total"])

    learned = rows.mapInArrow(of_batches, "place long, weighted double, total double").groupBy("place").agg(
        F.sum("weighted").alias("weighted"), F.sum("total").alias("total")).where("total > 0")
    out = first.copy()
    for row in learned.collect():
        out.flat[row.place] = row.weighted / row.total
    return out


def learn_spelling(counts: DataFrame, distinct: int) -> MixingModel:
    """Count the bits behind every context over all distinct words, then fit the mixing on all of them."""
    size = len(ORDERS) << SLOT_BITS

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, n_waiting = np.zeros((size, 2), np.int64), [], 0

        def add() -> None:
            if waiting:
                counts[:] += np.bincount(np.concatenate(waiting), minlength=2 * size).reshape(size, 2)
                waiting.clear()

        for batch in batches:
            words = utf8(batch.column("word"))
            for start in range(0, len(words), 4_000):
                slots, bits, _ = _bits(words[start:start + 4_000])
                waiting.append(((slots + OFFSETS) * 2 + bits[:, None]).ravel())
                n_waiting += slots.size
                if n_waiting > 8_000_000:
                    add()
                    n_waiting = 0
        add()
        yield _slot_rows(counts)

    words = counts.select("word")
    counted = _summed(_few_parts(words, distinct).mapInArrow(of_batches, SLOT_COUNTS), size)
    shared = counts.sparkSession.sparkContext.broadcast(counted.astype(np.float32))

    def mix(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        pairs, learned = shared.value.view(np.uint64)[:, 0], first_mixing()
        total = np.zeros(learned.shape)
        for batch in batches:
            learn_mixing(utf8(batch.column("word")), pairs, learned, total)
        return learned, total

    parts = _few_parts(words, distinct).coalesce(max(1, distinct // TASK_WORDS))
    return MixingModel.of_counts(counted, _averaged(parts, mix, first_mixing()))


class Ranks(dict):
    """The symbols of frequent words, by word."""

    def __missing__(self, word: bytes) -> int:
        return wm.OTHER

    def symbols(self, texts: list[bytes | None], others: list[Counter[bytes]] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words and ends, and how many each text has; ``others`` gets each text's other words."""
        runs, sizes = [np.empty(0, np.int32)], []
        for text in texts:
            size, rare = 0, Counter()
            for words in chain(word_runs(text or b""), ([b""],)):
                found = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
                if others is not None:
                    rare.update([words[i] for i in np.flatnonzero(found == wm.OTHER).tolist()])
                runs.append(found)
                size += len(words)
            sizes.append(size)
            if others is not None:
                others.append(rare)
        return np.concatenate(runs), np.array(sizes, np.int64)


def learn_words(texts: DataFrame, coder: Broadcast, n_tokens: int) -> wm.WordModel:
    """Count what follows every context in all ``texts``, then learn the mixing from all of them.

    ``coder`` holds the frequent words and their code. The tables grow with the
    texts up to a size that every task can hold.
    """
    slot_bits = min(wm.SLOT_BITS, max(12, n_tokens.bit_length()))
    shape = (wm.CONTEXTS, 1 << slot_bits, 2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, code = coder.value
        ranks, counts = Ranks(zip(words, range(1, len(words) + 1))), np.zeros(shape, np.int64)
        for batch in small_batches(batches):
            symbols, sizes = ranks.symbols(utf8(batch.column("text")))
            wm.count_bits(code, symbols, sizes, ranks[b""], counts)
        yield _slot_rows(counts)

    counted = _summed(_few_parts(texts.select("text"), n_tokens).mapInArrow(count, SLOT_COUNTS), shape[0] * shape[1]).reshape(shape)
    shared = texts.sparkSession.sparkContext.broadcast(counted.astype(np.float32))

    def mix(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        words, code = coder.value
        ranks = Ranks(zip(words, range(1, len(words) + 1)))
        weights, total = wm.first_weights(), np.zeros(wm.GATES)
        for batch in small_batches(batches):
            symbols, sizes = ranks.symbols(utf8(batch.column("text")))
            wm.learn_weights(code, symbols, sizes, ranks[b""], shared.value, weights, total)
        return weights, total[:, None]

    weights = _averaged(_few_parts(texts.select("text"), n_tokens), mix, wm.first_weights())
    words, code = coder.value
    end = words.index(b"") + 1 if b"" in words else wm.OTHER
    return wm.WordModel.of_counts(code, end, counted, weights)


def score(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every text of ``docs`` after learning from those rows for which ``learned`` holds.

    Returns a row per row of ``docs``: ``doc_id``, ``learned``, ``n_tokens``
    (words and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts), ``score`` (by
    the mixing model) and ``bits_per_byte`` of the latter. Texts are lower-cased
    (A-Z) and split at ASCII white space. A null or empty text is its end
    alone; without training texts every count is zero. Other columns are
    ignored. ``docs`` must give its rows in the same order when read again, as
    stored tables do.
    """
    checkpoint_root(docs.sparkSession)
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(learned, F.lit(False)).alias("learned"), "text")
    counts = count_words(rows.where("learned")).checkpoint()
    total, distinct, once = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()
    head = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    known = head["n"].to_numpy()
    # Words outside the head, and as many new ones as there are words seen once.
    rare = total - int(known.sum())
    code = wm.WordCode.of_counts(np.append(max(rare + once, 1), known))
    coder = spark.sparkContext.broadcast((head["word"].to_pylist(), code))
    model = learn_words(rows.where("learned"), coder, total)
    shared = spark.sparkContext.broadcast((model.predictions, model.weights, model.end, known))
    spelling = spark.sparkContext.broadcast(learn_spelling(counts, distinct))
    scale = np.log10(total + 0.5 * (distinct + 1))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, code = coder.value
        predictions, weights, end, known = shared.value
        model, ranks = wm.WordModel(code, end, predictions, weights), Ranks(zip(words, range(1, len(words) + 1)))
        base = np.append(0, np.log10(known + 0.5) - scale)
        row = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches):
            texts, others = utf8(batch.column("text")), []
            symbols, sizes = ranks.symbols(texts, others)
            n_others = np.array([len(o) for o in others], np.int64)
            # A text's own row has a key with a space, which no word has, and so meets no count.
            keys = row + np.arange(len(texts))
            row += len(texts)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys), pa.array([b" %d" % k for k in keys], pa.binary()), pa.array(np.ones(len(texts), np.int64)),
                pa.array(model.log10(symbols, sizes)), batch.column("doc_id"), batch.column("learned"), pa.array(sizes),
                pa.array(sums((symbols != wm.OTHER).astype(np.int64), sizes)), pa.array(sums(base[symbols], sizes)),
                pa.array(np.array([len(t or b"") for t in texts], np.int64)),
            ], names)
            if n_others.sum():
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(keys, n_others)), pa.array([w for own in others for w in own], pa.binary()),
                    pa.array([n for own in others for n in own.values()], pa.int64()),
                    *[pa.nulls(n_others.sum(), t) for t in types[3:]],
                ], names)

    @F.arrow_udf("double")
    def spelled(words: pa.Array) -> pa.Array:
        distinct = words.dictionary_encode()
        return pa.array(spelling.value.log10(distinct.dictionary.to_pylist())).take(distinct.indices)

    schema = (
        "row long, word binary, times long, log10 double, doc_id long, learned boolean, n_tokens long, n_known long, "
        "base_score double, n_bytes long"
    )
    names = [f.split()[0] for f in schema.split(", ")]
    types = [{"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}[f.split()[1]]
             for f in schema.split(", ")]
    # Rare words get their counts by a join; then each text's words are summed up.
    parts = rows.mapInArrow(of_batches, schema).join(counts, "word", "left")
    n, own = F.coalesce("n", F.lit(0)), F.col("n_tokens").isNotNull()
    parts = parts.withColumn("spelled", spelled(F.when(~own & (n == 0), F.col("word"))))
    other = F.when(n > 0, F.log10(n)).otherwise(F.col("spelled") + float(np.log10(once + 1))) - float(np.log10(rare + once + 1))
    by_text = parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("learned").alias("learned"), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.when(own, F.col("n_known")).when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.when(own, F.col("base_score")).otherwise(F.col("times") * (F.log10(n + 0.5) - float(scale)))).alias("base_score"),
        F.sum(F.when(own, F.col("log10")).otherwise(F.col("times") * other)).alias("score"), F.max("n_bytes").alias("n_bytes"),
    )
    return by_text.select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
        (-F.col("score") / float(LOG10_2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
