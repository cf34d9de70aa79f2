"""Language identification by Bloom filters that hold a set of languages per slot.

Each language contributes its most frequent n-grams. A slot of the bit-sliced
filter holds one bit per language, so a few lookups combined with AND return
every language that contains an n-gram. A text's hits are counted per
language, corrected for the share of lookups that a filter answers wrongly,
and the language with the largest corrected share wins.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.llm.texts import WordTable, number_texts, small_batches, sums, sums_of_rows, utf8

UNDETERMINED = "und"
GRAM = 4
# Documents to learn from, per language.
LEARNED_DOCS = 2_000
# N-grams in a language's filter; slots of the filter; lookups of an n-gram.
GRAMS = 2_000
SLOT_BITS = 19
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)

# ASCII characters other than letters become spaces, so words are runs of letters.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_ASCII_LETTER = re.compile(r"[A-Za-z]")


def _letters(text: bytes | None) -> bytes:
    return (text or b"").decode("utf-8", "replace").lower().encode().translate(_LETTERS)


def _has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    chars = text.decode("utf-8", "replace")
    return bool(_ASCII_LETTER.search(chars)) or any(map(str.isalpha, chars))


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all words as integers, and the number of each word's.

    A word is taken with one space on either side, so its ends count too.
    """
    if not words:
        return np.empty(0, np.uint64), np.zeros(0, np.int64)
    joined = np.frombuffer(b" " + b"  ".join(words) + b" " + b" " * GRAM, np.uint8).astype(np.uint64)
    size = len(joined) - GRAM
    grams = np.zeros(size, np.uint64)
    for i in range(GRAM):
        grams |= joined[i:i + size] << np.uint64(8 * i)
    # A word of n bytes takes n + 2 places, of which the first n + 3 - GRAM start an n-gram within it.
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    counts = np.maximum(lengths - GRAM + 1, 0)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(size) - np.repeat(starts, lengths)
    return grams[place < np.repeat(counts, lengths)], counts


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for m in MULTIPLIERS:
        yield (grams * np.uint64(m)) >> np.uint64(64 - SLOT_BITS)


@dataclass
class LanguageFilter:
    """``slots``: a row of bytes per slot with one bit per language, in the order of ``languages``."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def of_grams(cls, languages: list[str], owners: np.ndarray, grams: np.ndarray) -> LanguageFilter:
        bits = np.zeros((1 << SLOT_BITS, len(languages)), bool)
        for slots in _slots(grams.astype(np.uint64)):
            bits[slots, owners] = True
        return cls(languages, np.packbits(bits, axis=1, bitorder="little"))

    def false_share(self) -> np.ndarray:
        """Per language, the share of foreign n-grams that its filter takes for its own."""
        filled = sum(np.unpackbits(part, axis=1, count=len(self.languages), bitorder="little").sum(0, dtype=np.int64)
                     for part in np.array_split(self.slots, 64))
        return (filled / len(self.slots)) ** len(MULTIPLIERS)

    def hits(self, words: list[bytes]) -> np.ndarray:
        """A row per word: its n-grams in each language's filter, then all its n-grams."""
        out = np.zeros((len(words), len(self.languages) + 1), np.int32)
        for start in range(0, len(words), 50_000):
            grams, counts = word_grams(words[start:start + 50_000])
            found = None
            for slots in _slots(grams):
                found = self.slots[slots] if found is None else found & self.slots[slots]
            if found is not None and len(grams):
                bits = np.unpackbits(found, axis=1, count=len(self.languages), bitorder="little")
                out[start:start + 50_000, :-1] = sums(bits, counts)
            out[start:start + 50_000, -1] = counts
        return out


def learn(docs: DataFrame, lang: Column, learned_docs: int = LEARNED_DOCS) -> LanguageFilter:
    """Learn a filter from the texts of ``docs`` whose language is ``lang``.

    About ``learned_docs`` documents of each language are read, chosen by a
    hash of id and text; the filter's size is fixed by ``GRAMS`` and
    ``SLOT_BITS``. The most frequent languages come first, so they win ties.
    """
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    known = docs.select("text", lang.alias("known_lang"), place.alias("place")).where("text is not null and known_lang is not null")
    counts = known.groupBy("known_lang").agg(F.count(F.lit(1)).alias("n")).collect()
    counts.sort(key=lambda r: (-r["n"], r["known_lang"]))
    if not counts:
        return LanguageFilter([], np.zeros((1 << SLOT_BITS, 0), np.uint8))
    languages = [r["known_lang"] for r in counts]
    number = F.create_map(*[F.lit(x) for i, l in enumerate(languages) for x in (l, i)])
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["known_lang"], min(1.0, learned_docs / r["n"]))])
    drawn = F.col("place") < share[F.col("known_lang")] * 1_000_000
    sample = known.where(drawn).select(number[F.col("known_lang")].alias("lang"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column("lang").to_numpy(), utf8(batch.column("text"))
            for lang_no in np.unique(langs):
                seen: dict[int, int] = {}
                for i in np.flatnonzero(langs == lang_no):
                    grams, n = np.unique(word_grams(_letters(texts[i]).split())[0], return_counts=True)
                    for g, k in zip(grams.tolist(), n.tolist()):
                        seen[g] = seen.get(g, 0) + k
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(seen), lang_no, np.int32)), pa.array(list(seen.keys()), pa.int64()),
                    pa.array(list(seen.values()), pa.int64()),
                ], ["lang", "gram", "n"])

    grams = sample.mapInArrow(count, "lang int, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= GRAMS).select("lang", "gram")
    table = top.toArrow()
    return LanguageFilter.of_grams(languages, table["lang"].to_numpy(), table["gram"].to_numpy())


def identifier(spark: SparkSession, model: LanguageFilter) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``lang`` and ``score``.

    ``score`` is the corrected share of the text's n-grams that the language
    contains, from 0 to 1. A text that is null, empty or without a letter gives
    ``und`` and 0, and so does any text if no language was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        wrong, n_langs = model.false_share(), len(model.languages)
        table = WordTable(model.hits)
        for batch in small_batches(batches):
            texts = utf8(batch)
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            words, counts = number_texts(table, map(_letters, texts), lower=False)
            hits = sums_of_rows(table.rows(), words, counts)
            if n_langs:
                share = (hits[:, :-1] / np.maximum(hits[:, -1:], 1) - wrong) / (1 - np.minimum(wrong, 0.999))
                best = share.argmax(axis=1)
                for i, text in enumerate(texts):
                    if _has_letter(text):
                        langs[i], scores[i] = model.languages[best[i]], min(1.0, max(0.0, share[i, best[i]]))
            table.forget()
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return identify
