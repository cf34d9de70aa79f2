"""Whole texts inside Arrow batches: words in bounded runs, and per-word results that are kept.

Most words of a corpus are repeats. ``WordTable`` numbers each distinct word
once in a Python worker and lets an operator describe it (hash it, tokenize
it, score it) once, so that a document costs one dictionary lookup per word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# A longer text is split into words piece by piece, so that its word list stays small.
RUN_BYTES = 1 << 22
# A worker forgets its words when it holds more than this many between two batches.
KEPT_WORDS = 400_000

# Texts that are worked on together, however many come in a batch.
BATCH_TEXTS = 1_000

_SPACE = re.compile(rb"[\x09-\x0D\x20]")


def utf8(texts: pa.Array) -> list[bytes | None]:
    """A text column's values as UTF-8 bytes."""
    return texts.cast(pa.binary()).to_pylist()


def small_batches[Batch: (pa.Array, pa.RecordBatch)](batches: Iterable[Batch], rows: int = BATCH_TEXTS) -> Iterator[Batch]:
    """The same rows in batches of at most ``rows``, so that a worker holds few words at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def word_runs(text: bytes, lower: bool = True) -> Iterator[list[bytes]]:
    """The words of a text between ASCII white space, in order, in runs of a few megabytes.

    ``lower`` turns A-Z into a-z first; other letters keep their case.
    """
    start = 0
    while len(text) - start > RUN_BYTES:
        cut = _SPACE.search(text, start + RUN_BYTES)
        if cut is None:
            break
        run = text[start:cut.start()]
        yield (run.lower() if lower else run).split()
        start = cut.end()
    run = text[start:]
    yield (run.lower() if lower else run).split()


class WordTable(dict):
    """Numbers words as they come and holds one row of an array for each.

    ``describe`` gets a list of new words and returns an array with one row
    per word.
    """

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray], kept: int = KEPT_WORDS):
        super().__init__()
        self.describe, self.kept = describe, kept
        self.fresh: list[bytes] = []
        self.described = describe([])

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def rows(self) -> np.ndarray:
        """The rows of all words numbered so far."""
        if self.fresh:
            self.described = np.concatenate([self.described, self.describe(self.fresh)])
            self.fresh = []
        return self.described

    def forget(self) -> None:
        """Call between batches: numbers given earlier lose their meaning when the table is full."""
        if len(self) > self.kept:
            self.clear()
            self.fresh, self.described = [], self.describe([])


def number_texts(
    table: WordTable, texts: Iterable[bytes | None], lower: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of all texts in one array, and each text's word count (null: no words)."""
    runs, counts = [np.empty(0, np.int32)], []
    for text in texts:
        counts.append(0)
        for words in word_runs(text or b"", lower):
            runs.append(table.numbers(words))
            counts[-1] += len(words)
    return np.concatenate(runs), np.array(counts, np.int64)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``values``' rows; group i has ``counts[i]`` rows, or none."""
    out = np.zeros((len(counts), *values.shape[1:]), values.dtype if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(counts)
    if len(full):
        out[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full], axis=0, dtype=out.dtype)
    return out


def sums_of_rows(rows: np.ndarray, numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, the sum of its words' ``rows``; made text by text, to hold few rows at once."""
    out = np.zeros((len(counts), *rows.shape[1:]), np.float64 if rows.dtype.kind == "f" else np.int64)
    ends = np.cumsum(counts)
    for i in np.flatnonzero(counts):
        out[i] = rows[numbers[ends[i] - counts[i]:ends[i]]].sum(axis=0, dtype=out.dtype)
    return out
