"""Stretches of text that repeat a phrase again and again, found in a grammar of the words.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new symbol
until no pair occurs twice. A periodic run either lies inside one symbol or
crosses the place where two symbols meet, so it is enough to look at each
symbol's middle once, however often the symbol occurs, and at the places where
the remaining symbols meet. What is found in a symbol holds wherever it occurs;
the longest of the stretches with one period are the runs.

Within a run any five words come again a period later. Words without such
five words around them are therefore left out before the grammar is built.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsloom.llm.texts import WordTable, number_texts, small_batches, utf8, word_runs

# A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
# With these limits a run is longer than its period by at least so many words.
GRAM = 5
# Odd 64-bit multipliers for the words of a gram and for the text that it is in.
MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, GRAM + 1, dtype=np.uint64) | np.uint64(1)

SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def recurring_stretches(numbers: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, start and end of all stretches in which every five words occur again in the same text.

    ``numbers`` holds the word numbers of all texts, ``counts`` each text's
    number of words; starts and ends count from the first text's first word.
    """
    grams = len(numbers) - GRAM + 1
    if grams < 2:
        return
    owner = np.repeat(np.arange(len(counts)), counts)
    hashes = owner[:grams].astype(np.uint64) * MULTIPLIERS[GRAM]
    for k in range(GRAM):
        hashes += (numbers[k:grams + k].astype(np.uint64) + np.uint64(1)) * MULTIPLIERS[k]
    whole = np.flatnonzero(owner[:grams] == owner[GRAM - 1:])
    order = whole[np.argsort(hashes[whole])]
    equal = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(grams + 2, np.int8)
    again[order[1:][equal] + 1] = again[order[:-1][equal] + 1] = 1
    edges = np.diff(again)
    for start, end in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
        if end - start + GRAM - 1 >= LEAST_WORDS:
            yield int(owner[start]), start, end + GRAM - 1


def re_pair(words: list[int]) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int]], int]:
    """Replace the most frequent pair of neighbours by a new symbol until no pair occurs twice.

    Returns the new symbols, each with its left and right half, the place
    where it first stands and the place of its right half there; what is left
    of the text, as places and symbols; and the first new symbol's number.
    """
    n, base = len(words), max(words) + 1
    symbols, after, before = list(words), list(range(1, n + 1)), list(range(-1, n - 1))
    places, count = defaultdict(list), Counter(zip(words, words[1:]))
    for i, pair in enumerate(zip(words, words[1:])):
        places[pair].append(i)
    heap = [(-often, pair) for pair, often in count.items() if often > 1]
    heapify(heap)
    rules = []
    while heap:
        often, pair = heappop(heap)
        if count[pair] != -often:  # some were replaced with their neighbours since
            if count[pair] > 1:
                heappush(heap, (-count[pair], pair))
            continue
        new, made, first = base + len(rules), set(), None
        for i in places.pop(pair):
            j = after[i]
            if symbols[i] != pair[0] or j >= n or symbols[j] != pair[1]:
                continue
            first = first or (i, j)
            left, right = before[i], after[j]
            symbols[i], symbols[j], after[i] = new, -1, right
            if left >= 0:
                count[symbols[left], pair[0]] -= 1
                places[symbols[left], new].append(left)
                made.add((symbols[left], new))
                count[symbols[left], new] += 1
            if right < n:
                before[right] = i
                count[pair[1], symbols[right]] -= 1
                places[new, symbols[right]].append(i)
                made.add((new, symbols[right]))
                count[new, symbols[right]] += 1
        del count[pair]
        if first:
            rules.append((*pair, *first))
            for fresh in made:
                if count[fresh] > 1:
                    heappush(heap, (-count[fresh], fresh))
    rest, i = [], 0
    while i < n:
        rest.append((i, symbols[i]))
        i = after[i]
    return rules, rest, base


class Crossings:
    """Finds the periodic stretches that cross a place in a text of word numbers."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        # Four bytes a word, read forwards and backwards.
        self.forwards, self.backwards = words.astype("<u4").tobytes(), words[::-1].astype("<u4").tobytes()

    @staticmethod
    def _shared(text: bytes, a: int, b: int, most: int) -> int:
        """How many words from ``a`` on equal those from ``b`` on, up to ``most``."""
        same, step = 0, 4
        while same < most:
            step = min(step, most - same)
            if text[4 * (a + same):4 * (a + same + step)] == text[4 * (b + same):4 * (b + same + step)]:
                same, step = same + step, 2 * step
            elif step == 1:
                break
            else:
                step //= 2
        return same

    def _squares(self, text: bytes, at: int, end: int, longest: int) -> Iterator[tuple[int, int]]:
        """Periods with which the words from ``at`` on begin twice in a row, and how far they go on so.

        A period must be as long as ``least`` to be new, so that the next one
        begins where the first ``least`` words come again.
        """
        least = 1
        while least <= longest:
            gram = text[4 * at:4 * (at + least)]
            stop = 4 * min(end, at + longest + least)
            found = text.find(gram, 4 * (at + least), stop)
            while found > 0 and found % 4:
                found = text.find(gram, found + 1, stop)
            if found < 0:
                return
            period = found // 4 - at
            length = period + self._shared(text, at, at + period, end - at - period)
            least = period + 1
            if length >= 2 * period:
                yield period, length
                # Two periods can't share as many words as their sum.
                least = max(least, length - period + 1)

    def around(self, start: int, middle: int, end: int) -> set[tuple[int, int, int]]:
        """Start, end and period of what is periodic from before ``middle`` to behind it, within ``start`` to ``end``.

        With four periods or more, two of them lie on one side of the middle.
        """
        longest, n = (end - start) // LEAST_PERIODS, self.size
        found = set()
        for period, length in self._squares(self.forwards, middle, end, longest):
            back = self._shared(self.backwards, n - middle - period, n - middle, middle - start)
            found.add((middle - back, middle + length, period))
        for period, length in self._squares(self.backwards, n - middle, n - start, longest):
            on = self._shared(self.forwards, middle - period, middle, end - middle)
            found.add((middle - length, middle + on, period))
        return {(a, b, p) for a, b, p in found if b - a >= max(LEAST_WORDS, LEAST_PERIODS * p)}


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a text of word numbers, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    rules, rest, base = re_pair(np.unique(words, return_inverse=True)[1].tolist())
    crossings = Crossings(words)
    sizes, inside = {}, {}
    size = lambda symbol: sizes.get(symbol, 1)
    for number, (left, right, at, middle) in enumerate(rules, base):
        sizes[number] = size(left) + size(right)
        own = [(a - at, b - at, p) for a, b, p in crossings.around(at, middle, at + sizes[number])]
        if own or left in inside or right in inside:
            inside[number] = own

    found = defaultdict(set)
    # Where the remaining symbols meet: halves of halves, so that few of them are long.
    ends = [at for at, _ in rest] + [len(words)]
    parts = [(0, len(rest))]
    while parts:
        i, j = parts.pop()
        if j - i > 1:
            half = (i + j) // 2
            for a, b, p in crossings.around(ends[i], ends[half], ends[j]):
                found[p].add((a, -b))
            parts += [(i, half), (half, j)]
    # Every place of every symbol that holds something.
    places = [x for x in rest if x[1] in inside]
    while places:
        at, symbol = places.pop()
        for a, b, p in inside[symbol]:
            found[p].add((at + a, -at - b))
        left, right = rules[symbol - base][:2]
        places += [x for x in ((at, left), (at + size(left), right)) if x[1] in inside]

    runs = []
    for period, stretches in found.items():
        last = 0
        for start, end in sorted(stretches):
            if -end > last:  # not part of a longer one
                runs.append((start, -end - start, period))
                last = -end
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(text: bytes, n_words: int, runs: list[tuple[int, int, int]]) -> bytes:
    """The text's words joined by one space, without those of a run behind its first period."""
    keep = np.ones(n_words, bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    kept, at = [], 0
    for words in word_runs(text, lower=False):
        part = keep[at:at + len(words)]
        kept += words if part.all() else [words[i] for i in np.flatnonzero(part)]
        at += len(words)
    return b" ".join(kept)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = lambda words: np.empty(len(words), np.int8)
    for batch in small_batches(batches):
        texts = utf8(batch.column("text"))
        numbers, counts = number_texts(WordTable(nothing), texts, lower=False)
        starts = np.cumsum(counts) - counts
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for text, start, end in recurring_stretches(numbers, counts):
            runs[text] += [(start - int(starts[text]) + s, n, p) for s, n, p in runs_of(numbers[start:end])]
        flat = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
        each = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], ["start", "length", "period"])
        collapsed = [_collapse(t or b"", n, found) for t, n, found in zip(texts, counts, runs)]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(counts),
            pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), each),
            pa.array(collapsed, pa.binary()).cast(pa.string()),
        ], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its text without their repeats.

    A run is a stretch of words in which words one period apart are equal,
    with at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, that no
    neighbouring word extends; its period is the smallest. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. One row per row of
    ``docs``: ``doc_id``, ``n_words`` (words between ASCII white space),
    ``runs`` (``start`` counted in words from 0, ``length`` and ``period``, by
    start, then period) and ``collapsed``: the words joined by one space,
    without those that lie in a run behind its first period. A null or empty
    text has no words and an empty ``collapsed``; repeated rows are described
    each; an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(_describe, f"doc_id {dict(docs.dtypes)['doc_id']}, {SCHEMA}")
