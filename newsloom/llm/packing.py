"""Packing tokenized documents into sequences of fixed length, by minimum bin slack.

Full windows are cut off long documents; the remaining lengths are packed. For
each window a subset-sum table over the remaining lengths, kept as the bits of
one integer per length, tells which sums can be reached; the multiset whose sum
comes closest to the window is read back from it and used as often as the
lengths last. Each partition packs its own documents, a bounded number at a
time, so nothing is shuffled.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from newsloom.llm.texts import KEPT_WORDS, small_batches, utf8, word_runs

WINDOW = 4096
END = 2
# Tokens that wait for a window before a partition packs them.
WAITING = 1 << 21
# Punctuation that no vocabulary joins to letters before it.
STOPS = """!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"""
LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Words encoded in one call; bytes of text tokenized together.
TOGETHER = 1_000
TEXT_BYTES = 1 << 21

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places in ranges that begin at ``starts``, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def before_stops(words: pa.Array) -> pa.Array:
    """Each word without the punctuation behind it, then that punctuation; ``words`` are one or more large strings."""
    bare = pc.binary_length(pc.ascii_rtrim(words, characters=STOPS)).to_numpy()
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words) + 1)
    cuts = np.append(np.stack([offsets[:-1], offsets[:-1] + bare], axis=1), offsets[-1])
    return pa.Array.from_buffers(words.type, 2 * len(words), [None, pa.py_buffer(cuts), data])


class WordTokens:
    """Tokenizes texts by their distinct words, each of which is encoded once.

    Only for tokenizers that ignore case and white space and split words at
    punctuation, where a text's ids are those of its words in order.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # Special tokens are taken as such where a text spells them exactly; other spellings are plain text.
        self.tokenizer.encode_special_tokens = True
        added = self.tokenizer.get_added_tokens_decoder()
        found = {t.content.encode(): i for i, t in added.items() if t.special}
        self.special = re.compile(b"(" + b"|".join(map(re.escape, sorted(found, key=len, reverse=True))) + b")") if found else None
        # Spaces keep them apart from words.
        self.special_ids = {b" %b " % token: i for token, i in found.items()}
        self._forget()

        # Whether an id ends a word; none does in a vocabulary that doesn't mark this.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or "\n"
        ids = range(self.tokenizer.get_vocab_size())
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in ids])

        # Words of the letters a-z go straight to the model if nothing before it would change them.
        self.letters = self.tokenizer
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if (len(added) == len(found) and (normalizer is None or normalizer.normalize_str(LETTERS) == LETTERS)
                and (splitter is None or splitter.pre_tokenize_str(LETTERS) == [(LETTERS, (0, len(LETTERS)))])):
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = WhitespaceSplit()

    def _forget(self) -> None:
        """Know the special tokens only."""
        self.words = pa.array(self.special_ids, pa.large_binary()).cast(pa.large_string())
        self.known = np.array([*self.special_ids.values()], "<u4")
        self.sizes = np.ones(len(self.known), np.int64)

    def _encode_each(self, words: pa.Array) -> Iterator[tuple]:
        texts = [w.decode("utf-8", "replace") for w in words.cast(pa.large_binary()).to_pylist()]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        yield words, np.array([*map(len, found)], np.int64), np.array([*chain.from_iterable(found)], "<u4")

    def _encode_together(self, words: pa.Array, tokenizer: Tokenizer) -> Iterator[tuple]:
        """Words of letters only are encoded together, which is faster, and told apart by the ids that end a word."""
        cuts = [*range(0, len(words), TOGETHER), len(words)]
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words)
        texts = pc.binary_join(lists, pa.scalar(" ", words.type)).to_pylist()
        for start, encoded in zip(cuts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            part, ids = words.slice(start, TOGETHER), np.array(encoded.ids, "<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(part):
                yield part, np.diff(ends, prepend=0), ids
            else:
                yield from self._encode_each(part)

    def learn(self, words: pa.Array) -> np.ndarray:
        """Add the ids of new words, each given once; returns their numbers."""
        plain = pc.ascii_is_alpha(words)
        others = words.filter(pc.invert(plain))
        alpha = pa.array([w.decode("utf-8", "replace").isalpha() for w in others.cast(pa.large_binary()).to_pylist()], pa.bool_())
        parts, sizes, ids = zip(
            *self._encode_together(words.filter(plain), self.letters),
            *self._encode_together(others.filter(alpha), self.tokenizer),
            *self._encode_each(others.filter(pc.invert(alpha))),
        )
        first, added = len(self.words), pa.concat_arrays(parts)
        self.words = pa.concat_arrays([self.words, added])
        self.sizes, self.known = np.concatenate([self.sizes, *sizes]), np.concatenate([self.known, *ids])
        return first + pc.index_in(words, value_set=added).to_numpy()

    def _runs(self, text: bytes) -> Iterator[list[bytes]]:
        parts = self.special.split(text) if self.special else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield [b" %b " % part]
            else:
                yield from word_runs(part)

    def ids(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """Each text's ids; the texts' words are held together, so pass some megabytes at most."""
        runs = [list(chain.from_iterable(self._runs(text or b""))) for text in texts]
        # An empty word behind them all, so that there is one.
        words = pa.array([*chain.from_iterable(runs), b""], pa.large_binary())
        words = pc.cast(words, options=pc.CastOptions(pa.large_string(), allow_invalid_utf8=True)).dictionary_encode()
        parts = before_stops(words.dictionary).dictionary_encode()
        numbers = pc.index_in(parts.dictionary, value_set=self.words).fill_null(-1).to_numpy().copy()
        if (numbers < 0).any():
            numbers[numbers < 0] = self.learn(parts.dictionary.filter(pa.array(numbers < 0)))
        # The ids of the distinct words, then of all words.
        numbers = numbers[parts.indices.to_numpy()]
        sizes = self.sizes[numbers]
        ids = self.known.take(ranges((np.cumsum(self.sizes) - self.sizes)[numbers], sizes))
        sizes, places = sizes.reshape(-1, 2).sum(axis=1), words.indices.to_numpy()
        ids = ids.take(ranges((np.cumsum(sizes) - sizes)[places], sizes[places]))
        ends = np.append(0, np.cumsum(sizes[places]))[np.cumsum([0, *map(len, runs)])]
        for start, end in pairwise(ends.tolist()):
            yield ids[start:end].tobytes()
        if len(self.words) > KEPT_WORDS:
            self._forget()


def fill(target: int, lengths: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The multiset of lengths whose sum comes closest to ``target`` without exceeding it.

    ``lengths`` holds (length, how many there are); the result likewise, with
    how many to take.
    """
    reach, steps = 1, []
    full = (1 << target + 1) - 1
    for length, count in lengths:
        if length > target:
            continue
        steps.append((length, count, reach))
        count, times = min(count, target // length), 1
        while count:  # by powers of two, so that every number from 0 to count can be taken
            times = min(times, count)
            reach |= reach << length * times & full
            count -= times
            times *= 2
        if reach >> target & 1:
            break
    total, taken = reach.bit_length() - 1, []
    for length, _, before in reversed(steps):
        times = 0
        while not before >> total & 1:
            total -= length
            times += 1
        if times:
            taken.append((length, times))
    return taken


class Packer:
    """Packs pieces of documents; ``done`` gets a row per piece as it finds its place."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        # By length, then by ids, so that copies can be told from other pieces.
        self.waiting: dict[int, dict[bytes, deque]] = {}
        # The lengths that wait, ascending.
        self.lengths: list[int] = []
        self.tokens = 0
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        size = len(ids) // 4
        start = 0
        while size - start >= self.window:
            self._sequence([(doc_id, start, ids[4 * start:4 * (start + self.window)], size)])
            start += self.window
        if start < size:
            self._wait((doc_id, start, ids[4 * start:], size))

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        if length not in self.waiting:
            self.waiting[length] = {}
            insort(self.lengths, length)
        self.waiting[length].setdefault(piece[2], deque()).append(piece)
        self.tokens += length

    def _take(self, length: int) -> tuple:
        """A piece of this length; its copies go behind all others."""
        found = self.waiting[length]
        ids = next(iter(found))
        copies = found.pop(ids)
        piece = copies.popleft()
        if copies:
            found[ids] = copies
        elif not found:
            del self.waiting[length]
            del self.lengths[bisect_left(self.lengths, length)]
        self.tokens -= length
        return piece

    def _sequence(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, size in pieces:
            self.done.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), size, self.sequence, offset, ids))
            offset += len(ids) // 4
        self.sequence += 1

    def _choose(self, count: Callable[[int], int]) -> tuple[dict[int, int], int]:
        """How many pieces of each length come closest to a window with the longest one, and what they leave empty.

        ``count`` tells how many pieces of a length there are.
        """
        longest = self.lengths[-1]
        room = self.window - longest
        counts = ((n, count(n) - (n == longest)) for n in reversed(self.lengths[:bisect_right(self.lengths, room)]))
        need: dict[int, int] = {}
        for length, times in [(longest, 1), *fill(room, (x for x in counts if x[1]))]:
            need[length] = need.get(length, 0) + times
        return need, self.window - sum(n * times for n, times in need.items())

    def _different(self, length: int) -> int:
        return len(self.waiting[length])

    def _every(self, length: int) -> int:
        return sum(map(len, self.waiting[length].values()))

    def pack(self, keep: int) -> None:
        """Fill windows until at most ``keep`` tokens wait; copies share one only if nothing else can fill it."""
        while self.tokens > max(keep, self.window - 1):
            available = self._different
            need, slack = self._choose(available)
            if slack and not any(self._every(n) > need.get(n, 0) for n in self.lengths[bisect_right(self.lengths, slack):]):
                available = self._every
                need, slack = self._choose(available)
            for _ in range(1 if slack else min(available(n) // times for n, times in need.items())):
                pieces = [self._take(n) for n, times in need.items() for _ in range(times)]
                if slack:  # no multiset fits exactly: the start of another document fills the window
                    pieces.append(self._cut(self._take(self.lengths[-1]), slack))
                self._sequence(pieces)
                if self.tokens <= max(keep, self.window - 1):
                    return

    def _cut(self, piece: tuple, length: int) -> tuple:
        doc_id, start, ids, size = piece
        self._wait((doc_id, start + length, ids[4 * length:], size))
        return doc_id, start, ids[:4 * length], size

    def finish(self) -> None:
        """Pack all that waits. The last tokens, less than a window, go to sequences as long as a power of two."""
        self.pack(0)
        while self.tokens:
            room, pieces = 1 << self.tokens.bit_length() - 1, []
            while room:
                piece = self._take(self.lengths[-1])
                if len(piece[2]) // 4 > room:
                    piece = self._cut(piece, room)
                room -= len(piece[2]) // 4
                pieces.append(piece)
            self._sequence(pieces)


def by_size(docs: Iterable[tuple]) -> Iterator[list[tuple]]:
    """(id, text) pairs in lists of about ``TEXT_BYTES``."""
    group, size = [], 0
    for doc in docs:
        group.append(doc)
        size += len(doc[1] or b"")
        if size >= TEXT_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int = END, with_ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read,
    for a vocabulary that ignores white space; each document ends with the id
    ``end``. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    One row per piece of a document: where it starts in the document, its
    length and checksum, the document's length, its sequence, its place there
    and, with ``with_ids``, its ids as little-endian unsigned 32-bit integers.
    Every sequence is full, but for the last few of each partition, whose
    lengths are powers of two. A null or empty text is the end id alone;
    repeated rows are packed each; an empty table gives no sequence.
    """
    schema = SCHEMA if with_ids else SCHEMA.removesuffix(", ids binary")
    names = [column.split()[0] for column in schema.split(", ")]
    last = np.array([end], "<u4").tobytes()

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer)
        packer = Packer(window, TaskContext.get().partitionId() << 40)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.done)) or [()] * 8
            packer.done = []
            types = [pa.int64()] * 7 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:len(names)], types)], names)

        for batch in small_batches(batches):
            docs = zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")))
            for group in by_size(docs):
                for (doc_id, _), ids in zip(group, words.ids([text for _, text in group])):
                    packer.add(doc_id, ids + last)
                    if packer.tokens > WAITING:
                        packer.pack(WAITING // 8)
                yield rows()
        packer.finish()
        yield rows()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_partition, schema)
