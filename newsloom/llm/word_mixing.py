"""Context mixing over words: every word is a row of binary decisions, predicted from the words before it.

Frequent words have a Huffman code; its first symbol stands for all other
words. Each bit of a code is predicted by the word's own frequency and by
hashed contexts: the word before it, and the last very common word, which tells
the language and the kind of text. Weights, chosen by how often the contexts
were seen, mix the predictions in the logistic domain, and are refined along
every text by the errors made in its earlier parts. (As in the PAQ compressors:
Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression",
2005.)
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from newsloom.llm.texts import sums

CONTEXTS = 2
# The words of the second context: so many of the most frequent ones.
COMMON = 64
# A context has at most 2 ** SLOT_BITS counters for each bit value; small corpora get fewer.
SLOT_BITS = 20
# How often a context's node must have been seen to be trusted more.
TRUST = np.array([1, 4, 30])
GATES = (len(TRUST) + 1) ** CONTEXTS
# Words after which a text's weights are refined, how far, and how many bits the first refinement is damped by.
PART, STEP, DAMPING = 64, 10.0, 1_000
PARTS_AT_ONCE, PAIRS_AT_ONCE = 128, 100_000
MIX = np.uint32(0x9E3779B1)
OTHER = 0


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    heap = [(n, i) for i, n in enumerate(counts.tolist())]
    heapq.heapify(heap)
    parent = np.zeros(2 * len(counts) - 1, np.int64)
    for node in range(len(counts), len(parent)):
        (a, first), (b, second) = heapq.heappop(heap), heapq.heappop(heap)
        parent[first] = parent[second] = node
        heapq.heappush(heap, (a + b, node))
    lengths = np.zeros(len(parent), np.int64)
    for node in range(len(parent) - 2, -1, -1):
        lengths[node] = lengths[parent[node]] + 1
    return lengths[:len(counts)]


@dataclass
class WordCode:
    """The way to each symbol: per bit, a hash of the node (whose last bit is the bit itself) and the chance of a 1 there."""

    lengths: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    expected: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> WordCode:
        lengths = _code_lengths(counts)
        order, deepest = np.argsort(lengths, kind="stable"), int(lengths.max())
        width = 1 << deepest - lengths[order]
        begin = np.cumsum(width) - width
        place = np.empty(len(counts), np.int64)
        place[order] = begin
        before = np.concatenate([[0], np.cumsum(counts[order])])
        starts = np.cumsum(lengths) - lengths
        nodes, expected = np.empty(lengths.sum(), np.uint32), np.empty(lengths.sum(), np.float32)
        for depth in range(deepest):
            at = np.flatnonzero(lengths > depth)
            node, half = place[at] >> deepest - depth, 1 << deepest - depth - 1
            low = node << deepest - depth
            first, middle, last = (before[np.searchsorted(begin, low + i * half)] for i in range(3))
            hashed = (node.astype(np.uint64) + np.uint64(1 << depth)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
            nodes[starts[at] + depth] = hashed.astype(np.uint32) & ~np.uint32(1) | (place[at] & half != 0)
            expected[starts[at] + depth] = np.log((last - middle) / (middle - first))
        return cls(lengths, starts, nodes, expected)

    def bits(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each symbol's number of bits, and where all their bits stand in ``nodes`` and ``expected``."""
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths)
        return lengths, np.repeat(self.starts[symbols] - ends + lengths, lengths) + np.arange(lengths.sum())


def _contexts(symbols: np.ndarray, place: np.ndarray, end: int) -> list[np.ndarray]:
    """Per context, a hash for each symbol; ``place`` numbers the symbols in their text."""
    before = np.where(place == 0, end, np.roll(symbols, 1))
    common = (before != OTHER) & (before <= COMMON)
    last_common = before[np.maximum.accumulate(np.where(common | (place == 0), np.arange(len(symbols)), 0))]
    return [(before.astype(np.uint32) * np.uint32(2) + np.uint32(1)) * MIX, (last_common.astype(np.uint32) * np.uint32(2)) * MIX]


def _places(n_symbols: np.ndarray) -> np.ndarray:
    return np.arange(n_symbols.sum()) - np.repeat(np.cumsum(n_symbols) - n_symbols, n_symbols)


def _slots(contexts: np.ndarray, lengths: np.ndarray, nodes: np.ndarray, slot_bits: int) -> np.ndarray:
    """Where the bits of symbols are counted that have these contexts and numbers of bits."""
    hashed = (np.repeat(contexts, lengths) ^ nodes | np.uint32(1)) * np.uint32(0x85EBCA6B)
    return (hashed ^ hashed >> np.uint32(15)) * MIX >> np.uint32(32 - slot_bits)


def _parts(code: WordCode, symbols: np.ndarray, n_symbols: np.ndarray, slot_bits: int, end: int) -> Iterator[tuple]:
    """All texts' bits, some parts of texts at a time.

    Yields each part's text and number of bits, the bits, their expected values
    and, per context, their slots.
    """
    text, place = np.repeat(np.arange(len(n_symbols)), n_symbols), _places(n_symbols)
    contexts = _contexts(symbols, place, end)
    starts = np.append(np.flatnonzero(place % PART == 0), len(symbols))
    for first in range(0, len(starts) - 1, PARTS_AT_ONCE):
        cuts = starts[first:first + PARTS_AT_ONCE + 1]
        lengths, at = code.bits(symbols[cuts[0]:cuts[-1]])
        nodes, ends = code.nodes.take(at), np.cumsum(lengths)
        slots = [_slots(context[cuts[0]:cuts[-1]], lengths, nodes, slot_bits) for context in contexts]
        yield text[cuts[:-1]], np.diff(np.append(0, ends)[cuts - cuts[0]]), nodes & np.uint32(1), code.expected.take(at), slots


def count_bits(code: WordCode, symbols: np.ndarray, n_symbols: np.ndarray, end: int, counts: np.ndarray) -> None:
    """Add the texts' bits to ``counts``, by context, slot and bit; a symbol repeated in a context is taken apart once."""
    slot_bits = counts.shape[1].bit_length() - 1
    for k, context in enumerate(_contexts(symbols, _places(n_symbols), end)):
        pairs, times = np.unique(context.astype(np.uint64) << np.uint64(32) | symbols.astype(np.uint64), return_counts=True)
        for first in range(0, len(pairs), PAIRS_AT_ONCE):
            own = pairs[first:first + PAIRS_AT_ONCE]
            lengths, at = code.bits((own & np.uint64(0xFFFFFFFF)).astype(np.int64))
            nodes = code.nodes.take(at)
            slots = _slots((own >> np.uint64(32)).astype(np.uint32), lengths, nodes, slot_bits)
            np.add.at(counts[k].reshape(-1), slots * np.uint32(2) + (nodes & np.uint32(1)),
                      np.repeat(times[first:first + PAIRS_AT_ONCE], lengths))


def _trust(seen: np.ndarray) -> np.ndarray:
    return sum((seen >= least).view(np.uint8) for least in TRUST)


def first_weights() -> np.ndarray:
    return np.tile(np.array([0.4] + [0.6 / CONTEXTS] * CONTEXTS, np.float32), (GATES, 1))


def learn_weights(code: WordCode, symbols: np.ndarray, n_symbols: np.ndarray, end: int, counts: np.ndarray,
                  weights: np.ndarray, total: np.ndarray) -> None:
    """Adjust ``weights`` to texts that are among those counted; ``total`` counts the bits of each gate."""
    slot_bits = counts.shape[1].bit_length() - 1
    # Both counts of a slot side by side, to be read at once.
    pairs = counts.astype(np.float32, copy=False).view(np.uint64)[:, :, 0]
    for _, _, bits, expected, slots in _parts(code, symbols, n_symbols, slot_bits, end):
        bits, gate, inputs = bits.astype(np.float32), np.uint8(0), [expected]
        for k in range(CONTEXTS):
            zeros, ones = pairs[k].take(slots[k]).view(np.float32).reshape(-1, 2).T
            # A bit doesn't help to predict itself.
            ones, zeros = np.maximum(ones - bits, 0), np.maximum(zeros - (1 - bits), 0)
            gate = gate * np.uint8(len(TRUST) + 1) + _trust(ones + zeros)
            inputs.append(np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4))))
        gate = gate.astype(np.intp)
        mixed = sum(values * weights[:, k].take(gate) for k, values in enumerate(inputs))
        missed = bits - 1 / (1 + np.exp(-mixed))
        n = np.bincount(gate, minlength=GATES)
        total += n
        for k, values in enumerate(inputs):
            weights[:, k] += 0.5 * np.bincount(gate, missed * values, GATES) / (n + 1_000)


@dataclass
class WordModel:
    """``predictions`` by context and slot, with the trust in each in its lowest two bits, and ``weights`` by input and gate."""

    code: WordCode
    end: int
    predictions: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_counts(cls, code: WordCode, end: int, counts: np.ndarray, weights: np.ndarray) -> WordModel:
        predictions = np.log((counts[:, :, 1] + 0.4) / (counts[:, :, 0] + 0.4)).astype(np.float32).view(np.uint32)
        trust = np.searchsorted(TRUST, counts.sum(axis=2), side="right").astype(np.uint32)
        return cls(code, end, predictions & ~np.uint32(3) | trust, np.ascontiguousarray(weights.T, np.float32))

    def log10(self, symbols: np.ndarray, n_symbols: np.ndarray) -> np.ndarray:
        """The log10 probability of each text's symbols, of which every text has one or more."""
        out = np.zeros(len(n_symbols))
        if len(self.code.lengths) < 2:
            return out
        # What the errors so far say about each text's weights, and from how many bits.
        slope, known = np.zeros((len(n_symbols), CONTEXTS + 1)), np.zeros(len(n_symbols))
        slot_bits = self.predictions.shape[1].bit_length() - 1
        for texts, n_bits, bits, expected, slots in _parts(self.code, symbols, n_symbols, slot_bits, self.end):
            found, gate = [self.predictions[k].take(slots[k]) for k in range(CONTEXTS)], np.uint32(0)
            for own in found:
                gate = gate * np.uint32(len(TRUST) + 1) + (own & np.uint32(3))
            gate = gate.astype(np.intp)
            inputs = [expected, *[own.view(np.float32) for own in found]]
            mixed = sum(values * self.weights[k].take(gate) for k, values in enumerate(inputs))
            bits = bits.astype(np.float32)
            missed = bits - 1 / (1 + np.exp(-mixed))
            errors = np.stack([sums(missed * values, n_bits) for values in inputs], axis=1).astype(float)
            # Sums over the earlier parts of the same text, here and in what came before.
            first = np.searchsorted(texts, texts)
            earlier, seen = np.cumsum(errors, axis=0) - errors, np.cumsum(n_bits) - n_bits
            earlier, seen = earlier - earlier[first] + slope[texts], seen - seen[first] + known[texts]
            refined = (STEP * earlier / (seen + DAMPING)[:, None]).astype(np.float32)
            for k, values in enumerate(inputs):
                mixed += values * np.repeat(refined[:, k], n_bits)
            np.add.at(slope, texts, errors)
            np.add.at(known, texts, n_bits)
            wrong = np.exp(np.clip(mixed * (1 - 2 * bits), -20, 20))
            np.add.at(out, texts, -sums(np.log(1 + wrong), n_bits) / np.log(10))
        return out
