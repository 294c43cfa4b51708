"""Texts and words as bits to predict, each with the contexts that predictors see.

A text is a row of words and an end. Each frequent word has a binary code, short if the
word is common; further codes stand for the first two bytes of all other words. A bit of
a code is predicted from the bits before it with the last word or the last two, and from
what the same text said there before. How common words are is in the code itself: without
a context, its bits are about as often 0 as 1. The rest of other words is spelled: eight
bits a letter, predicted from the letters before it.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from chainlens.llm.bit_mixing import Bits
from chainlens.llm.words import mix

WORD_ORDERS, WORD_PLACES = 2, 4
#: Words predicted at once. A text's own earlier words are remembered for so many.
PIECE = 1 << 12

#: Letters of the word so far that each predictor sees; the last sees all of it.
LETTER_ORDERS = (1, 2, 3, 5, None)
LETTER_PLACES = 4 * 8
LONGEST = 1 << 12
_LETTERS = 1 << 14  # in one block
_START = 0x0A
_NODE = np.uint64(0x9E3779B97F4A7C15)
#: Logarithms of counts within a piece, where no bit is at a node more than once a word.
_LOGS = np.log(np.arange(2 * PIECE + 1, dtype=np.float32) + np.float32(0.4))


@dataclass
class WordCode:
    """Leaf i has the bits from first[i] up to first[i + 1], each at a node of a tree."""

    first: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, counts: list[int]) -> WordCode:
        """The shortest code for leaves that occur so often."""
        n = len(counts)
        heap = [(c, i) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        parent, side = np.full(2 * n - 1, -1), np.zeros(2 * n - 1, np.int8)
        for node in range(n, 2 * n - 1):
            a = heapq.heappop(heap)
            b = heap[0]
            parent[[a[1], b[1]]], side[b[1]] = node, 1
            heapq.heapreplace(heap, (a[0] + b[0], node))
        leaf = at = np.arange(n)
        steps = []
        while True:
            leaf, at = leaf[parent[at] >= 0], at[parent[at] >= 0]
            if not len(at):
                break
            steps.append((leaf, parent[at] - n, side[at]))
            at = parent[at]
        leaf, nodes, bits = (np.concatenate(x) for x in zip(*steps)) if steps else (np.zeros(0, np.int64),) * 3
        order = np.argsort(leaf, kind="stable")
        nodes = nodes[order].astype(np.int64)
        return cls(np.concatenate(([0], np.cumsum(np.bincount(leaf, minlength=n)))), nodes,
                   bits[order].astype(np.int64), (nodes + 1).astype(np.uint64) * _NODE)


def start(word: bytes) -> bytes:
    """The first two bytes of a word and its end."""
    return word[:2] if len(word) > 1 else word + b" "


class Leaves(dict):
    """The leaf of every word: its own, that of its start, or 0 for a start never seen."""

    def __init__(self, coded: list[bytes], starts: list[bytes]):
        super().__init__(zip(coded, itertools.count(1)))
        self.starts = dict(zip(starts, itertools.count(1 + len(coded))))

    def __missing__(self, word: bytes) -> int:
        return self.starts.get(start(word), 0)

    def of(self, texts: list[list[bytes]]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, itertools.chain.from_iterable(texts)), np.int64)


def text_bits(code: WordCode, leaves: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[Bits, np.ndarray]]:
    """The bits of texts with so many words each, whole texts in blocks of about PIECE
    words and longer ones in pieces; with each block, the text that each bit belongs to."""
    begin = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(sizes)), sizes)
    position = np.arange(len(leaves)) - begin[text]
    last = np.concatenate(([0], leaves[:-1] + 1)) * (position > 0)
    before = np.concatenate(([0], last[:-1])) * (position > 0)
    one = mix(last.astype(np.uint64) + np.uint64(1 << 32))
    two = mix(one * np.uint64(31) + before.astype(np.uint64))
    starts = np.flatnonzero(position % PIECE == 0)
    at = 0
    while at < len(leaves):
        end = starts[np.searchsorted(starts, at + PIECE, "right") - 1]
        if at + PIECE >= len(leaves):
            end = len(leaves)
        part = slice(at, end)
        at = end
        first = code.first[leaves[part]]
        depth = code.first[leaves[part] + 1] - first
        word = np.repeat(np.arange(len(first)), depth)
        at_bit = (first - np.cumsum(depth) + depth).take(word)
        at_bit += np.arange(len(at_bit))
        nodes, values = code.nodes.take(at_bit), code.bits.take(at_bit)
        hashed = code.hashes.take(at_bit)
        place = np.minimum(position[part] >> 3, WORD_PLACES - 1)
        owner = text[part].take(word)
        yield Bits(values, [two[part].take(word) + hashed, one[part].take(word) + hashed],
                   place.take(word), [_said_before(owner - owner[:1], nodes, values)]), owner


def _said_before(text: np.ndarray, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The log odds of the bits at the same node earlier in the same text."""
    n = len(values)
    place_bits = max(n, 1).bit_length()
    key = (text << 20 | nodes) << place_bits | np.arange(n)
    key.sort()
    place = key & ((1 << place_bits) - 1)
    key >>= place_bits
    fresh = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))[:n])
    ones = values.take(place)
    earlier = np.cumsum(ones) - ones
    runs = np.diff(fresh, append=n)
    earlier -= np.repeat(earlier[fresh], runs)
    zeros = np.arange(n) - np.repeat(fresh, runs) - earlier
    odds = np.empty(n, np.float32)
    odds[place] = _LOGS.take(earlier, mode="clip") - _LOGS.take(zeros, mode="clip")
    return odds


def letter_bits(words: list[bytes]) -> Iterator[tuple[Bits, np.ndarray]]:
    """The bits of each word's letters and its end, in blocks; with each block, the word
    that each bit belongs to. Every LONGEST letters a word starts anew."""
    # A part is marked by the number of its word, and by 1 if the word began before it.
    parts, owner, size = [], [], 0
    for i, word in enumerate(words):
        for first in range(0, len(word) + 1, LONGEST):
            parts.append(word[first:first + LONGEST])
            owner.append((i, first > 0))
            size += len(parts[-1]) + 1
            if size > _LETTERS:
                yield _spelled_out(parts, owner)
                parts, owner, size = [], [], 0
    if parts:
        yield _spelled_out(parts, owner)


def _spelled_out(words: list[bytes], marks: list[tuple[int, bool]]) -> tuple[Bits, np.ndarray]:
    number, continued = np.array(marks, np.int64).T
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    owner = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    contexts, seen, depth = [], np.zeros(len(data), np.uint64), 0
    for order in LETTER_ORDERS[:-1]:
        for depth in range(depth + 1, order + 1):
            before = np.full(len(data), _START, np.uint64)
            before[depth:] = data[:-depth]
            before[place < depth] = _START
            seen = mix(seen * np.uint64(31) + before)
        contexts.append(seen)
    contexts.append(_prefix_hashes(data, np.arange(len(data)) - place))
    shift = np.arange(8)
    nodes = ((1 << shift) | (data[:, None].astype(np.int64) >> (8 - shift))).astype(np.uint64) * _NODE
    return Bits(((data[:, None] >> (7 - shift)) & 1).reshape(-1), [(c[:, None] + nodes).reshape(-1) for c in contexts[::-1]],
                (np.minimum(place + 3 * continued[owner], 3)[:, None] * 8 + shift).reshape(-1), []), np.repeat(number[owner], 8)


def _prefix_hashes(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of data[first[i]:i] for each i."""
    base = 0xD1342543DE82EF95
    up = np.multiply.accumulate(np.full(len(data) + 1, base, np.uint64))
    down = np.multiply.accumulate(np.full(len(data) + 1, pow(base, -1, 1 << 64), np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(data + np.uint64(1)) * up[:-1])))
    return mix((sums[:-1] - sums[first]) * down[first] + np.uint64(7))
