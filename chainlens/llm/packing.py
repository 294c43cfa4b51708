"""Packing documents into training sequences of a fixed length.

The tokens of a document, with an end token, fill whole sequences first. What is left
of each document is shorter than a sequence. These rests are packed by length: all
combinations of up to three lengths that fill a sequence are known beforehand, and
non-negative least squares finds how often to use each so that together they use up
the histogram of lengths. The solution is rounded down to whole sequences; documents
that remain are cut to fill the gaps, then sequences of their own.

Each task packs the documents of its own partition, a bounded block at a time, so
nothing is shuffled and the histogram is as exact for a petabyte as for a megabyte.
Sequences are full except for the last few of a partition, whose lengths are powers
of two, so that they need no padding either.

Null and empty texts are documents of one token, the end token. Repeated rows are
packed as often as they occur. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainlens.llm.tokens import REMEMBERED_WORDS, word_encoder
from chainlens.llm.words import blank_separated, text_slices

#: Tokens packed at once; a worker holds 4 bytes for each.
BLOCK_TOKENS = 2_000_000
#: Lengths are told apart in this many steps.
STEPS = 64


@lru_cache
def combinations(steps: int = STEPS) -> np.ndarray:
    """One column for each way to add up to ``steps`` with at most three lengths;
    row k counts the pieces of k steps."""
    ways = [(a, b, steps - a - b) for a in range(steps + 1) for b in range(a + 1) if 0 <= steps - a - b <= b]
    table = np.zeros((steps + 1, len(ways)))
    for column, way in enumerate(ways):
        for length in way:
            table[length, column] += 1
    return table[1:]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[1]):
        gradient = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gradient))
        if gradient[best] <= 1e-9 * (1 + np.abs(b).max()):
            break
        free[best] = True
        while True:
            solution = np.zeros_like(x)
            solution[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            negative = free & (solution <= 0)
            if not negative.any():
                break
            step = np.min(x[negative] / (x[negative] - solution[negative] + 1e-300))
            x += step * (solution - x)
            free &= x > 1e-12
            x[~free] = 0
        x = solution
    return x


class Packer:
    """Sequences of one partition. A piece is (document, start, length); ``open`` is
    the sequence being filled, which later blocks go on filling."""

    def __init__(self, length: int):
        self.length = length
        self.open: list[tuple] = []
        self.free = length

    def fill(self, pieces: list[tuple], gap: int, rests: list[tuple]) -> int:
        """Cut rests into a gap; what stays free."""
        while gap and rests:
            doc, start, size = rests.pop()
            take = min(gap, size)
            pieces.append((doc, start, take))
            gap -= take
            if take < size:
                rests.append((doc, start + take, size - take))
        return gap

    def pack(self, docs: list[tuple[object, int]]) -> Iterator[list[tuple]]:
        """All sequences that these (document, tokens) complete."""
        by_step = defaultdict(list)
        step = -(-self.length // STEPS)
        for doc, size in docs:
            whole = size - size % self.length
            for start in range(0, whole, self.length):
                yield [(doc, start, self.length)]
            if size > whole:
                by_step[-(-(size - whole) // step)].append((doc, whole, size - whole))
        table = combinations()
        histogram = np.array([len(by_step[k + 1]) for k in range(STEPS)], dtype=float)
        built = []
        if histogram.any():
            repeats = non_negative_least_squares(table, histogram)
            for column in np.argsort(-repeats):
                need = {k + 1: int(table[k, column]) for k in np.flatnonzero(table[:, column])}
                for _ in range(min(int(repeats[column] + 1e-6), *(len(by_step[k]) // n for k, n in need.items()))):
                    pieces = [by_step[k].pop() for k, n in need.items() for _ in range(n)]
                    built.append((self.length - sum(p[2] for p in pieces), pieces))
        rests = [piece for k in sorted(by_step) for piece in by_step[k]]
        # The largest gaps go first; where too little is left to fill them all, those
        # combinations are taken apart again.
        built.sort(key=lambda g: g[0])
        missing, left = sum(g for g, _ in built), sum(p[2] for p in rests)
        while built and missing > left:
            gap, pieces = built.pop()
            missing, left = missing - gap, left + self.length - gap
            rests.extend(pieces)
        for gap, pieces in built:
            self.fill(pieces, gap, rests)
            yield pieces
        while rests:
            self.free = self.fill(self.open, self.free, rests)
            if not self.free:
                yield self.open
                self.open, self.free = [], self.length

    def rest(self) -> Iterator[list[tuple]]:
        """The open sequence, cut into lengths that are powers of two."""
        pieces, left = self.open[::-1], self.length - self.free
        while left:
            size = 1 << (left.bit_length() - 1)
            sequence: list[tuple] = []
            self.fill(sequence, size, pieces)
            yield sequence
            left -= size


_FIELDS = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
           ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096,
                   with_ids: bool = False, remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and a
    checksum of its token ids; the ids themselves too if asked for. More remembered words
    save time and take memory in every Python worker, also after the job."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def rows(sequences: Iterator[list[tuple]], number: list[int]) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[] for _ in range(len(_FIELDS) + with_ids)]

        def batch() -> pa.RecordBatch:
            arrays = [pa.array(c, t) for c, (_, t) in zip(columns, _FIELDS)]
            names = [n for n, _ in _FIELDS]
            if with_ids:
                flat = pa.array(np.frombuffer(b"".join(columns[-1]), "<i4"))
                bounds = np.cumsum([0, *(len(x) // 4 for x in columns[-1])])
                arrays.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat))
                names.append("token_ids")
            for c in columns:
                c.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        for sequence in sequences:
            offset = 0
            for (doc_id, ids), start, size in sequence:
                piece = memoryview(ids)[4 * start:4 * (start + size)]
                row = (doc_id, start, size, zlib.crc32(piece), len(ids) // 4, number[0], offset)
                for c, value in zip(columns, row):
                    c.append(value)
                if with_ids:
                    columns[-1].append(piece)
                offset += size
            number[0] += 1
            if len(columns[0]) >= 2000:
                yield batch()
        if columns[0]:
            yield batch()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, packer = word_encoder(tokenizer_file, True, remembered_words), Packer(length)
        number = [TaskContext.get().partitionId() << 32]
        block, held = [], 0
        for batch in batches:
            for first, last in text_slices(batch.column(1)):
                part = batch.slice(first, last - first)
                texts = blank_separated(part.column(1))
                encoded = encoder([w for text in texts for w in text])
                for doc_id, words in zip(part.column(0).to_pylist(), texts):
                    ids = b"".join(islice(encoded, len(words))) + end
                    block.append(((doc_id, ids), len(ids) // 4))
                    held += len(ids) // 4
                    if held >= BLOCK_TOKENS:
                        yield from rows(packer.pack(block), number)
                        block, held = [], 0
        yield from rows(packer.pack(block), number)
        yield from rows(packer.rest(), number)

    schema = ", ".join(f"{n} bigint" for n, _ in _FIELDS) + ", token_ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(packed, schema)
