"""Benchmark passages inside documents, found through suffix arrays.

Each task turns its share of the corpus into suffix arrays, a few megabytes of text
at a time: the positions of all words, sorted by the words that follow. Every suffix
of every benchmark item is looked up there by binary search, which finds all places
where it continues for a whole window of words. Neighbouring windows are joined into
the longest verbatim matches.

A large benchmark is searched in blocks of bounded size. Documents are read once and
pass from the search for one block to the search for the next; they are never shuffled,
and every row keeps its own result whatever its id.

Null and empty texts have no words and match nothing; an item with fewer words than a
window is looked up whole. Items without an id count as hits but are not listed, and
repeated items are listed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.words import ALPHANUMERIC, Texts, mix, text_slices

WINDOW = 10
#: Benchmark text that is searched at once.
BLOCK_BYTES = 8 << 20
#: Places compared at once, which bounds memory where a window's first words are common.
COMPARE_AT_ONCE = 1 << 20

#: Words by which suffixes are sorted; each takes 16 bits of a 64-bit key.
_DEPTH = 4

MATCH = "struct<item_id: string, doc_word: bigint, item_word: bigint, n_words: bigint>"


@dataclass
class Windows:
    """Windows to look up: their items, places and the hashes of the item's words."""

    item_ids: list[str | None]
    item: np.ndarray
    start: np.ndarray
    size: np.ndarray
    at: np.ndarray
    hashes: np.ndarray


def _codes(hashes: np.ndarray) -> np.ndarray:
    """16 bits of each word; 0 is kept for the end of a text."""
    return np.maximum(hashes >> np.uint64(48), np.uint64(1))


def _keys(codes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next _DEPTH codes after each position; left: words up to the text's end."""
    keys = np.zeros(len(codes), np.uint64)
    for k in range(_DEPTH):
        shifted = np.zeros(len(codes), np.uint64)
        shifted[:len(codes) - k] = codes[k:]
        shifted[left <= k] = 0
        keys = (keys << np.uint64(16)) | shifted
    return keys


def item_windows(item_ids: list, column: pa.Array, size: int = WINDOW) -> Windows:
    """Every distinct window of each item, at its first place in the item."""
    words = Texts.of(column, lower=True).words(ALPHANUMERIC)
    hashes, counts = words.hashes(), words.counts
    item, start, length = [], [], []
    for i, n in enumerate(counts.tolist()):
        first = int(words.first[i])
        seen = set()
        for k in range(max(1, n - size + 1) if n else 0):
            key = hashes[first + k:first + min(k + size, n)].tobytes()
            if key not in seen:
                seen.add(key)
                item.append(i)
                start.append(k)
                length.append(min(size, n))
    item, start = np.array(item, np.int64), np.array(start, np.int64)
    return Windows([None if x is None else str(x) for x in item_ids], item, start, np.array(length, np.int64),
                   words.first[:-1][item] + start if len(item) else start, hashes)


class SuffixArray:
    """The word positions of some texts, ordered by the words from there on."""

    def __init__(self, column: pa.Array):
        words = Texts.of(column, lower=True).words(ALPHANUMERIC)
        self.first, self.counts, self.hashes = words.first, words.counts, words.hashes()
        self.owner = words.owner
        self.left = words.first[1:][self.owner] - np.arange(len(self.owner))
        keys = _keys(_codes(self.hashes), self.left)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def find(self, wanted: Windows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All (window, position) pairs with equal words."""
        if not len(wanted.at) or not len(self.order):
            return
        codes, n = _codes(wanted.hashes), len(wanted.hashes)
        low, free = np.zeros(len(wanted.at), np.uint64), np.zeros(len(wanted.at), np.uint64)
        for k in range(_DEPTH):
            known = wanted.size > k
            low = (low << np.uint64(16)) | np.where(known, codes[np.minimum(wanted.at + k, n - 1)], np.uint64(0))
            free = (free << np.uint64(16)) | np.where(known, np.uint64(0), np.uint64(0xFFFF))
        begin = np.searchsorted(self.keys, low, "left")
        count = np.searchsorted(self.keys, low | free, "right") - begin
        filled = np.flatnonzero(count)
        begin, count = begin[filled], count[filled]
        ends = np.cumsum(count)
        for done in range(0, int(ends[-1]) if len(ends) else 0, COMPARE_AT_ONCE):
            nth = np.arange(done, min(done + COMPARE_AT_ONCE, int(ends[-1])))
            row = np.searchsorted(ends, nth, "right")
            place = self.order[begin[row] + nth - (ends[row] - count[row])]
            window = filled[row]
            same = wanted.size[window] <= self.left[place]
            for k in range(int(wanted.size.max())):
                window, place = window[same], place[same]
                inside = wanted.size[window] > k
                same = ~inside
                same[inside] = (wanted.hashes[wanted.at[window[inside]] + k]
                                == self.hashes[place[inside] + k])
            yield window[same], place[same]


def _matches(shard: SuffixArray, wanted: Windows) -> tuple[np.ndarray, ...]:
    """Longest matches: text, item, word in the text, word in the item, words."""
    found = list(shard.find(wanted))
    window = np.concatenate([w for w, _ in found]) if found else np.zeros(0, np.int64)
    place = np.concatenate([p for _, p in found]) if found else np.zeros(0, np.int64)
    item, start = wanted.item[window], wanted.start[window]
    text, size = shard.owner[place], wanted.size[window]
    order = np.lexsort((place, place - start, item, text))
    text, item, start, place, size = (x[order] for x in (text, item, start, place, size))
    new = np.ones(len(order), dtype=bool)
    new[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1])
               | (place[1:] != place[:-1] + 1) | (start[1:] != start[:-1] + 1))
    runs = np.flatnonzero(new)
    last = np.append(runs[1:], len(order))[:len(runs)] - 1
    return (text[runs], item[runs], place[runs] - shard.first[text[runs]], start[runs],
            place[last] - place[runs] + size[runs])


def _searched(docs: DataFrame, wanted: Windows, name: str) -> DataFrame:
    """``docs`` with one more column: a text's number of words and its longest matches."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        names = np.array(wanted.item_ids, dtype=object)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first, last in text_slices(texts):
                part = batch.slice(first, last - first)
                shard = SuffixArray(texts.slice(first, last - first))
                text, item, place, start, size = _matches(shard, wanted)
                bounds = np.searchsorted(text, np.arange(len(part) + 1))
                rows = pa.StructArray.from_arrays(
                    [pa.array(names[item].tolist(), pa.string()), *(pa.array(x, pa.int64()) for x in (place, start, size))],
                    ["item_id", "doc_word", "item_word", "n_words"])
                found = pa.StructArray.from_arrays(
                    [pa.array(shard.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)],
                    ["n_words", "matches"])
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, name])

    found = F.lit(None).cast(f"struct<n_words: bigint, matches: array<{MATCH}>>")
    return docs.mapInArrow(search, docs.withColumn(name, found).schema)


def _blocks(benchmark: DataFrame, size: int, block_bytes: int) -> Iterator[Windows]:
    """The benchmark's windows, a bounded number of items at a time; one block at least."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // block_bytes
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield item_windows([r[0] for r in rows], pa.array([r[1] for r in rows], pa.string()), size)


def find_matches(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each document its number of words and all longest verbatim matches of at
    least ``size`` words (or of a whole shorter item), with their places."""
    found, names = docs.select("doc_id", "text"), []
    for k, wanted in enumerate(_blocks(benchmark, size, block_bytes)):
        names.append(f"block_{k}")
        found = _searched(found, wanted, names[-1])
    return found.select("doc_id", "block_0.n_words", F.concat(*(f"{n}.matches" for n in names)).alias("matches"))


def summarized(found: DataFrame) -> DataFrame:
    """For each document: words, words inside a match, items matched (their number and
    a digest of their sorted ids), the longest match in words, and whether it has any."""
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(
        m["doc_word"].alias("first"), (m["doc_word"] + m["n_words"]).alias("last"))))
    zero = F.lit(0).cast("bigint")
    covered = F.aggregate(spans, F.struct(zero.alias("end"), zero.alias("n")), lambda done, s: F.struct(
        F.greatest(done["end"], s["last"]).alias("end"),
        (done["n"] + F.greatest(zero, s["last"] - F.greatest(done["end"], s["first"]))).alias("n")), lambda x: x["n"])
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    return (found
            .select("doc_id", "n_words", covered.alias("n_hit"), ids.alias("item_ids"),
                    F.coalesce(F.array_max(F.transform("matches", lambda m: m["n_words"])), zero).alias("longest_match"))
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "longest_match"))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The matches of every document, summarized."""
    return summarized(find_matches(docs, benchmark, size))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without any match, all columns as they are."""
    name = "found"
    while name in docs.columns:
        name += "_"
    for wanted in _blocks(benchmark, size, block_bytes):
        docs = _searched(docs, wanted, name).where(F.size(f"{name}.matches") == 0).drop(name)
    return docs
