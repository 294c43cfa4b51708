"""What each of several filters removes, alone and behind the others.

Whether a filter is worth having depends on those before it. The audit decides every
filter once for every document, as one bit of a mask, and counts documents by mask. Any
order of filters can then be replayed on at most 32 counts, without the documents.

The fifth filter drops documents whose whole text another one with a smaller id has. Most
texts are unique, and a sketch proves it for nearly all of them: every text adds one to a
few counters, picked by its hash, and the counters of all tasks are added up. A text with
a counter that stayed at one has no copy. Only the other texts, copies and a few false
alarms, are shuffled, and compared in full. Copies are reduced to their smallest id before
the shuffle, so a text that fills a third of the table is one row for each task.

Null texts are empty ones, and copies of each other. Documents without an id are counted,
but have no smaller id and make no copy. Documents without a label, or labelled null, are
neither good nor toxic; of repeated labels the highest counts. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.words import NOT_SPACE, Texts, bytes_except, mix, text_slices
from chainlens.sources.scratch import stored
from chainlens.sources.sizes import broadcast_if_small

#: Filters in the order of their bits. A document fails A with too few words, B with too
#: many repeated ones, C with too many capitals, D with a symbol, E as a copy.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"

#: Counters for each text, and how many of them a text adds to: about one unique text in
#: 200 is then taken for a possible copy.
COUNTERS, PICKS = 16, 3
#: The sketch is sent to every task and takes a bit for each counter, 128 MB at most. From
#: 67 million texts on, counters are shared by more texts: more of them are compared in
#: full, with the same result.
MOST_COUNTERS = 1 << 30
#: Counters of a segment, the unit in which sketches are added up.
SEGMENT = 1 << 16
#: Picks that a task gathers before it hands them on.
PICKS_AT_ONCE = 1 << 21

_SYMBOL = ~bytes_except(list(SYMBOLS))


def picks(hashes: np.ndarray, counters: int) -> np.ndarray:
    """The counters of each text, one row for each pick; no two of a text are equal."""
    part = np.uint64(counters // PICKS)
    return np.stack([mix(hashes + np.uint64(k)) % part + np.uint64(k) * part for k in range(PICKS)])


def repeated_counters(hashes: DataFrame, counters: int) -> np.ndarray:
    """A bit for each counter: whether texts with these ``hashes`` added to it twice."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def segments() -> pa.RecordBatch:
            # Twice is as good as more often, so a counter is listed twice at most.
            counter, times = np.unique(np.concatenate(waiting), return_counts=True)
            counter = np.repeat(counter, np.minimum(times, 2))
            segment = counter // SEGMENT
            first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
            parts = np.split((counter % SEGMENT).astype("<u2"), first[1:])
            return pa.RecordBatch.from_arrays([pa.array(segment[first].astype(np.int32)),
                                               pa.array([p.tobytes() for p in parts], pa.binary())], ["segment", "added"])

        for batch in batches:
            waiting.append(picks(np.asarray(batch.column(0)).view(np.uint64), counters).reshape(-1))
            size += len(waiting[-1])
            if size > PICKS_AT_ONCE:
                yield segments()
                waiting, size = [], 0
        if size:
            yield segments()

    def merged(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SEGMENT, np.int64)
        for table in tables:
            for added in table.column("added"):
                total += np.bincount(np.frombuffer(added.as_buffer(), "<u2"), minlength=SEGMENT)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(total > 1).tobytes()])],
                                         ["segment", "repeated"])

    sketches = hashes.mapInArrow(counted, "segment int, added binary")
    repeated = np.zeros(-(-counters // SEGMENT) * SEGMENT // 8, np.uint8)
    for segment, bits in sketches.groupBy("segment").applyInArrow(merged, "segment int, repeated binary").collect():
        repeated[segment * SEGMENT // 8:(segment + 1) * SEGMENT // 8] = np.frombuffer(bits, np.uint8)
    return repeated


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def text_masks(column: pa.Array) -> np.ndarray:
    """The bits of the filters A to D that each text fails."""
    texts = Texts.of(column)
    words = texts.words(NOT_SPACE)
    owner_bits = np.uint64(max(1, len(column).bit_length()))
    # A text's number above the hashes of its words: one sort finds the distinct ones.
    keys = np.sort(words.owner.astype(np.uint64) << (np.uint64(64) - owner_bits) | words.hashes() >> owner_bits)
    new = keys[np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]]
    distinct = np.bincount((new >> (np.uint64(64) - owner_bits)).astype(np.int64), minlength=len(column))
    capitals = _per_text((texts.data >= 0x41) & (texts.data <= 0x5A), texts.bounds)
    characters = _per_text(texts.data & 0xC0 != 0x80, texts.bounds)
    failed = [words.counts < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * words.counts,
              100 * capitals > MOST_CAPITALS_PERCENT * characters, _per_text(_SYMBOL[texts.data], texts.bounds) > 0]
    return sum(f.astype(np.int32) << bit for bit, f in enumerate(failed))


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language, '' for none) and mask, the bits of all failed filters."""
    docs = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    counters = min(MOST_COUNTERS, max(PICKS, COUNTERS * docs.count()))
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_counters(hashed.select("hash"), counters))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(2)):
                part = batch.slice(first, last - first)
                at = picks(np.asarray(part.column(3)).view(np.uint64), counters)
                unique = ((repeated.value[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1) == 0).any(axis=0)
                texts = part.column(2)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(text_masks(texts)), part.column(3),
                     texts.take(pa.array(np.arange(len(texts)), mask=unique))],
                    ["doc_id", "part", "mask", "hash", "text"])

    rows = stored(hashed.mapInArrow(judged, "doc_id bigint, part string, mask int, hash bigint, text string"), "masks")
    maybe = rows.where("text is not null")
    originals = maybe.where("doc_id is not null").groupBy("text", "hash").agg(F.min("doc_id").alias("doc_id"))
    originals = originals.select("doc_id", "hash", F.lit(0).alias("copy")).distinct()
    copy = F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("copy", F.lit(1 << FILTERS.index("E"))))
    return (rows.where("text is null").select("doc_id", "part", "mask")
            .union(maybe.select("doc_id", "hash", "part", "mask").join(originals, ["doc_id", "hash"], "left")
                   .select("doc_id", "part", F.col("mask").bitwiseOR(copy).alias("mask"))))


def mask_counts(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part and mask the documents, the good ones and the toxic ones."""
    labels = (labels.where("doc_id is not null and (quality = 1 or toxic = 1)").groupBy("doc_id")
              .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")))
    count = F.count(F.lit(1))
    return (failed.join(broadcast_if_small(labels), "doc_id", "left").groupBy("part", "mask")
            .agg(count.alias("docs"), F.count_if(F.col("quality") == 1).alias("good"),
                 F.count_if(F.col("toxic") == 1).alias("toxic")))


def replayed(docs: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """All orders of the filters, step by step, from the counts of each mask."""
    masks = np.arange(1 << len(FILTERS))
    clear = (masks[:, None] & masks[None, :] == 0) @ np.stack((docs, good, toxic), axis=1)
    rows, removed_by = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            kept = clear[before | bit]
            removed, good_lost, toxic_lost = clear[before] - kept
            failing = clear[0, 0] - clear[bit, 0]
            rows.append(("".join(order), step, kept[0], removed, failing - removed, docs[bit], good_lost, toxic_lost))
            removed_by[name] += removed
            before |= bit
    return [(*row, removed_by[row[0][row[1] - 1]]) for row in rows]


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: documents kept after it and removed
    by it; those that fail its filter but were removed before (redundant), or fail no other
    one (unique_fails); good and toxic documents removed; and shapley, what the filter
    removes summed over all orders."""
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    names = ["part", "filter_order", "step", *columns]
    types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(columns)]

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, masks in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
                for m in masks:
                    counts[:, m["mask"]] = m["docs"], m["good"], m["toxic"]
                rows = [(part, *row) for row in replayed(*counts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    counts = mask_counts(failed_filters(docs), labels)
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("masks"))
    return by_part.mapInArrow(replay, "part string, filter_order string, step int, "
                              + ", ".join(f"{c} bigint" for c in columns))
