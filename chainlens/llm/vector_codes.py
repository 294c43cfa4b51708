"""Short codes for vectors by product quantisation.

A vector is cut into equal parts, and each part is replaced by the nearest entry of a
codebook for its position. Codebooks are fitted to all vectors: entries move to the mean
of the parts assigned to them, for a few rounds. Components are whole numbers, so every
sum and every distance is exact, and a rerun or another partitioning gives the same codes.

Equal parts are merged before the first round. The distinct ones are stored in
lexicographic order, in which parts that begin alike are neighbours and form a trie. Its
depth-first traversal computes the distances to all entries for a common beginning once;
each leaf, a whole part, takes the nearest entry and adds to its sums as often as the part
occurs. A task holds the distances of one path and of a small subtree, and sends at most
one sum for each entry and component.

Rows whose vector is null or holds null or non-finite components are dropped; an empty
table gives no rows. A shorter vector counts as if zeros followed. Components are held to
+-131,072. Of rows that share a vec_id each gets its own code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.vectors import finite_rows, shape
from chainlens.sources.scratch import stored
from chainlens.sources.sizes import broadcast_if_small

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are rounded down to multiples of 1 / SCALE.
SCALE = 1024
LARGEST = 1 << 27
#: Leaves of a subtree whose distances are held at once.
LEAVES = 512


def whole_numbers(matrix: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(matrix * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _subtree(parts: np.ndarray, branch: np.ndarray, depth: int, so_far: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Distances of each of a few sorted parts to all entries, from ``depth`` on level by
    level: one row for each distinct beginning."""
    nodes, distances = np.zeros(1, np.int64), so_far[None, :]
    for level in range(depth, parts.shape[1]):
        begins = np.flatnonzero(branch <= level)
        if len(begins) > len(nodes):
            distances = distances[np.searchsorted(nodes, begins, "right") - 1]
            nodes = begins
        distances = distances + (parts[nodes, level][:, None] - codebook[:, level]) ** 2
    return distances


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codebook entry of each part (the first of equally near ones) and its
    squared distance. ``parts`` are distinct and in lexicographic order."""
    n, width = parts.shape
    entry, error = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if not n:
        return entry, error
    reach = max(int(parts.max()), int(codebook.max())) - min(int(parts.min()), int(codebook.min()))
    kind = np.float64 if width * reach ** 2 < 1 << 53 else np.int64  # doubles are faster, and exact up to there
    parts, codebook = parts.astype(kind), codebook.astype(kind)
    # The component in which a part departs from the one before it.
    branch = np.concatenate(([0], (parts[1:] != parts[:-1]).argmax(axis=1)))
    open_nodes = [(0, n, 0, np.zeros(len(codebook), kind))]
    while open_nodes:
        first, last, depth, so_far = open_nodes.pop()
        if last - first > LEAVES:
            children = first + np.flatnonzero(branch[first + 1:last] <= depth) + 1
            edges = [first, *children.tolist(), last]
            begin = first
            for left, right in zip(edges, edges[1:]):
                if right - left > LEAVES:
                    if begin < left:
                        open_nodes.append((begin, left, depth, so_far))
                    open_nodes.append((left, right, depth + 1, so_far + (parts[left, depth] - codebook[:, depth]) ** 2))
                    begin = right
                elif right - begin > LEAVES:
                    open_nodes.append((begin, left, depth, so_far))
                    begin = left
            if begin < last:
                open_nodes.append((begin, last, depth, so_far))
            continue
        inside = branch[first:last].copy()
        inside[0] = 0
        distances = _subtree(parts[first:last], inside, depth, so_far, codebook)
        best = distances.argmin(axis=1)
        entry[first:last], error[first:last] = best, distances[np.arange(last - first), best]
    return entry, error


def _sorted_distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, the one that each row equals, and their copies."""
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    new = np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1)))[:len(rows)]
    which = np.empty(len(rows), np.int64)
    which[order] = np.cumsum(new) - 1
    return rows[new], which, np.bincount(which)


def _distinct_parts(vectors: DataFrame, width: int) -> DataFrame:
    """(position, part, copies): all different parts, whose bytes sort as their numbers do."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(finite_rows(batch.column(0), width)[1])
            for position, parts in enumerate(np.split(numbers, PARTS, axis=1)):
                rows, _, copies = _sorted_distinct(parts)
                packed = (rows + (1 << 31)).astype(">u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), position, np.int32)), pa.array([r.tobytes() for r in packed], pa.binary()),
                     pa.array(copies, pa.int64())], ["position", "part", "copies"])

    parts = vectors.select("embedding").mapInArrow(cut, "position int, part binary, copies bigint")
    merged = parts.groupBy("position", "part").agg(F.sum("copies").alias("copies"))
    return stored(merged.repartitionByRange("position", "part").sortWithinPartitions("position", "part"), "parts")


def _moved(parts: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the rounded-down mean of the parts nearest to it."""
    size = codebooks.shape[2]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*codebooks.shape[:2], size + 1), np.int64)
        for batch in batches:
            position = np.asarray(batch.column(0))
            numbers = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u4").reshape(-1, size).astype(np.int64) - (1 << 31)
            copies = np.asarray(batch.column(2))
            for p in np.unique(position).tolist():
                here = position == p
                rows, times = numbers[here], copies[here]
                in_order = np.lexsort(rows.T[::-1])
                rows, times = rows[in_order], times[in_order]
                entry, _ = nearest_entries(rows, codebooks[p])
                np.add.at(totals[p], entry, np.column_stack((rows * times[:, None], times)))
        where = np.nonzero(np.repeat(totals[:, :, -1:] > 0, size + 1, axis=2))
        yield pa.RecordBatch.from_arrays([*(pa.array(i.astype(np.int32)) for i in where), pa.array(totals[where])],
                                         ["position", "entry", "place", "total"])

    sums = parts.mapInArrow(summed, "position int, entry int, place int, total bigint")
    totals = np.zeros((*codebooks.shape[:2], size + 1), np.int64)
    for position, entry, place, total in sums.groupBy("position", "entry", "place").agg(F.sum("total")).collect():
        totals[position, entry, place] = total
    copies = totals[:, :, -1:]
    return np.where(copies > 0, totals[:, :, :-1] // np.maximum(copies, 1), codebooks)


def fit_codebooks(vectors: DataFrame, width: int) -> np.ndarray:
    """Codebooks (position, entry, component). They start as the parts of the vectors with
    the smallest ids. Only codebooks and their sums come to the driver, never vectors
    beyond these first ones."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    first = (vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", "embedding")
             .orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).collect())
    matrix = np.array([[*v, *[0.0] * (width - len(v))] for _, v in first]).reshape(-1, width)
    codebooks = np.stack(np.split(whole_numbers(matrix), PARTS, axis=1))
    if len(first):
        parts = _distinct_parts(vectors, width)
        for _ in range(ROUNDS):
            codebooks = _moved(parts, codebooks)
    return codebooks


def vector_codes(vectors: DataFrame) -> DataFrame:
    """vec_id, label, code (two hex digits for each part), error (the squared distance of
    the coded vector, in units of 1 / SCALE), label_error (the error summed over the label)
    and codebooks_sha256, the digest of all codebook entries in order."""
    width = -(-max(shape(vectors)[1], 1) // PARTS) * PARTS
    codebooks = fit_codebooks(vectors, width)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, matrix = finite_rows(batch.column(2), width)
            codes, errors = np.zeros((len(places), PARTS), np.uint8), np.zeros(len(places), np.int64)
            for position, parts in enumerate(np.split(whole_numbers(matrix), PARTS, axis=1)):
                rows, which, _ = _sorted_distinct(parts)
                entry, error = nearest_entries(rows, codebooks[position])
                codes[:, position] = entry[which]
                errors += error[which]
            digits, step = codes.tobytes().hex(), 2 * PARTS
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), batch.column(1).take(pa.array(places)),
                 pa.array([digits[i:i + step] for i in range(0, len(digits), step)], pa.string()), pa.array(errors)],
                ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    rows = stored(vectors.select("vec_id", "label", "embedding")
                  .mapInArrow(coded, f"vec_id bigint, label {label}, code string, error bigint"), "codes")
    by_label = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return (rows.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of_label")), "left")
            .select("vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
