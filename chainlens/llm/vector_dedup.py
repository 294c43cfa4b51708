"""Near-duplicate vectors: all pairs whose cosine reaches a threshold.

Vectors are scaled to length one and compared in tiles, every one with every other.
Components are turned into principal ones first, the leading of which tell vectors apart
best. A pair's product over the leading components plus the product of both remaining
lengths is the most that its cosine can be, so nearly all pairs are done after a quarter
of the components. What is left is judged by the full product in double precision.

Vectors are dealt by id to groups of bounded size, and a task compares two groups. It
keeps no pairs: it counts each vector's links, and joins linked vectors to the smallest id
among them. So a vector with a million near copies costs time, but neither memory nor
rows. The work is quadratic in the number of vectors, and each vector is sent once for
every group.

Vectors that are null, zero, or hold null or non-finite components are linked with
nothing, nor are rows without a vec_id. A shorter vector counts as if zeros followed. Rows
that share a vec_id are not linked with each other, and each shows the links of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.near_dedup import linked_groups
from chainlens.llm.vectors import finite_rows, shape
from chainlens.sources.scratch import stored

#: Components of a group in a task, as doubles; a task holds two groups.
GROUP_BYTES = 32 << 20
#: Groups at least, so that few vectors still make enough tasks.
LEAST_GROUPS = 8
TILE = 2048
#: Pairs whose remaining components are gathered at once.
PAIRS_AT_ONCE = 1 << 16
#: Bounds are computed in single precision; this is far more than its error.
SLACK = 1e-4


def unit_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the rows that are not zero, and these rows scaled to length one."""
    largest = np.abs(matrix).max(axis=1, initial=0)
    places = np.flatnonzero(largest)
    rows = matrix[places] / largest[places, None]
    return places, rows / np.linalg.norm(rows, axis=1)[:, None]


def _packed(vectors: DataFrame, width: int, groups: int) -> DataFrame:
    """(group, ids, vectors): scaled vectors of a group end to end in one row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, matrix = finite_rows(batch.column(2), width)
            nonzero, rows = unit_rows(matrix)
            places = places[nonzero]
            group, ids = np.asarray(batch.column(0))[places], np.asarray(batch.column(1))[places]
            for g in np.unique(group).tolist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g], pa.int32()), pa.array([ids[group == g].tobytes()], pa.binary()),
                     pa.array([rows[group == g].tobytes()], pa.binary())], ["group", "ids", "vectors"])

    dealt = vectors.where("vec_id is not null").select(
        F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), "vec_id", "embedding")
    return stored(dealt.repartition("group").mapInArrow(pack, "group int, ids binary, vectors binary"), "tiles")


def principal_axes(packed: DataFrame, width: int) -> np.ndarray:
    """An orthonormal basis (in columns) in which leading components carry most of the
    length, over all vectors."""
    upper = np.triu_indices(width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for packed_rows in batch.column(0):
                rows = np.frombuffer(packed_rows.as_buffer()).reshape(-1, width)
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], ["i", "j", "v"])

    moment = np.zeros((width, width))
    sums = packed.select("vectors").mapInArrow(products, "i bigint, j bigint, v double")
    for i, j, v in sums.groupBy("i", "j").agg(F.sum("v")).collect():
        moment[i, j] = moment[j, i] = v
    return np.linalg.eigh(moment)[1][:, ::-1]


def bounds(rows: np.ndarray, axes: np.ndarray, leading: int) -> np.ndarray:
    """Leading principal components and, as one more, the length of the others. The
    product of two such rows is at least the cosine."""
    head = rows @ axes[:, :leading]
    rest = np.sqrt(np.maximum(0, 1 - (head ** 2).sum(axis=1)))
    return np.column_stack((head, rest)).astype(np.float32)


def _products(a: np.ndarray, b: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    parts = [np.einsum("ij,ij->i", a[row[i:i + PAIRS_AT_ONCE]], b[column[i:i + PAIRS_AT_ONCE]])
             for i in range(0, len(row), PAIRS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros(0)


def linked_pairs(a: list[np.ndarray], b: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two tiles with a cosine of ``least`` or more. A tile is given as its bounds,
    the ones over fewer components first, and the vectors themselves."""
    row, column = np.nonzero(a[0] @ b[0].T >= least - SLACK)
    if len(row) > a[0].shape[0] * b[0].shape[0] // 16:
        return np.nonzero(a[-1] @ b[-1].T >= least)
    for x, y in zip(a[1:-1], b[1:-1]):
        still = _products(x, y, row, column) >= least - SLACK
        row, column = row[still], column[still]
    linked = _products(a[-1], b[-1], row, column) >= least
    return row[linked], column[linked]


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union-find on arrays: a[i] and b[i] get the same root, the smallest of all joined."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while True:
            above = root[root]
            if (above == root).all():
                break
            root[:] = above


def _compared(axes: np.ndarray, least: float):
    """For two groups: (vec_id, root, links) of every vector with a link between them."""
    width = len(axes)
    leading = sorted({max(1, width // 4), max(1, width // 2)})

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        first, second = (k.as_py() for k in key)
        ids = [np.frombuffer(x.as_buffer(), np.int64) for x in table.column("ids")]
        group = np.repeat(np.asarray(table.column("group")), [len(x) for x in ids])
        ids = np.concatenate(ids)
        rows = np.concatenate([np.frombuffer(x.as_buffer()).reshape(-1, width) for x in table.column("vectors")])
        order = np.lexsort((ids, group))
        ids, group, rows = ids[order], group[order], rows[order]
        levels = [*(bounds(rows, axes, k) for k in leading), rows]
        split = int(np.searchsorted(group, max(first, second))) if first != second else 0
        sides = [(0, split), (split, len(ids))] if first != second else [(0, len(ids))] * 2
        by_id = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[by_id] = np.arange(len(ids))
        root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for i in range(*sides[0], TILE):
            for j in range(i if first == second else sides[1][0], sides[1][1], TILE):
                here, there = slice(i, min(i + TILE, sides[0][1])), slice(j, min(j + TILE, sides[1][1]))
                a, b = linked_pairs([x[here] for x in levels], [x[there] for x in levels], least)
                a, b = a + i, b + j
                other = ids[a] != ids[b]
                if i == j:
                    other &= a < b
                a, b = a[other], b[other]
                links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
                join_roots(root, rank[a], rank[b])
        found = np.flatnonzero(links)
        return pa.table({"vec_id": ids[found], "root": ids[by_id[root[rank[found]]]], "links": links[found]})

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """vec_id, n_links (vectors with a cosine of ``least`` or more) and component_id (the
    smallest vec_id that links reach) of every row."""
    count, width = shape(vectors)
    width = max(width, 1)
    groups = max(LEAST_GROUPS, -(-count * width * 8 // GROUP_BYTES))
    packed = _packed(vectors, width, groups)
    axes = principal_axes(packed, width)
    partner = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    pairs = (packed.withColumn("partner", partner)
             .withColumns({"first": F.least("group", "partner"), "second": F.greatest("group", "partner")})
             .repartition(groups * (groups + 1) // 2, "first", "second"))
    found = stored(pairs.groupBy("first", "second")
                   .applyInArrow(_compared(axes, least), "vec_id bigint, root bigint, links bigint"), "links")
    joined = linked_groups(found.where("vec_id != root").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = (found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
             .join(joined.select(F.col("node").alias("vec_id"), "component"), "vec_id", "left"))
    return (vectors.select("vec_id").join(links, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))
