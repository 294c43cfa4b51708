"""Vector operators against plain versions on small rows. All vectors are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import vector_codes, vector_dedup

NAN, INF = float("nan"), float("inf")


def odd_rows(width: int) -> list[tuple]:
    """Clusters of near copies, exact copies, multiples, a chain of neighbours, and
    vectors that are no vectors."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, width))
    rows = [(100 + i, (centres[i % 12] + random.normal(size=width) * 0.12 * (i % 5)).tolist(), i % 3) for i in range(300)]
    turned = [(500 + i, [math.cos(i * 0.3), math.sin(i * 0.3), *[0.0] * (width - 2)], None) for i in range(15)]
    one = rows[7][1]
    return rows + turned + [
        (7, one, 1), (8, one, 1), (3, [x * 1000 for x in one], None), (901, None, 1), (902, [0.0] * width, 1),
        (903, [NAN, *one[1:]], 1), (904, [INF, *one[1:]], None), (905, [None, *one[1:]], 2), (906, one[:width // 2], 2),
        (907, [1e30, *one[1:]], 2), (908, [], 2)]


@pytest.fixture(scope="module")
def vectors(spark):
    """Columns named like the operators' own come along."""
    return (spark.createDataFrame(odd_rows(12), "vec_id bigint, embedding array<double>, label int").repartition(5)
            .withColumns({"code": F.lit("x"), "group": F.lit(1), "n_links": F.lit(2), "error": F.lit(3)}))


def usable(v) -> bool:
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def padded(v, width: int) -> list[float]:
    return [*v, *[0.0] * (width - len(v))]


def test_near_vectors_are_those_of_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 16)
    rows = odd_rows(12)
    units = {i: np.array(padded(v, 12)) for i, v, _ in rows if usable(v)}
    units = {i: v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for i, v in units.items() if v.any()}
    near = {i: {i} | {j for j in units if i in units and units[i] @ units[j] >= 0.95} for i, _, _ in rows}
    links = {i: len(near[i]) - 1 for i in near}
    component = {i: i for i in near}
    while True:
        lower = {i: min(component[j] for j in near[i]) for i in near}
        if lower == component:
            break
        component = lower
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_vectors(vectors).collect()}
    assert found == {i: (links[i], component[i]) for i in near}
    assert max(links.values()) > 15 and component[514] == 500


def test_bounds_are_never_below_the_cosine():
    random = np.random.default_rng(1)
    _, rows = vector_dedup.unit_rows(random.normal(size=(200, 16)) * np.linspace(3, 0.1, 16))
    axes = np.linalg.eigh(rows.T @ rows)[1][:, ::-1]
    for leading in (1, 4, 8, 16):
        heads = vector_dedup.bounds(rows, axes, leading)
        assert (heads @ heads.T >= rows @ rows.T - vector_dedup.SLACK).all()


def plain_codes(rows: list[tuple], width: int):
    """The same quantisation with whole Python numbers, one part after the other."""
    size, limit = width // 4, 1 << 27
    kept = sorted((i, [max(-limit, min(limit, math.floor(x * 1024))) for x in padded(v, width)], label)
                  for i, v, label in rows if usable(v))
    parts = [[tuple(v[p * size:(p + 1) * size]) for _, v, _ in kept] for p in range(4)]
    books = [list(column[:256]) for column in parts]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for p in range(4):
            members = {}
            for part in parts[p]:
                members.setdefault(nearest(part, books[p])[1], []).append(part)
            for k, those in members.items():
                books[p][k] = tuple(sum(c) // len(those) for c in zip(*those))
    coded = {}
    for n, (i, _, label) in enumerate(kept):
        best = [nearest(parts[p][n], books[p]) for p in range(4)]
        coded[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label)
    digest = hashlib.sha256(",".join(str(x) for b in books for entry in b for x in entry).encode()).hexdigest()
    return coded, digest


@pytest.mark.parametrize("leaves", [512, 3])
def test_vector_codes_equal_a_plain_version(vectors, monkeypatch, leaves):
    monkeypatch.setattr(vector_codes, "LEAVES", leaves)
    expected, digest = plain_codes(odd_rows(12), 12)
    total = {}
    for _, error, label in expected.values():
        total[label] = total.get(label, 0) + error
    rows = vector_codes.vector_codes(vectors).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in rows} == {
        i: (code, error, total[label]) for i, (code, error, label) in expected.items()}
    assert len(rows) == len(expected) and {r.codebooks_sha256 for r in rows} == {digest}


@pytest.mark.parametrize("leaves", [512, 2])
def test_nearest_entries_with_ties_and_common_beginnings(monkeypatch, leaves):
    monkeypatch.setattr(vector_codes, "LEAVES", leaves)
    random = np.random.default_rng(3)
    for reach in (2, 1 << 27):
        parts = np.unique(random.integers(-reach, reach, (400, 5)) // (reach // 2) * (reach // 2), axis=0)
        book = random.integers(-reach, reach, (40, 5))
        exact = ((parts[:, None].astype(object) - book[None].astype(object)) ** 2).sum(axis=2)
        entry, error = vector_codes.nearest_entries(parts, book)
        assert entry.tolist() == [min(range(40), key=lambda k: (row[k], k)) for row in exact]
        assert error.tolist() == exact.min(axis=1).tolist()


def test_vectors_of_an_empty_table(vectors):
    nothing = vectors.where("vec_id < 0")
    assert vector_dedup.near_vectors(nothing).count() == 0
    assert vector_codes.vector_codes(nothing).count() == 0
