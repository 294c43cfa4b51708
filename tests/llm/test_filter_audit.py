"""The filter audit against a replay of every order on every document. All texts are made up."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import filter_audit

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text(seed: int) -> str | None:
    random = np.random.default_rng(seed)
    words = [f"w{n}é" for n in random.integers(0, 40 if seed % 3 else 900, int(random.integers(150, 260)))]
    words[3] = "CAPITALS" * int(random.integers(0, 12))
    return " \n".join(words) + ("&" if seed % 4 == 0 else "")


def documents() -> list[tuple]:
    rows = [(i, text(i % 60), ["en", "fr", None][i % 3]) for i in range(150)]
    return rows + [(200, None, "en"), (201, "", "en"), (202, None, ""), (203, "long " * 500_000, "fr"), (204, "A", "xx")]


@pytest.fixture(scope="module")
def docs(spark):
    return (spark.createDataFrame(documents(), "doc_id bigint, text string, lang string").repartition(4)
            .withColumns({"mask": F.lit("x"), "part": F.lit("y"), "hash": F.lit(1), "quality": F.lit(1)}))


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, int(i % 2), int(i % 5 == 0)) for i in range(0, 210, 2)] + [(3, None, 1), (7, 1, None), (999, 1, 1)]
    return spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")


def failures(rows: list[tuple]) -> dict[int, set]:
    seen, failed = {}, {}
    for i, t, _ in sorted(rows):
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        failed[i] = {name for name, fails in [
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", t)) > 3 * len(t)), ("D", bool(re.search(r"[#$%&*|]", t))),
            ("E", t in seen)] if fails}
        seen[t] = i
    return failed


@pytest.mark.parametrize("counters", [16, 1])
def test_audit_equals_a_replay_of_every_order(docs, labels, monkeypatch, counters):
    """Also with a sketch so small that nearly every text may have a copy."""
    monkeypatch.setattr(filter_audit, "COUNTERS", counters)
    rows, failed = documents(), failures(documents())
    marks = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in labels.collect()}
    expected = {}
    for part in {lang or "" for _, _, lang in rows}:
        ids = [i for i, _, lang in rows if (lang or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in failed[i]}
                removed = failing & left
                left -= removed
                removed_by[name] += len(removed)
                expected[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed), sum(failed[i] == {name} for i in ids),
                    sum(marks.get(i, (0, 0))[0] for i in removed), sum(marks.get(i, (0, 0))[1] for i in removed)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(removed_by[order[step - 1]])
    found = filter_audit.filter_audit(docs, labels).collect()
    assert len(found) == len(expected) == 600 * 4
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in found} == expected


def test_only_possible_copies_are_compared_in_full(docs):
    hashes = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    repeated = filter_audit.repeated_counters(hashes, 16 * 155)
    ones = [r.hash for r in hashes.groupBy("hash").count().where("count = 1").collect()]
    more = [r.hash for r in hashes.groupBy("hash").count().where("count > 1").collect()]

    def possible(values):
        at = filter_audit.picks(np.array(values, np.int64).view(np.uint64), 16 * 155).astype(np.int64)
        return np.unpackbits(repeated)[at].all(axis=0)

    assert possible(more).all() and len(more) > 50
    assert possible(ones).sum() <= 1


def test_audit_of_an_empty_table(docs, labels):
    assert filter_audit.filter_audit(docs.where("doc_id < 0"), labels).count() == 0
    assert filter_audit.filter_audit(docs, labels.where("doc_id < 0")).where("good_lost + toxic_lost > 0").count() == 0
