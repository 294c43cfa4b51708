"""Scores of addresses against the solved equations, on transfers made up for the tests
and on the sample dump."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens import jobs
from chainlens.plans.network import address_rank
from tests.builders import blocks_df, tx_df
from tests.conftest import dump_dir
from chainlens.operators.serving import serving_views


def solved(tx) -> dict:
    """address -> (score, transfers out, transfers in)"""
    moves = [(t.from_address.hex(), t.to_address.hex()) for t in tx.select("from_address", "to_address", "success").collect()
             if t.success and t.to_address is not None and t.to_address != t.from_address]
    row = {a: i for i, a in enumerate(sorted({a for m in moves for a in m}))}
    n = len(row)
    counts = np.zeros((n, n))
    for sender, to in moves:
        counts[row[to], row[sender]] += 1
    out = counts.sum(axis=0)
    passed = np.where(out > 0, counts / np.maximum(out, 1), 1 / max(n, 1))
    scores = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / max(n, 1)))
    return {a: (scores[i], int(out[i]), int(counts[i].sum())) for a, i in row.items()}


def check(tx):
    found = {r.address_hex: tuple(r[1:]) for r in address_rank(tx).collect()}
    expected = solved(tx)
    assert found.keys() == expected.keys()
    for address, (score, *counts) in expected.items():
        assert found[address][0] == pytest.approx(score, rel=0.002) and list(found[address][1:]) == counts


def test_hubs_cycles_and_dead_ends(spark):
    """A hub that all send to, a cycle that keeps its score, repeated transfers."""
    moves = [*((n, 1) for n in range(2, 20)), (1, 2), (30, 31), (31, 32), (32, 30), (2, 3), (2, 3), (2, 4), (5, 5), (3, None)]
    tx = serving_views(blocks_df(spark, [(1, 1)]), tx_df(
        spark, [(1, i, i, a, b, "1", 1) for i, (a, b) in enumerate(moves)])).tx
    check(tx)
    assert address_rank(tx.where(F.lit(False))).count() == 0


def test_sample_dump(spark):
    check(jobs.served(spark, dump_dir("sf0.001")).tx)
