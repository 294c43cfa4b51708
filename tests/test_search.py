"""Search precedence and identifier cleaning on built rows."""

from __future__ import annotations

import pytest

from chainlens.operators.serving import serving_views
from chainlens.plans import search
from tests.builders import blocks_df, h32, tx_df


@pytest.fixture(scope="module")
def views(spark):
    blocks = blocks_df(spark, [(10, 1000), (11, 1010)])
    txs = tx_df(spark, [(10, 0, 81, 1, 2, "5", 10), (11, 0, 82, 2, 1, "7", 10)])
    return serving_views(blocks, txs)


# Made-up search strings typed by a user, for the test.
KNOWN = h32(81).hex()
CASES = [
    ("10", "block", "found", 10), ("010", "block", "found", 10), (" 10", None, "unsupported", None),
    ("-1", None, "unsupported", None), ("0x10", None, "unsupported", None),
    ("\t0X" + KNOWN.upper() + "\t", "transaction", "found", 10),
    ("z" * 64, "transaction", "invalid_hex", None), ("z" * 40, "address", "invalid_hex", None),
    ("1" * 40, "block", "not_found", None), ("0x" + "1" * 40, "address", "not_found", None),
    ("1" * 39 + "_", "address", "invalid_hex", None), ("", None, "empty", None), (None, None, "empty", None),
    ("99999999999999999999999", "block", "not_found", None), ("١٢", None, "unsupported", None),
    ("12\n", None, "unsupported", None), ("0x0x" + "1" * 38, "address", "invalid_hex", None),
    ("0x" + (2).to_bytes(20, "big").hex(), "address", "found", None),
]


def test_resolution_precedence(spark, views):
    searches = spark.createDataFrame([(i, q) for i, (q, *_) in enumerate(CASES)], "query_id long, query string")
    got = {r["query_id"]: r for r in search.resolve_searches(searches, views.blocks, views.tx, views.address_tx).collect()}
    for i, (q, kind, status, block) in enumerate(CASES):
        r = got[i]
        assert (r["kind"], r["status"]) == (kind, status), q
        if block is not None:
            assert r["block_number"] == block, q
    addr = got[len(CASES) - 1]
    assert (addr["tx_count"], addr["latest_block"]) == (2, 11)


def test_normalize_identifiers_is_case_blind(spark):
    rows = [(1, "0X" + "AB" * 32), (2, "0x" + "ab" * 32), (3, " ab" * 1), (4, None), (5, "+" + "a" * 39)]
    df = search.normalize_identifiers(spark.createDataFrame(rows, "query_id long, query string"))
    got = {r["query_id"]: r for r in df.collect()}
    assert got[1]["normalized"] == got[2]["normalized"] == "ab" * 32
    assert got[1]["id_bytes"] == got[2]["id_bytes"] == bytes.fromhex("ab" * 32)
    assert (got[1]["id_kind"], got[1]["is_valid"]) == ("transaction", True)
    assert (got[4]["normalized"], got[4]["is_valid"], got[4]["id_kind"]) == (None, False, None)
    assert (got[5]["id_kind"], got[5]["is_valid"], got[5]["id_bytes"]) == ("address", False, None)
