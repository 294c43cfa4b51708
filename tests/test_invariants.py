"""Invariants of the serving rules and rollups over the sample dumps, and
properties of identifier cleaning."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainlens.functions.hexid import is_hex_of_length, normalize_hex, typed_id_bytes
from chainlens.operators.serving import served_from_dumps
from chainlens.plans import gas, lists, lookups
from tests.conftest import dump_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def views(spark, request):
    return served_from_dumps(spark, dump_dir(request.param))


def test_ledger_rows_are_positions_plus_recipients(views):
    led = views.address_tx
    sent = led.where("direction = 0").count()
    received = led.where("direction = 1").count()
    assert received == led.where("direction = 1 AND counterparty IS NOT NULL").count()
    assert sent >= views.tx.count()
    assert led.count() == sent + received
    assert led.select("address", "block_number", "transaction_index", "transaction_hash", "direction").distinct().count() == led.count()


def test_tx_is_unique_by_hash_and_position(views):
    tx = views.tx
    n = tx.count()
    assert tx.select("transaction_hash").distinct().count() == n
    assert tx.select("block_number", "transaction_index").distinct().count() == n


def test_bucket_counts_sum_to_rows_in_range(views):
    lo, hi = 1710720000, 1712534399
    series = gas.gas_series(views.tx, lo, hi, 3600)
    total = series.agg(F.sum("tx_count")).first()[0]
    assert total == views.tx.where(F.col("block_timestamp").between(lo, hi)).count()


def test_address_counts_sum_to_ledger_rows(spark, views):
    summaries = lookups.all_address_summaries(views.address_tx, views.blocks)
    assert summaries.agg(F.sum("tx_count")).first()[0] == views.address_tx.count()
    top = lists.top_active_addresses(views.address_tx, 5).collect()
    assert all(r["sent_count"] + r["received_count"] == r["tx_count"] for r in top)


_hex = st.text(alphabet="0123456789abcdefABCDEF", min_size=40, max_size=40)
_space = st.sampled_from(["", " ", "\t", "\n", " \t", "　"])


@settings(max_examples=30, deadline=None)
@given(_hex, _space, _space, st.sampled_from(["", "0x", "0X"]))
def test_typed_addresses_clean_to_their_bytes(spark, digits, left, right, prefix):
    typed = left + prefix + digits + right
    row = spark.createDataFrame([(typed,)], "q string").select(
        normalize_hex(F.col("q")).alias("n"), is_hex_of_length(normalize_hex(F.col("q")), 40).alias("ok"),
        F.unhex(normalize_hex(F.col("q"))).alias("b")).first()
    assert row["n"] == digits.lower() and row["ok"]
    assert bytes(row["b"]) == bytes.fromhex(digits) == typed_id_bytes(typed, 40)


@settings(max_examples=30, deadline=None)
@given(st.text(min_size=0, max_size=45))
def test_cleaning_is_case_blind_and_rejects_non_hex(spark, text):
    rows = spark.createDataFrame([(text,), (text.upper(),)], "q string").select(
        is_hex_of_length(normalize_hex(F.col("q")), 40).alias("ok")).collect()
    cleaned = text.strip().lower()
    cleaned = cleaned[2:] if cleaned.startswith("0x") else cleaned
    expected = len(cleaned) == 40 and all(c in "0123456789abcdef" for c in cleaned)
    assert rows[0]["ok"] == expected
