"""Streaming jobs over dumps split into several files (so each micro-batch
sees part of the rows, late rows last), with restarts, against their batch forms."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainlens.operators.serving import serving_views
from chainlens.plans import gas, search
from chainlens.sources.store import ServingStore, new_store_root
from chainlens.streaming.ingest import run_streaming_ingest
from chainlens.streaming.rollups import run_address_counts_stream, run_gas_series_stream
from chainlens.streaming.search import run_search_stream
from tests.conftest import dump_dir


def split_table(src: str, dest: str, parts: int, keep: int | None = None) -> None:
    """Copy a Parquet table into ``parts`` files in stored row order (only the
    first ``keep`` of them when given)."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts if keep is None else keep):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def landing():
    root = tempfile.mkdtemp(prefix="chainlens-landing-")
    src = dump_dir("sf0.01")
    split_table(f"{src}/raw_blocks.parquet", f"{root}/blocks", 3)
    split_table(f"{src}/raw_transactions.parquet", f"{root}/tx", 5)
    yield root, src


@pytest.fixture(scope="module")
def batch_views(spark, landing):
    _, src = landing
    return serving_views(spark.read.parquet(f"{src}/raw_blocks.parquet"),
                         spark.read.parquet(f"{src}/raw_transactions.parquet"))


@pytest.fixture(scope="module")
def streamed(spark, landing):
    root, _ = landing
    store = ServingStore(spark, new_store_root(spark, "stream-test"))
    # first only part of the files arrive; the stream is stopped and restarted
    partial = tempfile.mkdtemp(prefix="chainlens-partial-")
    split_table(f"{dump_dir('sf0.01')}/raw_blocks.parquet", f"{partial}/blocks", 3, keep=1)
    split_table(f"{dump_dir('sf0.01')}/raw_transactions.parquet", f"{partial}/tx", 5, keep=3)
    run_streaming_ingest(spark, f"{partial}/blocks", f"{partial}/tx", store, max_files_per_trigger=1)
    for name in ("blocks", "tx"):
        for f in sorted(os.listdir(f"{root}/{name}")):
            if not os.path.exists(f"{partial}/{name}/{f}"):
                shutil.copy(f"{root}/{name}/{f}", f"{partial}/{name}/{f}")
    run_streaming_ingest(spark, f"{partial}/blocks", f"{partial}/tx", store, max_files_per_trigger=1)
    run_streaming_ingest(spark, f"{partial}/blocks", f"{partial}/tx", store, max_files_per_trigger=1)
    return store


def keyset(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_streamed_tables_equal_backfill(streamed, batch_views):
    assert keyset(streamed.read("blocks"), "block_number", "timestamp") == keyset(batch_views.blocks, "block_number", "timestamp")
    tx_cols = ["transaction_hash", "block_number", "transaction_index", "block_timestamp"]
    assert keyset(streamed.read("tx"), *tx_cols) == keyset(batch_views.tx, *tx_cols)
    led = ["address", "transaction_hash", "block_number", "transaction_index", "direction"]
    assert keyset(streamed.read("address_tx"), *led) == keyset(batch_views.address_tx, *led)


def test_streamed_gas_series_equals_batch(spark, streamed, batch_views):
    live = run_gas_series_stream(spark, streamed, 1710720000, 1712534399, 3600)
    expected = gas.gas_series(batch_views.tx, 1710720000, 1712534399, 3600)
    round_ = lambda df: sorted((r[0], None if r[1] is None else round(r[1], 9), r[2]) for r in df.collect())
    assert round_(live) == round_(expected)
    again = run_gas_series_stream(spark, streamed, 1710720000, 1712534399, 3600)
    assert round_(again) == round_(expected)


def test_streamed_address_counts_equal_batch(spark, streamed, batch_views):
    live = run_address_counts_stream(spark, streamed)
    expected = batch_views.address_tx.groupBy(F.lower(F.hex("address")).alias("address_hex")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.max("block_number").alias("latest_block"))
    assert keyset(live, "address_hex", "tx_count", "latest_block") == keyset(expected, "address_hex", "tx_count", "latest_block")


def test_search_stream_resolves_each_query_once(spark, landing, batch_views):
    root, src = landing
    store = ServingStore(spark, new_store_root(spark, "stream-search-test"))
    store.append("blocks", batch_views.blocks)
    store.append("tx", batch_views.tx)
    store.append("address_tx", batch_views.address_tx)
    feed = f"{root}/searches"
    split_table(f"{src}/search_requests.parquet", feed, 3)
    run_search_stream(spark, feed, store, max_files_per_trigger=1)
    # the feed delivers the first file again under a new name
    shutil.copy(f"{feed}/part-000.parquet", f"{feed}/part-900.parquet")
    out = run_search_stream(spark, feed, store, max_files_per_trigger=1)
    expected = search.resolve_searches(spark.read.parquet(f"{src}/search_requests.parquet"),
                                       batch_views.blocks, batch_views.tx, batch_views.address_tx)
    assert out.count() == out.select("query_id").distinct().count()
    cols = ["query_id", "kind", "status", "block_number", "transaction_hash_hex", "address_hex", "tx_count"]
    assert keyset(out, *cols) == keyset(expected, *cols)


def test_small_files_share_a_micro_batch(spark, landing, streamed):
    root, _ = landing
    store = ServingStore(spark, new_store_root(spark, "stream-small-files"))
    run_streaming_ingest(spark, f"{root}/blocks", f"{root}/tx", store)
    assert [f for f in os.listdir(store.path("_feed/tx")) if f.startswith("b")] == ["b000000000000"]
    assert store.table_stats(("blocks", "tx", "address_tx")).collect() == streamed.table_stats(
        ("blocks", "tx", "address_tx")).collect()
