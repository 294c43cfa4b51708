"""Load scenarios on small built dumps: checkpoints, replays, rewinds, conflicts
and crashes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chainlens.operators.merge import LoadConflict
from chainlens.plans import load
from chainlens.sources import sizes
from chainlens.sources.store import ServingStore, empty_schema, new_store_root
from tests.builders import a20, blocks_df, h32, tx_df


def fresh(spark, label="t") -> ServingStore:
    return ServingStore(spark, new_store_root(spark, label), bucket_width=2)


def rows(store, name, *cols):
    return sorted(tuple(r) for r in store.read(name).select(*cols).collect())


def base_dump(spark):
    blocks = blocks_df(spark, [(0, 100), (1, 110), (2, 120), (3, 130)])
    txs = tx_df(spark, [
        (0, 0, 1, 1, 2, "1", 10), (1, 0, 2, 1, 2, "5", 10), (1, 1, 3, 3, 3, "7", None),
        (2, 0, 4, 4, None, "0", 20), (2, 1, 5, 4, "empty", "0", 20), (3, 0, 6, 5, 6, "2", 30),
        (3, 0, 6, 5, 6, "2", 30), (9, 0, 7, 5, 6, "2", 30),
    ])
    return blocks, txs


def test_first_load_skips_block_zero_and_sets_checkpoint(spark):
    store = fresh(spark)
    blocks, txs = base_dump(spark)
    result = load.serving_tables_backfill(store, blocks, txs)
    assert result.wrote and load.read_checkpoint(store) == 3
    assert rows(store, "blocks", "block_number") == [(1,), (2,), (3,)]
    assert rows(store, "tx", "transaction_hash") == [(h32(i),) for i in (2, 3, 4, 5, 6)]
    # self-transfer: two ledger rows; creations (NULL or empty recipient): one, NULL counterparty
    ledger = rows(store, "address_tx", "transaction_hash", "direction", "counterparty")
    assert (h32(3), 0, a20(3)) in ledger and (h32(3), 1, a20(3)) in ledger
    assert [r for r in ledger if r[0] in (h32(4), h32(5))] == [(h32(4), 0, None), (h32(5), 0, None)]
    assert len(ledger) == 5 + 3


def test_rerun_without_new_blocks_writes_nothing(spark):
    store = fresh(spark)
    blocks, txs = base_dump(spark)
    load.serving_tables_backfill(store, blocks, txs)
    again = load.serving_tables_incremental(store, blocks, txs)
    assert not again.wrote


def test_late_transaction_waits_for_a_rewind(spark):
    store = fresh(spark)
    blocks, txs = base_dump(spark)
    load.serving_tables_backfill(store, blocks, txs)
    late = txs.unionByName(tx_df(spark, [(2, 2, 50, 7, 8, "1", 5)]))
    load.serving_tables_incremental(store, blocks, late)
    assert (h32(50),) not in rows(store, "tx", "transaction_hash")
    load.rewind_and_reload(store, 1, blocks, late)
    assert (h32(50),) in rows(store, "tx", "transaction_hash")
    assert load.read_checkpoint(store) == 3


def test_rewind_replaces_blocks_and_keeps_stored_times(spark):
    store = fresh(spark)
    blocks, txs = base_dump(spark)
    load.serving_tables_backfill(store, blocks, txs)
    moved = blocks_df(spark, [(0, 100), (1, 110), (2, 999), (3, 130)])
    load.rewind_and_reload(store, 1, moved, txs)
    assert rows(store, "blocks", "block_number", "timestamp") == [(1, 110), (2, 999), (3, 130)]
    assert {r[1] for r in rows(store, "tx", "block_number", "block_timestamp") if r[0] == 2} == {120}
    assert {r[1] for r in rows(store, "address_tx", "block_number", "block_timestamp") if r[0] == 2} == {120}


def test_new_hash_at_occupied_position_fails_and_keeps_checkpoint(spark):
    store = fresh(spark)
    blocks, txs = base_dump(spark)
    load.serving_tables_backfill(store, blocks, txs)
    clash = txs.where(~((F.col("block_number") == 2) & (F.col("transaction_index") == 0))).unionByName(
        tx_df(spark, [(2, 0, 99, 4, 5, "0", 20)]))
    load.write_checkpoint(store, 1)
    with pytest.raises(LoadConflict):
        load.run_load(store, blocks, clash)
    assert load.read_checkpoint(store) == 1


def test_known_hash_in_later_block_keeps_tx_but_adds_ledger_rows(spark):
    store = fresh(spark)
    blocks, txs = base_dump(spark)
    load.serving_tables_backfill(store, blocks, txs)
    more_blocks = blocks.unionByName(blocks_df(spark, [(4, 140)]))
    more_tx = txs.unionByName(tx_df(spark, [(4, 0, 2, 1, 2, "5", 10)]))
    load.serving_tables_incremental(store, more_blocks, more_tx)
    assert [r for r in rows(store, "tx", "transaction_hash", "block_number") if r[0] == h32(2)] == [(h32(2), 1)]
    assert sorted(r[1] for r in rows(store, "address_tx", "transaction_hash", "block_number") if r[0] == h32(2)) == [1, 1, 4, 4]


def test_orphans_are_not_loaded(spark):
    store = fresh(spark)
    blocks, txs = base_dump(spark)
    load.serving_tables_backfill(store, blocks, txs)
    assert (h32(7),) not in rows(store, "tx", "transaction_hash")
    assert all(r[0] != 9 for r in rows(store, "address_tx", "block_number"))


def test_crash_before_checkpoint_then_rerun_equals_clean_run(spark):
    blocks, txs = base_dump(spark)
    clean = fresh(spark, "clean")
    load.serving_tables_backfill(clean, blocks, txs)
    crashed = fresh(spark, "crashed")
    from chainlens.operators.serving import serving_views
    v = serving_views(blocks, txs)
    crashed.append("blocks", v.blocks)
    crashed.append("tx", v.tx)
    crashed.append("address_tx", v.address_tx.where(F.col("block_number") % 2 == 0))
    load.run_load(crashed, blocks, txs)
    for _ in range(2):
        # running the repair from checkpoint 0 again changes nothing
        load.write_checkpoint(crashed, 0)
        load.run_load(crashed, blocks, txs)
    assert load.read_checkpoint(crashed) == load.read_checkpoint(clean) == 3
    for name, cols in [("blocks", ["block_number", "timestamp"]), ("tx", ["transaction_hash", "block_number"]),
                       ("address_tx", ["address", "transaction_hash", "block_number", "direction"])]:
        assert rows(crashed, name, *cols) == rows(clean, name, *cols)
        assert crashed.read(name).count() == clean.read(name).count()


def test_two_incremental_loads_equal_one_backfill(spark):
    blocks, txs = base_dump(spark)
    once = fresh(spark, "once")
    load.serving_tables_backfill(once, blocks, txs)
    twice = fresh(spark, "twice")
    load.serving_tables_backfill(twice, blocks.where("block_number <= 2"), txs.where("block_number <= 2"))
    load.serving_tables_incremental(twice, blocks, txs)
    for name, cols in [("blocks", ["block_number"]), ("tx", ["transaction_hash", "block_number", "transaction_index"]),
                       ("address_tx", ["address", "transaction_hash", "block_number", "direction"])]:
        assert rows(twice, name, *cols) == rows(once, name, *cols)


def test_batched_backfill_reports_every_range(spark):
    blocks, txs = base_dump(spark)
    store = fresh(spark)
    report = load.batched_backfill(store, blocks, txs, width=2)
    got = sorted(tuple(r) for r in report.collect())
    assert got == [(1, 2, 2, 4, 6), (3, 3, 1, 1, 2)]


def test_checkpoint_upsert_keeps_other_rows(spark):
    current = spark.createDataFrame(
        [("serving_tables_v1", 5), ("Serving_tables_v1 ", 7), ("other", 9)], "pipeline_name string, last_ingested_block long"
    ).withColumn("updated_at", F.current_timestamp())
    out = {r["pipeline_name"]: r["last_ingested_block"]
           for r in load.upsert_checkpoint(current, "serving_tables_v1", 2).collect()}
    assert out == {"serving_tables_v1": 2, "Serving_tables_v1 ": 7, "other": 9}
    added = load.upsert_checkpoint(current.where("pipeline_name = 'other'"), "serving_tables_v1", 3).collect()
    assert sorted(r["pipeline_name"] for r in added) == ["other", "serving_tables_v1"]


def test_two_hashes_at_one_position_in_a_batch_fail_the_load(spark):
    store = fresh(spark)
    blocks, txs = base_dump(spark)
    clash = txs.unionByName(tx_df(spark, [(3, 0, 98, 5, 6, "2", 30)]))
    with pytest.raises(LoadConflict):
        load.serving_tables_backfill(store, blocks, clash)
    assert load.read_checkpoint(store) == 0


def test_incremental_load_appends_without_rewriting_stored_blocks(spark):
    import os

    store = fresh(spark)
    blocks, txs = base_dump(spark)
    load.serving_tables_backfill(store, blocks.where("block_number <= 2"), txs.where("block_number <= 2"))
    bucket = store.path("blocks/block_bucket=1")
    before = sorted(os.listdir(bucket.replace("file:", "")))
    load.serving_tables_incremental(store, blocks, txs)
    after = sorted(os.listdir(bucket.replace("file:", "")))
    assert set(before) <= set(after) and len(after) > len(before)
    assert rows(store, "blocks", "block_number") == [(1,), (2,), (3,)]


def test_folder_of_a_failed_first_write_is_not_a_table(spark):
    import os

    store = fresh(spark)
    os.makedirs(store.path("tx/_temporary/0").replace("file:", ""), exist_ok=True)
    assert not store.exists("tx")
    blocks, txs = base_dump(spark)
    load.serving_tables_backfill(store, blocks, txs)
    assert store.exists("tx") and store.read("tx").count() == 5


def test_batched_backfill_keeps_a_reappearing_hash_in_its_first_range(spark):
    blocks = blocks_df(spark, [(1, 10), (2, 20), (3, 30), (4, 40)])
    txs = tx_df(spark, [(1, 0, 1, 1, 2, "1", 10), (3, 0, 1, 1, 2, "1", 10), (3, 1, 2, 3, 4, "1", 10),
                        (4, 0, 3, 3, None, "1", 10), (4, 1, 2, 3, 4, "1", 10)])
    batched = fresh(spark, "batched")
    report = sorted(tuple(r) for r in load.batched_backfill(batched, blocks, txs, width=2).collect())
    # range 3-4: ledger rows 2 (3,0) + 2 (3,1) + 1 (4,0, a creation) + 2 (4,1) = 7
    assert report == [(1, 2, 2, 1, 2), (3, 4, 2, 2, 7)]
    once = fresh(spark, "once")
    load.serving_tables_backfill(once, blocks, txs)
    for name, cols in [("tx", ["transaction_hash", "block_number", "transaction_index"]),
                       ("address_tx", ["address", "transaction_hash", "block_number", "direction"])]:
        assert rows(batched, name, *cols) == rows(once, name, *cols)


def test_blocks_without_transactions_load_and_later_loads_go_on(spark):
    store = fresh(spark)
    blocks, txs = base_dump(spark)
    load.serving_tables_backfill(store, blocks, txs.where("block_number > 100"))
    assert rows(store, "blocks", "block_number") == [(1,), (2,), (3,)]
    assert rows(store, "tx", "block_number") == [] and rows(store, "address_tx", "block_number") == []
    assert {r["table_name"]: r["row_count"] for r in store.table_stats().collect()} == {
        "blocks": 3, "tx": 0, "address_tx": 0, "ingestion_meta": 1}
    more = blocks.unionByName(blocks_df(spark, [(4, 140)]))
    load.serving_tables_incremental(store, more, tx_df(spark, [(4, 0, 20, 1, 2, "5", 10)]), record_ledger_changes=True)
    assert rows(store, "tx", "block_number") == [(4,)] and len(rows(store, "address_tx", "block_number")) == 2


def test_first_range_of_a_batched_backfill_may_lack_transactions(spark):
    blocks, txs = base_dump(spark)
    report = load.batched_backfill(fresh(spark), blocks, txs.where("block_number = 3"), width=1)
    assert [tuple(r) for r in report.orderBy("range_start").collect()] == [
        (1, 1, 1, 0, 0), (2, 2, 1, 0, 0), (3, 3, 1, 1, 2)]


def test_a_missing_sender_stops_the_load_before_it_writes(spark):
    store = fresh(spark)
    blocks, txs = base_dump(spark)
    broken = txs.withColumn("from_address", F.when(F.col("block_number") != 2, F.col("from_address")))
    with pytest.raises(ValueError, match="block 2"):
        load.serving_tables_backfill(store, blocks, broken)
    assert not store.exists("blocks") and load.read_checkpoint(store) == 0


def test_a_bucket_can_lose_its_last_row(spark):
    store = fresh(spark)
    blocks, txs = base_dump(spark)
    load.serving_tables_backfill(store, blocks, txs)
    gone = store.bucket_width and 3 // store.bucket_width
    left = store.read_buckets("tx", [gone]).where("block_number < 0")
    store.replace_buckets("tx", left, [gone])
    assert {r[0] // store.bucket_width for r in rows(store, "tx", "block_number")} == {0}


def test_ranges_of_a_batched_backfill_share_their_writes(spark, monkeypatch):
    store, written = fresh(spark), []
    append = store.append
    monkeypatch.setattr(store, "append", lambda name, df: (written.append(name), append(name, df)))
    load.batched_backfill(store, blocks_df(spark, [(n, n) for n in range(1, 5)]),
                          tx_df(spark, [(n, 0, n, 1, 2, "5", 1) for n in range(1, 5)]), width=1)
    assert written == ["blocks", "tx", "address_tx"]


def test_files_of_few_rows_are_small(spark):
    store = fresh(spark)
    load.serving_tables_backfill(store, blocks_df(spark, [(1, 1)]), tx_df(spark, [(1, 0, 1, 1, 2, "5", 1)]))
    files = [os.path.join(at, f) for name in ("tx", "address_tx") for at, _, found in os.walk(store.path(name))
             for f in found if f.endswith(".parquet")]
    assert files and max(map(os.path.getsize, files)) < 100_000  # a filter of fixed size alone takes 1 MB


@pytest.mark.parametrize("most", [0, 10 ** 9])
def test_repeats_are_reduced_whether_few_or_many(spark, monkeypatch, most):
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", most)
    blocks = blocks_df(spark, [(n, n) for n in range(1, 5)])
    txs = tx_df(spark, [(1, 0, 1, 1, 2, "5", 1), (1, 0, 1, 1, 2, "5", 1), (2, 0, 2, 1, 2, "5", 1), (3, 0, 1, 1, 2, "5", 1),
                        (4, 0, 3, 1, None, "5", 1)])
    store = fresh(spark)
    load.serving_tables_backfill(store, blocks.where("block_number < 3"), txs.where("block_number < 3"))
    load.serving_tables_incremental(store, blocks, txs)
    load.rewind_and_reload(store, 0, blocks, txs)
    assert sorted(map(tuple, rows(store, "tx", "block_number", "transaction_hash"))) == [(1, h32(1)), (2, h32(2)), (4, h32(3))]
    assert sorted(r[0] for r in rows(store, "address_tx", "block_number")) == [1, 1, 2, 2, 3, 3, 4]


def test_wide_keys_are_sent_to_executors_in_smaller_numbers(spark):
    numbers, keys = (spark.createDataFrame([], s).schema for s in ("n long", "a binary, h binary, n long, i long, d long"))
    assert sizes.broadcast_rows(keys) < 1_000_000 < sizes.broadcast_rows(numbers)


def test_files_follow_the_stored_blocks(spark):
    """Rows of a few blocks far apart take one file for each bucket, not one for each task."""
    store = ServingStore(spark, new_store_root(spark, "few-files"))
    rows = spark.range(4000).select(
        (F.col("id") % 400 * 1000).alias("block_number"), F.unhex(F.md5(F.col("id").cast("string"))).alias("address"))
    ledger = spark.createDataFrame([], empty_schema("address_tx")).unionByName(rows, allowMissingColumns=True)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if each task had much to write
    try:
        store.append("address_tx", ledger)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = store.read("address_tx").inputFiles()
    assert store.read("address_tx").count() == 4000 and len(files) == 8
