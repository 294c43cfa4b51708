"""Reorganised blocks, late transactions, the hash lookup, summaries and refused loads on
small dumps made up for the tests. A repair is also stopped between any two writes."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from chainlens import jobs
from chainlens.operators import hash_lookup
from chainlens.operators.merge import LoadConflict, load_conflicts, new_transactions
from chainlens.plans import load, lookups, repair, reports, summaries
from chainlens.sources.store import ServingStore, new_store_root
from tests.builders import a20, blocks_df, h32, tx_df

TABLES = {"blocks": ["block_number", "block_hash", "timestamp"],
          "tx": ["transaction_hash", "block_number", "transaction_index", "from_address", "block_timestamp"],
          "address_tx": ["address", "transaction_hash", "block_number", "transaction_index", "direction", "block_timestamp"]}


def fresh(spark, blocks=None, txs=None) -> ServingStore:
    store = ServingStore(spark, new_store_root(spark, "repair"), bucket_width=2)
    if blocks is not None:
        load.serving_tables_backfill(store, blocks, txs)
    return store


def contents(store) -> dict:
    return {name: sorted(map(tuple, store.read(name).select(*columns).collect()), key=str) for name, columns in TABLES.items()}


class Stopped(Exception):
    pass


def stop_at_write(monkeypatch, store, number: int) -> None:
    """Let the store's n-th write of a table fail before it begins."""
    left = [number]
    for name in ("append", "replace_buckets"):
        def write(*args, whole=getattr(store, name)):
            left[0] -= 1
            if left[0] < 0:
                raise Stopped
            whole(*args)
        monkeypatch.setattr(store, name, write)


@pytest.fixture(scope="module")
def old_dump(spark):
    blocks = blocks_df(spark, [(n, 100 + n) for n in range(1, 9)])
    txs = tx_df(spark, [(1, 0, 1, 1, 2, "1", 1), (2, 0, 2, 1, 2, "1", 1), (3, 0, 3, 2, 3, "1", 1), (5, 0, 4, 1, 2, "1", 1),
                        (5, 1, 5, 3, None, "1", 1), (6, 0, 6, 4, 5, "1", 1), (8, 0, 4, 1, 2, "1", 1), (8, 1, 7, 4, 5, "1", 1)])
    return blocks, txs


@pytest.fixture(scope="module")
def new_dump(spark, old_dump):
    """Blocks 5 and 6 have another hash. Hash 4 is left in block 8 only, 7 now stands in
    block 6 first, 2 appears once more, 5 and 6 are gone, 8 is new; block 5 is empty."""
    changed = F.col("block_number").isin(5, 6)
    blocks = old_dump[0].withColumn("block_hash", F.when(changed, F.concat("block_hash", F.lit(b"\x00"))).otherwise(F.col("block_hash")))
    added = tx_df(spark, [(6, 0, 7, 4, 5, "1", 1), (6, 1, 8, 6, 6, "1", 1), (6, 2, 2, 1, 2, "1", 1)])
    return blocks, old_dump[1].where(~changed).unionByName(added)


@pytest.fixture(scope="module")
def expected(spark, new_dump):
    return contents(fresh(spark, *new_dump))


@pytest.mark.parametrize("writes", [1, 2, 3, None])
def test_reorganised_store_equals_a_backfill_of_the_new_dump(spark, monkeypatch, old_dump, new_dump, expected, writes):
    store = fresh(spark, *old_dump)
    hash_lookup.build_hash_lookup(store)
    if writes is not None:
        with monkeypatch.context() as patch:
            stop_at_write(patch, store, writes)
            try:
                repair.replace_reorganised_blocks(store, *new_dump)
            except Stopped:
                pass
    assert repair.replace_reorganised_blocks(store, *new_dump) in (0, 2)
    assert contents(store) == expected
    assert repair.replace_reorganised_blocks(store, *new_dump) == 0
    found = {r.transaction_hash_hex: tuple(r[1:]) for r in hash_lookup.hash_positions(store).collect()}
    assert found[h32(4).hex()] == (8, 0, 1, None, None) and found[h32(2).hex()] == (2, 0, 2, 6, 2)
    assert found[h32(7).hex()] == (6, 0, 2, 8, 1) and h32(5).hex() not in found


def test_late_transactions_are_found_without_a_rewind(spark, old_dump):
    blocks, txs = old_dump
    whole = contents(fresh(spark, blocks, txs))
    for first_dump in (txs.where("block_number <= 3"), txs.limit(0), txs.where("block_number != 5")):
        store = fresh(spark, blocks, first_dump)
        with pytest.MonkeyPatch.context() as patch:
            stop_at_write(patch, store, 1)
            with pytest.raises(Stopped):
                repair.load_late_transactions(store, blocks, txs)
        assert repair.load_late_transactions(store, blocks, txs)
        if first_dump.where("transaction_hash = unhex(repeat('00', 31) || '04')").count() == 0:
            assert contents(store) == whole
        assert repair.load_late_transactions(store, blocks, txs) == [] and load.read_checkpoint(store) == 8


def test_lookup_stays_current_and_spares_stored_transactions(spark, monkeypatch, old_dump):
    blocks, txs = old_dump
    store = fresh(spark, blocks.where("block_number <= 5"), txs.where("block_number <= 5"))
    hash_lookup.build_hash_lookup(store)
    monkeypatch.setattr(load, "write_checkpoint", lambda *_: (_ for _ in ()).throw(Stopped()))
    with pytest.raises(Stopped):
        load.serving_tables_incremental(store, blocks, txs)
    monkeypatch.undo()
    load.serving_tables_incremental(store, blocks, txs)
    assert contents(store) == contents(fresh(spark, blocks, txs))
    found = sorted(map(tuple, hash_lookup.hash_positions(store).collect()))
    assert found == [(h32(n).hex(), *at) for n, at in enumerate(
        [(1, 0, 1, None, None), (2, 0, 1, None, None), (3, 0, 1, None, None), (5, 0, 2, 8, 0), (5, 1, 1, None, None),
         (6, 0, 1, None, None), (8, 1, 1, None, None)], 1)]
    batch = store.read("tx").where("block_number = 8")
    assert hash_lookup.parts_of(batch) == [0]
    plan = new_transactions(store, batch, checkpoint=8)._jdf.queryExecution().executedPlan().toString()
    stored_scans = [s for s in plan.split("FileScan parquet")[1:] if "ReadSchema: struct<transaction_hash:binary>" in s]
    assert any(re.search(hash_lookup.PART + r"#\d+ (IN \(0\)|= 0)", s) for s in plan.split("FileScan parquet"))
    assert all("block_bucket" in s and ">= 4)" in s for s in stored_scans)


def test_summaries_count_each_row_once(spark, monkeypatch, old_dump):
    blocks, txs = old_dump
    store = fresh(spark, blocks.where("block_number <= 5"), txs.where("block_number <= 5"))

    def current():
        found = sorted(map(tuple, summaries.summaries_report(store).collect()))
        return found == sorted(map(tuple, lookups.all_address_summaries(store.read("address_tx"), store.read("blocks")).collect()))

    assert summaries.update_summaries(store) and current() and not summaries.update_summaries(store)
    load.serving_tables_incremental(store, blocks, txs)
    assert not current()
    with monkeypatch.context() as patch:
        patch.setattr(store, "path", lambda name, path=store.path: path(name) if "_SUCCESS" in name else (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            summaries.update_summaries(store)
    assert summaries.update_summaries(store) and current() and not summaries.update_summaries(store) and current()
    late = txs.unionByName(tx_df(spark, [(2, 5, 60, 1, 9, "1", 1)]))
    repair.load_late_transactions(store, blocks, late)
    assert summaries.update_summaries(store) and current()


def test_a_conflict_leaves_every_table_as_it_was(spark, old_dump):
    blocks, txs = old_dump
    store = fresh(spark, blocks, txs)
    load.write_checkpoint(store, 4)
    later = blocks.withColumn("timestamp", F.col("timestamp") + 60)
    taken = txs.withColumn("transaction_hash", F.when(F.col("transaction_index") == 1, F.concat("transaction_hash", F.lit(b"\x00")))
                           .otherwise(F.col("transaction_hash")))
    before = contents(store)
    with pytest.raises(LoadConflict):
        load.run_load(store, later, taken)
    assert contents(store) == before and load.read_checkpoint(store) == 4
    found = sorted(map(tuple, load_conflicts(store, later, taken, after=4).collect()))
    assert found == [(5, 1, h32(5).hex(), h32(5).hex() + "00"), (8, 1, h32(7).hex(), h32(7).hex() + "00")]
    assert load_conflicts(store, later, txs, after=4).isEmpty() and load.run_load(store, later, txs).wrote


def test_reports_of_a_whole_dump_include_block_0(spark, tmp_path):
    blocks_df(spark, [(0, 50), (1, 60)]).write.parquet(str(tmp_path / "raw_blocks.parquet"))
    tx_df(spark, [(0, 0, 1, 1, 2, "1", 1), (1, 0, 2, 1, 3, "1", 1)]).write.parquet(str(tmp_path / "raw_transactions.parquet"))
    assert sorted(r.block_number for r in jobs.localize_timestamps_job(spark, str(tmp_path)).collect()) == [0, 1]
    assert sorted(r.block_number for r in jobs.address_ledger_job(spark, str(tmp_path)).collect()) == [0, 0, 1, 1]
    found = {r.address_hex: tuple(r[1:]) for r in jobs.address_report_job(spark, str(tmp_path)).collect()}
    assert set(found) == {a20(1).hex(), a20(3).hex()} and found[a20(1).hex()][0] == 1


@pytest.mark.parametrize("writes", [0, 1, 2, None])
def test_damaged_rows_are_reported_and_repaired(spark, monkeypatch, old_dump, writes):
    """Rows lost, added, changed (one to null) and repeated, also in another bucket."""
    whole = fresh(spark, *old_dump)
    store = fresh(spark)
    blocks, tx, ledger = (whole.read(name) for name in TABLES)
    is_hash = {n: F.col("transaction_hash") == F.lit(h32(n)) for n in range(1, 8)}
    store.append("blocks", blocks.where("block_number != 2").withColumn(
        "author", F.when(F.col("block_number") != 3, F.col("author"))))
    store.append("tx", tx.where(~is_hash[3]).unionByName(tx.where(is_hash[1]).withColumn("block_number", F.lit(8).cast("bigint")))
                 .unionByName(tx.where(is_hash[2]).withColumn("transaction_hash", F.lit(h32(77)))))
    store.append("address_tx", ledger.where("block_number != 8").unionByName(ledger.where("block_number = 1")))
    load.write_checkpoint(store, 8)
    untouched = {f for f in store.read("tx").where("block_number = 5").inputFiles() if "block_bucket=2" in f}
    if writes is not None:
        with monkeypatch.context() as patch:
            stop_at_write(patch, store, writes)
            with pytest.raises(Stopped):
                repair.repair_serving_tables(store, *old_dump)
    found = {tuple(r) for r in repair.repair_serving_tables(store, *old_dump).collect()}
    faults = [{("blocks", 2, "missing", 1), ("blocks", 3, "changed", 1)},
              {("tx", 3, "missing", 1), ("tx", 1, "changed", 1), ("tx", 1, "repeated", 1), ("tx", 2, "surplus", 1)},
              {("address_tx", 8, "missing", 4), ("address_tx", 1, "repeated", 2)}]
    assert found == set().union(*faults[writes or 0:])
    assert contents(store) == contents(whole) and store.read("blocks").where("author is null").isEmpty()
    assert untouched and untouched <= set(store.read("tx").inputFiles())
    assert repair.repair_serving_tables(store, *old_dump).isEmpty()
