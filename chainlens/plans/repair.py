"""Repairs below the load checkpoint: reorganised blocks, transactions that came late, and
rows that were lost or damaged.

All find out by comparison with a new dump what has to change, so a run that was stopped
is repeated from the start and finds what is left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators.conform import conform_blocks, conform_transactions
from chainlens.operators.hash_lookup import LOOKUP, build_hash_lookup, replace_positions, update_hash_lookup
from chainlens.operators.ledger import address_ledger, enrich_transactions
from chainlens.operators.merge import (insert_new_ledger_rows, insert_new_transactions, touched_buckets, upsert_blocks)
from chainlens.operators.serving import distinct_blocks, first_position_per_hash, ledger_positions, views_to_store
from chainlens.plans.load import read_checkpoint
from chainlens.sources.dumps import in_block_range
from chainlens.sources.scratch import stored
from chainlens.sources.sizes import broadcast_if_small
from chainlens.sources.store import ServingStore, empty_schema

POSITION = ["block_number", "transaction_index"]
KEYS = {"blocks": ["block_number"], "tx": ["transaction_hash"], "address_tx": schemas.LEDGER_KEY}


def _in_blocks(df: DataFrame, numbers: DataFrame) -> DataFrame:
    """Rows of the given blocks. The range of their numbers reaches the scan, which skips
    the rest of the dump."""
    lo, hi = numbers.agg(F.min("block_number"), F.max("block_number")).first()
    if lo is None:
        return df.where(F.lit(False))
    return in_block_range(df, lo, hi).join(broadcast_if_small(numbers), "block_number", "left_semi").select(*df.columns)


def reorganised_blocks(store: ServingStore, blocks: DataFrame) -> DataFrame:
    """Numbers of the stored blocks that have another hash in ``blocks``."""
    now = blocks.select("block_number", F.col("block_hash").alias("new_hash"))
    return (store.read("blocks").select("block_number", "block_hash").join(now, "block_number")
            .where("block_hash != new_hash").select("block_number"))


def replace_reorganised_blocks(store: ServingStore, raw_blocks: DataFrame, raw_transactions: DataFrame) -> int:
    """Replace every loaded block whose hash differs in the new dump, with its transactions
    and ledger rows; the number of such blocks.

    A hash may stand at several positions, and ``tx`` keeps the lowest. So each hash of a
    replaced block, old or new, is placed anew: a later position takes over where the first
    is gone, and gives way where there is a new lower one. Blocks are written last. Until
    then they show what is to be replaced, and the ledger, written after ``tx``, which
    hashes stood there.
    """
    upto = read_checkpoint(store)
    blocks = distinct_blocks(conform_blocks(in_block_range(raw_blocks, 1, upto)))
    changed = stored(reorganised_blocks(store, blocks), "reorganised")
    count = changed.count()
    if not count:
        return 0
    numbers = broadcast_if_small(changed)
    buckets = touched_buckets(store, changed)
    enriched = stored(enrich_transactions(conform_transactions(_in_blocks(raw_transactions, changed)), blocks), "replacements")
    sent = store.read("address_tx").where("direction = 0")
    old = store.read_buckets("address_tx", buckets).where("direction = 0").join(numbers, "block_number", "left_semi")
    hashes = stored(old.select("transaction_hash").union(enriched.select("transaction_hash")).distinct(), "placed-anew")
    wanted = broadcast_if_small(hashes)

    elsewhere = stored(sent.join(wanted, "transaction_hash", "left_semi").join(numbers, "block_number", "left_anti")
                       .select(*POSITION).distinct(), "elsewhere")
    again = _in_blocks(raw_transactions, elsewhere.select("block_number").distinct())
    again = enrich_transactions(conform_transactions(again), blocks).join(broadcast_if_small(elsewhere), POSITION, "left_semi")
    placed = stored(first_position_per_hash(enriched.unionByName(again.select(*enriched.columns))), "placed")
    moved_from = touched_buckets(store, store.read("tx").select("transaction_hash", "block_number")
                                 .join(wanted, "transaction_hash", "left_semi"))
    tx_buckets = sorted({*buckets, *moved_from, *touched_buckets(store, placed)})
    kept = (store.read_buckets("tx", tx_buckets).join(numbers, "block_number", "left_anti")
            .join(wanted, "transaction_hash", "left_anti"))
    columns = schemas.SERVED_TX_COLUMNS
    store.replace_buckets("tx", kept.select(*columns).unionByName(placed.select(*columns)), tx_buckets)

    ledger = address_ledger(ledger_positions(enriched))
    kept = store.read_buckets("address_tx", buckets).join(numbers, "block_number", "left_anti")
    store.replace_buckets("address_tx", kept.select(*schemas.LEDGER_COLUMNS).unionByName(ledger), buckets)
    if store.exists(LOOKUP):
        replace_positions(store, changed, enriched.select("transaction_hash", *POSITION).distinct())
    upsert_blocks(store, blocks.join(numbers, "block_number", "left_semi"), buckets)
    return count


def incomplete_buckets(store: ServingStore, raw_blocks: DataFrame, raw_transactions: DataFrame, upto: int) -> list[int]:
    """Buckets up to a block in which the ledger has other positions than the dump.

    Each side is reduced to a count and a sum of hashes for each bucket; only the dump's
    positions, which may be repeated, are shuffled for it."""
    def digests(positions: DataFrame, name: str) -> DataFrame:
        return positions.groupBy(store.bucket_of(F.col("block_number")).alias("bucket")).agg(
            F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*POSITION).cast("decimal(20,0)"))).alias(name))

    present = in_block_range(raw_blocks, 1, upto).select("block_number").distinct()
    offered = (in_block_range(raw_transactions, 1, upto)
               .select(F.col("block_number").cast("bigint").alias("block_number"),
                       F.col("transaction_index").cast("bigint").alias("transaction_index"))
               .join(broadcast_if_small(present), "block_number", "left_semi").distinct())
    held = store.read("address_tx").where("direction = 0").select(*POSITION)
    both = digests(offered, "offered").join(digests(held, "held"), "bucket", "left")
    return sorted(r[0] for r in both.where("held is null or offered != held").select("bucket").collect())


def load_late_transactions(store: ServingStore, raw_blocks: DataFrame, raw_transactions: DataFrame) -> list[int]:
    """Add transactions and ledger rows that the store lacks in blocks below its checkpoint;
    the buckets that were incomplete. Stored rows and the checkpoint stay as they are."""
    upto = read_checkpoint(store)
    buckets = incomplete_buckets(store, raw_blocks, raw_transactions, upto)
    if not buckets:
        return []
    lo, hi = buckets[0] * store.bucket_width, (buckets[-1] + 1) * store.bucket_width - 1

    def of_buckets(df: DataFrame) -> DataFrame:
        return in_block_range(df, lo, hi).where(store.bucket_of(F.col("block_number")).isin(buckets))

    late = views_to_store(of_buckets(raw_blocks), of_buckets(raw_transactions), after=0, upto=upto)
    # The ledger comes last: while it lacks rows, a stopped run is seen and repeated.
    insert_new_transactions(store, late.tx, buckets)
    insert_new_ledger_rows(store, late.address_tx, buckets)
    if store.exists(LOOKUP):
        update_hash_lookup(store, lo - 1)
    return buckets


def table_faults(name: str, expected: DataFrame, held: DataFrame) -> DataFrame:
    """Keys of a serving table whose stored rows are not the expected ones: the key, its
    ``problems``, the block it is reported for and the one it belongs to, if any.

    Rows are compared by a hash of all their columns, in one shuffle of narrow rows."""
    columns = empty_schema(name).names
    digest = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))

    def side(rows: DataFrame, due: bool) -> DataFrame:
        return rows.select(F.struct(*KEYS[name]).alias("key"), F.col("block_number").alias("block"),
                           digest.alias("digest"), F.lit(due).alias("due"))

    due, there = F.count_if("due"), F.count_if(~F.col("due"))
    keys = side(expected, True).union(side(held, False)).groupBy("key").agg(
        F.max(F.when(F.col("due"), F.col("block"))).alias("due_block"), F.min("block").alias("any_block"),
        F.array_compact(F.array(
            F.when(there == 0, "missing"), F.when(due == 0, "surplus"), F.when(there > 1, "repeated"),
            F.when((due > 0) & (there > 0) & (F.min("digest") != F.max("digest")), "changed"))).alias("problems"))
    return keys.where(F.size("problems") > 0).select(
        "key", "problems", "due_block", F.coalesce("due_block", "any_block").alias("block_number"))


def repair_serving_tables(store: ServingStore, raw_blocks: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Make the stored tables, up to the checkpoint, what a backfill of the dump stores; the
    number of keys that were missing, surplus, repeated or changed, by table and block.

    Only buckets with a fault are rewritten. A run that was stopped is repeated, and reports
    what was left to repair.
    """
    upto = read_checkpoint(store)
    views = views_to_store(raw_blocks, raw_transactions, after=0, upto=upto)
    reports = []
    for name in KEYS:
        expected, held = getattr(views, name), store.read(name)
        faults = stored(table_faults(name, expected, held.where(F.col("block_number") <= upto)), f"faults-{name}")
        reports.append(faults.select(F.lit(name).alias("table_name"), "block_number", F.explode("problems").alias("problem")))
        if faults.isEmpty():
            continue
        faulty = broadcast_if_small(faults.select("key.*"))
        buckets = sorted({*touched_buckets(store, held.join(faulty, KEYS[name], "left_semi")),
                          *touched_buckets(store, faults.select(F.col("due_block").alias("block_number")))})
        columns = empty_schema(name).names
        right = expected.where(store.bucket_of(F.col("block_number")).isin(buckets)).select(*columns)
        begun = store.read_buckets(name, buckets).where(F.col("block_number") > upto).select(*columns)
        store.replace_buckets(name, right.unionByName(begun), buckets)
        if name == "address_tx" and store.exists(LOOKUP):
            build_hash_lookup(store)
    found = reports[0].union(reports[1]).union(reports[2])
    return found.groupBy("table_name", "block_number", "problem").agg(F.count(F.lit(1)).alias("row_count"))
