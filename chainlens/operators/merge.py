"""Conflict rules when a batch meets the stored serving tables.

* blocks: a batch row fully replaces the stored row of its block number
  (only the touched buckets are rewritten);
* tx: a batch row is appended only if its hash is stored nowhere (stored rows
  win), and a new hash may not take a stored (block_number, transaction_index);
* address_tx: a batch row is appended only if its five-column key is new.

Every function plans its reads of the store before writing, so each write is
a single Spark job over a fixed file listing and survives task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.hexid import to_hex
from chainlens.operators.hash_lookup import LOOKUP, known_hashes
from chainlens.operators.serving import first_position_per_hash, reduce_repeated
from chainlens.sources.dumps import in_block_range
from chainlens.sources.scratch import stored
from chainlens.sources.sizes import broadcast_if_small
from chainlens.sources.store import ServingStore


class LoadConflict(RuntimeError):
    """A batch would break a key rule of the stored tables."""


def touched_buckets(store: ServingStore, batch: DataFrame) -> list[int]:
    """Bucket ids a batch touches. Bounded by the batch's block span divided by
    the bucket width, so collecting them is small."""
    rows = batch.select(store.bucket_of(F.col("block_number")).alias("b")).distinct().collect()
    return sorted(r["b"] for r in rows if r["b"] is not None)


def buckets_of_range(store: ServingStore, lo: int, hi: int) -> list[int]:
    """Bucket ids covering block numbers lo..hi."""
    return list(range(lo // store.bucket_width, hi // store.bucket_width + 1))


def upsert_blocks(store: ServingStore, batch_blocks: DataFrame,
                  buckets: list[int] | None = None) -> None:
    """Insert blocks, replacing every stored row of the same block number.

    Block numbers that are not stored yet are appended; only the buckets that
    hold a replaced block number are rewritten (a rewind or a changed batch), so
    a plain incremental load never rewrites stored rows.
    """
    batch = batch_blocks.dropDuplicates(["block_number"]).select(*schemas.BLOCK_COLUMNS)
    if not store.exists("blocks"):
        store.append("blocks", batch)
        return
    buckets = buckets if buckets is not None else touched_buckets(store, batch)
    if not buckets:
        return
    stored_numbers = store.read_buckets("blocks", buckets).select("block_number")
    replaced = touched_buckets(store, batch.join(stored_numbers, "block_number", "left_semi"))
    if replaced:
        in_replaced = store.bucket_of(F.col("block_number")).isin(replaced)
        kept = (store.read_buckets("blocks", replaced)
                .join(batch.select("block_number"), "block_number", "left_anti"))
        fresh = batch.where(~in_replaced)
        store.replace_buckets("blocks", kept.select(*schemas.BLOCK_COLUMNS)
                              .unionByName(batch.where(in_replaced)), replaced)
    else:
        fresh = batch
    store.append("blocks", fresh)


def stored_hash_hits(store: ServingStore, batch_hashes: DataFrame) -> DataFrame:
    """Stored hashes that the batch mentions.

    Every stored bucket's hash column is read: a hash can reappear in any later
    block. It is not shuffled for a batch of a few million hashes.
    """
    probe = broadcast_if_small(batch_hashes.select("transaction_hash").distinct())
    return store.read("tx").select("transaction_hash").join(probe, "transaction_hash", "left_semi")


def stored_among(store: ServingStore, hashes: DataFrame, checkpoint: int | None = None) -> DataFrame:
    """Those of ``hashes`` that ``tx`` holds. With the load ``checkpoint`` they are taken from
    the hash lookup, if the store has one."""
    if checkpoint is not None and store.exists(LOOKUP):
        return known_hashes(store, hashes.select("transaction_hash"), checkpoint)
    return stored_hash_hits(store, hashes)


def new_transactions(store: ServingStore, batch_tx: DataFrame, checkpoint: int | None = None) -> DataFrame:
    """Batch transactions whose hash is not stored, one per hash at its lowest position.

    The stored hashes are first narrowed to those the batch mentions (a semi
    join), then the batch anti-joins that small result.
    """
    batch = first_position_per_hash(batch_tx).select(*schemas.SERVED_TX_COLUMNS)
    if not store.exists("tx"):
        return batch
    return batch.join(stored_among(store, batch, checkpoint), "transaction_hash", "left_anti")


def without_hashes(batch: DataFrame, gone: DataFrame) -> DataFrame:
    """The batch without the transactions of some hashes, all of which it has. Only hashes
    are shuffled if few are gone or few are left."""
    gone = stored(gone.select("transaction_hash"), "gone-hashes")
    few = broadcast_if_small(gone)
    if few is not gone:
        return batch.join(few, "transaction_hash", "left_anti")
    left = stored(batch.select("transaction_hash").join(gone, "transaction_hash", "left_anti"), "left-hashes")
    few = broadcast_if_small(left)
    if few is not left:
        return batch.join(few, batch["transaction_hash"].eqNullSafe(few["transaction_hash"]), "left_semi")
    return batch.join(gone, "transaction_hash", "left_anti")


def load_conflicts(store: ServingStore, raw_blocks: DataFrame, raw_transactions: DataFrame, after: int,
                   upto: int | None = None) -> DataFrame:
    """New transaction hashes that a load of blocks after+1 to upto would put where another
    one stands: in ``tx``, or at the same position of the dump (then the lowest hash counts
    as standing there). Empty if the load can go through.

    Positions with two hashes are looked for first, among those that more than one row has.
    Only for them, usually none, it is found out which hashes are new and where they belong.
    """
    columns = ["transaction_hash", "block_number", "transaction_index"]
    present = in_block_range(raw_blocks, after + 1, upto).select("block_number").distinct()
    offered = (in_block_range(raw_transactions, after + 1, upto)
               .select("transaction_hash", *(F.col(c).cast("bigint").alias(c) for c in columns[1:]))
               .join(present, "block_number", "left_semi").select(*columns))
    held = in_block_range(store.read_above("tx", after), after + 1, upto).select(*columns)
    position = columns[1:]
    crowded = stored(reduce_repeated(
        offered.union(held), position,
        lambda rows: rows.groupBy(*position).agg(F.min("transaction_hash").alias("least"), F.max("transaction_hash").alias("most"))
        .where("least < most").select(*position),
        lambda rows: rows.where("false").select(*position)), "crowded-positions")
    if crowded.isEmpty():
        return store.spark.createDataFrame([], "block_number bigint, transaction_index bigint, stored_hash_hex string, "
                                               "offered_hash_hex string")
    crowded = broadcast_if_small(crowded)
    claims = stored(offered.join(crowded, columns[1:], "left_semi").select(*columns).distinct(), "claims")
    hashes = broadcast_if_small(claims.select("transaction_hash").distinct())
    first = first_position_per_hash(offered.join(hashes, "transaction_hash", "left_semi"))
    new = (claims.join(first, columns, "left_semi")
           .join(stored_hash_hits(store, claims), "transaction_hash", "left_anti"))
    standing = held.join(crowded, columns[1:], "left_semi").select(*columns)
    standing = (standing.union(new.join(standing, columns[1:], "left_anti").select(*columns))
                .groupBy(*columns[1:]).agg(F.min("transaction_hash").alias("stored_hash")))
    return (new.join(standing, columns[1:]).where("transaction_hash != stored_hash")
            .select(*columns[1:], to_hex(F.col("stored_hash")).alias("stored_hash_hex"),
                    to_hex(F.col("transaction_hash")).alias("offered_hash_hex")))


def position_clashes(store: ServingStore, new_tx: DataFrame,
                     buckets: list[int] | None = None) -> DataFrame:
    """Positions (block_number, transaction_index) that more than one hash would
    hold: two new hashes of the batch, or a new hash and a stored one. One
    grouped count over the narrow position columns of the batch and of the
    stored rows in the batch's buckets."""
    positions = new_tx.select("block_number", "transaction_index")
    if store.exists("tx"):
        buckets = buckets if buckets is not None else touched_buckets(store, new_tx)
        positions = positions.unionByName(
            store.read_buckets("tx", buckets).select("block_number", "transaction_index"))
    return (positions.groupBy("block_number", "transaction_index").count()
            .where(F.col("count") > 1))


def insert_new_transactions(store: ServingStore, batch_tx: DataFrame, buckets: list[int] | None = None,
                            checkpoint: int | None = None) -> None:
    """Append transactions with unseen hashes; fail when a position would hold two hashes.

    The rows are those of ``new_transactions``, found by their hashes alone, so that whole
    rows are shuffled once, to their files.
    """
    new = reduce_repeated(batch_tx.select(*schemas.SERVED_TX_COLUMNS), ["transaction_hash"], first_position_per_hash)
    if store.exists("tx"):
        new = without_hashes(new, stored_among(store, new, checkpoint))
    if not position_clashes(store, new, buckets).isEmpty():
        raise LoadConflict("a new transaction hash takes an occupied (block_number, transaction_index)")
    store.append("tx", new.select(*schemas.SERVED_TX_COLUMNS))


def new_ledger_rows(store: ServingStore, batch_ledger: DataFrame,
                    buckets: list[int] | None = None, unique: bool = False) -> DataFrame:
    """Batch ledger rows whose key is not stored (anti-join against the batch's
    buckets only, since the key includes block_number). ``unique`` says that no key is
    repeated in the batch."""
    batch = batch_ledger if unique else batch_ledger.dropDuplicates(schemas.LEDGER_KEY)
    batch = batch.select(*schemas.LEDGER_COLUMNS)
    if not store.exists("address_tx"):
        return batch
    buckets = buckets if buckets is not None else touched_buckets(store, batch)
    stored = store.read_buckets("address_tx", buckets).select(*schemas.LEDGER_KEY)
    return batch.join(stored, schemas.LEDGER_KEY, "left_anti")


def insert_new_ledger_rows(store: ServingStore, batch_ledger: DataFrame,
                           buckets: list[int] | None = None) -> None:
    store.append("address_tx", new_ledger_rows(store, batch_ledger, buckets))
