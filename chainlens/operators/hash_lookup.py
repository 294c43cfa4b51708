"""A stored lookup from transaction hashes to their positions.

A hash may reappear in any later block, so a load has to know whether a hash is stored
already. Without the lookup it reads the hash column of all stored transactions. The
lookup is partitioned by the first bits of the hash: a load reads only the parts that its
hashes fall into, and adds to these.

A load brings the lookup up to date before it sets the checkpoint. So the lookup is
complete up to the checkpoint, whatever load was stopped; for later blocks, which an
interrupted load may have stored in part, the transactions themselves are asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.hexid import to_hex
from chainlens.sources.sizes import broadcast_if_small
from chainlens.sources.store import ServingStore

LOOKUP = "tx_positions"
PART = "hash_part"
#: Parts, a power of two up to 256.
PARTS = 64
SCHEMA = f"transaction_hash binary, block_number bigint, transaction_index bigint, {PART} int"


def part_of(transaction_hash: Column) -> Column:
    first_byte = F.conv(F.hex(F.substring(transaction_hash, 1, 1)), 16, 10).cast("int")
    return F.floor(first_byte * PARTS / 256).cast("int")


def ledger_positions_above(store: ServingStore, after: int) -> DataFrame:
    """(transaction_hash, block_number, transaction_index) of all ledger entries above a block."""
    sent = store.read_above("address_tx", after).where("direction = 0")
    return sent.select("transaction_hash", "block_number", "transaction_index").distinct()


def _stored_lookup(store: ServingStore) -> DataFrame:
    return store.spark.read.schema(SCHEMA).parquet(store.path(LOOKUP))


def _write(store: ServingStore, positions: DataFrame, mode: str) -> None:
    (positions.withColumn(PART, part_of(F.col("transaction_hash"))).repartition(PART)
     .sortWithinPartitions(PART, "transaction_hash").write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(store.path(LOOKUP)))


def build_hash_lookup(store: ServingStore) -> None:
    """Create the lookup from the stored ledger. Loads keep it current from then on."""
    _write(store, ledger_positions_above(store, -1), "overwrite")


def parts_of(hashes: DataFrame) -> list[int]:
    """The parts, PARTS at most, that some hashes fall into."""
    return [r[0] for r in hashes.select(part_of(F.col("transaction_hash"))).distinct().collect()]


def known_hashes(store: ServingStore, hashes: DataFrame, checkpoint: int) -> DataFrame:
    """Those of ``hashes`` that ``tx`` holds, while all blocks up to ``checkpoint`` are loaded."""
    wanted = broadcast_if_small(hashes.select("transaction_hash").distinct())
    settled = _stored_lookup(store).where(F.col(PART).isin(parts_of(hashes)) & (F.col("block_number") <= checkpoint))
    begun = store.read_above("tx", checkpoint)
    return (settled.select("transaction_hash").join(wanted, "transaction_hash", "left_semi")
            .union(begun.select("transaction_hash").join(wanted, "transaction_hash", "left_semi")))


def update_hash_lookup(store: ServingStore, after: int) -> None:
    """Add the positions of ledger rows above block ``after`` that the lookup lacks."""
    listed = _stored_lookup(store).where(F.col("block_number") > after)
    keys = ["transaction_hash", "block_number", "transaction_index"]
    _write(store, ledger_positions_above(store, after).join(listed.select(*keys), keys, "left_anti"), "append")


def replace_positions(store: ServingStore, blocks: DataFrame, positions: DataFrame) -> None:
    """Drop all positions in ``blocks`` and add ``positions``; only parts that change are
    rewritten, from a staged copy."""
    numbers = broadcast_if_small(blocks.select("block_number"))
    gone = _stored_lookup(store).join(numbers, "block_number", "left_semi")
    parts = sorted({*parts_of(gone), *parts_of(positions)})
    kept = _stored_lookup(store).where(F.col(PART).isin(parts)).join(numbers, "block_number", "left_anti")
    keys = ["transaction_hash", "block_number", "transaction_index"]
    # A null position keeps a part that loses all its rows from staying as it was.
    marks = store.spark.range(PARTS).where(F.col("id").isin(parts)).select(F.col("id").cast("int").alias(PART))
    rows = (kept.select(*keys, PART).union(positions.select(*keys, part_of(F.col("transaction_hash"))))
            .unionByName(marks, allowMissingColumns=True))
    staged = store.path(f"_staging/{LOOKUP}")
    rows.repartition(PART).sortWithinPartitions(PART, "transaction_hash").write.mode("overwrite").parquet(staged)
    (store.spark.read.schema(SCHEMA).parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(store.path(LOOKUP)))


def hash_positions(store: ServingStore) -> DataFrame:
    """For each hash the number of its positions, the lowest, which ``tx`` keeps, and the
    next one, where the transaction stands if the block of the first is replaced."""
    rows = _stored_lookup(store).where("block_number is not null").select(
        "transaction_hash", F.struct("block_number", "transaction_index").alias("at"))
    first = rows.groupBy("transaction_hash").agg(F.count(F.lit(1)).alias("positions"), F.min("at").alias("first"))
    again = first.where("positions > 1").select("transaction_hash", "first")
    following = (rows.join(again, "transaction_hash").where("at > first").groupBy("transaction_hash")
                 .agg(F.min("at").alias("next")))
    return first.join(following, "transaction_hash", "left").select(
        to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"), "first.block_number", "first.transaction_index",
        "positions", F.col("next.block_number").alias("next_block"), F.col("next.transaction_index").alias("next_index"))
