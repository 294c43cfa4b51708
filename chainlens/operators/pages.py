"""The serving rules for the few rows that a page shows.

``serving_views`` decides for every transaction of a dump whether ``tx`` keeps it, which
takes a shuffle of all of them. A page needs few rows. They are picked first, and only
their hashes are looked up: a row is served if its hash has no lower position. The dump is
scanned for these hashes, but only rows that have them leave the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators.conform import conform_blocks, conform_transactions
from chainlens.operators.ledger import address_ledger, enrich_transactions
from chainlens.operators.serving import distinct_blocks, distinct_positions, ledger_positions
from chainlens.sources.dumps import in_block_range
from chainlens.sources.scratch import stored
from chainlens.sources.sizes import broadcast_if_small


def _blocks_of(raw_blocks: DataFrame, rows: DataFrame) -> DataFrame:
    """The blocks that some rows belong to."""
    numbers = broadcast_if_small(rows.select("block_number").distinct())
    return distinct_blocks(conform_blocks(in_block_range(raw_blocks, 1).join(numbers, "block_number", "left_semi")))


def served_among(candidates: DataFrame, raw_blocks: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """The rows of ``tx`` at the positions of some raw transactions."""
    chosen = stored(distinct_positions(conform_transactions(in_block_range(candidates, 1))), "candidates")
    hashes = broadcast_if_small(chosen.select("transaction_hash").distinct())
    seen = stored(in_block_range(raw_transactions, 1).select("transaction_hash", "block_number", "transaction_index")
                  .join(hashes, "transaction_hash", "left_semi"), "positions")
    blocks = stored(_blocks_of(raw_blocks, seen), "blocks")
    first = (seen.join(broadcast_if_small(blocks.select("block_number")), "block_number", "left_semi")
             .select("transaction_hash", F.col("block_number").cast("bigint").alias("block_number"),
                     F.col("transaction_index").cast("bigint").alias("transaction_index"))
             .groupBy("transaction_hash").agg(F.min(F.struct("block_number", "transaction_index")).alias("first")))
    return (enrich_transactions(chosen, blocks).join(broadcast_if_small(first), "transaction_hash")
            .where("struct(block_number, transaction_index) = first").drop("first"))


def latest_served(raw_blocks: DataFrame, raw_transactions: DataFrame, k: int) -> DataFrame:
    """The last rows of ``tx`` in chain order, ``k`` of them or a few more."""
    count = 2 * k
    while True:
        last = raw_transactions.orderBy(F.desc("block_number"), F.desc("transaction_index")).limit(count)
        last = stored(last, "latest")
        served = stored(served_among(last, raw_blocks, raw_transactions), "latest-served")
        if served.count() >= k or last.count() < count:
            return served
        count *= 4  # copies, missing blocks and repeated hashes took too many places


def served_in_blocks(numbers: DataFrame, raw_blocks: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """The rows of ``tx`` in some blocks."""
    wanted = broadcast_if_small(numbers.select("block_number"))
    return served_among(raw_transactions.join(wanted, "block_number", "left_semi"), raw_blocks, raw_transactions)


def ledger_of_address(address: bytes | None, raw_blocks: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """The ledger rows of one address."""
    key = F.lit(address).cast("binary")
    own = in_block_range(raw_transactions, 1).where((F.col("from_address") == key) | (F.col("to_address") == key))
    enriched = enrich_transactions(conform_transactions(own), distinct_blocks(conform_blocks(in_block_range(raw_blocks, 1))))
    return address_ledger(ledger_positions(enriched)).where(F.col("address") == key)
