"""The serving rules: which raw rows become stored rows.

* ``blocks``: one row per block number (repeats are copies).
* ``tx``: transactions of existing blocks, one row per ``transaction_hash``,
  taken from its lowest (block_number, transaction_index).
* ``address_tx``: the ledger of every distinct transaction row (by position)
  of an existing block, so a hash seen at two positions has ledger rows for
  both while ``tx`` keeps one.

``serving_views`` applies the rules to a block range of the dumps without
writing anything; the load jobs write exactly these DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators.conform import conform_blocks, conform_transactions
from chainlens.operators.ledger import address_ledger, block_times, enrich_transactions
from chainlens.sources.dumps import in_block_range
from chainlens.sources.scratch import stored
from chainlens.sources.sizes import broadcast_if_small


@dataclass
class ServingViews:
    blocks: DataFrame
    tx: DataFrame
    address_tx: DataFrame


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.dropDuplicates(["block_number"])


def distinct_positions(transactions: DataFrame) -> DataFrame:
    """One row per (block_number, transaction_index); rows sharing a position are copies."""
    return transactions.dropDuplicates(["block_number", "transaction_index"])


def first_position_per_hash(transactions: DataFrame) -> DataFrame:
    """Keep each hash at its lowest (block_number, transaction_index).

    A row-number-equals-one filter, which Spark plans with a map-side
    ``WindowGroupLimit``: each task keeps one row per hash before the shuffle,
    so repeated rows (however many copies) never crowd one task.
    """
    w = Window.partitionBy("transaction_hash").orderBy("block_number", "transaction_index")
    return (transactions.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def reduce_repeated(rows: DataFrame, key: list[str], reduce: Callable[[DataFrame], DataFrame],
                    single: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``reduce`` applied to the rows that share their key with another row, ``single`` to
    all others. ``reduce`` must do the same as ``single`` for a row that is alone. Rows with
    a null in their key count as alone.

    Only 64-bit hashes of the keys are shuffled to find these rows, and sent to all rows. A
    row whose hash is that of another key goes through ``reduce`` without harm. If repeated
    rows are few, no other row is shuffled for ``reduce``; if they are many, all rows go
    through it.
    """
    hashed = F.when(F.expr(" and ".join(f"{c} is not null" for c in key)), F.xxhash64(*key))
    again = stored(rows.select(hashed.alias("_key")).where("_key is not null").groupBy("_key")
                   .agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_key"), "repeated")
    few = broadcast_if_small(again)
    if few is again:
        return reduce(rows)
    return single(rows.join(few, hashed == few["_key"], "left_anti")).unionByName(
        reduce(rows.join(few, hashed == few["_key"], "left_semi")))


# Columns of a transaction that its ledger rows carry.
LEDGER_INPUT_COLUMNS = ["transaction_hash", "block_number", "transaction_index", "from_address",
                        "to_address", "value_string", "value_f64", "success", "block_timestamp",
                        "chain_id"]


def ledger_positions(enriched: DataFrame) -> DataFrame:
    """One row per distinct transaction position, with the columns the ledger
    needs. Copies are identical, so this is a ``distinct`` over those columns: a
    hash aggregate that collapses copies map-side before its shuffle."""
    return enriched.select(*LEDGER_INPUT_COLUMNS).distinct()


def serving_views(raw_blocks: DataFrame, raw_transactions: DataFrame,
                  after: int = 0, upto: int | None = None,
                  broadcast_blocks: bool = False) -> ServingViews:
    """Serving tables for block numbers in (after, upto] of the dumps.

    ``after`` is the load checkpoint: block numbers at or below it are not
    loaded (a checkpoint of 0 skips block 0). ``tx`` and the ledger are planned
    separately (they are written by separate jobs): one shuffle on the hash for
    ``tx``, one on the distinct positions for the ledger, each after map-side
    reduction of repeated rows.
    """
    blocks = distinct_blocks(conform_blocks(in_block_range(raw_blocks, after + 1, upto)))
    txs = conform_transactions(in_block_range(raw_transactions, after + 1, upto))
    enriched = enrich_transactions(txs, blocks, broadcast_blocks)
    return ServingViews(blocks=blocks, tx=first_position_per_hash(enriched),
                        address_tx=address_ledger(ledger_positions(enriched)))


def offered_transactions(raw_blocks: DataFrame, raw_transactions: DataFrame, after: int, upto: int | None) -> DataFrame:
    """All transactions of existing blocks in (after, upto], repeats included, with their
    block time. The blocks' times are sent to the transactions unless there are too many."""
    times = stored(block_times(conform_blocks(in_block_range(raw_blocks, after + 1, upto))), "block-times")
    transactions = conform_transactions(in_block_range(raw_transactions, after + 1, upto))
    return transactions.join(broadcast_if_small(times), "block_number").select(*schemas.SERVED_TX_COLUMNS)


def served_ledger(offered: DataFrame) -> DataFrame:
    """The ledger of ``offered_transactions``, one row for each key."""
    return reduce_repeated(
        offered.select(*LEDGER_INPUT_COLUMNS), ["block_number", "transaction_index"],
        lambda rows: address_ledger(ledger_positions(rows)).dropDuplicates(schemas.LEDGER_KEY), address_ledger)


def views_to_store(raw_blocks: DataFrame, raw_transactions: DataFrame, after: int, upto: int | None) -> ServingViews:
    """The rows of ``serving_views``, for writing or comparing all of them: repeats and block
    times are looked up first, so that whole rows are not shuffled for the rules."""
    offered = offered_transactions(raw_blocks, raw_transactions, after, upto)
    return ServingViews(blocks=distinct_blocks(conform_blocks(in_block_range(raw_blocks, after + 1, upto))),
                        tx=reduce_repeated(offered, ["transaction_hash"], first_position_per_hash),
                        address_tx=served_ledger(offered))


def served_from_dumps(spark, dump_dir: str, after: int = 0) -> ServingViews:
    """Serving views of a whole dump directory, as a backfill from ``after`` stores them."""
    from chainlens.sources.dumps import RAW_BLOCKS, RAW_TRANSACTIONS, read_table

    return serving_views(read_table(spark, dump_dir, RAW_BLOCKS),
                         read_table(spark, dump_dir, RAW_TRANSACTIONS), after=after)


# DuckDB SQL stating the serving rules over the raw dump views ``raw_blocks`` and
# ``raw_transactions``: a WITH prefix defining ``blocks``, ``positions`` (the
# distinct transaction rows of existing blocks, with their block time), ``tx`` and
# ``address_tx``. Used as the expected-result statement of what the load stores.
SERVED_TABLES_SQL = """
WITH blocks AS (
  SELECT DISTINCT ON (block_number)
    CAST(block_number AS BIGINT) AS block_number, block_hash, author,
    CAST(gas_used AS BIGINT) AS gas_used, extra_data, CAST("timestamp" AS BIGINT) AS "timestamp",
    CAST(base_fee_per_gas AS BIGINT) AS base_fee_per_gas, CAST(chain_id AS BIGINT) AS chain_id
  FROM raw_blocks WHERE block_number >= 1
),
positions AS (
  SELECT DISTINCT ON (t.block_number, t.transaction_index)
    t.transaction_hash, CAST(t.block_number AS BIGINT) AS block_number,
    CAST(t.transaction_index AS BIGINT) AS transaction_index, CAST(t.nonce AS BIGINT) AS nonce,
    t.from_address,
    CASE WHEN octet_length(t.to_address) = 0 THEN NULL ELSE t.to_address END AS to_address,
    t.value_string, t.value_f64, t.input, CAST(t.gas_limit AS BIGINT) AS gas_limit,
    CAST(t.gas_used AS BIGINT) AS gas_used, CAST(t.gas_price AS BIGINT) AS gas_price,
    CAST(t.transaction_type AS BIGINT) AS transaction_type,
    CAST(t.max_priority_fee_per_gas AS BIGINT) AS max_priority_fee_per_gas,
    CAST(t.max_fee_per_gas AS BIGINT) AS max_fee_per_gas, t.success,
    CAST(t.n_input_bytes AS BIGINT) AS n_input_bytes,
    CAST(t.n_input_zero_bytes AS BIGINT) AS n_input_zero_bytes,
    CAST(t.n_input_nonzero_bytes AS BIGINT) AS n_input_nonzero_bytes,
    CAST(t.chain_id AS BIGINT) AS chain_id, b."timestamp" AS block_timestamp
  FROM raw_transactions t JOIN blocks b ON t.block_number = b.block_number
),
tx AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_hash
                                 ORDER BY block_number, transaction_index) AS _rank
    FROM positions) WHERE _rank = 1
),
address_tx AS (
  SELECT from_address AS address, transaction_hash, block_number, transaction_index,
         CAST(0 AS SMALLINT) AS direction, to_address AS counterparty, value_string, value_f64,
         success, block_timestamp, chain_id
  FROM positions
  UNION ALL
  SELECT to_address, transaction_hash, block_number, transaction_index, CAST(1 AS SMALLINT),
         from_address, value_string, value_f64, success, block_timestamp, chain_id
  FROM positions WHERE to_address IS NOT NULL
)
"""

# A load starts above checkpoint 0. Where a whole dump is described, a block 0 counts too.
FROM_BLOCK_0_SQL = SERVED_TABLES_SQL.replace("WHERE block_number >= 1", "WHERE block_number >= 0")

ADDRESS_LEDGER_SQL = FROM_BLOCK_0_SQL + "SELECT * FROM address_tx"
