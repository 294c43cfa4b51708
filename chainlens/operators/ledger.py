"""Block-time enrichment and the per-address ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens import schemas


def block_times(blocks: DataFrame) -> DataFrame:
    """(block_number, block_timestamp), one row per block number."""
    return (blocks.select("block_number", F.col("timestamp").alias("block_timestamp"))
            .dropDuplicates(["block_number"]))


def enrich_transactions(transactions: DataFrame, blocks: DataFrame,
                        broadcast_blocks: bool = False) -> DataFrame:
    """Attach each transaction's block time; transactions of absent blocks drop out.

    Repeated block rows do not multiply transactions. ``broadcast_blocks`` is for
    load batches, whose block side is bounded by the batch width.
    """
    times = block_times(blocks)
    if broadcast_blocks:
        times = F.broadcast(times)
    return transactions.join(times, "block_number", "inner").select(
        *schemas.TX_COLUMNS, "block_timestamp")


def address_ledger(enriched: DataFrame) -> DataFrame:
    """One sent row per transaction and one received row per transaction with a
    recipient, each naming the other side as counterparty.

    Built in a single pass: both sides are generated with ``inline`` over a
    two-element array and the received side is kept only where there is a
    recipient, so the enriched input is scanned once.
    """
    sides = F.array(
        F.struct(F.col("from_address").alias("address"), F.lit(0).cast("smallint").alias("direction"),
                 F.col("to_address").alias("counterparty")),
        F.struct(F.col("to_address").alias("address"), F.lit(1).cast("smallint").alias("direction"),
                 F.col("from_address").alias("counterparty")),
    )
    has_recipient = F.col("to_address").isNotNull() & (F.length("to_address") > 0)
    rows = enriched.select(
        "transaction_hash", "block_number", "transaction_index", "value_string", "value_f64",
        "success", "block_timestamp", "chain_id", has_recipient.alias("_has_recipient"),
        F.inline(sides),
    )
    return (rows.where((F.col("direction") == 0) | F.col("_has_recipient"))
            .select(*schemas.LEDGER_COLUMNS))


def ledger_schema() -> T.StructType:
    return T.StructType([
        T.StructField("address", T.BinaryType()),
        T.StructField("transaction_hash", T.BinaryType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("transaction_index", T.LongType()),
        T.StructField("direction", T.ShortType()),
        T.StructField("counterparty", T.BinaryType()),
        T.StructField("value_string", T.StringType()),
        T.StructField("value_f64", T.DoubleType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("block_timestamp", T.LongType()),
        T.StructField("chain_id", T.LongType()),
    ])


# Expected-result statement (DuckDB over the raw dump views).
ENRICH_TRANSACTIONS_SQL = """
SELECT t.transaction_hash, CAST(t.block_number AS BIGINT) AS block_number,
       CAST(t.transaction_index AS BIGINT) AS transaction_index, t.from_address,
       CASE WHEN octet_length(t.to_address) = 0 THEN NULL ELSE t.to_address END AS to_address,
       t.value_string, CAST(t.gas_used AS BIGINT) AS gas_used, CAST(t.gas_price AS BIGINT) AS gas_price,
       t.success, b.block_timestamp
FROM raw_transactions t
JOIN (SELECT DISTINCT ON (block_number) block_number, CAST("timestamp" AS BIGINT) AS block_timestamp
      FROM raw_blocks) b ON t.block_number = b.block_number
"""
