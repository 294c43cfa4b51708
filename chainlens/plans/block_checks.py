"""Whole-chain checks and fee statistics by block, transaction type and contract method."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.duckdb_sql import hex_of as _hex
from chainlens.functions.hexid import to_hex
from chainlens.operators.running import running_totals, with_previous
from chainlens.operators.serving import SERVED_TABLES_SQL
from chainlens.plans.fees import fee_wei

#: Block numbers that are sorted in one task.
CHUNK_BLOCKS = 10_000


def block_time_gaps(blocks: DataFrame, chunk_blocks: int = CHUNK_BLOCKS) -> DataFrame:
    """Seconds and missing numbers between each block and the one before it, with the rank
    of the gap in the whole table. Blocks are sorted by ranges of numbers; only one row
    for each range, and one for each range and length of gap, meet in a single task."""
    rows = blocks.select("block_number", "timestamp", F.floor(F.col("block_number") / chunk_blocks).alias("chunk"))
    rows = with_previous(rows, "chunk", "block_number", {"previous_block": "block_number", "previous_time": "timestamp"})
    gaps = rows.where("previous_block is not null").withColumn("gap_seconds", F.col("timestamp") - F.col("previous_time"))
    ranked = running_totals(gaps.where("gap_seconds is not null"), [], {"gap_seconds": False, "chunk": True},
                            ["block_number"], {"gap_rank": F.lit(1).cast("bigint")})
    columns = ["block_number", "previous_block", (F.col("block_number") - F.col("previous_block") - 1).alias("missing_blocks"),
               "gap_seconds"]
    return (ranked.select(*columns, "gap_rank").union(
        gaps.where("gap_seconds is null").select(*columns, F.lit(None).cast("bigint").alias("gap_rank"))))


def block_gas_reconciliation(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Each block's declared gas beside the gas of its stored transactions."""
    sums = tx.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("gas_used").cast("decimal(28,0)")).alias("gas"),
        F.count_if(F.col("gas_used").isNull()).alias("unread"))
    tx_gas = F.coalesce("gas", F.lit(0)).cast("decimal(38,0)")
    status = (F.when(F.col("gas_used").isNull() | (F.coalesce("unread", F.lit(0)) > 0), F.lit("unknown"))
              .when(tx_gas == F.col("gas_used"), F.lit("complete"))
              .when(tx_gas < F.col("gas_used"), F.lit("missing")).otherwise(F.lit("excess")))
    return (blocks.select("block_number", "gas_used").join(sums, "block_number", "left")
            .select("block_number", F.coalesce("n", F.lit(0)).cast("bigint").alias("tx_count"),
                    F.col("gas_used").alias("block_gas"), tx_gas.alias("tx_gas"), status.alias("status")))


def gas_price_by_type(tx: DataFrame) -> DataFrame:
    """Mean gas price and number of transactions by hour and transaction type."""
    total = F.sum(F.col("gas_price").cast("decimal(28,0)")).cast("double")
    return (tx.where("block_timestamp is not null")
            .groupBy((F.col("block_timestamp") - F.pmod("block_timestamp", F.lit(3600))).alias("bucket_ts"), "transaction_type")
            .agg((total / F.count("gas_price") / 1e9).alias("avg_gas_price_gwei"), F.count(F.lit(1)).alias("tx_count")))


def contract_method_usage(tx: DataFrame) -> DataFrame:
    """Calls, callers, failures, gas and fees by called address and method.

    Callers are counted exactly: transactions are first summed by caller, which spreads a
    busy contract over many tasks.
    """
    def total(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,0)")

    calls = tx.where(F.col("to_address").isNotNull() & (F.length("input") >= 4)).select(
        F.col("to_address").alias("contract"), F.substring("input", 1, 4).alias("method"), "from_address", "success",
        F.col("gas_used").cast("decimal(28,0)").alias("gas_used"), fee_wei().alias("fee"))
    by_caller = calls.groupBy("contract", "method", "from_address").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(~F.col("success")).alias("failed"),
        total("gas_used").alias("gas_used"), F.count("fee").alias("paid"), F.try_sum("fee").alias("fee"))
    fee = F.when(F.sum("paid") == 0, F.lit(0)).when(F.count_if((F.col("paid") > 0) & F.col("fee").isNull()) == 0, F.try_sum("fee"))
    return by_caller.groupBy("contract", "method").agg(
        F.sum("calls").alias("calls"), F.count(F.lit(1)).alias("callers"), F.sum("failed").alias("failed"),
        F.try_sum("gas_used").cast("decimal(38,0)").alias("gas_used"), fee.cast("decimal(38,0)").alias("fee_wei")).select(
        to_hex(F.col("contract")).alias("contract_hex"), to_hex(F.col("method")).alias("method_hex"),
        "calls", "callers", "failed", "gas_used", "fee_wei")


def priority_fee_history(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Percentiles of the priority fee in every block, weighted by gas: the fee at which
    10, 50 and 90 per cent of the block's gas were paid for less or as much.

    Transactions of equal fee are summed first. A block's gas limit bounds the window."""
    priced = (tx.where("gas_price is not null and gas_used is not null").groupBy("block_number", "gas_price")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("gas_used").cast("decimal(28,0)")).alias("gas")))
    levels = F.array_sort(F.collect_list(F.struct("gas_price", "gas")))
    of_block = priced.groupBy("block_number").agg(F.sum("n").alias("n"), F.sum("gas").alias("total"), levels.alias("levels"))
    zero = F.lit(0).cast("decimal(38,0)")

    def paid_by(percent: int):
        state = F.struct(zero.alias("gas"), F.lit(None).cast("bigint").alias("price"))
        found = F.aggregate("levels", state, lambda s, level: F.struct(
            (s["gas"] + level["gas"]).cast("decimal(38,0)").alias("gas"),
            F.coalesce(s["price"], F.when((s["gas"] + level["gas"]) * 100 >= F.col("total") * percent, level["gas_price"])).alias("price")))
        return (found["price"] - F.col("base_fee_per_gas")).alias(f"tip_p{percent}_wei")

    return (blocks.select("block_number", "base_fee_per_gas").join(of_block, "block_number", "left")
            .select("block_number", F.col("base_fee_per_gas").alias("base_fee_wei"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("priced_tx"), paid_by(10), paid_by(50), paid_by(90)))


# Expected-result statements (DuckDB over the raw dump views, after the serving rules).
BLOCK_TIME_GAPS_SQL = SERVED_TABLES_SQL + """
, pairs AS (SELECT block_number, lag(block_number) OVER w AS previous_block,
                   "timestamp" - lag("timestamp") OVER w AS gap_seconds FROM blocks WINDOW w AS (ORDER BY block_number))
SELECT block_number, previous_block, block_number - previous_block - 1 AS missing_blocks, gap_seconds,
       CASE WHEN gap_seconds IS NOT NULL
            THEN row_number() OVER (ORDER BY gap_seconds DESC NULLS LAST, block_number) END AS gap_rank
FROM pairs WHERE previous_block IS NOT NULL
"""

BLOCK_GAS_RECONCILIATION_SQL = SERVED_TABLES_SQL + """
, sums AS (SELECT b.block_number, count(t.block_number) AS tx_count, any_value(b.gas_used) AS block_gas,
                  CAST(coalesce(sum(t.gas_used), 0) AS DECIMAL(38,0)) AS tx_gas,
                  bool_or(t.block_number IS NOT NULL AND t.gas_used IS NULL) AS unread
           FROM blocks b LEFT JOIN tx t ON t.block_number = b.block_number GROUP BY b.block_number)
SELECT block_number, tx_count, block_gas, tx_gas,
       CASE WHEN block_gas IS NULL OR unread THEN 'unknown' WHEN tx_gas = block_gas THEN 'complete'
            WHEN tx_gas < block_gas THEN 'missing' ELSE 'excess' END AS status
FROM sums
"""

GAS_PRICE_BY_TYPE_SQL = SERVED_TABLES_SQL + """
SELECT block_timestamp - block_timestamp % 3600 AS bucket_ts, transaction_type,
       CAST(sum(gas_price) AS DOUBLE) / count(gas_price) / 1e9 AS avg_gas_price_gwei, count(*) AS tx_count
FROM tx WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
"""

CONTRACT_METHOD_USAGE_SQL = SERVED_TABLES_SQL + f"""
SELECT {_hex("to_address")} AS contract_hex, substr({_hex("input")}, 1, 8) AS method_hex, count(*) AS calls,
       count(DISTINCT from_address) AS callers, count(*) FILTER (WHERE NOT success) AS failed,
       CAST(coalesce(sum(gas_used), 0) AS DECIMAL(38,0)) AS gas_used,
       CAST(coalesce(sum(CAST(gas_price AS HUGEINT) * gas_used), 0) AS DECIMAL(38,0)) AS fee_wei
FROM tx WHERE to_address IS NOT NULL AND octet_length("input") >= 4 GROUP BY 1, 2
"""

PRIORITY_FEE_HISTORY_SQL = SERVED_TABLES_SQL + """
, priced AS (SELECT t.block_number, t.gas_price - b.base_fee_per_gas AS tip,
                    sum(t.gas_used) OVER (PARTITION BY t.block_number ORDER BY t.gas_price, t.transaction_index
                                          ROWS UNBOUNDED PRECEDING) AS running,
                    sum(t.gas_used) OVER (PARTITION BY t.block_number) AS total
             FROM tx t JOIN blocks b ON b.block_number = t.block_number
             WHERE t.gas_price IS NOT NULL AND t.gas_used IS NOT NULL)
SELECT b.block_number, any_value(b.base_fee_per_gas) AS base_fee_wei, count(p.block_number) AS priced_tx,
       min(tip) FILTER (WHERE running * 100 >= total * 10) AS tip_p10_wei,
       min(tip) FILTER (WHERE running * 100 >= total * 50) AS tip_p50_wei,
       min(tip) FILTER (WHERE running * 100 >= total * 90) AS tip_p90_wei
FROM blocks b LEFT JOIN priced p ON p.block_number = b.block_number GROUP BY b.block_number
"""
