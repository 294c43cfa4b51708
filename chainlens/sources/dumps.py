"""Raw node dumps: one Parquet table per dump, read with its own schema.

Unsigned source columns arrive as ``bigint`` (u32) or ``decimal(20,0)`` (u64);
``chainlens.operators.conform`` casts them. Block-range reads are plain filters,
so Catalyst pushes them into the Parquet scan (row-group skipping on
``block_number`` statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_BLOCKS = "raw_blocks"
RAW_TRANSACTIONS = "raw_transactions"
INGEST_CHECKPOINTS = "ingest_checkpoints"
SEARCH_REQUESTS = "search_requests"
WEI_HEX_AMOUNTS = "wei_hex_amounts"
from chainlens.functions.duckdb_sql import loader_checkpoint as _ckpt


def table_path(dump_dir: str, name: str) -> str:
    return f"{dump_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, dump_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(dump_dir, name))


def in_block_range(df: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows with lo <= block_number <= hi; either bound may be open (None)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("block_number") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("block_number") <= F.lit(hi))
    return df.where(cond)


def scan_blocks(spark: SparkSession, dump_dir: str, lo: int | None = None,
                hi: int | None = None) -> DataFrame:
    return in_block_range(read_table(spark, dump_dir, RAW_BLOCKS), lo, hi)


def scan_transactions(spark: SparkSession, dump_dir: str, lo: int | None = None,
                      hi: int | None = None) -> DataFrame:
    return in_block_range(read_table(spark, dump_dir, RAW_TRANSACTIONS), lo, hi)


def scan_block_range(raw_blocks: DataFrame, raw_transactions: DataFrame,
                     lo: int | None, hi: int | None = None) -> DataFrame:
    """Row count and block span of both dumps inside [lo, hi], as stored
    (repeats and orphans counted, nothing joined)."""
    def summary(df: DataFrame, name: str) -> DataFrame:
        return in_block_range(df.select("block_number"), lo, hi).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.min("block_number").cast("bigint").alias("min_block"),
            F.max("block_number").cast("bigint").alias("max_block"),
        )
    return summary(raw_blocks, RAW_BLOCKS).unionByName(summary(raw_transactions, RAW_TRANSACTIONS))


# Expected-result statement (DuckDB over the raw dump views): the open-ended range above
# the block loader's checkpoint.
SCAN_ABOVE_CHECKPOINT_SQL = f"""
SELECT 'raw_blocks' AS table_name, count(*) AS row_count, CAST(min(block_number) AS BIGINT) AS min_block,
       CAST(max(block_number) AS BIGINT) AS max_block
FROM raw_blocks WHERE block_number >= {_ckpt()} + 1
UNION ALL
SELECT 'raw_transactions', count(*), CAST(min(block_number) AS BIGINT), CAST(max(block_number) AS BIGINT)
FROM raw_transactions WHERE block_number >= {_ckpt()} + 1
"""
