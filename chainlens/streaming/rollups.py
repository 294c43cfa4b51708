"""Rollups kept current from the streaming load's change feed.

The ingest stream writes, per micro-batch, the rows it inserted into (and, for
``tx``, removed from) the serving tables. These rollups read that feed as a
stream and keep their aggregates in Spark's state store: a stateful
``groupBy`` in update mode emits only the groups a batch changed, and
``foreachBatch`` upserts those absolute values into the output table, which is
idempotent on replay. Removals carry sign -1, so a transaction that moves to a
lower position leaves its old window and enters the new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators.ledger import ledger_schema
from chainlens.operators.serving import SERVED_TABLES_SQL
from chainlens.plans.gas import bucket_start
from chainlens.sources.store import ServingStore
from chainlens.streaming.ingest import FEED_LEDGER, FEED_TX, _feed_tx_schema, feed_stream


# Hash buckets of the per-address output table; a micro-batch rewrites only the
# buckets of the addresses it changed. 128 buckets keep files near 100 MB at a
# few hundred million addresses.
ADDRESS_BUCKETS = 128


def _upsert_by_key(store: ServingStore, name: str, key: list[str], changed: DataFrame) -> None:
    """Replace the rows of the changed keys in a small output table (via staging)."""
    if store.exists(name):
        current = store.spark.read.parquet(store.path(name))
        merged = current.join(changed.select(*key), key, "left_anti").unionByName(changed)
    else:
        merged = changed
    store.write_small(name, merged)


def _upsert_bucketed(store: ServingStore, name: str, key: str, changed: DataFrame,
                     buckets: int = ADDRESS_BUCKETS) -> None:
    """Replace the rows of the changed keys in a table hash-partitioned by key:
    only the partitions holding a changed key are read and rewritten (staged,
    then a dynamic partition overwrite)."""
    spark = store.spark
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    changed = changed.withColumn("key_bucket", bucket)
    touched = sorted(r["key_bucket"] for r in changed.select("key_bucket").distinct().collect())
    if not touched:
        return
    path = store.path(name)
    if store.exists(name):
        current = spark.read.parquet(path).where(F.col("key_bucket").isin(touched))
        merged = current.join(changed.select(key), key, "left_anti").unionByName(changed)
    else:
        merged = changed
    staging = store.path(f"_staging/{name}-{uuid.uuid4().hex[:12]}")
    merged.repartition("key_bucket").write.mode("overwrite").partitionBy("key_bucket").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("key_bucket").parquet(path))


def run_gas_series_stream(spark: SparkSession, store: ServingStore, start_ts: int, end_ts: int,
                          width: int = 3600, output: str = "gas_series_live") -> DataFrame:
    """Hourly (``width``) gas series over [start_ts, end_ts], updated window by
    window as transactions arrive; returns the output table."""
    feed = feed_stream(spark, store, FEED_TX, _feed_tx_schema())
    rows = feed.where(F.col("block_timestamp").between(F.lit(start_ts), F.lit(end_ts)))
    per_window = rows.groupBy(bucket_start(F.col("block_timestamp"), width).alias("bucket_ts")).agg(
        F.sum("sign").alias("tx_count"),
        F.sum(F.when(F.col("gas_price").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.col("gas_price").cast("decimal(38,0)") * F.col("sign")).alias("price_total"))

    def publish(changed: DataFrame, batch_id: int) -> None:
        out = changed.select(
            "bucket_ts",
            F.when(F.col("priced") > 0, F.col("price_total").cast("double") / F.col("priced") / F.lit(1e9))
            .alias("avg_gas_price_gwei"),
            F.col("tx_count").cast("bigint").alias("tx_count"))
        _upsert_by_key(store, output, ["bucket_ts"], out)

    q = (per_window.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", store.path(f"_streams/{output}"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return (spark.read.parquet(store.path(output)).where(F.col("tx_count") > 0)
            .orderBy("bucket_ts"))


def run_address_counts_stream(spark: SparkSession, store: ServingStore,
                              output: str = "address_counts_live") -> DataFrame:
    """Per-address ledger row count and latest block, updated as ledger rows are
    inserted; returns the output table."""
    feed = feed_stream(spark, store, FEED_LEDGER, ledger_schema())
    per_address = feed.groupBy("address").agg(F.count(F.lit(1)).alias("tx_count"),
                                               F.max("block_number").alias("latest_block"))

    def publish(changed: DataFrame, batch_id: int) -> None:
        _upsert_bucketed(store, output, "address", changed.select("address", "tx_count", "latest_block"))

    q = (per_address.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", store.path(f"_streams/{output}"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(store.path(output)).select(
        F.lower(F.hex("address")).alias("address_hex"), F.col("tx_count").cast("bigint"), "latest_block")


# Expected-result statements (DuckDB over the raw dump views): once drained, the
# rollups equal their batch forms.
STREAMED_ADDRESS_COUNTS_SQL = SERVED_TABLES_SQL + """
SELECT lower(hex(address)) AS address_hex, count(*) AS tx_count, max(block_number) AS latest_block
FROM address_tx GROUP BY address
"""
