"""Keeping the serving tables current from dumps read as streams.

Both dumps are read as Parquet file streams (in file order, late rows and
repeats included) and unioned into one stream, so each micro-batch sees the
block rows and transaction rows that arrived together. ``foreachBatch`` then
applies the serving rules:

1. blocks replace stored blocks of the same number (touched buckets only);
2. transactions whose block has not arrived yet are held in a versioned
   holding table and retried with every later batch;
3. matched transactions are compared with the stored ``tx`` table: an unseen
   hash is inserted, a hash stored at a higher position is moved to the lower
   one (as a backfill would keep it), anything else is skipped; new ledger
   keys are inserted;
4. the rows each batch inserts (and removes) are first written to a per-batch
   change feed, and the live tables are updated from the feed.

Every step is idempotent for a replayed batch id: the feed of a batch is
written once and reused on replay, a replay's appends anti-join the live tables, and the
holding table is versioned by batch id. Spark's checkpoint records which
files were consumed, so a restart resumes without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens import schemas
from chainlens.operators.conform import conform_blocks, conform_transactions
from chainlens.operators.ledger import address_ledger
from chainlens.operators.merge import (new_ledger_rows, stored_hash_hits, touched_buckets,
                                       upsert_blocks)
from chainlens.operators.serving import (SERVED_TABLES_SQL, distinct_positions, first_position_per_hash,
                                         reduce_repeated)
from chainlens.sources.scratch import stored
from chainlens.sources.sizes import broadcast_if_small
from chainlens.sources.store import ServingStore, empty_schema

FEED_TX = "_feed/tx"
FEED_LEDGER = "_feed/address_tx"
HELD = "_held_tx"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


#: Files that a micro-batch takes from a stream, by their size. Each batch asks the stored
#: tables what they hold already, so their number should not grow with that of the files.
BATCH_BYTES = 2 ** 30


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder (or glob) of Parquet files read as a stream in file order,
    with the schema of the files. A micro-batch takes files of ``BATCH_BYTES``, or
    ``max_files_per_trigger`` of them. A single file is watched through a glob that
    matches exactly it, since file streams watch folders or globs."""
    schema = spark.read.parquet(path).schema
    if _is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else (
        "maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def tagged_union(blocks_stream: DataFrame, tx_stream: DataFrame) -> DataFrame:
    """Block rows and transaction rows in one stream: (kind, block, tx)."""
    bstruct = F.struct(*[F.col(c) for c in blocks_stream.columns])
    tstruct = F.struct(*[F.col(c) for c in tx_stream.columns])
    b = blocks_stream.select(F.lit("block").alias("kind"), bstruct.alias("block"),
                             F.lit(None).cast(tx_stream.schema).alias("tx"))
    t = tx_stream.select(F.lit("tx").alias("kind"),
                         F.lit(None).cast(blocks_stream.schema).alias("block"), tstruct.alias("tx"))
    return b.unionByName(t)


def _held_schema() -> T.StructType:
    from chainlens.operators.conform import served_tx_schema
    return T.StructType([f for f in served_tx_schema().fields if f.name != "block_timestamp"])


def _feed_tx_schema() -> T.StructType:
    from chainlens.operators.conform import served_tx_schema
    return T.StructType(served_tx_schema().fields + [T.StructField("sign", T.IntegerType())])


class StreamingIngest:
    """The ``foreachBatch`` body of the streaming load into ``store``."""

    def __init__(self, store: ServingStore):
        self.store = store
        self.spark = store.spark
        # holding-table versions written by this run; a version two batches old is
        # no longer needed, even for a replay of the latest batch
        self._held_versions: list[int] = []

    def _batch_path(self, name: str, batch_id: int) -> str:
        return self.store.path(f"{name}/b{batch_id:012d}")

    def _complete(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
        return bool(p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p))

    def _held_before(self, batch_id: int) -> DataFrame:
        """The holding table as the previous batch left it."""
        path = self.store.path(HELD)
        if not self.store.exists(HELD):
            return self.spark.createDataFrame([], _held_schema())
        schema = T.StructType([*_held_schema().fields, T.StructField("v", T.LongType())])
        held = self.spark.read.schema(schema).parquet(path)
        last = held.where(F.col("v") < batch_id).agg(F.max("v").alias("m")).first()["m"]
        if last is None:
            return self.spark.createDataFrame([], _held_schema())
        return held.where(F.col("v") == F.lit(last)).drop("v")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        # The batch holds whole rows, which are read from its files once for each use. The
        # steps below need few columns, so they use copies.
        blocks = stored(conform_blocks(batch.where("kind = 'block'").select("block.*").where("block_number >= 1")), "blocks")
        arrived = stored(self._held_before(batch_id).unionByName(conform_transactions(
            batch.where("kind = 'tx'").select("tx.*").where("block_number >= 1"))), "arrived")

        # 1. blocks
        if not blocks.isEmpty():
            upsert_blocks(store, blocks)

        # 2. match transactions (held ones too) against the stored blocks
        pending = reduce_repeated(arrived, ["block_number", "transaction_index"], distinct_positions)
        # only the buckets the pending rows fall in are read
        times = stored(store.read_buckets("blocks", touched_buckets(store, arrived))
                       .select("block_number", F.col("timestamp").alias("block_timestamp")), "block-times")
        times = broadcast_if_small(times)
        matched = pending.join(times, "block_number", "inner")
        unmatched = pending.join(times, "block_number", "left_anti")

        # 3. the batch's change feed, written once per batch id
        feed_tx_path = self._batch_path(FEED_TX, batch_id)
        feed_ledger_path = self._batch_path(FEED_LEDGER, batch_id)
        replayed = self._complete(feed_tx_path) and self._complete(feed_ledger_path)
        if not replayed:
            self._tx_changes(matched).write.mode("overwrite").parquet(feed_tx_path)
            (new_ledger_rows(store, address_ledger(matched), unique=True)
             .write.mode("overwrite").parquet(feed_ledger_path))

        # 4. live tables from the feed, then the holding table. Only a replayed batch can have
        # changed the tables before.
        self._apply_tx_feed(self.spark.read.schema(_feed_tx_schema()).parquet(feed_tx_path), replayed)
        ledger_feed = self.spark.read.schema(empty_schema("address_tx")).parquet(feed_ledger_path)
        store.append("address_tx", new_ledger_rows(store, ledger_feed, unique=True) if replayed else ledger_feed)
        (unmatched.withColumn("v", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(store.path(HELD)))
        if batch_id not in self._held_versions:
            self._held_versions.append(batch_id)
        while len(self._held_versions) > 2:
            store.remove_own(store.path(f"{HELD}/v={self._held_versions.pop(0)}"))

    def _tx_changes(self, matched: DataFrame) -> DataFrame:
        """+1 rows to insert and -1 rows to remove so that each hash sits at its
        lowest position seen so far."""
        candidates = reduce_repeated(matched.select(*schemas.SERVED_TX_COLUMNS), ["transaction_hash"],
                                     first_position_per_hash)
        if not self.store.exists("tx"):
            return candidates.withColumn("sign", F.lit(1))
        hits = stored(stored_hash_hits(self.store, candidates), "stored-hashes")
        held = self.store.read("tx").join(broadcast_if_small(hits), "transaction_hash", "left_semi")
        positions = stored(held.select("transaction_hash", F.col("block_number").alias("_sb"),
                                       F.col("transaction_index").alias("_si")), "stored-positions")
        c = candidates.join(broadcast_if_small(positions), "transaction_hash", "left")
        lower = ((F.col("block_number") < F.col("_sb"))
                 | ((F.col("block_number") == F.col("_sb")) & (F.col("transaction_index") < F.col("_si"))))
        inserts = (c.where(F.col("_sb").isNull() | lower).drop("_sb", "_si")
                   .withColumn("sign", F.lit(1)))
        moved = c.where(F.col("_sb").isNotNull() & lower).select(
            "transaction_hash", F.col("_sb").alias("block_number"), F.col("_si").alias("transaction_index"))
        removals = (held.join(broadcast_if_small(stored(moved, "moved")),
                              ["transaction_hash", "block_number", "transaction_index"], "left_semi")
                    .select(*schemas.SERVED_TX_COLUMNS).withColumn("sign", F.lit(-1)))
        return inserts.unionByName(removals)

    def _apply_tx_feed(self, feed: DataFrame, replayed: bool) -> None:
        store = self.store
        removals = feed.where(F.col("sign") == -1).drop("sign")
        if not removals.isEmpty() and store.exists("tx"):
            buckets = touched_buckets(store, removals)
            keep = store.read_buckets("tx", buckets).join(
                broadcast_if_small(removals.select("transaction_hash", "block_number", "transaction_index")),
                ["transaction_hash", "block_number", "transaction_index"], "left_anti")
            store.replace_buckets("tx", keep, buckets)
        inserts = feed.where(F.col("sign") == 1).drop("sign")
        if replayed and store.exists("tx"):
            hits = stored_hash_hits(store, inserts)
            inserts = inserts.join(hits, "transaction_hash", "left_anti")
        store.append("tx", inserts)


def run_streaming_ingest(spark: SparkSession, blocks_path: str, transactions_path: str,
                         store: ServingStore, max_files_per_trigger: int | None = None) -> None:
    """Drain both dump streams into ``store`` (available-now trigger) and return
    when every arrived file is applied. Restarting resumes from the stream's
    checkpoint under the store."""
    stream = tagged_union(file_stream(spark, blocks_path, max_files_per_trigger),
                          file_stream(spark, transactions_path, max_files_per_trigger))
    q = (stream.writeStream.foreachBatch(StreamingIngest(store))
         .option("checkpointLocation", store.path("_streams/ingest"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def feed_stream(spark: SparkSession, store: ServingStore, name: str, schema: T.StructType) -> DataFrame:
    """The change feed of one table as a stream (one folder per ingest batch)."""
    return spark.readStream.schema(schema).parquet(store.path(f"{name}/*"))


# Expected-result statement (DuckDB over the raw dump views): once drained, the stream
# has stored what a backfill stores.
STREAMED_TABLE_STATS_SQL = SERVED_TABLES_SQL + """
SELECT 'blocks' AS table_name, count(*) AS row_count, max(block_number) AS max_block_number FROM blocks
UNION ALL SELECT 'tx', count(*), max(block_number) FROM tx
UNION ALL SELECT 'address_tx', count(*), max(block_number) FROM address_tx
"""
