"""Loading raw dumps into the serving store.

A load reads the store's checkpoint and the dump's head block, then applies
every block range above the checkpoint with the serving rules and the conflict
rules of ``chainlens.operators.merge``: first the blocks of every range, then
the transactions, then the ledger rows, and the checkpoint last. All ranges of a
table are loaded in one pass, whose tasks hold buckets of them: rows of a dump lie
in no order, so a pass for each range would read the dump once for each. A failure at
any point leaves the checkpoint where it was, and a rerun repairs a partial
load because every step is idempotent (replace by block number, insert only
unseen hashes and keys).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators.hash_lookup import LOOKUP, update_hash_lookup
from chainlens.operators.conform import conform_blocks
from chainlens.operators.merge import (LoadConflict, buckets_of_range, insert_new_transactions, load_conflicts,
                                       new_ledger_rows, upsert_blocks)
from chainlens.operators.serving import distinct_blocks, offered_transactions, served_ledger
from chainlens.sources.dumps import in_block_range
from chainlens.sources.store import ServingStore, empty_schema
from chainlens.operators.serving import SERVED_TABLES_SQL


@dataclass
class LoadResult:
    """What a load did: its checkpoint before and after, and the applied ranges."""
    checkpoint_before: int
    head: int
    ranges: list[tuple[int, int]] = field(default_factory=list)
    wrote: bool = False
    ledger_changes: str | None = None


def read_checkpoint(store: ServingStore, pipeline: str = schemas.LOADER_PIPELINE) -> int:
    """The pipeline's high-water mark, 0 when it has none."""
    table = store.read("ingestion_meta", schemas.CHECKPOINT_SCHEMA)
    row = (table.where(F.col("pipeline_name") == F.lit(pipeline))
           .agg(F.coalesce(F.max("last_ingested_block"), F.lit(0)).alias("c")).first())
    return int(row["c"])


def upsert_checkpoint(checkpoints: DataFrame, pipeline: str, block: int) -> DataFrame:
    """The checkpoint table with ``pipeline`` set to ``block`` at the current time;
    other rows unchanged. Names match exactly."""
    others = checkpoints.where(F.col("pipeline_name") != F.lit(pipeline))
    mine = (checkpoints.sparkSession.range(1)
            .select(F.lit(pipeline).alias("pipeline_name"),
                    F.lit(block).cast("bigint").alias("last_ingested_block"),
                    F.current_timestamp().alias("updated_at")))
    return others.select("pipeline_name", "last_ingested_block", "updated_at").unionByName(mine)


def write_checkpoint(store: ServingStore, block: int, pipeline: str = schemas.LOADER_PIPELINE) -> None:
    current = store.read("ingestion_meta", schemas.CHECKPOINT_SCHEMA)
    store.write_small("ingestion_meta", upsert_checkpoint(current, pipeline, block))


def dump_head(raw_blocks: DataFrame) -> int:
    """Highest block number of the block dump (0 if empty); transactions play no part."""
    row = raw_blocks.agg(F.coalesce(F.max(F.col("block_number").cast("bigint")), F.lit(0)).alias("h")).first()
    return int(row["h"])


def _require(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Fail the writing job on a NULL in a required column (checked inline, in
    the same pass as the write)."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.raise_error(
            F.lit(f"NOT NULL rule broken: {table}.{c}"))).otherwise(F.col(c)))
    return out


_REQUIRED = {
    "blocks": ["block_number", "block_hash"],
    "tx": ["transaction_hash", "block_number", "transaction_index", "from_address"],
    "address_tx": ["address", "transaction_hash", "block_number", "transaction_index", "direction"],
}


def require_complete(raw_blocks: DataFrame, raw_transactions: DataFrame, after: int, upto: int) -> None:
    """Fail before anything is written if a row to load lacks a required value. One
    narrow pass over each dump; transactions without a block are not loaded."""
    blocks = in_block_range(raw_blocks, after + 1, upto)
    transactions = in_block_range(raw_transactions, after + 1, upto)
    required = ["transaction_hash", "transaction_index", "from_address"]
    bad_blocks = blocks.where(F.col("block_hash").isNull()).select("block_number")
    bad_tx = (transactions.where(" or ".join(f"{c} is null" for c in required)).select("block_number")
              .join(blocks.select("block_number"), "block_number", "left_semi"))
    for table, bad in (("blocks", bad_blocks), ("tx", bad_tx)):
        first = bad.first()
        if first:
            raise ValueError(f"NOT NULL rule broken: a row of {table} in block {first[0]}; nothing was loaded")


def batch_ranges(raw_blocks: DataFrame, after: int, head: int, width: int | None) -> list[tuple[int, int]]:
    """Ranges [after+1+k*w, after+(k+1)*w] (last clipped at head) that hold at
    least one raw block. Their number is bounded by (head - after) / width."""
    if head <= after:
        return []
    if width is None:
        return [(after + 1, head)]
    first = after + 1
    rid = F.floor((F.col("block_number") - F.lit(first)) / F.lit(width)).cast("bigint")
    ids = (raw_blocks.where(F.col("block_number").between(F.lit(first), F.lit(head)))
           .select(rid.alias("rid")).distinct().collect())
    out = []
    for r in sorted(x["rid"] for x in ids):
        lo = first + r * width
        out.append((lo, min(lo + width - 1, head)))
    return out


def run_load(store: ServingStore, raw_blocks: DataFrame, raw_transactions: DataFrame,
             width: int | None = None, pipeline: str = schemas.LOADER_PIPELINE,
             record_ledger_changes: bool = False) -> LoadResult:
    """Load every block above the checkpoint up to the dump head, then advance
    the checkpoint. Nothing is written when the head is not above it.

    With ``record_ledger_changes`` the ledger rows this load inserts are first
    written to a change folder (returned in the result) and appended from there,
    so downstream tables can merge exactly the inserted rows.
    """
    checkpoint = read_checkpoint(store, pipeline)
    head = dump_head(raw_blocks)
    result = LoadResult(checkpoint_before=checkpoint, head=head)
    ranges = batch_ranges(raw_blocks, checkpoint, head, width)
    if head <= checkpoint:
        return result
    result.ranges = ranges
    require_complete(raw_blocks, raw_transactions, checkpoint, head)
    conflict = load_conflicts(store, raw_blocks, raw_transactions, checkpoint, head).first()
    if conflict:
        raise LoadConflict(f"transaction {conflict.offered_hash_hex} takes position {conflict.transaction_index} of block "
                           f"{conflict.block_number} from {conflict.stored_hash_hex}; nothing was loaded")
    buckets = buckets_of_range(store, checkpoint + 1, head)
    blocks = distinct_blocks(conform_blocks(in_block_range(raw_blocks, checkpoint + 1, head)))
    upsert_blocks(store, _require(blocks, "blocks", _REQUIRED["blocks"]), buckets)
    offered = offered_transactions(raw_blocks, raw_transactions, checkpoint, head)
    insert_new_transactions(store, _require(offered, "tx", _REQUIRED["tx"]), buckets, checkpoint)
    ledger = _require(served_ledger(offered), "address_tx", _REQUIRED["address_tx"])
    if not store.read_above("address_tx", checkpoint).isEmpty():  # left by a stopped load, or by one that is repeated
        ledger = new_ledger_rows(store, ledger, buckets, unique=True)
    if record_ledger_changes:
        result.ledger_changes = store.path(f"_changes/{uuid.uuid4().hex[:12]}")
        ledger.write.parquet(result.ledger_changes)
        ledger = store.spark.read.schema(empty_schema("address_tx")).parquet(result.ledger_changes)
    store.append("address_tx", ledger)
    if store.exists(LOOKUP):
        update_hash_lookup(store, checkpoint)
    write_checkpoint(store, head, pipeline)
    result.wrote = True
    return result


def first_range_of_hashes(store: ServingStore, raw_blocks: DataFrame, raw_transactions: DataFrame,
                          after: int, head: int, width: int) -> DataFrame:
    """For a load from an empty ``tx`` table: the range id of each hash's first
    occurrence among transactions of existing blocks in (after, head].

    One narrow pass over the dump (hash and block number, a partially
    aggregated ``min``), written partitioned by range id so that each range
    reads only the hashes it stores; this replaces a probe of all stored hashes
    per range.
    """
    first = after + 1
    present = (raw_blocks.where(F.col("block_number").between(F.lit(first), F.lit(head)))
               .select("block_number").distinct())
    firsts = (raw_transactions.where(F.col("block_number").between(F.lit(first), F.lit(head)))
              .select("transaction_hash", "block_number")
              .join(present, "block_number", "left_semi")
              .groupBy("transaction_hash").agg(F.min("block_number").alias("_first_block"))
              .select("transaction_hash",
                      F.floor((F.col("_first_block") - F.lit(first)) / F.lit(width)).cast("bigint").alias("rid")))
    path = store.path(f"_loads/{uuid.uuid4().hex[:12]}/first_range")
    firsts.write.mode("overwrite").partitionBy("rid").parquet(path)
    return store.spark.read.parquet(path)


def serving_tables_backfill(store: ServingStore, raw_blocks: DataFrame,
                            raw_transactions: DataFrame, width: int | None = None) -> LoadResult:
    """Load a whole dump into an empty store (checkpoint 0, so block 0 is skipped)."""
    return run_load(store, raw_blocks, raw_transactions, width=width)


def serving_tables_incremental(store: ServingStore, raw_blocks: DataFrame,
                               raw_transactions: DataFrame, width: int | None = None,
                               record_ledger_changes: bool = False) -> LoadResult:
    """Load only the blocks above the stored checkpoint, then advance it."""
    return run_load(store, raw_blocks, raw_transactions, width=width,
                    record_ledger_changes=record_ledger_changes)


def rewind_and_reload(store: ServingStore, rewind_to: int, raw_blocks: DataFrame,
                      raw_transactions: DataFrame) -> LoadResult:
    """Set the checkpoint back to ``rewind_to`` first, then reload from there:
    blocks above it are replaced, stored transactions and ledger rows are kept."""
    write_checkpoint(store, rewind_to)
    return run_load(store, raw_blocks, raw_transactions)


def batched_backfill(store: ServingStore, raw_blocks: DataFrame, raw_transactions: DataFrame,
                     width: int = schemas.DEFAULT_BATCH_WIDTH) -> DataFrame:
    """Backfill range by range in fixed batches and report what each range stored,
    empty ranges included."""
    checkpoint = read_checkpoint(store)
    run_load(store, raw_blocks, raw_transactions, width=width)
    head = read_checkpoint(store)
    return stored_per_range(store, checkpoint, head, width)


def stored_per_range(store: ServingStore, after: int, head: int, width: int) -> DataFrame:
    """Stored blocks, tx and ledger rows per range [after+1+k*w, ...] up to head."""
    spark = store.spark
    first = after + 1
    rid = F.floor((F.col("block_number") - F.lit(first)) / F.lit(width)).cast("bigint")

    def per_range(name: str, alias: str) -> DataFrame:
        df = store.read(name).where(F.col("block_number").between(F.lit(first), F.lit(head)))
        return df.groupBy(rid.alias("rid")).agg(F.count(F.lit(1)).alias(alias))

    ranges = (spark.range(0, max(head - after, 0)  // width + (1 if (head - after) % width else 0))
              .select(F.col("id").alias("rid"))
              .select("rid", (F.lit(first) + F.col("rid") * F.lit(width)).alias("range_start"))
              .select("rid", "range_start",
                      F.least(F.col("range_start") + F.lit(width - 1), F.lit(head)).alias("range_end")))
    z = F.lit(0).cast("bigint")
    out = (ranges.join(per_range("blocks", "blocks_stored"), "rid", "left")
           .join(per_range("tx", "tx_stored"), "rid", "left")
           .join(per_range("address_tx", "ledger_stored"), "rid", "left"))
    return out.select("range_start", "range_end",
                      F.coalesce("blocks_stored", z).alias("blocks_stored"),
                      F.coalesce("tx_stored", z).alias("tx_stored"),
                      F.coalesce("ledger_stored", z).alias("ledger_stored"))


def changed_time_counts(before: dict[str, DataFrame], store: ServingStore) -> DataFrame:
    """Per table: rows now stored and rows whose stored time differs from a
    snapshot taken before (keys and times only)."""
    spark = store.spark
    keys = {"blocks": (["block_number"], "timestamp"),
            "tx": (["transaction_hash"], "block_timestamp"),
            "address_tx": (schemas.LEDGER_KEY, "block_timestamp")}
    parts = []
    for name, (key, time_col) in keys.items():
        now = store.read(name).select(*key, F.col(time_col).alias("_now"))
        old = before[name].select(*key, F.col(time_col).alias("_old"))
        changed = now.join(old, key, "inner").where(~F.col("_now").eqNullSafe(F.col("_old")))
        parts.append(now.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                     .join(changed.agg(F.lit(name).alias("table_name"),
                                       F.count(F.lit(1)).alias("changed_rows")), "table_name"))
    meta_now = store.read("ingestion_meta").where(F.col("pipeline_name") == schemas.LOADER_PIPELINE)
    meta_old = before["ingestion_meta"].where(F.col("pipeline_name") == schemas.LOADER_PIPELINE)
    meta_changed = (meta_now.select("pipeline_name", F.col("last_ingested_block").alias("_now"))
                    .join(meta_old.select("pipeline_name", F.col("last_ingested_block").alias("_old")),
                          "pipeline_name")
                    .where(F.col("_now") != F.col("_old")))
    parts.append(meta_now.agg(F.lit("ingestion_meta").alias("table_name"),
                              F.count(F.lit(1)).alias("row_count"))
                 .join(meta_changed.agg(F.lit("ingestion_meta").alias("table_name"),
                                        F.count(F.lit(1)).alias("changed_rows")), "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint"), F.col("changed_rows").cast("bigint"))


# Expected-result statements (DuckDB over the raw dump views, after the serving rules).
STORED_TABLE_STATS_SQL = SERVED_TABLES_SQL + """
SELECT 'blocks' AS table_name, count(*) AS row_count, max(block_number) AS max_block_number FROM blocks
UNION ALL SELECT 'tx', count(*), max(block_number) FROM tx
UNION ALL SELECT 'address_tx', count(*), max(block_number) FROM address_tx
UNION ALL SELECT 'ingestion_meta', 1, (SELECT CAST(max(block_number) AS BIGINT) FROM raw_blocks)
"""

BATCHED_BACKFILL_SQL = SERVED_TABLES_SQL + """
, r AS (SELECT range_start, least(range_start + 49999, (SELECT max(block_number) FROM raw_blocks)) AS range_end
        FROM range(1, (SELECT max(block_number) FROM raw_blocks) + 1, 50000) t(range_start))
SELECT range_start, range_end,
       (SELECT count(*) FROM blocks WHERE block_number BETWEEN range_start AND range_end) AS blocks_stored,
       (SELECT count(*) FROM tx WHERE block_number BETWEEN range_start AND range_end) AS tx_stored,
       (SELECT count(*) FROM address_tx WHERE block_number BETWEEN range_start AND range_end) AS ledger_stored
FROM r
"""
