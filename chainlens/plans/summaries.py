"""A stored per-address summary table, kept current by merging new ledger rows into it
instead of recomputing it over the whole ledger.

The table carries its own record of what it covers: the row without an address holds the
highest merged block and the number of merged ledger rows. Summaries and record are one
write, into one of two folders in turn, and the newest complete one counts. So a merge that
is stopped leaves the table as it was, and one that is repeated finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.hexid import to_hex
from chainlens.plans.load import read_checkpoint
from chainlens.sources.store import ServingStore

SUMMARY_FOLDERS = ("address_summaries/a", "address_summaries/b")
SCHEMA = ("address binary, tx_count bigint, latest_block bigint, latest_block_timestamp bigint, first_block bigint, "
          "first_block_timestamp bigint")


def summarize_rows(ledger_rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per address of ``ledger_rows``: count, first and latest block with their
    block times (binary address kept for merging)."""
    agg = ledger_rows.groupBy("address").agg(
        F.count(F.lit(1)).alias("tx_count"), F.min("block_number").alias("first_block"),
        F.max("block_number").alias("latest_block"))
    times = blocks.select("block_number", "timestamp")
    return (agg.join(times.select(F.col("block_number").alias("first_block"),
                                  F.col("timestamp").alias("first_block_timestamp")), "first_block", "left")
            .join(times.select(F.col("block_number").alias("latest_block"),
                               F.col("timestamp").alias("latest_block_timestamp")), "latest_block", "left")
            .select("address", "tx_count", "latest_block", "latest_block_timestamp", "first_block",
                    "first_block_timestamp"))


def merge_summaries(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert by address: counts add, first and latest block take the extremes and
    carry their own block times; new addresses are inserted."""
    o, n = current.alias("o"), delta.alias("n")
    j = o.join(n, "address", "full_outer")

    def pick(side, b, ts):
        return F.when(F.col(f"{side}.{b}").isNotNull(),
                      F.struct(F.col(f"{side}.{b}").alias("b"), F.col(f"{side}.{ts}").alias("t")))

    first = F.least(pick("o", "first_block", "first_block_timestamp"),
                    pick("n", "first_block", "first_block_timestamp"))
    latest = F.greatest(pick("o", "latest_block", "latest_block_timestamp"),
                        pick("n", "latest_block", "latest_block_timestamp"))
    return j.select(
        "address",
        (F.coalesce(F.col("o.tx_count"), F.lit(0)) + F.coalesce(F.col("n.tx_count"), F.lit(0))).alias("tx_count"),
        latest["b"].alias("latest_block"), latest["t"].alias("latest_block_timestamp"),
        first["b"].alias("first_block"), first["t"].alias("first_block_timestamp"))


def _newest(store: ServingStore) -> tuple[str | None, int, int, int]:
    """The folder that counts, with its merged block, merged rows and number of the write."""
    found = [(None, -1, 0, 0)]
    for folder in SUMMARY_FOLDERS:
        if store.exists(f"{folder}/_SUCCESS"):
            block, rows, write = store.read(folder, SCHEMA).where("address is null").select(
                "latest_block", "tx_count", "first_block").first()
            found.append((folder, block, rows, write))
    return max(found, key=lambda f: f[3])


def update_summaries(store: ServingStore) -> bool:
    """Merge the ledger rows of all loaded blocks that the summaries lack; whether any were
    missing. Rows that were added or replaced in blocks merged before make it start anew."""
    folder, merged, rows, write = _newest(store)
    loaded = read_checkpoint(store)
    ledger = store.read("address_tx").where(F.col("block_number") <= loaded)
    before = F.count_if(F.col("block_number") <= merged)
    total, old = ledger.agg(F.count(F.lit(1)), before).first()
    if folder and (loaded, total) == (merged, rows):
        return False
    if folder and merged <= loaded and old == rows:
        new = store.read_above("address_tx", merged).where(F.col("block_number") <= loaded)
        current = store.read(folder, SCHEMA).where("address is not null")
        summaries = merge_summaries(current, summarize_rows(new, store.read("blocks")))
    else:
        summaries = summarize_rows(ledger, store.read("blocks"))
    record = store.spark.createDataFrame([(None, total, loaded, None, write + 1, None)], SCHEMA)
    target = SUMMARY_FOLDERS[1] if folder == SUMMARY_FOLDERS[0] else SUMMARY_FOLDERS[0]
    summaries.unionByName(record).write.mode("overwrite").parquet(store.path(target))
    return True


def summaries_report(store: ServingStore) -> DataFrame:
    folder = _newest(store)[0] or SUMMARY_FOLDERS[0]
    return store.read(folder, SCHEMA).where("address is not null").select(
        to_hex(F.col("address")).alias("address_hex"), "tx_count", "latest_block",
        "latest_block_timestamp", "first_block", "first_block_timestamp")
