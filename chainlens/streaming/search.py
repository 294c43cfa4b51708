"""Resolving searches as they arrive from the search box feed.

Each micro-batch is classified and resolved against the serving tables with
the batch rules of ``chainlens.plans.search``, then appended to the output
table minus the query_ids it already holds, so a batch replayed after a
restart adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.plans.search import resolve_searches
from chainlens.sources.store import ServingStore
from chainlens.streaming.ingest import file_stream


def run_search_stream(spark: SparkSession, searches_path: str, store: ServingStore,
                      output: str = "resolved_searches", max_files_per_trigger: int | None = None) -> DataFrame:
    blocks, tx, ledger = store.read("blocks"), store.read("tx"), store.read("address_tx")
    out_path = store.path(output)

    def resolve(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["query_id"])
        if store.exists(output):
            fresh = fresh.join(spark.read.parquet(out_path).select("query_id"), "query_id", "left_anti")
        resolve_searches(fresh, blocks, tx, ledger).write.mode("append").parquet(out_path)

    q = (file_stream(spark, searches_path, max_files_per_trigger).writeStream.foreachBatch(resolve)
         .option("checkpointLocation", store.path(f"_streams/{output}"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out_path)
