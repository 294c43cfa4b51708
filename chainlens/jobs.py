"""Ready-to-run jobs over a dump directory.

Each job takes ``(spark, dump_dir)``, where ``dump_dir`` holds the raw tables
(``raw_blocks.parquet``, ``raw_transactions.parquet``, ``ingest_checkpoints.parquet``,
``search_requests.parquet``, ``wei_hex_amounts.parquet``), and returns a
DataFrame. Read-only jobs answer from the serving views (the rows a backfill
stores, computed lazily from the dump); jobs that load write a fresh serving
store under the session's checkpoint folder and return what they stored.

Page jobs that need a parameter pick a representative one from the data
(the busiest recipient, the busiest block, ...), as a dashboard's default view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators import audit, pages
from chainlens.operators.conform import conform_blocks, conform_transactions
from chainlens.operators.ledger import address_ledger, enrich_transactions
from chainlens.operators.serving import ServingViews, serving_views
from chainlens.plans import accounts, block_checks, fees, gas, gas_forecast, lists, load, lookups, network, reports, search
from chainlens.sources import dumps
from chainlens.sources.scratch import stored
from chainlens.sources.store import ServingStore, new_store_root

# Default parameters of the gas and block-range views.
SERIES_START = 1710720000
SERIES_END = 1712534399
SERIES_WIDTH = 3600
TREND_NOW = 1712534400
RANGE_START = 1711843200
RANGE_END = 1712102399
DATE_RANGE = ("2024-03-30", "2024-03-31")
CHECKPOINT_TARGET = 19460500


def _raw(spark: SparkSession, dump_dir: str) -> tuple[DataFrame, DataFrame]:
    return (dumps.read_table(spark, dump_dir, dumps.RAW_BLOCKS),
            dumps.read_table(spark, dump_dir, dumps.RAW_TRANSACTIONS))


def served(spark: SparkSession, dump_dir: str) -> ServingViews:
    raw_blocks, raw_tx = _raw(spark, dump_dir)
    return serving_views(raw_blocks, raw_tx, after=0)


def loader_checkpoint(spark: SparkSession, dump_dir: str) -> int:
    """last_ingested_block of the block loader in the dump's checkpoint table, 0 if absent."""
    table = dumps.read_table(spark, dump_dir, dumps.INGEST_CHECKPOINTS)
    row = (table.where(F.col("pipeline_name") == F.lit(schemas.LOADER_PIPELINE))
           .agg(F.coalesce(F.max("last_ingested_block"), F.lit(0)).alias("c")).first())
    return int(row["c"])


# -- parameter pickers -------------------------------------------------------------
def nth_lowest_block(spark: SparkSession, dump_dir: str, n: int = 10) -> int:
    raw_blocks, _ = _raw(spark, dump_dir)
    rows = (raw_blocks.select(F.col("block_number").cast("bigint").alias("b")).distinct()
            .orderBy("b").limit(n).collect())
    return int(rows[-1]["b"]) if rows else 0


def busiest_recipient_hex(v: ServingViews) -> str | None:
    row = lists.busiest_recipient(v.address_tx).first()
    return bytes(row["address"]).hex() if row else None


def busiest_block(v: ServingViews) -> int:
    row = (v.tx.groupBy("block_number").count()
           .orderBy(F.col("count").desc(), F.col("block_number").asc()).first())
    return int(row["block_number"]) if row else 0


def typed_rehashed_transaction(v: ServingViews) -> str | None:
    """A stored hash that reappears at a later position (else the lowest stored
    hash), typed as '0X' plus uppercase hex."""
    again = (v.address_tx.where(F.col("direction") == 0).groupBy("transaction_hash").count()
             .where(F.col("count") > 1).orderBy("transaction_hash").first())
    if again is None:
        again = v.tx.select("transaction_hash").orderBy("transaction_hash").first()
    return None if again is None else "0X" + bytes(again["transaction_hash"]).hex().upper()


# -- conform, enrich, ledger, audits -------------------------------------------------
def conform_blocks_job(spark, dump_dir):
    return conform_blocks(_raw(spark, dump_dir)[0])


def conform_transactions_job(spark, dump_dir):
    return conform_transactions(_raw(spark, dump_dir)[1])


def enrich_transactions_job(spark, dump_dir):
    raw_blocks, raw_tx = _raw(spark, dump_dir)
    return enrich_transactions(conform_transactions(raw_tx), conform_blocks(raw_blocks)).select(
        "transaction_hash", "block_number", "transaction_index", "from_address", "to_address",
        "value_string", "gas_used", "gas_price", "success", "block_timestamp")


def address_ledger_job(spark, dump_dir):
    """The ledger of every transaction whose block is in the dump, a block 0 included."""
    return serving_views(*_raw(spark, dump_dir), after=-1).address_tx


def constraint_violations_job(spark, dump_dir):
    """Audit of the candidate tables before conflict handling (repeats kept)."""
    raw_blocks, raw_tx = _raw(spark, dump_dir)
    blocks = conform_blocks(raw_blocks)
    enriched = enrich_transactions(conform_transactions(raw_tx), blocks)
    return audit.constraint_violations(
        {"blocks": blocks, "tx": enriched, "address_tx": address_ledger(enriched)})


def head_block_job(spark, dump_dir):
    return audit.head_block(_raw(spark, dump_dir)[0])


def pending_row_counts_job(spark, dump_dir):
    raw_blocks, raw_tx = _raw(spark, dump_dir)
    return audit.pending_row_counts(raw_blocks, raw_tx, loader_checkpoint(spark, dump_dir))


def range_row_counts_job(spark, dump_dir):
    raw_blocks, raw_tx = _raw(spark, dump_dir)
    return audit.range_row_counts(raw_blocks, raw_tx, loader_checkpoint(spark, dump_dir))


def orphan_transactions_job(spark, dump_dir):
    return audit.orphan_transactions(*_raw(spark, dump_dir))


def scan_block_range_job(spark, dump_dir):
    raw_blocks, raw_tx = _raw(spark, dump_dir)
    return dumps.scan_block_range(raw_blocks, raw_tx, loader_checkpoint(spark, dump_dir) + 1, None)


# -- values, fees, time, hex ---------------------------------------------------------
def transaction_values_job(spark, dump_dir):
    return reports.transaction_values(_raw(spark, dump_dir)[1])


def hex_transaction_values_job(spark, dump_dir):
    return reports.hex_transaction_values(dumps.read_table(spark, dump_dir, dumps.WEI_HEX_AMOUNTS))


def transaction_fees_job(spark, dump_dir):
    return fees.transaction_fees(served(spark, dump_dir).tx)


def block_fee_totals_job(spark, dump_dir):
    return fees.block_fee_totals(served(spark, dump_dir).tx)


def daily_fee_totals_job(spark, dump_dir):
    return fees.daily_fee_totals(served(spark, dump_dir).tx)


def address_value_totals_job(spark, dump_dir):
    return fees.address_value_totals(served(spark, dump_dir).address_tx)


def localize_timestamps_job(spark, dump_dir):
    """The times of every block in the dump, a block 0 included."""
    return reports.localize_timestamps(serving_views(*_raw(spark, dump_dir), after=-1).blocks)


def export_hex_identifiers_job(spark, dump_dir):
    return reports.export_hex_identifiers(served(spark, dump_dir).tx)


def transaction_report_job(spark, dump_dir):
    return reports.transaction_report(served(spark, dump_dir).tx)


def block_report_job(spark, dump_dir):
    v = served(spark, dump_dir)
    return reports.block_report(v.blocks, v.tx)


def address_report_job(spark, dump_dir):
    v = served(spark, dump_dir)
    return reports.address_report(lookups.all_address_summaries(v.address_tx, v.blocks))


# -- gas -----------------------------------------------------------------------------
def gas_series_job(spark, dump_dir):
    return gas.gas_series(served(spark, dump_dir).tx, SERIES_START, SERIES_END, SERIES_WIDTH)


def gas_trend_job(spark, dump_dir):
    return gas.gas_trend(served(spark, dump_dir).tx, "Last 7 days", TREND_NOW)


def gas_summary_job(spark, dump_dir):
    return gas.gas_summary(gas.gas_trend(served(spark, dump_dir).tx, "Last 30 days", TREND_NOW))


def daily_gas_by_cet_day_job(spark, dump_dir):
    v = served(spark, dump_dir)
    return gas.daily_gas_by_cet_day(v.blocks, v.tx)


def approx_gas_price_percentiles_job(spark, dump_dir):
    return gas.approx_gas_price_percentiles(served(spark, dump_dir).tx)


def block_gas_price_job(spark, dump_dir):
    return gas.block_gas_price(served(spark, dump_dir).tx)


def _blocks_between(spark, dump_dir, start, end, limit=1000):
    raw = _raw(spark, dump_dir)
    blocks = stored(gas.newest_blocks(served(spark, dump_dir).blocks, start, end, limit), "newest-blocks")
    return gas.blocks_in_range(blocks, pages.served_in_blocks(blocks, *raw), start, end, limit)


def blocks_in_range_job(spark, dump_dir):
    return _blocks_between(spark, dump_dir, RANGE_START, RANGE_END)


def blocks_by_date_job(spark, dump_dir):
    return _blocks_between(spark, dump_dir, gas.cet_day_bounds(DATE_RANGE[0])[0], gas.cet_day_bounds(DATE_RANGE[1])[1])


# -- lists and lookups ---------------------------------------------------------------
def recent_blocks_job(spark, dump_dir):
    return lists.recent_blocks(served(spark, dump_dir).blocks, 20)


def recent_transactions_job(spark, dump_dir):
    return lists.recent_transactions(pages.latest_served(*_raw(spark, dump_dir), 20), 20)


def block_transactions_job(spark, dump_dir):
    block = busiest_block(served(spark, dump_dir))
    number = spark.range(block, block + 1).select(F.col("id").alias("block_number"))
    return lists.block_transactions(pages.served_in_blocks(number, *_raw(spark, dump_dir)), block, 100)


def _own_ledger(spark, dump_dir, address_hex):
    address = None if address_hex is None else bytes.fromhex(address_hex)
    return pages.ledger_of_address(address, *_raw(spark, dump_dir))


def address_activity_job(spark, dump_dir):
    address = busiest_recipient_hex(served(spark, dump_dir))
    return lists.address_activity(_own_ledger(spark, dump_dir, address), address, 100)


def top_active_addresses_job(spark, dump_dir):
    return lists.top_active_addresses(served(spark, dump_dir).address_tx, 100)


def contract_creations_job(spark, dump_dir):
    return lists.contract_creations(served(spark, dump_dir).tx)


def self_transfers_job(spark, dump_dir):
    return lists.self_transfers(served(spark, dump_dir).tx)


def empty_blocks_job(spark, dump_dir):
    v = served(spark, dump_dir)
    return lists.empty_blocks(v.blocks, v.tx)


def find_block_job(spark, dump_dir):
    return lookups.find_block(served(spark, dump_dir).blocks, nth_lowest_block(spark, dump_dir))


def block_detail_job(spark, dump_dir):
    return lookups.block_detail(served(spark, dump_dir).blocks, nth_lowest_block(spark, dump_dir))


def find_transaction_job(spark, dump_dir):
    v = served(spark, dump_dir)
    return lookups.find_transaction(v.tx, typed_rehashed_transaction(v))


def transaction_detail_job(spark, dump_dir):
    v = served(spark, dump_dir)
    return lookups.transaction_detail(v.tx, typed_rehashed_transaction(v))


def find_address_job(spark, dump_dir):
    address = busiest_recipient_hex(served(spark, dump_dir))
    return lookups.find_address(_own_ledger(spark, dump_dir, address), address)


def address_summary_job(spark, dump_dir):
    v = served(spark, dump_dir)
    address = busiest_recipient_hex(v)
    return lookups.address_summary(_own_ledger(spark, dump_dir, address), v.blocks, address)


def all_address_summaries_job(spark, dump_dir):
    v = served(spark, dump_dir)
    return lookups.all_address_summaries(v.address_tx, v.blocks)


# -- search --------------------------------------------------------------------------
def normalize_identifiers_job(spark, dump_dir):
    return search.normalize_identifiers(dumps.read_table(spark, dump_dir, dumps.SEARCH_REQUESTS))


def resolve_searches_job(spark, dump_dir):
    v = served(spark, dump_dir)
    return search.resolve_searches(dumps.read_table(spark, dump_dir, dumps.SEARCH_REQUESTS),
                                   v.blocks, v.tx, v.address_tx)


def search_page_results_job(spark, dump_dir):
    v = served(spark, dump_dir)
    return search.search_page_results(dumps.read_table(spark, dump_dir, dumps.SEARCH_REQUESTS),
                                      v.blocks, v.tx, v.address_tx)


# -- loads ---------------------------------------------------------------------------
def new_store(spark: SparkSession, label: str) -> ServingStore:
    return ServingStore(spark, new_store_root(spark, label))


def serving_tables_backfill_job(spark, dump_dir):
    """Backfill a fresh store from the whole dump; per-table row counts and heads."""
    store = new_store(spark, "backfill")
    load.serving_tables_backfill(store, *_raw(spark, dump_dir))
    return store.table_stats()


def batched_backfill_job(spark, dump_dir):
    store = new_store(spark, "batched")
    return load.batched_backfill(store, *_raw(spark, dump_dir), width=schemas.DEFAULT_BATCH_WIDTH)


def dropped_source_rows_job(spark, dump_dir):
    """Backfill a fresh store and write the quarantine of raw rows it did not keep
    beside the serving tables; returns the quarantine."""
    store = new_store(spark, "quarantine")
    raw_blocks, raw_tx = _raw(spark, dump_dir)
    load.serving_tables_backfill(store, raw_blocks, raw_tx)
    store.replace_table("quarantine", audit.dropped_source_rows(raw_blocks, raw_tx, store.read("tx")))
    return store.read("quarantine")


def set_ingest_checkpoint_job(spark, dump_dir):
    """Copy the dump's checkpoint table into a store and set the block loader's
    checkpoint there; returns the whole table after the upsert."""
    store = new_store(spark, "checkpoint")
    current = dumps.read_table(spark, dump_dir, dumps.INGEST_CHECKPOINTS).select(
        "pipeline_name", "last_ingested_block", "updated_at")
    store.write_small("ingestion_meta", load.upsert_checkpoint(current, schemas.LOADER_PIPELINE,
                                                               CHECKPOINT_TARGET))
    return store.read("ingestion_meta")



# -- streams -------------------------------------------------------------------------
def _stream_ingest(spark, dump_dir, label):
    from chainlens.streaming.ingest import run_streaming_ingest

    store = new_store(spark, label)
    run_streaming_ingest(spark, dumps.table_path(dump_dir, dumps.RAW_BLOCKS),
                         dumps.table_path(dump_dir, dumps.RAW_TRANSACTIONS), store)
    return store


def streaming_ingest_job(spark, dump_dir):
    return _stream_ingest(spark, dump_dir, "stream-ingest").table_stats(("blocks", "tx", "address_tx"))


def streaming_gas_series_job(spark, dump_dir):
    from chainlens.streaming.rollups import run_gas_series_stream

    store = _stream_ingest(spark, dump_dir, "stream-gas")
    return run_gas_series_stream(spark, store, SERIES_START, SERIES_END, SERIES_WIDTH)


def streaming_address_counts_job(spark, dump_dir):
    from chainlens.streaming.rollups import run_address_counts_stream

    return run_address_counts_stream(spark, _stream_ingest(spark, dump_dir, "stream-addresses"))


def streaming_search_resolution_job(spark, dump_dir):
    from chainlens.streaming.search import run_search_stream

    store = new_store(spark, "stream-search")
    load.serving_tables_backfill(store, *_raw(spark, dump_dir))
    return run_search_stream(spark, dumps.table_path(dump_dir, dumps.SEARCH_REQUESTS), store)


# -- approximate statistics ------------------------------------------------------------
def approx_distinct_addresses_job(spark, dump_dir):
    from chainlens.plans.approx import approx_distinct_addresses

    return approx_distinct_addresses(served(spark, dump_dir).address_tx)


def approx_top_recipients_job(spark, dump_dir):
    from chainlens.plans.approx import approx_top_recipients

    return approx_top_recipients(served(spark, dump_dir).address_tx)


def hourly_gas_prices(spark, dump_dir):
    """The gas series of the whole dump by hour, stored."""
    return stored(gas.gas_series(served(spark, dump_dir).tx, None, None, gas_forecast.HOUR), "hourly-gas")


def gas_price_forecast_job(spark, dump_dir):
    return gas_forecast.gas_price_forecast(hourly_gas_prices(spark, dump_dir))


# -- accounts and whole-chain checks -----------------------------------------------------
def trace_funds_job(spark, dump_dir):
    """Where ether of the busiest sender can have gone."""
    tx = served(spark, dump_dir).tx
    return accounts.trace_funds(tx, accounts.busiest_sender(tx))


def address_statement_job(spark, dump_dir):
    return accounts.address_statement(served(spark, dump_dir).tx)


def address_counterparties_job(spark, dump_dir):
    return accounts.address_counterparties(served(spark, dump_dir).address_tx)


def address_rank_job(spark, dump_dir):
    return network.address_rank(served(spark, dump_dir).tx)


def block_time_gaps_job(spark, dump_dir):
    return block_checks.block_time_gaps(served(spark, dump_dir).blocks)


def block_gas_reconciliation_job(spark, dump_dir):
    v = served(spark, dump_dir)
    return block_checks.block_gas_reconciliation(v.blocks, v.tx)


def gas_price_by_type_job(spark, dump_dir):
    return block_checks.gas_price_by_type(served(spark, dump_dir).tx)


def contract_method_usage_job(spark, dump_dir):
    return block_checks.contract_method_usage(served(spark, dump_dir).tx)


def priority_fee_history_job(spark, dump_dir):
    v = served(spark, dump_dir)
    return block_checks.priority_fee_history(v.blocks, v.tx)


# -- added dashboards --------------------------------------------------------------
def builder_share_job(spark, dump_dir):
    return reports.builder_share(served(spark, dump_dir).blocks)


def daily_burned_fees_job(spark, dump_dir):
    return fees.daily_burned_fees(served(spark, dump_dir).blocks)
