"""Each query against its expected-result statement in DuckDB, on a sample dump and
on the dump with extra nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from chainlens import jobs
from chainlens.operators import audit, conform, ledger, serving
from chainlens.plans import accounts, block_checks, fees, gas, lists, load, lookups, reports, search
from chainlens.sources import dumps

from tests.conftest import assert_matches_sql, dump_dir

CASES = [
    ("conform_blocks", jobs.conform_blocks_job, conform.CONFORM_BLOCKS_SQL),
    ("conform_transactions", jobs.conform_transactions_job, conform.CONFORM_TRANSACTIONS_SQL),
    ("enrich_transactions", jobs.enrich_transactions_job, ledger.ENRICH_TRANSACTIONS_SQL),
    ("address_ledger", jobs.address_ledger_job, serving.ADDRESS_LEDGER_SQL),
    ("constraint_violations", jobs.constraint_violations_job, audit.CONSTRAINT_VIOLATIONS_SQL),
    ("head_block", jobs.head_block_job, audit.HEAD_BLOCK_SQL),
    ("pending_row_counts", jobs.pending_row_counts_job, audit.PENDING_ROW_COUNTS_SQL),
    ("range_row_counts", jobs.range_row_counts_job, audit.RANGE_ROW_COUNTS_SQL),
    ("orphan_transactions", jobs.orphan_transactions_job, audit.ORPHAN_TRANSACTIONS_SQL),
    ("dropped_source_rows", jobs.dropped_source_rows_job, audit.DROPPED_SOURCE_ROWS_SQL),
    ("scan_block_range", jobs.scan_block_range_job, dumps.SCAN_ABOVE_CHECKPOINT_SQL),
    ("transaction_values", jobs.transaction_values_job, reports.TRANSACTION_VALUES_SQL),
    ("hex_transaction_values", jobs.hex_transaction_values_job, reports.HEX_TRANSACTION_VALUES_SQL),
    ("transaction_fees", jobs.transaction_fees_job, fees.TRANSACTION_FEES_SQL),
    ("block_fee_totals", jobs.block_fee_totals_job, fees.BLOCK_FEE_TOTALS_SQL),
    ("daily_fee_totals", jobs.daily_fee_totals_job, fees.DAILY_FEE_TOTALS_SQL),
    ("address_value_totals", jobs.address_value_totals_job, fees.ADDRESS_VALUE_TOTALS_SQL),
    ("localize_timestamps", jobs.localize_timestamps_job, reports.LOCALIZE_TIMESTAMPS_SQL),
    ("export_hex_identifiers", jobs.export_hex_identifiers_job, reports.EXPORT_HEX_IDENTIFIERS_SQL),
    ("transaction_report", jobs.transaction_report_job, reports.TRANSACTION_REPORT_SQL),
    ("block_report", jobs.block_report_job, reports.BLOCK_REPORT_SQL),
    ("gas_series", jobs.gas_series_job, gas.GAS_SERIES_HOURLY_SQL),
    ("gas_trend", jobs.gas_trend_job, gas.GAS_TREND_LAST_7_DAYS_SQL),
    ("gas_summary", jobs.gas_summary_job, gas.GAS_SUMMARY_LAST_30_DAYS_SQL),
    ("daily_gas_by_cet_day", jobs.daily_gas_by_cet_day_job, gas.DAILY_GAS_BY_CET_DAY_SQL),
    ("block_gas_price", jobs.block_gas_price_job, gas.BLOCK_GAS_PRICE_SQL),
    ("blocks_in_range", jobs.blocks_in_range_job, gas.BLOCKS_IN_RANGE_SQL),
    ("blocks_by_date", jobs.blocks_by_date_job, gas.BLOCKS_BY_DATE_SQL),
    ("recent_blocks", jobs.recent_blocks_job, lists.RECENT_BLOCKS_SQL),
    ("recent_transactions", jobs.recent_transactions_job, lists.RECENT_TRANSACTIONS_SQL),
    ("block_transactions", jobs.block_transactions_job, lists.BUSIEST_BLOCK_TRANSACTIONS_SQL),
    ("address_activity", jobs.address_activity_job, lists.BUSIEST_RECIPIENT_ACTIVITY_SQL),
    ("top_active_addresses", jobs.top_active_addresses_job, lists.TOP_ACTIVE_ADDRESSES_SQL),
    ("contract_creations", jobs.contract_creations_job, lists.CONTRACT_CREATIONS_SQL),
    ("self_transfers", jobs.self_transfers_job, lists.SELF_TRANSFERS_SQL),
    ("empty_blocks", jobs.empty_blocks_job, lists.EMPTY_BLOCKS_SQL),
    ("find_block", jobs.find_block_job, lookups.TENTH_LOWEST_FIND_BLOCK_SQL),
    ("block_detail", jobs.block_detail_job, lookups.TENTH_LOWEST_BLOCK_DETAIL_SQL),
    ("find_address", jobs.find_address_job, lookups.BUSIEST_RECIPIENT_FIND_ADDRESS_SQL),
    ("normalize_identifiers", jobs.normalize_identifiers_job, search.NORMALIZE_IDENTIFIERS_SQL),
    ("resolve_searches", jobs.resolve_searches_job, search.RESOLVE_SEARCHES_SQL),
    ("search_page_results", jobs.search_page_results_job, search.SEARCH_PAGE_RESULTS_SQL),
    ("serving_tables_backfill", jobs.serving_tables_backfill_job, load.STORED_TABLE_STATS_SQL),
    ("batched_backfill", jobs.batched_backfill_job, load.BATCHED_BACKFILL_SQL),
    ("find_transaction", jobs.find_transaction_job, lookups.REHASHED_FIND_TRANSACTION_SQL),
    ("transaction_detail", jobs.transaction_detail_job, lookups.REHASHED_TRANSACTION_DETAIL_SQL),
    ("builder_share", jobs.builder_share_job, reports.BUILDER_SHARE_SQL),
    ("daily_burned_fees", jobs.daily_burned_fees_job, fees.DAILY_BURNED_FEES_SQL),
    ("address_counterparties", jobs.address_counterparties_job, accounts.ADDRESS_COUNTERPARTIES_SQL),
    ("block_time_gaps", jobs.block_time_gaps_job, block_checks.BLOCK_TIME_GAPS_SQL),
    ("block_gas_reconciliation", jobs.block_gas_reconciliation_job, block_checks.BLOCK_GAS_RECONCILIATION_SQL),
    ("gas_price_by_type", jobs.gas_price_by_type_job, block_checks.GAS_PRICE_BY_TYPE_SQL),
    ("contract_method_usage", jobs.contract_method_usage_job, block_checks.CONTRACT_METHOD_USAGE_SQL),
    ("priority_fee_history", jobs.priority_fee_history_job, block_checks.PRIORITY_FEE_HISTORY_SQL),
]

ORDERED = {"recent_blocks", "recent_transactions", "block_transactions", "address_activity",
           "top_active_addresses", "gas_series", "blocks_in_range", "blocks_by_date"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_expected_sql(spark, folder, name, job, sql):
    path = dump_dir(folder)
    assert_matches_sql(job(spark, path), sql, path, ordered=name in ORDERED)
