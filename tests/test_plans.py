"""Physical plan shapes: pushdown, pruning, top-k, shuffles and no Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainlens import jobs
from chainlens.operators import serving
from chainlens.plans import gas, lists, load, lookups
from chainlens.sources.store import ServingStore, new_store_root
from chainlens.sources import dumps
from tests.conftest import dump_dir


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def store(spark):
    d = dump_dir("sf0.001")
    s = ServingStore(spark, new_store_root(spark, "plans"))
    load.serving_tables_backfill(s, dumps.read_table(spark, d, dumps.RAW_BLOCKS),
                                 dumps.read_table(spark, d, dumps.RAW_TRANSACTIONS))
    return s


def test_hash_lookup_is_pushed_into_the_scan(store):
    h = store.read("tx").select("transaction_hash").first()["transaction_hash"].hex()
    p = plan(lookups.find_transaction(store.read("tx"), "0X" + h.upper()))
    assert "EqualTo(transaction_hash" in p


def test_address_lookup_is_pushed_into_the_scan(store):
    a = store.read("address_tx").select("address").first()["address"].hex()
    p = plan(lookups.find_address(store.read("address_tx"), a))
    assert "EqualTo(address" in p


def test_top_k_has_no_global_sort(store):
    for df in (lists.recent_blocks(store.read("blocks")), lists.recent_transactions(store.read("tx"))):
        p = plan(df)
        assert "TakeOrderedAndProject" in p and "rangepartitioning" not in p


def test_time_range_filter_reaches_the_scan_and_prunes_columns(store):
    p = plan(gas.gas_series(store.read("tx"), 1710720000, 1712534399, 3600))
    assert "GreaterThanOrEqual(block_timestamp,1710720000)" in p
    assert "LessThanOrEqual(block_timestamp,1712534399)" in p
    read_schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "gas_price" in read_schema
    assert "input" not in read_schema and "value_string" not in read_schema


def test_bucket_reads_prune_partitions(store):
    p = plan(store.read_buckets("tx", [389]))
    assert "PartitionFilters: [isnotnull(block_bucket" in p and "389" in p


def test_serving_rules_shuffle_transactions_once(spark):
    d = dump_dir("sf0.001")
    p = plan(jobs.served(spark, d).tx)
    assert p.count("hashpartitioning(transaction_hash") == 1
    assert "SortAggregate" not in p


def test_no_python_evaluation_in_query_plans(spark):
    d = dump_dir("sf0.001")
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")
    for name in ["transaction_report", "block_report", "address_report", "search_page_results",
                 "gas_trend", "daily_fee_totals", "address_value_totals", "all_address_summaries",
                 "resolve_searches", "hex_transaction_values", "transaction_values", "daily_gas_by_cet_day"]:
        p = plan(getattr(jobs, f"{name}_job")(spark, d))
        assert not any(node in p for node in python_nodes), name


def test_search_resolution_does_not_shuffle_serving_tables(spark, store):
    from chainlens.plans import search

    h = store.read("tx").select("transaction_hash").first()["transaction_hash"].hex()
    searches = spark.createDataFrame([(1, h), (2, "10"), (3, "0x" + "ab" * 20)], "query_id long, query string")
    p = plan(search.resolve_searches(searches, store.read("blocks"), store.read("tx"), store.read("address_tx")))
    assert p.count("BroadcastHashJoin LeftSemi") >= 3
    assert "hashpartitioning(transaction_hash" not in p


@pytest.mark.parametrize("name", ["recent_transactions", "block_transactions", "blocks_in_range"])
def test_pages_do_not_rank_all_transactions(spark, name):
    """Their rows are picked first, so the ranking by hash over the whole dump is gone."""
    p = plan(getattr(jobs, f"{name}_job")(spark, dump_dir("sf0.001")))
    assert ") Window" not in p and "WindowGroupLimit" not in p


@pytest.mark.parametrize("name", ["address_activity", "find_address"])
def test_address_pages_read_the_rows_of_their_address(spark, name):
    p = plan(getattr(jobs, f"{name}_job")(spark, dump_dir("sf0.001")))
    assert "Or(EqualTo(from_address" in p


def test_repeated_keys_are_found_by_short_hashes(spark, monkeypatch):
    moved = []
    monkeypatch.setattr(serving, "stored", lambda df, label: moved.append([kind for _, kind in df.dtypes]) or df)
    rows = spark.createDataFrame([(b"a", 1), (b"a", 2), (b"b", 3), (None, 4), (None, 5)], "transaction_hash binary, n int")
    once = serving.reduce_repeated(rows, ["transaction_hash"],
                                   lambda repeated: repeated.groupBy("transaction_hash").agg(F.min("n").alias("n")))
    assert sorted(r.n for r in once.collect()) == [1, 3, 4, 5]
    assert moved == [["bigint"]]
