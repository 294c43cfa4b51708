"""Page queries on built rows and on the sample dump."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainlens.operators import pages
from chainlens.operators.serving import serving_views
from chainlens.plans import lists, lookups
from chainlens.sources import dumps
from tests.builders import a20, blocks_df, tx_df
from tests.conftest import dump_dir


def test_self_transfer_activity_lists_sent_before_received(spark):
    blocks = blocks_df(spark, [(1, 10), (2, 20)])
    txs = tx_df(spark, [(1, 0, 1, 3, 4, "1", 10), (1, 1, 2, 3, 3, "2", 10), (2, 0, 3, 5, 3, "3", 10)])
    v = serving_views(blocks, txs)
    rows = [(r["block_number"], r["transaction_index"], r["direction"])
            for r in lists.address_activity(v.address_tx, "0x" + a20(3).hex(), 100).collect()]
    assert rows == [(2, 0, 1), (1, 1, 0), (1, 1, 1), (1, 0, 0)]
    summary = lookups.address_summary(v.address_tx, v.blocks, a20(3).hex()).first()
    assert (summary["tx_count"], summary["first_block"], summary["latest_block"]) == (4, 1, 2)
    assert (summary["first_block_timestamp"], summary["latest_block_timestamp"]) == (10, 20)
    assert lookups.find_address(v.address_tx, "0x" + a20(99).hex()).count() == 0


def test_scan_of_a_single_block(spark):
    d = dump_dir("sf0.01")
    raw_blocks = dumps.read_table(spark, d, dumps.RAW_BLOCKS)
    raw_tx = dumps.read_table(spark, d, dumps.RAW_TRANSACTIONS)
    b = [r[0] for r in raw_blocks.select("block_number").distinct().orderBy("block_number").limit(10).collect()][-1]
    got = {r["table_name"]: r for r in dumps.scan_block_range(raw_blocks, raw_tx, b, b).collect()}
    assert got["raw_blocks"]["row_count"] == raw_blocks.where(F.col("block_number") == b).count()
    assert got["raw_transactions"]["row_count"] == raw_tx.where(F.col("block_number") == b).count()
    assert got["raw_blocks"]["min_block"] == got["raw_blocks"]["max_block"] == b
    empty = {r["table_name"]: r for r in dumps.scan_block_range(raw_blocks, raw_tx, 1, 1).collect()}
    assert empty["raw_blocks"]["row_count"] == 0 and empty["raw_blocks"]["min_block"] is None


def test_latest_rows_beyond_copies_orphans_and_repeated_hashes(spark):
    """The last 30 rows of the dump are all served elsewhere or not at all."""
    blocks = blocks_df(spark, [(n, 10 * n) for n in range(1, 8)])
    txs = tx_df(spark, [(n, i, 10 * n + i, 1, 2, "1", 1) for n in range(1, 6) for i in range(3)]
                + [(6, i, 10 + i % 3, 1, 2, "1", 1) for i in range(10)] + [(7, 0, 30, 1, 2, "1", 1)] * 10
                + [(9, i, 900 + i, 1, 2, "1", 1) for i in range(10)])
    served = serving_views(blocks, txs).tx
    for k in (1, 4, 100):
        found = lists.recent_transactions(pages.latest_served(blocks, txs, k), k).collect()
        assert found == lists.recent_transactions(served, k).collect() and len(found) == min(k, 15)
    wanted = spark.createDataFrame([(1,), (6,), (9,)], "block_number bigint")
    assert sorted(pages.served_in_blocks(wanted, blocks, txs).select(*served.columns).collect()) == sorted(
        served.where("block_number in (1, 6, 9)").collect())
