"""Address summaries of a small dump, with the answers written out."""

from __future__ import annotations

from chainlens.operators.serving import serving_views
from chainlens.plans import lookups
from tests.builders import a20, blocks_df, tx_df


def test_summaries_count_ledger_rows_and_carry_block_times(spark):
    blocks = blocks_df(spark, [(1, 110), (2, 120), (5, 150)])
    txs = tx_df(spark, [
        (1, 0, 1, 7, 8, "1", 10),      # 7 to 8
        (2, 0, 2, 8, 8, "1", 10),      # 8 to itself: two ledger rows
        (5, 0, 3, 7, None, "0", 10),   # 7 creates a contract: one row
        (5, 0, 3, 7, None, "0", 10),   # a copy of the row above
        (4, 0, 4, 9, 7, "1", 10),      # its block is missing
    ])
    views = serving_views(blocks, txs)
    found = {r["address_hex"]: tuple(r)[1:] for r in
             lookups.all_address_summaries(views.address_tx, views.blocks)
             .select("address_hex", "tx_count", "first_block", "first_block_timestamp",
                     "latest_block", "latest_block_timestamp").collect()}
    assert found == {a20(7).hex(): (2, 1, 110, 5, 150), a20(8).hex(): (3, 1, 110, 2, 120)}
