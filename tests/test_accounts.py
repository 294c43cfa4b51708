"""Statements, counterparties, gaps and traced funds against plain Python on small dumps
made up for the tests, and on the sample dump."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainlens import jobs
from chainlens.operators.serving import serving_views
from chainlens.plans import accounts, block_checks
from tests.builders import a20, blocks_df, h32, tx_df
from tests.conftest import dump_dir


def served(spark, rows):
    blocks = blocks_df(spark, [(n, 1000 + n) for n in range(1, 40)])
    return serving_views(blocks, tx_df(spark, rows))


def plain_trace(tx, start):
    """Reached address -> (hops, block, index, hash, sender), transfer by transfer in order."""
    reached = {start: (0, None, None, None, None)}
    for t in sorted(tx, key=lambda t: (t.block_number, t.transaction_index)):
        amount = (t.value_string or "").strip()
        moved = t.success and amount.isascii() and amount.isdigit() and 0 < int(amount) < 10 ** 38
        if moved and t.to_address is not None and t.from_address in reached and t.to_address not in reached:
            reached[t.to_address] = (reached[t.from_address][0] + 1, t.block_number, t.transaction_index,
                                     t.transaction_hash.hex(), t.from_address.hex())
    return {a.hex(): v for a, v in reached.items()}


def traced(df):
    rows = df.collect()
    assert len({r.address_hex for r in rows}) == len(rows)
    return {r.address_hex: tuple(r[1:]) for r in rows}


def test_funds_move_forward_in_time_only(spark):
    """A long chain, a cycle, a shortcut that comes too late, a path against time, an
    address that is reached late first and early on a longer way."""
    chain = [(n, 0, 100 + n, n, n + 1, "5", 1) for n in range(1, 12)]
    others = [(12, 0, 200, 12, 1, "1", 1), (20, 0, 201, 1, 12, "1", 1), (2, 1, 202, 30, 31, "1", 1), (3, 1, 203, 2, 30, "1", 1),
              (30, 0, 204, 1, 40, "1", 1), (31, 0, 205, 40, 41, "1", 1), (9, 1, 206, 8, 40, "1", 1), (10, 1, 207, 40, 41, "1", 1),
              (5, 1, 208, 5, 50, "0", 1), (5, 2, 209, 5, 51, None, 1), (5, 3, 210, 5, "empty", "1", 1), (6, 5, 211, 5, 5, "1", 1)]
    tx = served(spark, [*chain, *others]).tx
    found = traced(accounts.trace_funds(tx, a20(1)))
    assert found == plain_trace(tx.collect(), a20(1))
    assert found[a20(12).hex()][0] == 11 and found[a20(41).hex()][:2] == (9, 10) and a20(31).hex() not in found
    assert traced(accounts.trace_funds(tx, a20(99))) == {a20(99).hex(): (0, None, None, None, None)}
    assert accounts.trace_funds(tx, None).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_traced_funds_of_the_busiest_sender(spark, folder):
    tx = jobs.served(spark, dump_dir(folder)).tx
    start = accounts.busiest_sender(tx)
    rows = tx.select("block_number", "transaction_index", "transaction_hash", "from_address", "to_address", "success",
                     "value_string").collect()
    assert traced(jobs.trace_funds_job(spark, dump_dir(folder))) == plain_trace(rows, start)


def test_statement_sums_stay_exact_beyond_38_digits(spark):
    huge = str(10 ** 38 - 1)
    rows = [(n, 0, n, 1, 2, huge, 10) for n in (1, 2)] + [(n, 0, n, 2, 1, huge, None) for n in (3, 4)]
    rows += [(5, 0, 5, 1, 1, "7", 3), (6, 0, 6, 1, None, "9", 3), (7, 0, 7, 2, 1, "junk", 3)]
    found = accounts.address_statement(served(spark, rows).tx, chunk_blocks=2).collect()
    expected, balance = [], {1: 0, 2: 0}
    for n, _, h, sender, to, value, price in rows:
        amount, fee = int(value) if value.isdigit() else 0, (price or 0) * 21000
        for who, other, direction, change, paid in ((sender, to, 0, -amount, fee), (to, sender, 1, amount, 0)):
            if who is not None:
                balance[who] += change - paid
                net = balance[who] if abs(balance[who]) < 10 ** 38 else None
                expected.append((a20(who).hex(), n, direction, h32(h).hex(), None if other is None else a20(other).hex(), change, paid, net))
    got = [(r[0], r[1], r[3], r[4], r[5], *(None if x is None else int(x) for x in r[6:])) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert None in [g[-1] for g in got] and all(isinstance(r.amount_wei, Decimal) for r in found)


def test_statement_of_the_sample_dump(spark):
    """Also with chunks so narrow that every busy address is summed in many tasks."""
    tx = jobs.served(spark, dump_dir("sf0.001")).tx
    balance, expected = {}, {}
    rows = tx.select("block_number", "transaction_index", "from_address", "to_address", "gas_price", "gas_used",
                     accounts.moved_wei().alias("moved")).collect()
    for r in sorted(rows, key=lambda r: (r.block_number, r.transaction_index)):
        for who, direction, change in ((r.from_address, 0, -int(r.moved) - (r.gas_price or 0) * (r.gas_used or 0)),
                                       (r.to_address, 1, int(r.moved))):
            if who is not None:
                balance[who] = balance.get(who, 0) + change
                net = balance[who] if abs(balance[who]) < 10 ** 38 else None
                expected[who.hex(), r.block_number, r.transaction_index, direction] = net
    for blocks in (accounts.STATEMENT_BLOCKS, 3):
        found = accounts.address_statement(tx, blocks).select("address_hex", "block_number", "transaction_index", "direction",
                                                              F.col("net_change_wei")).collect()
        assert {tuple(r[:4]): None if r[4] is None else int(r[4]) for r in found} == expected and len(found) == len(expected)


def test_counterparties_of_a_busy_address_are_ranked_in_parts(spark):
    rows = [(1 + n % 30, n, n, 1, 2 + n % 400, "1", 1) for n in range(900)]
    ledger = served(spark, rows).address_tx
    plan = accounts.address_counterparties(ledger)._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(address" in plan and "first_byte" in plan
    found = [r for r in accounts.address_counterparties(ledger).collect() if r.address_hex == a20(1).hex()]
    order = sorted(found, key=lambda r: (-r.tx_count, r.counterparty_hex))
    assert [r.rank for r in order] == list(range(1, 401)) and sum(r.tx_count for r in found) == 900


def test_gaps_across_ranges_of_blocks(spark):
    """No window over single blocks runs in one task."""
    numbers = [1, 2, 5, 6, 9, 30, 31, 64]
    times = [10, 22, None, 40, 52, 50, 62, 74]
    blocks = blocks_df(spark, list(zip(numbers, times)))
    found = {r.block_number: tuple(r[1:]) for r in block_checks.block_time_gaps(blocks, chunk_blocks=4).collect()}
    assert found == {2: (1, 0, 12, 1), 5: (2, 2, None, None), 6: (5, 0, None, None), 9: (6, 2, 12, 2), 30: (9, 20, -2, 5),
                     31: (30, 0, 12, 3), 64: (31, 32, 12, 4)}
