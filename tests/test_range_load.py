"""Ranges that are loaded side by side, on a small dump made up for the tests."""

from __future__ import annotations

import pytest

from chainlens.plans import load
from chainlens.plans.range_load import RangeLoad, RangesFailed
from chainlens.sources.store import ServingStore, new_store_root
from tests.builders import blocks_df, h32, tx_df
from tests.test_repairs import Stopped, contents


class Flaky(RangeLoad):
    """Fails to write one table of some ranges."""

    stops: tuple[str, set[int]] = ("", set())
    written: list[int]

    def write_part(self, table, first, rows):
        if table == self.stops[0] and first in self.stops[1]:
            raise Stopped
        if table == "blocks":
            self.written.append(first)
        super().write_part(table, first, rows)


@pytest.fixture(scope="module")
def dump(spark):
    """Blocks 3 to 12 without 7 and 8; hash 1 stands in three ranges, block 0 is not loaded."""
    blocks = blocks_df(spark, [(n, 100 + n) for n in (0, 3, 4, 5, 6, 9, 10, 11, 12, 12)])
    txs = tx_df(spark, [(0, 0, 9, 1, 2, "1", 1), (3, 0, 2, 1, 2, "1", 1), (5, 0, 1, 1, 2, "1", 1), (7, 0, 1, 1, 2, "1", 1),
                        (9, 1, 1, 1, 2, "1", 1), (12, 0, 1, 1, 2, "1", 1), (12, 1, 3, 2, None, "1", 1), (12, 1, 3, 2, None, "1", 1)])
    return blocks, txs


@pytest.mark.parametrize("table", ["blocks", "tx", "address_tx"])
def test_only_failed_ranges_are_repeated(spark, dump, monkeypatch, table):
    whole = ServingStore(spark, new_store_root(spark, "whole"), bucket_width=4)
    load.serving_tables_backfill(whole, *dump)
    store = ServingStore(spark, new_store_root(spark, "ranges"), bucket_width=4)
    ranges = Flaky(store, *dump, width=2)
    ranges.stops, ranges.written = (table, {5, 7, 11}), []
    with pytest.raises(RangesFailed) as failure:
        ranges.run()
    assert set(failure.value.ranges) == {5, 7, 11} and load.read_checkpoint(store) == 0
    assert not any(contents(store).values())
    ranges.stops, ranges.written = ("", set()), []
    with monkeypatch.context() as patch:  # published in part
        patch.setattr(store, "fill_buckets", lambda name, rows, fill=store.fill_buckets:
                      fill(name, rows) if name == "blocks" else (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            ranges.run()
    assert sorted(ranges.written) == [5, 7, 11] and load.read_checkpoint(store) == 0
    report = sorted(map(tuple, ranges.run().collect()))
    assert report == [(3, 4, 1, 2, 1, 2), (5, 6, 2, 2, 1, 2), (7, 8, 2, 0, 0, 0), (9, 10, 1, 2, 0, 2), (11, 12, 2, 2, 1, 3)]
    assert sorted(ranges.written) == [5, 7, 11]
    assert contents(store) == contents(whole) and load.read_checkpoint(store) == 12
    assert [r.block_number for r in store.read("tx").collect() if r.transaction_hash == h32(1)] == [5]


def test_a_store_with_tables_is_refused_and_an_empty_dump_loads_nothing(spark, dump):
    store = ServingStore(spark, new_store_root(spark, "ranges"))
    assert RangeLoad(store, dump[0].limit(0), dump[1]).run().count() == 0
    load.serving_tables_backfill(store, dump[0].where("block_number < 5"), dump[1])
    with pytest.raises(ValueError):
        RangeLoad(store, *dump).run()
