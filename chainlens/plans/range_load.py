"""A backfill whose block ranges are loaded side by side, and retried one by one.

A range does not depend on any other: which range keeps a transaction hash that several
of them hold is settled before the first one starts. So ranges finish in any order, and
small ones do not leave a cluster idle while one is loaded after the other.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators.merge import LoadConflict, load_conflicts
from chainlens.operators.serving import serving_views
from chainlens.plans.load import (first_range_of_hashes, read_checkpoint, require_complete, stored_per_range,
                                  write_checkpoint)
from chainlens.sources.store import TABLES, ServingStore, empty_schema


class RangesFailed(RuntimeError):
    """Some ranges were not loaded. ``ranges`` maps their first block to what went wrong."""

    def __init__(self, ranges: dict[int, BaseException]):
        super().__init__(f"{len(ranges)} ranges failed, the first at block {min(ranges)}: {ranges[min(ranges)]}")
        self.ranges = ranges


class RangeLoad:
    """The backfill of an empty store from one dump, in ranges of ``width`` blocks.

    Each range is written to a folder of its own, the ledger last, so a ledger folder that
    was written to its end is the record of a finished range. When all are finished, the
    tables are published and the checkpoint is set. Until then ``run`` can be repeated with
    the same dump and width: it loads the unfinished ranges only.
    """

    def __init__(self, store: ServingStore, raw_blocks: DataFrame, raw_transactions: DataFrame,
                 width: int = schemas.DEFAULT_BATCH_WIDTH, at_once: int = 8):
        self.store, self.raw_blocks, self.raw_transactions = store, raw_blocks, raw_transactions
        self.width, self.at_once = width, at_once
        first, head = raw_blocks.where("block_number > 0").agg(F.min("block_number"), F.max("block_number")).first()
        self.first, self.head = (1, 0) if first is None else (int(first), int(head))
        self.folder = f"_loads/ranges-{self.first}-{self.head}-{width}"

    def ranges(self) -> list[tuple[int, int]]:
        return [(lo, min(lo + self.width - 1, self.head)) for lo in range(self.first, self.head + 1, self.width)]

    def unfinished(self) -> list[tuple[int, int]]:
        return [r for r in self.ranges() if not self.store.exists(self._part("address_tx", r[0]))]

    def run(self) -> DataFrame:
        """Load what is unfinished; the report of all ranges. Raises RangesFailed, after
        all other ranges were loaded, if some could not be."""
        if read_checkpoint(self.store) < self.head:
            if not self.store.exists(f"{self.folder}/attempts"):
                self._check()
            todo = self.unfinished()
            if todo:
                self._load(todo)
            self._publish()
        return self.report()

    def report(self) -> DataFrame:
        """Attempts and stored rows of every range, empty ones included."""
        stored = stored_per_range(self.store, self.first - 1, self.head, self.width)
        attempts = (self.store.read(f"{self.folder}/attempts", "range_start bigint")
                    .groupBy("range_start").agg(F.count(F.lit(1)).alias("attempts")))
        return stored.join(attempts, "range_start").select(
            "range_start", "range_end", "attempts", "blocks_stored", "tx_stored", "ledger_stored")

    def write_part(self, table: str, first: int, rows: DataFrame) -> None:
        """Store one table of the range that starts at block ``first``."""
        rows.write.mode("overwrite").parquet(self.store.path(self._part(table, first)))

    def _part(self, table: str, first: int) -> str:
        return f"{self.folder}/{table}/range_start={first}"

    def _check(self) -> None:
        """Refuse a load that cannot be finished before anything is written."""
        if any(self.store.exists(name) for name in TABLES):
            raise ValueError("ranges are loaded side by side only into an empty store")
        require_complete(self.raw_blocks, self.raw_transactions, self.first - 1, self.head)
        conflict = load_conflicts(self.store, self.raw_blocks, self.raw_transactions, self.first - 1, self.head).first()
        if conflict:
            raise LoadConflict(f"two transactions claim position {conflict.transaction_index} of block {conflict.block_number}")

    def _load(self, todo: list[tuple[int, int]]) -> None:
        spark = self.store.spark
        kept = first_range_of_hashes(self.store, self.raw_blocks, self.raw_transactions,
                                     self.first - 1, self.head, self.width)
        (spark.createDataFrame([(lo,) for lo, _ in todo], "range_start bigint").coalesce(1)
         .write.mode("append").parquet(self.store.path(f"{self.folder}/attempts")))

        def load(lo: int, hi: int) -> None:
            views = serving_views(self.raw_blocks, self.raw_transactions, after=lo - 1, upto=hi)
            here = kept.where(F.col("rid") == (lo - self.first) // self.width).select("transaction_hash")
            self.write_part("blocks", lo, views.blocks.select(*schemas.BLOCK_COLUMNS))
            self.write_part("tx", lo, views.tx.join(here, "transaction_hash", "left_semi").select(*schemas.SERVED_TX_COLUMNS))
            self.write_part("address_tx", lo, views.address_tx.select(*schemas.LEDGER_COLUMNS))

        with ThreadPoolExecutor(self.at_once) as pool:
            runs = {lo: pool.submit(load, lo, hi) for lo, hi in todo}
        failed = {lo: run.exception() for lo, run in runs.items() if run.exception()}
        if failed:
            raise RangesFailed(failed) from failed[min(failed)]

    def _publish(self) -> None:
        """Every table is written whole, so a stop in between is mended by a rerun."""
        for name in TABLES if self.ranges() else ():
            schema = empty_schema(name)
            rows = self.store.spark.read.schema(schema).parquet(self.store.path(f"{self.folder}/{name}"))
            self.store.fill_buckets(name, rows.select(*schema.names))
        write_checkpoint(self.store, self.head)
