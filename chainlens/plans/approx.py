"""Approximate ledger statistics for dashboards over very large ranges.

* ``approx_distinct_addresses``: HyperLogLog++ sketches per CET day and for the
  whole ledger in one ``rollup``; each sketch is a fixed-size buffer merged
  map-side, so a day's cost does not grow with its distinct addresses.
* ``approx_top_recipients``: heavy hitters from mergeable Misra-Gries summaries:
  each partition keeps at most k counters, so the shuffle carries k rows per
  partition instead of a per-address aggregate of the whole ledger, and every
  estimate is within N/(k+1) of the exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.cet import cet_day
from chainlens.functions.hexid import to_hex

# Relative standard deviation of the distinct-address sketches.
DISTINCT_RSD = 0.005


def approx_distinct_addresses(ledger: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per CET day of block_timestamp, and once with day NULL for the whole
    ledger: exact row count and estimated distinct addresses (never above the
    row count)."""
    rows = ledger.select("address", cet_day(F.col("block_timestamp")).alias("day"))
    per = (rows.rollup("day")
           .agg(F.count(F.lit(1)).alias("ledger_rows"),
                F.approx_count_distinct("address", rsd).alias("_approx"),
                F.grouping_id().alias("_level")))
    return (per.where((F.col("_level") == 1) | F.col("day").isNotNull())
            .select(F.when(F.col("_level") == 0, F.col("day")).alias("day"), "ledger_rows",
                    F.least(F.col("_approx"), F.col("ledger_rows")).alias("approx_addresses")))


# Counters per partition summary; every estimate is within N / (k + 1) of the
# exact count, N the number of received rows.
HEAVY_HITTER_COUNTERS = 2000


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary of the ``address`` column: at most k
    (address, lower-bound count) rows plus one row carrying the partition's row
    count. Each Arrow batch is counted with ``value_counts`` and merged into the
    running summary, which is then cut back to k counters by subtracting the
    (k+1)-th largest count (the mergeable form of the summary)."""
    def summarize(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            summary = summary.add(pdf["address"].value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"address": list(summary.index) + [None],
                            "est": list(summary.values) + [0],
                            "total": [0] * len(summary) + [total]})
    return summarize


def approx_top_recipients(ledger: DataFrame, share: float = 0.01,
                          counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Every address receiving at least ``share`` of all received ledger rows,
    with its estimated count (never above the exact count, at most N/(k+1)
    below it) and its share of the total.

    One pass over the received rows: each partition sends at most ``counters``
    rows to the merge, whatever the number of distinct addresses or the size of
    the hottest one.
    """
    received = ledger.where(F.col("direction") == 1).select("address")
    summaries = received.mapInPandas(_misra_gries(counters), "address binary, est long, total long")
    merged = (summaries.groupBy("address")
              .agg(F.sum("est").alias("est"), F.sum("total").alias("total"))
              .persist())
    n = merged.where(F.col("address").isNull()).select("total").first()
    n = int(n["total"]) if n is not None and n["total"] is not None else 0
    floor = (share - 1.0 / (counters + 1)) * n
    return (merged.where(F.col("address").isNotNull() & (F.col("est") >= F.lit(floor)) & (F.col("est") > 0))
            .select(to_hex(F.col("address")).alias("address_hex"), F.col("est").alias("est_received"),
                    (F.col("est") / F.lit(max(n, 1))).alias("share")))
