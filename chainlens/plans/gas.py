"""Gas-price analytics: per-block means, epoch-aligned series, trends by
timeframe, CET calendar days and approximate percentiles.

The mean gas price is unweighted and exact: the sum of non-NULL prices is
taken as decimal(38,0) (independent of row order), turned into a double and
divided by the count of priced rows and by 1e9; an all-NULL group is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.cet import cet_day, cet_day_end, cet_day_start, cet_text
from chainlens.functions.hexid import to_hex
from chainlens.functions import duckdb_sql as D
from chainlens.operators.serving import SERVED_TABLES_SQL

HOUR = 3600
DAY = 24 * HOUR

# Preset timeframes of the gas page, as spans in seconds back from "now".
PRESETS = {
    "Last 1 hour": HOUR,
    "Last 6 hours": 6 * HOUR,
    "Last 24 hours": DAY,
    "Last 7 days": 7 * DAY,
    "Last 30 days": 30 * DAY,
}
DEFAULT_PRESET = "Last 24 hours"

# Bucket width by span: (largest span, width) in seconds; longer spans use 3 hours.
WIDTH_STEPS = [(6 * HOUR, 60), (DAY, 300), (7 * DAY, 900), (30 * DAY, HOUR)]
LONGEST_WIDTH = 3 * HOUR


def mean_gas_gwei(price: Column | None = None) -> Column:
    """Aggregate: exact unweighted mean of non-NULL prices, in Gwei, as a double."""
    price = F.col("gas_price") if price is None else price
    total = F.sum(price.cast("decimal(38,0)")).cast("double")
    return total / F.count(price) / F.lit(1e9)


def block_gas_price(tx: DataFrame) -> DataFrame:
    """Mean gas price in Gwei and row count of every block of ``tx``."""
    return tx.groupBy("block_number").agg(
        mean_gas_gwei().alias("avg_gas_price_gwei"), F.count(F.lit(1)).alias("tx_count"))


def bucket_start(ts: Column, width: int) -> Column:
    """Epoch-aligned bucket label: ts rounded down to a multiple of width."""
    return (F.floor(ts / F.lit(width)) * F.lit(width)).cast("bigint")


def gas_series(tx: DataFrame, start_ts: int | None, end_ts: int | None, width: int) -> DataFrame:
    """Mean gas price and row count per bucket of ``block_timestamp`` in
    [start_ts, end_ts] (None for an open bound); empty buckets are absent."""
    rows = tx
    if start_ts is not None:
        rows = rows.where(F.col("block_timestamp") >= F.lit(start_ts))
    if end_ts is not None:
        rows = rows.where(F.col("block_timestamp") <= F.lit(end_ts))
    return (rows.where(F.col("block_timestamp").isNotNull())
            .groupBy(bucket_start(F.col("block_timestamp"), width).alias("bucket_ts"))
            .agg(mean_gas_gwei().alias("avg_gas_price_gwei"), F.count(F.lit(1)).alias("tx_count"))
            .orderBy("bucket_ts"))


def timeframe_bounds(option: str, now: int, custom_start: int | None = None,
                     custom_end: int | None = None) -> tuple[int, int]:
    """(start, end) epoch seconds of a preset counted back from ``now``, or of a
    custom UTC range (both bounds required, end after start)."""
    if option in PRESETS:
        return now - PRESETS[option], now
    if option != "Custom":
        raise ValueError(f"unknown timeframe {option!r}")
    if custom_start is None or custom_end is None:
        raise ValueError("a custom timeframe needs both a start and an end")
    if custom_end <= custom_start:
        raise ValueError("the end of a custom timeframe must be after its start")
    return custom_start, custom_end


def bucket_width(start_ts: int, end_ts: int) -> int:
    span = end_ts - start_ts
    for limit, width in WIDTH_STEPS:
        if span <= limit:
            return width
    return LONGEST_WIDTH


def gas_trend(tx: DataFrame, option: str = DEFAULT_PRESET, now: int | None = None,
              custom_start: int | None = None, custom_end: int | None = None) -> DataFrame:
    """Gas series of a timeframe with its automatic width and CET bucket times."""
    if now is None and option != "Custom":
        raise ValueError("preset timeframes need an explicit now")
    start, end = timeframe_bounds(option, now if now is not None else 0, custom_start, custom_end)
    width = bucket_width(start, end)
    return (gas_series(tx, start, end, width)
            .withColumn("bucket_width", F.lit(width).cast("bigint"))
            .withColumn("bucket_time", cet_text(F.col("bucket_ts"))))


def gas_summary(trend: DataFrame) -> DataFrame:
    """Bucket width, point count, latest, lowest and highest bucket average;
    no row for an empty trend."""
    return (trend.agg(
        F.max("bucket_width").alias("bucket_width"),
        F.count(F.lit(1)).alias("points"),
        F.max_by("avg_gas_price_gwei", "bucket_ts").alias("latest_avg"),
        F.min("avg_gas_price_gwei").alias("lowest_avg"),
        F.max("avg_gas_price_gwei").alias("highest_avg"))
        .where(F.col("points") > 0))


def newest_blocks(blocks: DataFrame, start_ts: int | Column, end_ts: int | Column, limit: int) -> DataFrame:
    return (blocks.where(F.col("timestamp").between(F.lit(start_ts), F.lit(end_ts)))
            .orderBy(F.col("block_number").desc()).limit(limit))


def blocks_in_range(blocks: DataFrame, tx: DataFrame, start_ts: int | Column, end_ts: int | Column,
                    limit: int = 1000) -> DataFrame:
    """Newest ``limit`` blocks with start_ts <= timestamp <= end_ts, each with
    its mean gas price (NULL for a block with no priced transaction).

    The top-k blocks are chosen first; only their transactions are aggregated
    (a semi-join on the chosen block numbers) instead of all of ``tx``.
    """
    chosen = newest_blocks(blocks, start_ts, end_ts, limit)
    chosen_numbers = chosen.select("block_number")
    gas = block_gas_price(tx.join(F.broadcast(chosen_numbers), "block_number", "left_semi"))
    return (chosen.join(gas.select("block_number", "avg_gas_price_gwei"), "block_number", "left")
            .select("block_number", "timestamp", "gas_used", "base_fee_per_gas", "chain_id",
                    to_hex(F.col("block_hash")).alias("block_hash_hex"),
                    to_hex(F.col("author")).alias("author_hex"), "avg_gas_price_gwei")
            .orderBy(F.col("block_number").desc()))


def cet_day_bounds(day: str) -> tuple[Column, Column]:
    """Literal bounds (start, end) of a CET day given as 'yyyy-MM-dd'; Catalyst
    folds them to constants, so the range filter still reaches the scan."""
    d = F.to_date(F.lit(day))
    return cet_day_start(d), cet_day_end(d)


def blocks_by_date(blocks: DataFrame, tx: DataFrame, start_day: str, end_day: str | None = None,
                   limit: int = 1000) -> DataFrame:
    """``blocks_in_range`` over whole CET calendar days, from local midnight of
    ``start_day`` to the last second of ``end_day`` (default: the same day)."""
    start_col, _ = cet_day_bounds(start_day)
    _, end_col = cet_day_bounds(end_day or start_day)
    return blocks_in_range(blocks, tx, start_col, end_col, limit)


def daily_gas_by_cet_day(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Per CET day holding a served block: its bounds, block count, transaction
    count and mean gas price of the transactions whose block time falls in it."""
    per_day_blocks = (blocks.where(F.col("timestamp").isNotNull())
                      .groupBy(cet_day(F.col("timestamp")).alias("day"))
                      .agg(F.count(F.lit(1)).alias("blocks")))
    per_day_tx = (tx.where(F.col("block_timestamp").isNotNull())
                  .groupBy(cet_day(F.col("block_timestamp")).alias("day"))
                  .agg(F.count(F.lit(1)).alias("tx_count"), mean_gas_gwei().alias("avg_gas_price_gwei")))
    return (per_day_blocks.join(per_day_tx, "day", "left")
            .select("day", cet_day_start(F.col("day")).alias("day_start_ts"),
                    cet_day_end(F.col("day")).alias("day_end_ts"), "blocks",
                    F.coalesce(F.col("tx_count"), F.lit(0)).alias("tx_count"),
                    "avg_gas_price_gwei"))


def approx_gas_price_percentiles(tx: DataFrame, width: int = HOUR,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile gas price (Gwei) per bucket.

    ``percentile_approx`` keeps a bounded quantile summary per group (relative
    rank error 1/accuracy), merged map-side, so buckets of any size cost the
    same memory; counts are exact.
    """
    q = F.percentile_approx(F.col("gas_price"), [0.5, 0.9], accuracy)
    return (tx.where(F.col("block_timestamp").isNotNull())
            .groupBy(bucket_start(F.col("block_timestamp"), width).alias("bucket_ts"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.count("gas_price").alias("priced"),
                 q.alias("_q"))
            .select("bucket_ts", "tx_count", "priced",
                    (F.col("_q")[0] / F.lit(1e9)).alias("p50_gwei"),
                    (F.col("_q")[1] / F.lit(1e9)).alias("p90_gwei")))


# Expected-result statements (DuckDB over the raw dump views, after the serving rules).
_MEAN_GWEI = "CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / count(gas_price) / 1e9"

BLOCK_GAS_PRICE_SQL = SERVED_TABLES_SQL + f"""
SELECT block_number, {_MEAN_GWEI} AS avg_gas_price_gwei, count(*) AS tx_count
FROM tx GROUP BY block_number
"""

_SERIES = f"""
SELECT CAST(floor(block_timestamp / {{w}}) * {{w}} AS BIGINT) AS bucket_ts,
       {_MEAN_GWEI} AS avg_gas_price_gwei, count(*) AS tx_count
FROM tx WHERE block_timestamp BETWEEN {{lo}} AND {{hi}}
GROUP BY 1 ORDER BY 1
"""

GAS_SERIES_HOURLY_SQL = SERVED_TABLES_SQL + _SERIES.format(w=3600, lo=1710720000, hi=1712534399)

GAS_TREND_LAST_7_DAYS_SQL = SERVED_TABLES_SQL + f"""
SELECT bucket_ts, avg_gas_price_gwei, tx_count, CAST(900 AS BIGINT) AS bucket_width,
       {D.cet_text("bucket_ts")} AS bucket_time
FROM ({_SERIES.format(w=900, lo=1712534400 - 7 * 86400, hi=1712534400)})
"""

GAS_SUMMARY_LAST_30_DAYS_SQL = SERVED_TABLES_SQL + f"""
SELECT CAST(3600 AS BIGINT) AS bucket_width, count(*) AS points,
       arg_max(avg_gas_price_gwei, bucket_ts) AS latest_avg,
       min(avg_gas_price_gwei) AS lowest_avg, max(avg_gas_price_gwei) AS highest_avg
FROM ({_SERIES.format(w=3600, lo=1712534400 - 30 * 86400, hi=1712534400)})
HAVING count(*) > 0
"""

_IN_RANGE = f"""
, chosen AS (SELECT * FROM blocks WHERE "timestamp" BETWEEN {{lo}} AND {{hi}}
             ORDER BY block_number DESC LIMIT 1000)
SELECT c.block_number, c."timestamp", c.gas_used, c.base_fee_per_gas, c.chain_id,
       {D.hex_of("c.block_hash")} AS block_hash_hex, {D.hex_of("c.author")} AS author_hex,
       g.avg_gas_price_gwei
FROM chosen c LEFT JOIN (SELECT block_number, {_MEAN_GWEI} AS avg_gas_price_gwei
                         FROM tx GROUP BY block_number) g USING (block_number)
ORDER BY c.block_number DESC
"""

BLOCKS_IN_RANGE_SQL = SERVED_TABLES_SQL + _IN_RANGE.format(lo=1711843200, hi=1712102399)

BLOCKS_BY_DATE_SQL = SERVED_TABLES_SQL + _IN_RANGE.format(
    lo=D.cet_day_start("DATE '2024-03-30'"), hi=D.cet_day_end("DATE '2024-03-31'"))

DAILY_GAS_BY_CET_DAY_SQL = SERVED_TABLES_SQL + f"""
, b AS (SELECT {D.cet_day('"timestamp"')} AS day, count(*) AS blocks FROM blocks
        WHERE "timestamp" IS NOT NULL GROUP BY 1),
t AS (SELECT {D.cet_day("block_timestamp")} AS day, count(*) AS tx_count, {_MEAN_GWEI} AS avg_gas_price_gwei
      FROM tx WHERE block_timestamp IS NOT NULL GROUP BY 1)
SELECT b.day, {D.cet_day_start("b.day")} AS day_start_ts, {D.cet_day_end("b.day")} AS day_end_ts,
       b.blocks, coalesce(t.tx_count, 0) AS tx_count, t.avg_gas_price_gwei
FROM b LEFT JOIN t USING (day)
"""
