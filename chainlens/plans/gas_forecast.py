"""A forecast of the hourly gas price a day ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR, DAY = 3600, 86400
#: Days before a forecast that it is learned from.
HISTORY_DAYS = 56
#: Mean prices of so many hours that end 1, 2, 3 and 4 days before the hour in question.
LEVEL_HOURS, LEVELS = 12, 4
#: Waves a day that make up the daily cycle.
WAVES = 2


def gas_price_forecast(series: DataFrame) -> DataFrame:
    """Forecasts for the last quarter of an hourly gas series and the day after it, beside
    the averages that came true.

    ``series`` has ``bucket_ts`` and ``avg_gas_price_gwei``. The forecast of an hour knows
    only averages that are at least a day older. The logarithm of the price is regressed on
    the time of day and on the price level one to four days before, which follows a slower
    cycle of any length. Each day is fitted in a group of its own with HISTORY_DAYS days of
    averages. Without any of these the latest older average is repeated, and without older
    ones the forecast is NULL.
    """
    spark = series.sparkSession
    t0, t1 = series.agg(F.min("bucket_ts"), F.max("bucket_ts")).first()
    first, end = (0, 0) if t0 is None else (-(-(t0 + 3 * t1) // (4 * HOUR)) * HOUR, t1 + DAY + 1)
    day = F.floor(F.col("bucket_ts") / DAY)
    known = series.where("avg_gas_price_gwei is not null").select("bucket_ts", "avg_gas_price_gwei", day.alias("day"))
    hours = spark.range(first, end, HOUR).select(F.col("id").alias("bucket_ts")).withColumn("day", day)
    past = known.withColumn("day", F.explode(F.sequence(F.col("day") + 1, F.col("day") + HISTORY_DAYS)))
    fitted = hours.groupBy("day").cogroup(past.groupBy("day")).applyInPandas(_fit_day, "bucket_ts bigint, fitted double")
    # One row a day, so a single task is enough.
    older = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -2)
    latest = (known.groupBy("day").agg(F.max_by("avg_gas_price_gwei", "bucket_ts").alias("price"))
              .join(hours.select("day").distinct(), "day", "full")
              .select("day", F.last("price", ignorenulls=True).over(older).alias("latest")))
    return (hours.join(fitted, "bucket_ts").join(latest, "day")
            .join(known.select("bucket_ts", F.col("avg_gas_price_gwei").alias("actual_gwei")), "bucket_ts", "left")
            .select("bucket_ts", F.coalesce(F.nanvl("fitted", F.lit(None)), "latest").alias("forecast_gwei"), "actual_gwei"))


def _fit_day(hours, past):
    """Fit and forecast each hour of a day from the averages known a day before it."""
    import numpy as np
    import pandas as pd

    wanted = np.sort(hours["bucket_ts"].to_numpy()) // HOUR
    if not len(wanted) or not len(past):
        return pd.DataFrame({"bucket_ts": wanted * HOUR, "fitted": np.full(len(wanted), np.nan)})
    at = past["bucket_ts"].to_numpy() // HOUR
    start, n = at.min(), wanted[-1] - at.min() + 1
    price, there = np.zeros(n), np.zeros(n)
    price[at - start] = np.log(np.maximum(past["avg_gas_price_gwei"].to_numpy(), 1e-3))
    there[at - start] = 1
    sums, counts = (np.concatenate(([0], np.cumsum(x))) for x in (price, there))
    hour = np.arange(n)
    angle = 2 * np.pi * (hour + start) / 24
    cycle = [wave(k * angle) for k in range(1, WAVES + 1) for wave in (np.sin, np.cos)]
    levels = []
    for k in range(1, LEVELS + 1):
        last = np.maximum(hour - 24 * k + 1, 0)
        before = np.maximum(last - LEVEL_HOURS, 0)
        levels.append((sums[last] - sums[before], counts[last] - counts[before]))
    forecasts = []
    for i in wanted - start:
        train = np.flatnonzero(there[:max(i - 23, 0)])
        if not len(train):
            forecasts.append(np.nan)
            continue
        mean = price[train].mean()
        inputs = np.column_stack([np.ones(n), *cycle, *((s - c * mean) / np.maximum(c, 1) for s, c in levels)])
        known = inputs[train]
        weights = np.linalg.solve(known.T @ known + 0.01 * np.eye(known.shape[1]), known.T @ (price[train] - mean))
        # A forecast stays within what has been seen, give or take a half.
        low, high = price[train].min() - 0.5, price[train].max() + 0.5
        forecasts.append(np.exp(np.clip(mean + inputs[i] @ weights, low, high)))
    return pd.DataFrame({"bucket_ts": wanted * HOUR, "fitted": forecasts})
