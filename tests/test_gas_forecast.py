"""Forecasts of made-up hourly prices and of the sample dump's."""

from __future__ import annotations

import math

import pytest

from chainlens import jobs
from chainlens.plans.gas_forecast import DAY, HOUR, gas_price_forecast
from tests.conftest import dump_dir

START = 20_000 * DAY


def forecast(spark, prices: dict[int, float | None]) -> dict:
    """prices by hour; hour -> (forecast, actual)"""
    rows = spark.createDataFrame([(START + h * HOUR, p) for h, p in prices.items()], "bucket_ts bigint, avg_gas_price_gwei double")
    found = gas_price_forecast(rows).collect()
    assert len({r.bucket_ts for r in found}) == len(found)
    return {(r.bucket_ts - START) // HOUR: (r.forecast_gwei, r.actual_gwei) for r in found}


def errors(found: dict, prices: dict) -> tuple[float, float]:
    """Mean error of the forecast, and of the latest price known a day before."""
    hours = [h for h, (_, actual) in found.items() if actual is not None]
    latest = {h: prices[max(k for k, p in prices.items() if k <= h - 24 and p is not None)] for h in hours}
    return (sum(abs(found[h][0] - found[h][1]) for h in hours) / len(hours),
            sum(abs(latest[h] - found[h][1]) for h in hours) / len(hours))


def test_cycles_are_learned_and_the_future_is_not_known(spark):
    """A daily cycle on top of one of 6.5 days, with hours missing."""
    prices = {h: 20 * math.exp(0.4 * math.sin(h * math.pi / 12) + 0.3 * math.sin(h * 2 * math.pi / 156) + 0.02 * (h * 7919 % 11 - 5))
              for h in range(500) if h % 17}
    found = forecast(spark, prices)
    assert sorted(found) == list(range(375, 499 + 25))
    mine, repeated = errors(found, prices)
    assert mine < repeated / 2
    changed = forecast(spark, {h: p * 3 if h > 420 else p for h, p in prices.items()})
    assert all(changed[h][0] == pytest.approx(found[h][0]) for h in range(375, 445)) and changed[470][0] != found[470][0]


def test_few_prices(spark):
    assert forecast(spark, {}) == {}
    one = forecast(spark, {5: 7.0})
    assert sorted(one) == list(range(5, 30)) and one[5] == (None, 7.0) and one[28] == (None, None)
    assert one[29][0] == pytest.approx(7.0)
    gap = forecast(spark, {0: 3.0, 1: 5.0, 3000: None, 3001: 9.0})
    assert gap[3000] == (5.0, None) and gap[3001] == (5.0, 9.0) and gap[3025][0] == pytest.approx(9.0)


def test_sample_dump(spark):
    found = jobs.gas_price_forecast_job(spark, dump_dir("sf0.01")).collect()
    series = jobs.hourly_gas_prices(spark, dump_dir("sf0.01")).collect()
    prices = {r.bucket_ts // HOUR: r.avg_gas_price_gwei for r in series}
    mine, repeated = errors({r.bucket_ts // HOUR: (r.forecast_gwei, r.actual_gwei) for r in found}, prices)
    assert mine < repeated / 2
