"""Approximate statistics against exact answers computed for the test."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from chainlens.functions.cet import cet_day
from chainlens.operators.serving import served_from_dumps
from chainlens.plans.approx import approx_distinct_addresses, approx_top_recipients
from chainlens.plans.gas import approx_gas_price_percentiles, bucket_start
from tests.conftest import dump_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def views(spark, request):
    return served_from_dumps(spark, dump_dir(request.param))


def test_distinct_addresses_within_two_percent(views):
    led = views.address_tx
    got = approx_distinct_addresses(led).collect()
    exact = {r["day"]: (r["n"], r["rows"]) for r in led.groupBy(cet_day(F.col("block_timestamp")).alias("day"))
             .agg(F.count_distinct("address").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    exact[None] = (led.select("address").distinct().count(), led.count())
    assert len(got) == len(exact)
    close = 0
    for r in got:
        n, rows = exact[r["day"]]
        assert r["ledger_rows"] == rows and r["approx_addresses"] <= rows
        close += abs(r["approx_addresses"] - n) <= 0.02 * n
    assert close >= 0.95 * len(got)


def test_top_recipients_match_exact_heavy_hitters(views):
    received = views.address_tx.where("direction = 1")
    n = received.count()
    exact = {bytes(r["address"]).hex(): r["count"] for r in received.groupBy("address").count().collect()}
    got = {r["address_hex"]: r for r in approx_top_recipients(views.address_tx).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    for a, r in got.items():
        assert exact[a] >= 0.009 * n
        assert abs(r["est_received"] - exact[a]) <= 0.001 * n
        assert r["share"] == pytest.approx(r["est_received"] / n)
    hot = max(exact, key=exact.get)
    assert hot in got


def test_percentiles_are_within_one_percent_of_rank(views):
    tx = views.tx
    got = {r["bucket_ts"]: r for r in approx_gas_price_percentiles(tx).collect()}
    prices = {}
    for r in tx.where(F.col("block_timestamp").isNotNull()).select(
            bucket_start(F.col("block_timestamp"), 3600).alias("b"), "gas_price").collect():
        prices.setdefault(r["b"], []).append(r["gas_price"])
    assert set(got) == set(prices)
    for b, values in prices.items():
        priced = sorted(v for v in values if v is not None)
        r = got[b]
        assert (r["tx_count"], r["priced"]) == (len(values), len(priced))
        if not priced:
            assert r["p50_gwei"] is None and r["p90_gwei"] is None
            continue
        for q, col in [(0.5, "p50_gwei"), (0.9, "p90_gwei")]:
            value = round(r[col] * 1e9)
            lo, hi = bisect.bisect_left(priced, value), bisect.bisect_right(priced, value)
            target = q * len(priced)
            assert lo - 0.01 * len(priced) - 1 <= target <= hi + 0.01 * len(priced) + 1


def test_heavy_hitter_bound_with_few_counters(spark, views):
    received = views.address_tx.where("direction = 1").repartition(4)
    n = received.count()
    k = 20
    exact = {bytes(r["address"]).hex(): r["count"] for r in received.groupBy("address").count().collect()}
    got = {r["address_hex"]: r["est_received"] for r in
           approx_top_recipients(received.withColumn("direction", F.lit(1)), share=0.05, counters=k).collect()}
    assert {a for a, c in exact.items() if c >= 0.05 * n} <= set(got)
    for a, est in got.items():
        assert exact[a] - n / (k + 1) <= est <= exact[a]
