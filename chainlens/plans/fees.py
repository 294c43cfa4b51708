"""Exact fee and value totals in wei (decimal(38,0)), with ether display text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.amounts import (eth_text, exact_product, gwei_text, wei_text_status,
                                         wei_text_to_decimal, wei_to_eth)
from chainlens.functions.cet import cet_day
from chainlens.functions.hexid import to_hex
from chainlens.functions import duckdb_sql as D
from chainlens.operators.serving import SERVED_TABLES_SQL


def fee_wei() -> Column:
    return exact_product(F.col("gas_price"), F.col("gas_used"))


def transaction_fees(tx: DataFrame) -> DataFrame:
    fee = fee_wei()
    return tx.select(
        to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"), "gas_price", "gas_used",
        fee.alias("fee_wei"), eth_text(fee).alias("fee_eth_text"),
        gwei_text(F.col("gas_price")).alias("gas_price_gwei_text"))


def block_fee_totals(tx: DataFrame) -> DataFrame:
    """Exact total fee per block; 0 when no row has both price and gas."""
    fee = fee_wei()
    return (tx.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count(fee).alias("priced_tx"),
        F.coalesce(F.sum(fee), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_fee_wei"))
        .withColumn("total_fee_eth", eth_text(F.col("total_fee_wei"))))


def rounded_quotient(total: Column, count: Column) -> Column:
    """total / count for a decimal(38,0) total and a positive count, rounded
    half to even to an integer, exactly (remainder arithmetic, no scale loss)."""
    n = count.cast("decimal(20,0)")
    rem = (total % n).cast("decimal(38,0)")
    q = ((total - rem) / n).cast("decimal(38,0)")
    twice = rem * F.lit(2)
    up = (twice > n) | ((twice == n) & ((q % F.lit(2)) == 1))
    return (q + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast("decimal(38,0)")


def daily_fee_totals(tx: DataFrame) -> DataFrame:
    """Exact fees per CET day of block_timestamp, with the mean fee per priced row
    in ether at 18 places (half to even)."""
    fee = fee_wei()
    per_day = (tx.where(F.col("block_timestamp").isNotNull())
               .groupBy(cet_day(F.col("block_timestamp")).alias("day"))
               .agg(F.count(fee).alias("priced_tx"),
                    F.coalesce(F.sum(fee), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_fee_wei")))
    mean_wei = rounded_quotient(F.col("total_fee_wei"), F.col("priced_tx"))
    return per_day.select("day", "priced_tx", "total_fee_wei",
                          F.when(F.col("priced_tx") > 0, wei_to_eth(mean_wei)).alias("mean_fee_eth"))


def address_value_totals(ledger: DataFrame) -> DataFrame:
    """Exact wei sent and received per address; a sum reaching 10^38 is NULL."""
    status = wei_text_status(F.col("value_string"))
    wei = wei_text_to_decimal(F.col("value_string"))
    sent = F.when(F.col("direction") == 0, wei)
    received = F.when(F.col("direction") == 1, wei)
    zero = F.lit(0).cast("decimal(38,0)")
    return (ledger.groupBy("address").agg(
        F.count(sent).alias("_n_sent"), F.try_sum(sent).alias("_sent"),
        F.count(received).alias("_n_received"), F.try_sum(received).alias("_received"),
        F.count(F.when(status != "ok", 1)).alias("unread_rows"))
        .select(to_hex(F.col("address")).alias("address_hex"),
                F.when(F.col("_n_sent") == 0, zero).otherwise(F.col("_sent")).cast("decimal(38,0)").alias("sent_wei"),
                F.when(F.col("_n_received") == 0, zero).otherwise(F.col("_received")).cast("decimal(38,0)").alias("received_wei"),
                "unread_rows"))



def daily_burned_fees(blocks: DataFrame) -> DataFrame:
    """Base fee burned per CET day: the exact sum over the day's blocks of
    base_fee_per_gas times the block's gas used, in wei and as ether text.
    Blocks without a base fee (before the fee market) burn nothing."""
    burned = exact_product(F.col("base_fee_per_gas"), F.col("gas_used"))
    return (blocks.where(F.col("timestamp").isNotNull())
            .groupBy(cet_day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("blocks"), F.count(burned).alias("blocks_with_base_fee"),
                 F.coalesce(F.sum(burned), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("burned_wei"))
            .withColumn("burned_eth_text", eth_text(F.col("burned_wei"))))


# Expected-result statements (DuckDB over the raw dump views, after the serving rules).
_FEE = "(CAST(gas_price AS HUGEINT) * CAST(gas_used AS HUGEINT))"

TRANSACTION_FEES_SQL = SERVED_TABLES_SQL + f"""
SELECT {D.hex_of("transaction_hash")} AS transaction_hash_hex, gas_price, gas_used,
       CAST({_FEE} AS DECIMAL(38,0)) AS fee_wei, {D.eth_text(_FEE)} AS fee_eth_text,
       {D.gwei_text("gas_price")} AS gas_price_gwei_text
FROM tx
"""

BLOCK_FEE_TOTALS_SQL = SERVED_TABLES_SQL + f"""
SELECT block_number, tx_count, priced_tx, CAST(total AS DECIMAL(38,0)) AS total_fee_wei,
       {D.eth_text("total")} AS total_fee_eth
FROM (SELECT block_number, count(*) AS tx_count, count({_FEE}) AS priced_tx,
             coalesce(sum({_FEE}), 0) AS total FROM tx GROUP BY block_number)
"""

DAILY_FEE_TOTALS_SQL = SERVED_TABLES_SQL + f"""
SELECT day, priced_tx, CAST(total AS DECIMAL(38,0)) AS total_fee_wei,
       CASE WHEN priced_tx > 0 THEN {D.wei_to_eth(
         "(total // priced_tx + CASE WHEN 2 * (total % priced_tx) > priced_tx "
         "OR (2 * (total % priced_tx) = priced_tx AND (total // priced_tx) % 2 = 1) THEN 1 ELSE 0 END)")}
       END AS mean_fee_eth
FROM (SELECT {D.cet_day("block_timestamp")} AS day, count({_FEE}) AS priced_tx,
             coalesce(sum({_FEE}), 0) AS total
      FROM tx WHERE block_timestamp IS NOT NULL GROUP BY 1)
"""

ADDRESS_VALUE_TOTALS_SQL = SERVED_TABLES_SQL + f"""
SELECT {D.hex_of("address")} AS address_hex,
       CASE WHEN count(v) FILTER (WHERE direction = 0) = 0 THEN 0
            WHEN sum(v) FILTER (WHERE direction = 0) < CAST('1e38' AS DOUBLE)
            THEN CAST(sum(v) FILTER (WHERE direction = 0) AS DECIMAL(38,0)) END AS sent_wei,
       CASE WHEN count(v) FILTER (WHERE direction = 1) = 0 THEN 0
            WHEN sum(v) FILTER (WHERE direction = 1) < CAST('1e38' AS DOUBLE)
            THEN CAST(sum(v) FILTER (WHERE direction = 1) AS DECIMAL(38,0)) END AS received_wei,
       count(*) FILTER (WHERE s <> 'ok') AS unread_rows
FROM (SELECT address, direction, CAST({D.wei_value("value_string")} AS HUGEINT) AS v,
             {D.wei_status("value_string")} AS s FROM address_tx)
GROUP BY address
"""

DAILY_BURNED_FEES_SQL = SERVED_TABLES_SQL + f"""
SELECT day, blocks, blocks_with_base_fee, CAST(burned AS DECIMAL(38,0)) AS burned_wei,
       {D.eth_text("burned")} AS burned_eth_text
FROM (SELECT {D.cet_day('"timestamp"')} AS day, count(*) AS blocks,
             count(base_fee_per_gas * gas_used) AS blocks_with_base_fee,
             coalesce(sum(CAST(base_fee_per_gas AS HUGEINT) * CAST(gas_used AS HUGEINT)), 0) AS burned
      FROM blocks WHERE "timestamp" IS NOT NULL GROUP BY 1)
"""
