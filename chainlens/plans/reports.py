"""Whole-table reports: amounts, CET times and hex exports for every row, the
bulk forms of the transaction, block and address pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.amounts import (eth_text, display_number, exact_product, gwei_text,
                                         hex_wei_status, hex_wei_to_decimal, wei_text_status,
                                         wei_text_to_decimal, wei_to_eth, ETH_DECIMALS)
from chainlens.functions.cet import cet_day, cet_text
from chainlens.functions.hexid import to_hex, to_hex_0x
from chainlens.operators.conform import checked_long
from chainlens.plans.gas import block_gas_price
from chainlens.functions import duckdb_sql as D
from chainlens.operators.serving import FROM_BLOCK_0_SQL, SERVED_TABLES_SQL


def transaction_values(raw_transactions: DataFrame) -> DataFrame:
    """Exact ether of every distinct raw transaction position's wei text, with a
    status of 'ok', 'missing' or 'invalid'."""
    # copies share their value text, so a hash aggregate on all three columns
    # keeps one row per position
    rows = raw_transactions.select(
        checked_long("block_number", "block_number"),
        checked_long("transaction_index", "transaction_index"),
        "value_string").distinct()
    wei = wei_text_to_decimal(F.col("value_string"))
    return rows.select(
        "block_number", "transaction_index", "value_string",
        wei_text_status(F.col("value_string")).alias("status"),
        wei.alias("value_wei"), wei_to_eth(wei).alias("value_eth"), eth_text(wei).alias("eth_text"))


def hex_transaction_values(amounts: DataFrame) -> DataFrame:
    """Exact wei and unit-less ether text of hexadecimal wei amounts."""
    wei = hex_wei_to_decimal(F.col("value_binary_hex"))
    ok = hex_wei_status(F.col("value_binary_hex")) == "ok"
    return amounts.select(
        "amount_id", "value_binary_hex",
        hex_wei_status(F.col("value_binary_hex")).alias("status"),
        F.when(ok, wei).alias("value_wei"),
        F.when(ok, display_number(wei_to_eth(wei), ETH_DECIMALS)).alias("value_eth"))


def localize_timestamps(blocks: DataFrame) -> DataFrame:
    return blocks.select("block_number", "timestamp", cet_text(F.col("timestamp")).alias("time_cet"))


def export_hex_identifiers(tx: DataFrame) -> DataFrame:
    return tx.select(
        to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"),
        to_hex(F.col("from_address")).alias("from_address_hex"),
        to_hex_0x(F.col("from_address")).alias("from_address_0x"),
        to_hex(F.col("to_address")).alias("to_address_hex"),
        to_hex(F.col("input")).alias("input_hex"))


def transaction_report(tx: DataFrame) -> DataFrame:
    """Transaction page of every served transaction: ether value, Gwei price,
    ether fee and CET time."""
    fee = exact_product(F.col("gas_price"), F.col("gas_used"))
    return tx.select(
        to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"),
        "block_number", "transaction_index",
        to_hex(F.col("from_address")).alias("from_address_hex"),
        to_hex(F.col("to_address")).alias("to_address_hex"),
        eth_text(wei_text_to_decimal(F.col("value_string"))).alias("value_eth_text"),
        gwei_text(F.col("gas_price")).alias("gas_price_gwei_text"),
        eth_text(fee).alias("fee_eth_text"), "success",
        cet_text(F.col("block_timestamp")).alias("block_time_cet"))


def block_report(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Block page of every served block with its transaction count and mean gas price."""
    gas = block_gas_price(tx)
    return (blocks.join(gas, "block_number", "left")
            .select("block_number", cet_text(F.col("timestamp")).alias("block_time_cet"),
                    to_hex(F.col("block_hash")).alias("block_hash_hex"),
                    to_hex(F.col("author")).alias("author_hex"), "gas_used", "base_fee_per_gas",
                    F.coalesce(F.col("tx_count"), F.lit(0)).cast("bigint").alias("tx_count"),
                    "avg_gas_price_gwei"))


def address_report(summaries: DataFrame) -> DataFrame:
    """Address page summary of every address with first and latest activity in CET."""
    return summaries.select(
        "address_hex", "tx_count", "first_block", "latest_block",
        cet_text(F.col("first_block_timestamp")).alias("first_time_cet"),
        cet_text(F.col("latest_block_timestamp")).alias("latest_time_cet"))



def builder_share(blocks: DataFrame) -> DataFrame:
    """Per CET day and block author (builder): blocks, gas used and the share of
    the day's blocks. The share is a window over the small per-day result."""
    per = (blocks.where(F.col("timestamp").isNotNull())
           .groupBy(cet_day(F.col("timestamp")).alias("day"), F.col("author"))
           .agg(F.count(F.lit(1)).alias("blocks"),
                F.sum(F.col("gas_used").cast("decimal(38,0)")).cast("decimal(38,0)").alias("gas_used")))
    day_total = F.sum("blocks").over(Window.partitionBy("day"))
    return per.select("day", to_hex(F.col("author")).alias("author_hex"), "blocks", "gas_used",
                      (F.col("blocks") / day_total).alias("share_of_blocks"))


# Expected-result statements (DuckDB over the raw dump views, after the serving rules).
TRANSACTION_VALUES_SQL = f"""
SELECT block_number, transaction_index, value_string, {D.wei_status("value_string")} AS status,
       {D.wei_value("value_string")} AS value_wei,
       {D.wei_to_eth(D.wei_value("value_string"))} AS value_eth,
       {D.eth_text(D.wei_value("value_string"))} AS eth_text
FROM (SELECT DISTINCT ON (block_number, transaction_index) CAST(block_number AS BIGINT) AS block_number,
             CAST(transaction_index AS BIGINT) AS transaction_index, value_string FROM raw_transactions)
"""

LOCALIZE_TIMESTAMPS_SQL = FROM_BLOCK_0_SQL + f"""
SELECT block_number, "timestamp", {D.cet_text('"timestamp"')} AS time_cet FROM blocks
"""

EXPORT_HEX_IDENTIFIERS_SQL = SERVED_TABLES_SQL + f"""
SELECT {D.hex_of("transaction_hash")} AS transaction_hash_hex, {D.hex_of("from_address")} AS from_address_hex,
       '0x' || {D.hex_of("from_address")} AS from_address_0x, {D.hex_of("to_address")} AS to_address_hex,
       {D.hex_of("input")} AS input_hex
FROM tx
"""

TRANSACTION_REPORT_SQL = SERVED_TABLES_SQL + f"""
SELECT {D.hex_of("transaction_hash")} AS transaction_hash_hex, block_number, transaction_index,
       {D.hex_of("from_address")} AS from_address_hex, {D.hex_of("to_address")} AS to_address_hex,
       {D.eth_text(D.wei_value("value_string"))} AS value_eth_text,
       {D.gwei_text("gas_price")} AS gas_price_gwei_text,
       {D.eth_text("(CAST(gas_price AS HUGEINT) * CAST(gas_used AS HUGEINT))")} AS fee_eth_text,
       success, {D.cet_text("block_timestamp")} AS block_time_cet
FROM tx
"""

BLOCK_REPORT_SQL = SERVED_TABLES_SQL + f"""
SELECT b.block_number, {D.cet_text('b."timestamp"')} AS block_time_cet,
       {D.hex_of("b.block_hash")} AS block_hash_hex, {D.hex_of("b.author")} AS author_hex,
       b.gas_used, b.base_fee_per_gas, coalesce(g.tx_count, 0) AS tx_count, g.avg_gas_price_gwei
FROM blocks b LEFT JOIN (
  SELECT block_number, count(*) AS tx_count,
         CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / count(gas_price) / 1e9 AS avg_gas_price_gwei
  FROM tx GROUP BY block_number) g USING (block_number)
"""


_HEX_BODY = f"regexp_replace({D.strip_ws('value_binary_hex')}, '^0[xX]', '')"
_HEX_DIGITS = f"regexp_replace({_HEX_BODY}, '^0+', '')"
_HEX_PADDED = f"lpad({_HEX_DIGITS}, 32, '0')"
_HEX_HIGH = f"CAST(CAST(('0x' || substr({_HEX_PADDED}, 1, 16)) AS UBIGINT) AS HUGEINT)"
_HEX_LOW = f"CAST(CAST(('0x' || substr({_HEX_PADDED}, 17, 16)) AS UBIGINT) AS HUGEINT)"
_HEX_OK = (f"(regexp_full_match({_HEX_BODY}, '[0-9a-fA-F]+') AND length({_HEX_DIGITS}) <= 32 "
           f"AND {_HEX_HIGH} < CAST('5421010862427522171' AS HUGEINT))")

HEX_TRANSACTION_VALUES_SQL = f"""
SELECT amount_id, value_binary_hex, status, CAST(v AS DECIMAL(38,0)) AS value_wei,
       {D.eth_text("v", unit="")} AS value_eth
FROM (SELECT amount_id, value_binary_hex,
             CASE WHEN value_binary_hex IS NULL OR value_binary_hex = '' THEN 'missing'
                  WHEN ok AND w < CAST('100000000000000000000000000000000000000' AS HUGEINT) THEN 'ok'
                  ELSE 'invalid' END AS status,
             CASE WHEN ok AND w < CAST('100000000000000000000000000000000000000' AS HUGEINT) THEN w END AS v
      FROM (SELECT amount_id, value_binary_hex, ok,
                   CASE WHEN ok THEN {_HEX_HIGH} * CAST('18446744073709551616' AS HUGEINT) + {_HEX_LOW} END AS w
            FROM (SELECT amount_id, value_binary_hex,
                         coalesce(CASE WHEN regexp_full_match({_HEX_BODY}, '[0-9a-fA-F]+')
                                        AND length({_HEX_DIGITS}) <= 32
                                       THEN {_HEX_HIGH} < CAST('5421010862427522171' AS HUGEINT) END, false) AS ok
                  FROM wei_hex_amounts)))
"""

BUILDER_SHARE_SQL = SERVED_TABLES_SQL + f"""
SELECT day, {D.hex_of("author")} AS author_hex, blocks, gas_used,
       blocks / sum(blocks) OVER (PARTITION BY day) AS share_of_blocks
FROM (SELECT {D.cet_day('"timestamp"')} AS day, author, count(*) AS blocks,
             CAST(sum(gas_used) AS DECIMAL(38,0)) AS gas_used
      FROM blocks WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
"""
