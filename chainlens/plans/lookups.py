"""Point lookups and per-address summaries of the block browser's pages.

Single lookups fold the typed parameter into a literal predicate, which
Catalyst pushes into the Parquet scan; the bulk forms (``all_address_summaries``)
are what scale, with partial aggregation absorbing hot addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.amounts import eth_text, exact_product
from chainlens.functions.hexid import (ADDRESS_HEX_DIGITS, HASH_HEX_DIGITS, to_hex,
                                       typed_id_bytes)
from chainlens.functions import duckdb_sql as D
from chainlens.operators.serving import SERVED_TABLES_SQL


def _none(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def find_block(blocks: DataFrame, block_number: int) -> DataFrame:
    """Short block record: block_number, timestamp, block_hash_hex; no row if absent."""
    return blocks.where(F.col("block_number") == F.lit(block_number)).select(
        "block_number", "timestamp", to_hex(F.col("block_hash")).alias("block_hash_hex"))


def block_detail(blocks: DataFrame, block_number: int) -> DataFrame:
    """Full block record with gas, base fee, chain, hash and author."""
    return blocks.where(F.col("block_number") == F.lit(block_number)).select(
        "block_number", "timestamp", "gas_used", "base_fee_per_gas", "chain_id",
        to_hex(F.col("block_hash")).alias("block_hash_hex"),
        to_hex(F.col("author")).alias("author_hex"))


def _by_hash(tx: DataFrame, typed_hash: str | None) -> DataFrame:
    key = typed_id_bytes(typed_hash, HASH_HEX_DIGITS)
    if key is None:
        return _none(tx)
    return tx.where(F.col("transaction_hash") == F.lit(key))


def find_transaction(tx: DataFrame, typed_hash: str | None) -> DataFrame:
    """Short transaction record by typed hash; zero rows when the text is not a hash."""
    return _by_hash(tx, typed_hash).select(
        to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"),
        "block_number", "transaction_index", "value_string", "block_timestamp")


def transaction_detail(tx: DataFrame, typed_hash: str | None) -> DataFrame:
    """13-column transaction record with its exact fee in wei and ether."""
    fee = exact_product(F.col("gas_price"), F.col("gas_used"))
    return _by_hash(tx, typed_hash).select(
        to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"),
        "block_number", "transaction_index", "nonce",
        to_hex(F.col("from_address")).alias("from_address_hex"),
        to_hex(F.col("to_address")).alias("to_address_hex"),
        "value_string", "gas_limit", "gas_used", "gas_price", "transaction_type", "success",
        "block_timestamp",
        fee.alias("transaction_fee_wei"),
        eth_text(fee).alias("transaction_fee_eth"))


def _address_rows(ledger: DataFrame, typed_address: str | None) -> DataFrame:
    key = typed_id_bytes(typed_address, ADDRESS_HEX_DIGITS)
    if key is None:
        return _none(ledger)
    return ledger.where(F.col("address") == F.lit(key))


def find_address(ledger: DataFrame, typed_address: str | None) -> DataFrame:
    """Ledger row count and latest block of one address; no row if never seen."""
    return (_address_rows(ledger, typed_address).groupBy("address")
            .agg(F.count(F.lit(1)).alias("tx_count"), F.max("block_number").alias("latest_block"))
            .select(to_hex(F.col("address")).alias("address_hex"), "tx_count", "latest_block"))


def summarize_addresses(ledger: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per address: ledger row count, first and latest block and their block times.

    The aggregate runs first (partial aggregation map-side, so an address that
    holds a third of all rows costs one partial row per task); the two block-time
    lookups then join the much smaller per-address result.
    """
    per_address = ledger.groupBy("address").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.max("block_number").alias("latest_block"),
        F.min("block_number").alias("first_block"))
    times = blocks.select("block_number", "timestamp")
    latest = times.select(F.col("block_number").alias("latest_block"),
                          F.col("timestamp").alias("latest_block_timestamp"))
    first = times.select(F.col("block_number").alias("first_block"),
                         F.col("timestamp").alias("first_block_timestamp"))
    return (per_address.join(latest, "latest_block", "left").join(first, "first_block", "left")
            .select(to_hex(F.col("address")).alias("address_hex"), "tx_count", "latest_block",
                    "latest_block_timestamp", "first_block", "first_block_timestamp"))


def address_summary(ledger: DataFrame, blocks: DataFrame, typed_address: str | None) -> DataFrame:
    """Summary of one address; zero rows if the ledger has none."""
    return summarize_addresses(_address_rows(ledger, typed_address), blocks)


def all_address_summaries(ledger: DataFrame, blocks: DataFrame) -> DataFrame:
    """The address summary of every ledger address at once."""
    return summarize_addresses(ledger, blocks)


# Expected-result statements (DuckDB over the raw dump views, after the serving rules).
_TENTH_LOWEST_BLOCK = ("(SELECT max(block_number) FROM (SELECT DISTINCT block_number FROM raw_blocks "
                       "ORDER BY block_number LIMIT 10))")
_BUSIEST_RECIPIENT = ("(SELECT address FROM address_tx WHERE direction = 1 GROUP BY address "
                      "ORDER BY count(*) DESC, address ASC LIMIT 1)")

TENTH_LOWEST_FIND_BLOCK_SQL = SERVED_TABLES_SQL + f"""
SELECT block_number, "timestamp", {D.hex_of("block_hash")} AS block_hash_hex
FROM blocks WHERE block_number = {_TENTH_LOWEST_BLOCK}
"""

TENTH_LOWEST_BLOCK_DETAIL_SQL = SERVED_TABLES_SQL + f"""
SELECT block_number, "timestamp", gas_used, base_fee_per_gas, chain_id,
       {D.hex_of("block_hash")} AS block_hash_hex, {D.hex_of("author")} AS author_hex
FROM blocks WHERE block_number = {_TENTH_LOWEST_BLOCK}
"""

BUSIEST_RECIPIENT_FIND_ADDRESS_SQL = SERVED_TABLES_SQL + f"""
SELECT {D.hex_of("address")} AS address_hex, count(*) AS tx_count, max(block_number) AS latest_block
FROM address_tx WHERE address = {_BUSIEST_RECIPIENT} GROUP BY address
"""

# The job's default transaction: a stored hash seen at more than one position,
# else the lowest stored hash.
_REHASHED = ("(SELECT coalesce((SELECT transaction_hash FROM address_tx WHERE direction = 0 "
             "GROUP BY transaction_hash HAVING count(*) > 1 ORDER BY transaction_hash LIMIT 1), "
             "(SELECT min(transaction_hash) FROM tx)))")

REHASHED_FIND_TRANSACTION_SQL = SERVED_TABLES_SQL + f"""
SELECT {D.hex_of("transaction_hash")} AS transaction_hash_hex, block_number, transaction_index,
       value_string, block_timestamp
FROM tx WHERE transaction_hash = {_REHASHED}
"""

REHASHED_TRANSACTION_DETAIL_SQL = SERVED_TABLES_SQL + f"""
SELECT {D.hex_of("transaction_hash")} AS transaction_hash_hex, block_number, transaction_index, nonce,
       {D.hex_of("from_address")} AS from_address_hex, {D.hex_of("to_address")} AS to_address_hex,
       value_string, gas_limit, gas_used, gas_price, transaction_type, success, block_timestamp,
       CAST(CAST(gas_price AS HUGEINT) * CAST(gas_used AS HUGEINT) AS DECIMAL(38,0)) AS transaction_fee_wei,
       {D.eth_text("(CAST(gas_price AS HUGEINT) * CAST(gas_used AS HUGEINT))")} AS transaction_fee_eth
FROM tx WHERE transaction_hash = {_REHASHED}
"""
