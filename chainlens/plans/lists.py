"""Recent lists, per-block and per-address listings, and row classes of ``tx``.

Top-k lists are ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge, so there is no global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.duckdb_sql import hex_of as _hex
from chainlens.functions.hexid import ADDRESS_HEX_DIGITS, to_hex, typed_id_bytes
from chainlens.operators.serving import SERVED_TABLES_SQL


def recent_blocks(blocks: DataFrame, k: int = 20) -> DataFrame:
    return (blocks.select("block_number", "timestamp",
                          to_hex(F.col("block_hash")).alias("block_hash_hex"), "gas_used")
            .orderBy(F.col("block_number").desc()).limit(k))


def recent_transactions(tx: DataFrame, k: int = 20) -> DataFrame:
    return (tx.select(to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"),
                      "block_number", "transaction_index",
                      to_hex(F.col("from_address")).alias("from_address_hex"),
                      to_hex(F.col("to_address")).alias("to_address_hex"),
                      "value_string", "block_timestamp")
            .orderBy(F.col("block_number").desc(), F.col("transaction_index").desc()).limit(k))


def block_transactions(tx: DataFrame, block_number: int, k: int = 100) -> DataFrame:
    return (tx.where(F.col("block_number") == F.lit(block_number))
            .select("transaction_index",
                    to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"),
                    to_hex(F.col("from_address")).alias("from_address_hex"),
                    to_hex(F.col("to_address")).alias("to_address_hex"),
                    "value_string", "gas_used", "success")
            .orderBy("transaction_index").limit(k))


def address_activity(ledger: DataFrame, typed_address: str | None, k: int = 100) -> DataFrame:
    """Latest ledger rows of one address; the two rows of a self-transfer are
    ordered sent before received."""
    key = typed_id_bytes(typed_address, ADDRESS_HEX_DIGITS)
    rows = ledger.where(F.col("address") == F.lit(key)) if key is not None else ledger.where(F.lit(False))
    return (rows.select("block_number", "transaction_index",
                        to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"),
                        "direction", to_hex(F.col("counterparty")).alias("counterparty_hex"),
                        "value_string", "success", "block_timestamp")
            .orderBy(F.col("block_number").desc(), F.col("transaction_index").desc(),
                     F.col("direction").asc()).limit(k))


def address_activity_counts(ledger: DataFrame) -> DataFrame:
    """Per address: ledger rows, latest block, sent and received rows."""
    return ledger.groupBy("address").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.max("block_number").alias("latest_block"),
        F.count(F.when(F.col("direction") == 0, 1)).alias("sent_count"),
        F.count(F.when(F.col("direction") == 1, 1)).alias("received_count"))


def top_active_addresses(ledger: DataFrame, k: int = 100) -> DataFrame:
    """The k addresses with the most ledger rows, ties by address_hex ascending."""
    return (address_activity_counts(ledger)
            .select(to_hex(F.col("address")).alias("address_hex"), "tx_count", "latest_block",
                    "sent_count", "received_count")
            .orderBy(F.col("tx_count").desc(), F.col("address_hex").asc()).limit(k))


def busiest_recipient(ledger: DataFrame) -> DataFrame:
    """The address with the most received ledger rows (ties by address), as one row."""
    return (ledger.where(F.col("direction") == 1).groupBy("address").count()
            .orderBy(F.col("count").desc(), F.col("address").asc()).limit(1))


def contract_creations(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("to_address").isNull()).select(
        to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"),
        "block_number", "transaction_index",
        to_hex(F.col("from_address")).alias("from_address_hex"),
        "n_input_bytes", "success", "block_timestamp")


def self_transfers(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("to_address") == F.col("from_address")).select(
        to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"),
        "block_number", "transaction_index",
        to_hex(F.col("from_address")).alias("address_hex"), "value_string", "success")


def empty_blocks(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Blocks with no served transaction (anti-join on block_number)."""
    return (blocks.join(tx.select("block_number"), "block_number", "left_anti")
            .select("block_number", "timestamp", "gas_used"))


# Expected-result statements (DuckDB over the raw dump views, after the serving rules).
RECENT_BLOCKS_SQL = SERVED_TABLES_SQL + f"""
SELECT block_number, "timestamp", {_hex("block_hash")} AS block_hash_hex, gas_used
FROM blocks ORDER BY block_number DESC LIMIT 20
"""

RECENT_TRANSACTIONS_SQL = SERVED_TABLES_SQL + f"""
SELECT {_hex("transaction_hash")} AS transaction_hash_hex, block_number, transaction_index,
       {_hex("from_address")} AS from_address_hex, {_hex("to_address")} AS to_address_hex,
       value_string, block_timestamp
FROM tx ORDER BY block_number DESC, transaction_index DESC LIMIT 20
"""

BUSIEST_BLOCK_TRANSACTIONS_SQL = SERVED_TABLES_SQL + f"""
, busiest AS (SELECT block_number FROM tx GROUP BY block_number
              ORDER BY count(*) DESC, block_number ASC LIMIT 1)
SELECT transaction_index, {_hex("transaction_hash")} AS transaction_hash_hex,
       {_hex("from_address")} AS from_address_hex, {_hex("to_address")} AS to_address_hex,
       value_string, gas_used, success
FROM tx WHERE block_number = (SELECT block_number FROM busiest)
ORDER BY transaction_index LIMIT 100
"""

BUSIEST_RECIPIENT_ACTIVITY_SQL = SERVED_TABLES_SQL + f"""
, busiest AS (SELECT address FROM address_tx WHERE direction = 1 GROUP BY address
              ORDER BY count(*) DESC, address ASC LIMIT 1)
SELECT block_number, transaction_index, {_hex("transaction_hash")} AS transaction_hash_hex,
       direction, {_hex("counterparty")} AS counterparty_hex, value_string, success, block_timestamp
FROM address_tx WHERE address = (SELECT address FROM busiest)
ORDER BY block_number DESC, transaction_index DESC, direction ASC LIMIT 100
"""

TOP_ACTIVE_ADDRESSES_SQL = SERVED_TABLES_SQL + f"""
SELECT {_hex("address")} AS address_hex, count(*) AS tx_count, max(block_number) AS latest_block,
       count(*) FILTER (WHERE direction = 0) AS sent_count,
       count(*) FILTER (WHERE direction = 1) AS received_count
FROM address_tx GROUP BY address ORDER BY tx_count DESC, address_hex ASC LIMIT 100
"""

CONTRACT_CREATIONS_SQL = SERVED_TABLES_SQL + f"""
SELECT {_hex("transaction_hash")} AS transaction_hash_hex, block_number, transaction_index,
       {_hex("from_address")} AS from_address_hex, n_input_bytes, success, block_timestamp
FROM tx WHERE to_address IS NULL
"""

SELF_TRANSFERS_SQL = SERVED_TABLES_SQL + f"""
SELECT {_hex("transaction_hash")} AS transaction_hash_hex, block_number, transaction_index,
       {_hex("from_address")} AS address_hex, value_string, success
FROM tx WHERE to_address = from_address
"""

EMPTY_BLOCKS_SQL = SERVED_TABLES_SQL + """
SELECT block_number, "timestamp", gas_used FROM blocks
WHERE block_number NOT IN (SELECT block_number FROM tx)
"""
