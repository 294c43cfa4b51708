"""Table layouts, keys and load constants of the serving store."""

from __future__ import annotations

from pyspark.sql import types as T

# Name of the block loader in the checkpoint table.
LOADER_PIPELINE = "serving_tables_v1"

# Block numbers per load batch and per storage bucket (block_bucket = n div width).
DEFAULT_BATCH_WIDTH = 50_000
DEFAULT_BUCKET_WIDTH = 50_000

BLOCK_COLUMNS = [
    "block_number", "block_hash", "author", "gas_used", "extra_data",
    "timestamp", "base_fee_per_gas", "chain_id",
]
BLOCK_INT_COLUMNS = ["block_number", "gas_used", "timestamp", "base_fee_per_gas", "chain_id"]

TX_COLUMNS = [
    "transaction_hash", "block_number", "transaction_index", "nonce", "from_address",
    "to_address", "value_string", "value_f64", "input", "gas_limit", "gas_used",
    "gas_price", "transaction_type", "max_priority_fee_per_gas", "max_fee_per_gas",
    "success", "n_input_bytes", "n_input_zero_bytes", "n_input_nonzero_bytes", "chain_id",
]
TX_INT_COLUMNS = [
    "block_number", "transaction_index", "nonce", "gas_limit", "gas_used", "gas_price",
    "transaction_type", "max_priority_fee_per_gas", "max_fee_per_gas", "n_input_bytes",
    "n_input_zero_bytes", "n_input_nonzero_bytes", "chain_id",
]
SERVED_TX_COLUMNS = TX_COLUMNS + ["block_timestamp"]

LEDGER_COLUMNS = [
    "address", "transaction_hash", "block_number", "transaction_index", "direction",
    "counterparty", "value_string", "value_f64", "success", "block_timestamp", "chain_id",
]
LEDGER_KEY = ["address", "block_number", "transaction_index", "transaction_hash", "direction"]

BLOCKS_SCHEMA = T.StructType([
    T.StructField("block_number", T.LongType(), False),
    T.StructField("block_hash", T.BinaryType(), False),
    T.StructField("author", T.BinaryType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("extra_data", T.BinaryType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("base_fee_per_gas", T.LongType()),
    T.StructField("chain_id", T.LongType()),
])

CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("pipeline_name", T.StringType(), False),
    T.StructField("last_ingested_block", T.LongType(), False),
    T.StructField("updated_at", T.TimestampType(), False),
])

# Primary-key, unique and NOT NULL rules of the serving tables:
# (table, rule, columns).
TABLE_RULES = [
    ("blocks", "primary_key", ["block_number"]),
    ("blocks", "not_null", ["block_hash"]),
    ("tx", "primary_key", ["transaction_hash"]),
    ("tx", "unique", ["block_number", "transaction_index"]),
    ("tx", "not_null", ["block_number"]),
    ("tx", "not_null", ["transaction_index"]),
    ("tx", "not_null", ["from_address"]),
    ("address_tx", "primary_key", LEDGER_KEY),
    ("address_tx", "not_null", ["address"]),
]
