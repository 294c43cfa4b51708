"""Small raw dumps built by the tests. Hashes and addresses are made up for the
tests: byte strings derived from small integers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

RAW_BLOCKS_SCHEMA = T.StructType([
    T.StructField("block_number", T.LongType()), T.StructField("block_hash", T.BinaryType()),
    T.StructField("author", T.BinaryType()), T.StructField("gas_used", T.DecimalType(20, 0)),
    T.StructField("extra_data", T.BinaryType()), T.StructField("timestamp", T.LongType()),
    T.StructField("base_fee_per_gas", T.DecimalType(20, 0)), T.StructField("chain_id", T.DecimalType(20, 0)),
])

_D = T.DecimalType(20, 0)
RAW_TX_SCHEMA = T.StructType([
    T.StructField("block_number", T.LongType()), T.StructField("transaction_index", _D),
    T.StructField("transaction_hash", T.BinaryType()), T.StructField("nonce", _D),
    T.StructField("from_address", T.BinaryType()), T.StructField("to_address", T.BinaryType()),
    T.StructField("value_string", T.StringType()), T.StructField("value_f64", T.DoubleType()),
    T.StructField("input", T.BinaryType()), T.StructField("gas_limit", _D),
    T.StructField("gas_used", _D), T.StructField("gas_price", _D),
    T.StructField("transaction_type", T.LongType()), T.StructField("max_priority_fee_per_gas", _D),
    T.StructField("max_fee_per_gas", _D), T.StructField("success", T.BooleanType()),
    T.StructField("n_input_bytes", T.LongType()), T.StructField("n_input_zero_bytes", T.LongType()),
    T.StructField("n_input_nonzero_bytes", T.LongType()), T.StructField("chain_id", _D),
])


def h32(n: int) -> bytes:
    return n.to_bytes(32, "big")


def a20(n: int) -> bytes:
    return n.to_bytes(20, "big")


def blocks_df(spark, rows):
    """rows: (block_number, timestamp)."""
    return spark.createDataFrame(
        [(bn, h32(10_000 + bn), a20(1), Decimal(21000), b"", ts, Decimal(10 ** 9), Decimal(1))
         for bn, ts in rows], RAW_BLOCKS_SCHEMA)


def tx_df(spark, rows):
    """rows: (block_number, index, hash_id, from_id, to_id or None or 'empty', value, gas_price)."""
    out = []
    for bn, ti, hid, fid, tid, value, price in rows:
        to = b"" if tid == "empty" else (a20(tid) if tid is not None else None)
        out.append((bn, Decimal(ti), h32(hid), Decimal(0), a20(fid), to, value, None, b"",
                    Decimal(100000), Decimal(21000), None if price is None else Decimal(price), 2,
                    None, None, True, 0, 0, 0, Decimal(1)))
    return spark.createDataFrame(out, RAW_TX_SCHEMA)
