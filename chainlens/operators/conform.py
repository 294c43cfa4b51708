"""Conform raw dump rows to the serving column sets and types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens import schemas

_LONG_MIN = -(2 ** 63)
_LONG_MAX = 2 ** 63 - 1


def checked_long(c: Column | str, name: str) -> Column:
    """Cast to bigint, failing the job on a value outside the bigint range
    (whatever the session's ANSI setting) instead of wrapping or nulling.

    A named source column becomes one SQL expression (parsed once), which keeps
    wide projections cheap to build.
    """
    if isinstance(c, str):
        return F.expr(
            f"CASE WHEN `{c}` IS NULL OR `{c}` BETWEEN {_LONG_MIN} AND {_LONG_MAX} "
            f"THEN CAST(`{c}` AS BIGINT) "
            f"ELSE CAST(raise_error('{name} does not fit a bigint') AS BIGINT) END").alias(name)
    in_range = c.isNull() | ((c >= F.lit(_LONG_MIN)) & (c <= F.lit(_LONG_MAX)))
    return F.when(in_range, c.cast("bigint")).otherwise(
        F.raise_error(F.lit(f"{name} does not fit a bigint"))).cast("bigint").alias(name)


def conform_blocks(raw_blocks: DataFrame) -> DataFrame:
    """The 8 serving columns of every raw block row, numbers as bigint."""
    cols = [
        checked_long(c, c) if c in schemas.BLOCK_INT_COLUMNS else F.col(c)
        for c in schemas.BLOCK_COLUMNS
    ]
    return raw_blocks.select(*cols)


def conform_transactions(raw_transactions: DataFrame) -> DataFrame:
    """The 20 serving columns of every raw transaction row: numbers as bigint and
    an empty recipient (a contract creation) as NULL."""
    cols = []
    for c in schemas.TX_COLUMNS:
        if c in schemas.TX_INT_COLUMNS:
            cols.append(checked_long(c, c))
        elif c == "to_address":
            cols.append(F.when(F.length(F.col(c)) > 0, F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return raw_transactions.select(*cols)


def served_tx_schema() -> T.StructType:
    types = {
        "transaction_hash": T.BinaryType(), "from_address": T.BinaryType(),
        "to_address": T.BinaryType(), "input": T.BinaryType(),
        "value_string": T.StringType(), "value_f64": T.DoubleType(),
        "success": T.BooleanType(),
    }
    fields = [T.StructField(c, types.get(c, T.LongType())) for c in schemas.TX_COLUMNS]
    fields.append(T.StructField("block_timestamp", T.LongType()))
    return T.StructType(fields)


# Expected-result statements (DuckDB over the raw dump views).
CONFORM_BLOCKS_SQL = """
SELECT CAST(block_number AS BIGINT) AS block_number, block_hash, author,
       CAST(gas_used AS BIGINT) AS gas_used, extra_data, CAST("timestamp" AS BIGINT) AS "timestamp",
       CAST(base_fee_per_gas AS BIGINT) AS base_fee_per_gas, CAST(chain_id AS BIGINT) AS chain_id
FROM raw_blocks
"""

CONFORM_TRANSACTIONS_SQL = """
SELECT transaction_hash, CAST(block_number AS BIGINT) AS block_number,
       CAST(transaction_index AS BIGINT) AS transaction_index, CAST(nonce AS BIGINT) AS nonce,
       from_address, CASE WHEN octet_length(to_address) = 0 THEN NULL ELSE to_address END AS to_address,
       value_string, value_f64, input, CAST(gas_limit AS BIGINT) AS gas_limit,
       CAST(gas_used AS BIGINT) AS gas_used, CAST(gas_price AS BIGINT) AS gas_price,
       CAST(transaction_type AS BIGINT) AS transaction_type,
       CAST(max_priority_fee_per_gas AS BIGINT) AS max_priority_fee_per_gas,
       CAST(max_fee_per_gas AS BIGINT) AS max_fee_per_gas, success,
       CAST(n_input_bytes AS BIGINT) AS n_input_bytes, CAST(n_input_zero_bytes AS BIGINT) AS n_input_zero_bytes,
       CAST(n_input_nonzero_bytes AS BIGINT) AS n_input_nonzero_bytes, CAST(chain_id AS BIGINT) AS chain_id
FROM raw_transactions
"""
