"""Join hints that depend on a counted size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Memory that a table sent to every executor may take there, and on its way in the driver.
BROADCAST_BYTES = 96_000_000


def broadcast_rows(schema: T.StructType) -> int:
    """Rows of these columns that take BROADCAST_BYTES as a hash table, in which a long takes
    8 bytes and an identifier, held in the key and in the row, about 72."""
    identifiers = sum(isinstance(f.dataType, (T.BinaryType, T.StringType)) for f in schema.fields)
    return BROADCAST_BYTES // (32 + 8 * len(schema.fields) + 64 * identifiers)


def broadcast_if_small(df: DataFrame, most: int | None = None) -> DataFrame:
    """``df``, to be sent whole to every executor if it has at most ``most`` rows, by default
    as many as ``broadcast_rows`` allows.

    A larger one is returned as it is and joined as Spark sees fit, by shuffling both sides.
    ``df`` is counted first, so it should be narrow, and stored or cheap to compute.
    """
    most = broadcast_rows(df.schema) if most is None else most
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
