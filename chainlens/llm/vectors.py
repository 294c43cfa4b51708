"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shape(vectors: DataFrame, column: str = "embedding") -> tuple[int, int]:
    """The number of rows and the components of the longest vector."""
    rows, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size(column)), F.lit(0))).first()
    return rows, max(width, 0)


def finite_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all vectors without null or non-finite components, and a matrix of
    these vectors. A vector with fewer than ``width`` components counts as if zeros
    followed."""
    import pyarrow.compute as pc

    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0), dtype=np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    matrix = np.zeros((len(sizes), width))
    matrix[owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    whole = np.asarray(column.is_valid()) & np.isfinite(matrix).all(axis=1)
    places = np.flatnonzero(whole)
    return places, matrix[places]
