"""Running totals and neighbours in sorted data whose groups may be larger than a task.

A window over a group puts the whole group into one task. Here a group is cut into chunks
that follow one another in its order. Windows run inside chunks, and what comes before a
chunk is added from a table with one row for each chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def running_totals(df: DataFrame, by: list[str], chunks: dict[str, bool], order: list[str],
                   totals: dict[str, Column]) -> DataFrame:
    """``df`` with the sum of each of ``totals`` over this row and all before it in its group.

    ``by`` names the group's columns. ``chunks`` names the columns that come first in its
    order, ascending where True, and ``order`` those that follow. No group, chunk or
    summand may be null. A task holds the rows of a chunk, or the chunks of a group.
    """
    keys = [*by, *chunks]
    within = W.partitionBy(*keys).orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    before = (W.partitionBy(*by).orderBy(*(F.asc(c) if up else F.desc(c) for c, up in chunks.items()))
              .rowsBetween(W.unboundedPreceding, -1))
    of_chunks = (df.groupBy(*keys).agg(*(F.sum(v).alias(f"_{n}") for n, v in totals.items()))
                 .withColumns({f"_{n}": F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)) for n in totals}))
    return (df.withColumns({n: F.sum(v).over(within) for n, v in totals.items()}).join(of_chunks, keys)
            .select(*df.columns, *((F.col(n) + F.col(f"_{n}")).alias(n) for n in totals)))


def with_previous(df: DataFrame, chunk: str, order: str, columns: dict[str, str]) -> DataFrame:
    """``df`` with values of the row before in the whole table, null in the first row.

    ``columns`` maps new names to the columns they are taken from. ``chunk`` must rise
    with ``order``, which numbers rows without ties.
    """
    values = F.struct(F.col(order).alias("_order"), *(F.col(c).alias(n) for n, c in columns.items()))
    last = df.groupBy(chunk).agg(F.max(values).alias("_last"))
    last = last.select(chunk, F.lag("_last").over(W.orderBy(chunk)).alias("_last"))
    inside = F.lag(values).over(W.partitionBy(chunk).orderBy(order))
    return (df.withColumn("_previous", inside).join(last, chunk)
            .withColumn("_previous", F.coalesce("_previous", "_last"))
            .select(*df.columns, *(f"_previous.{n}" for n in columns)))
