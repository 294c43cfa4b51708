"""The Parquet serving store.

Layout under one root directory::

    blocks/block_bucket=N/...        partitioned by block_number div bucket width
    tx/block_bucket=N/...
    address_tx/block_bucket=N/...
    ingestion_meta/                  one row per pipeline
    quarantine/                      raw rows a load did not keep, with the reason

The rows of a bucket meet in one file, or in several of the size that Spark advises if they
are too many. So the number of files follows that of the buckets and the size of the data.
Files are sorted in chain order (``address_tx`` by address), which gives the Parquet pages
tight min/max statistics for range and point lookups. Partitions that change are rewritten through a staging directory and
then swapped in with a dynamic partition overwrite, so only touched buckets are
rewritten and a failed write never leaves a half-written live partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens import schemas
from chainlens.sources.scratch import new_folder as new_store_root

__all__ = ["ServingStore", "empty_schema", "new_store_root"]

TABLES = ("blocks", "tx", "address_tx")
BUCKET = "block_bucket"

# Columns written with a Parquet bloom filter, for point lookups by values
# whose row-group min/max statistics cannot exclude anything (random hashes).
BLOOM_COLUMNS = {"tx": ["transaction_hash"], "address_tx": ["address", "transaction_hash"]}
# A filter takes as much of a file as its values need. Otherwise each takes 1 MB, which is
# more than all rows of a small file.
BLOOM_SIZES = {"parquet.bloom.filter.adaptive.enabled": "true", "parquet.bloom.filter.candidates.number": "12"}


def _with_blooms(writer: DataFrameWriter, name: str) -> DataFrameWriter:
    columns = BLOOM_COLUMNS.get(name, [])
    return writer.options(**{f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}, **(BLOOM_SIZES if columns else {}))


class ServingStore:
    """Paths and I/O of one serving store rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str,
                 bucket_width: int = schemas.DEFAULT_BUCKET_WIDTH):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_width = bucket_width

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, name: str) -> bool:
        """True once a write of the table has committed: a ``_SUCCESS`` marker or
        committed data (files or partition folders). A folder left by a failed
        first write holds only ``_temporary`` and does not count."""
        fs, hpath = self._fs_path(self.path(name))
        if not fs.exists(hpath):
            return False
        if fs.getFileStatus(hpath).isFile():
            return True
        for status in fs.listStatus(hpath):
            child = status.getPath().getName()
            if child == "_SUCCESS" or not child.startswith(("_", ".")):
                return True
        return False

    def remove_own(self, path: str) -> None:
        """Delete a folder this process created during the current run."""
        fs, hpath = self._fs_path(path)
        if fs.exists(hpath):
            fs.delete(hpath, True)

    def bucket_of(self, block_number_col) -> "F.Column":
        return F.floor(block_number_col / F.lit(self.bucket_width)).cast("bigint")

    # -- reading -----------------------------------------------------------------
    def read(self, name: str, schema=None) -> DataFrame:
        """A stored table without its bucket column. The serving tables have known
        schemas, so they can be read when they are empty or not there yet; other tables
        are empty if absent and ``schema`` is given."""
        if name in TABLES:
            return self.read_with_bucket(name).drop(BUCKET)
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(self.path(name))

    def read_buckets(self, name: str, buckets: list[int]) -> DataFrame:
        """Only the given buckets of a serving table (partition-pruned scan)."""
        return self.read_with_bucket(name).where(F.col(BUCKET).isin(buckets)).drop(BUCKET)

    def read_above(self, name: str, block: int) -> DataFrame:
        """Rows of a serving table above a block; buckets below it are not read."""
        rows = self.read_with_bucket(name)
        return rows.where((F.col(BUCKET) >= (block + 1) // self.bucket_width) & (F.col("block_number") > block)).drop(BUCKET)

    def read_with_bucket(self, name: str) -> DataFrame:
        """A serving table with its bucket column. Rows without a block number only mark
        buckets that were emptied."""
        schema = T.StructType([*empty_schema(name).fields, T.StructField(BUCKET, T.LongType())])
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name)).where("block_number is not null")

    # -- writing -----------------------------------------------------------------
    def _layout(self, name: str, df: DataFrame) -> DataFrame:
        order = [BUCKET, *(["address"] if name == "address_tx" else []), "block_number",
                 *([] if name == "blocks" else ["transaction_index"])]
        return (df.withColumn(BUCKET, self.bucket_of(F.col("block_number")))
                .hint("rebalance", BUCKET).sortWithinPartitions(*order))

    def _writer(self, name: str, df: DataFrame):
        return _with_blooms(self._layout(name, df).write, name)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table; existing files are untouched."""
        self._writer(name, df).mode("append").partitionBy(BUCKET).parquet(self.path(name))

    def fill_buckets(self, name: str, df: DataFrame) -> None:
        """Write rows that do not come from the table itself. They take the place of all
        that their buckets held, so writing them again changes nothing."""
        (self._writer(name, df).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path(name)))

    def replace_buckets(self, name: str, df: DataFrame, buckets: list[int]) -> None:
        """Rewrite the given buckets, which hold all rows of ``df``, with these rows.

        ``df`` may read from the live table, so it is first written to a staging
        directory; the staged copy then overwrites only its own partitions. A bucket
        that no row is left for gets a marker row, since an overwrite leaves partitions
        without new rows as they are.
        """
        staging = self.path(f"_staging/{name}-{uuid.uuid4().hex[:12]}")
        self._layout(name, df).write.mode("overwrite").partitionBy(BUCKET).parquet(staging)
        schema = T.StructType([*empty_schema(name).fields, T.StructField(BUCKET, T.LongType())])
        staged = self.spark.read.schema(schema).parquet(staging)
        filled = {r[0] for r in staged.select(BUCKET).distinct().collect()}
        emptied = [(b,) for b in buckets if b not in filled]
        if emptied:
            marks = self.spark.createDataFrame(emptied, f"{BUCKET} bigint")
            staged = staged.unionByName(marks, allowMissingColumns=True)
        (_with_blooms(staged.write, name).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path(name)))

    def write_small(self, name: str, df: DataFrame) -> None:
        """Replace a small unpartitioned table (checkpoints, reports) via staging."""
        staging = self.path(f"_staging/{name}-{uuid.uuid4().hex[:12]}")
        df.coalesce(1).write.mode("overwrite").parquet(staging)
        self.spark.read.parquet(staging).coalesce(1).write.mode("overwrite").parquet(self.path(name))

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Replace a whole unpartitioned table; ``df`` may read the live table, so it
        is staged first."""
        staging = self.path(f"_staging/{name}-{uuid.uuid4().hex[:12]}")
        df.write.mode("overwrite").parquet(staging)
        self.spark.read.parquet(staging).write.mode("overwrite").parquet(self.path(name))

    def table_stats(self, tables=TABLES + ("ingestion_meta",)) -> DataFrame:
        """row_count and max_block_number per stored table (checkpoint value for
        ``ingestion_meta``)."""
        parts = []
        for name in tables:
            if name == "ingestion_meta":
                df = self.read(name, schemas.CHECKPOINT_SCHEMA).where(
                    F.col("pipeline_name") == schemas.LOADER_PIPELINE)
                parts.append(df.agg(F.lit(name).alias("table_name"),
                                    F.count(F.lit(1)).alias("row_count"),
                                    F.max("last_ingested_block").alias("max_block_number")))
            else:
                df = self.read(name)
                parts.append(df.agg(F.lit(name).alias("table_name"),
                                    F.count(F.lit(1)).alias("row_count"),
                                    F.max("block_number").cast("bigint").alias("max_block_number")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _blocks_schema():
    return schemas.BLOCKS_SCHEMA


def _tx_schema():
    from chainlens.operators.conform import served_tx_schema
    return served_tx_schema()


def _ledger_schema():
    from chainlens.operators.ledger import ledger_schema
    return ledger_schema()


_SCHEMAS = {"blocks": _blocks_schema, "tx": _tx_schema, "address_tx": _ledger_schema}


def empty_schema(name: str) -> T.StructType:
    """A serving table's columns, all nullable as in Parquet files."""
    return T.StructType([T.StructField(f.name, f.dataType) for f in _SCHEMAS[name]().fields])
