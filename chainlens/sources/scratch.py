"""Intermediate tables in the folder that all machines of a cluster share.

Long jobs cut their lineage by writing a table and reading it back. A lost
executor then costs the tasks it was running, not the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    Only a local session may go without: it gets a temporary folder. On a cluster
    every machine would write to a disk of its own, so there it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.conf.get("spark.master", "").startswith(("local[", "local")) or \
                spark.conf.get("spark.master").startswith("local-cluster"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        import tempfile

        configured = tempfile.mkdtemp(prefix="chainlens-")
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a folder under the scratch root that no other run uses."""
    return f"{scratch_root(spark)}/chainlens/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, computed once and read back from the shared folder."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
