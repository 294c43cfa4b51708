"""Shared fixtures: one local Spark session (non-UTC session zone, so time
handling is checked for zone independence) and DuckDB views over the dumps."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

DUMP_TABLES = ["raw_blocks", "raw_transactions", "ingest_checkpoints", "search_requests",
               "wei_hex_amounts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dump_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("chainlens-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "America/New_York"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chainlens-test-"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in DUMP_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return "b:" + bytes(v).hex()
    if isinstance(v, Decimal):
        return "d:" + format(v.normalize(), "f") if v == v else "d:nan"
    if isinstance(v, float):
        return "f:" + format(v, ".10g")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return "d:" + str(v)
    if isinstance(v, (date, datetime)):
        return v.isoformat()
    return v


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches_sql(df, sql: str, folder: str, ordered: bool = False):
    """The DataFrame's rows equal the DuckDB statement's rows (as a multiset,
    or in order when ``ordered``), column names included."""
    con = duck(folder)
    res = con.execute(sql)
    expected_cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalized_rows(got), normalized_rows(expected)
        missing, extra = e - g, g - e
        assert not missing and not extra, (
            f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; "
            f"extra {list(extra.items())[:3]}")
