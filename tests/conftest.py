"""Shared fixtures: a local Spark session, the test tables and a DuckDB view of them."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("upload_files", "site_uploads", "nessus_findings", "awvs_alerts", "sheet_cells", "nmap_hosts", "plugin_catalog")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def tables_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (for example 'sf0.01' or 'odd')."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        # The folder with irregular rows may sit beside the scale folders.
        sibling = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
        if os.path.isdir(sibling):
            return sibling
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="scanfold-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("scanfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    rel = duck(folder).execute(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, folder: str, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows, columns in order."""
    names, expected = sql_rows(folder, sql)
    assert df.columns == names
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
