"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

TABLES = (
    "table_mtdt", "job_mtdt", "gold_control_tbl", "object_run_stats", "job_run_stats", "error_log",
    "landing_files", "account_snapshot", "account_changes", "orders", "customer", "lineitem", "supplier", "part",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="ledgerline-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


def duck_over(root: str):
    """A DuckDB connection with every test table of ``root`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(f"{root}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


# The reference comparisons run on the regular scale and, where present, on the small
# copy of the tables that carries NULLs, repeated rows and repeated keys.
DATA_SETS = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


@pytest.fixture(scope="session", params=DATA_SETS)
def dataset(request):
    root = data_dir(request.param)
    con = duck_over(root)
    yield root, con
    con.close()


@pytest.fixture(scope="session")
def duck():
    con = duck_over(data_dir("sf0.01"))
    yield con
    con.close()


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v))
    return v


def normalized(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_con, sql: str):
    """The Spark result and the SQL result hold the same multiset of rows and columns."""
    got_cols = spark_df.columns
    rel = duck_con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = normalized(rel.fetchall())
    got = normalized(spark_df.collect())
    assert got_cols == want_cols, f"columns differ: {got_cols} != {want_cols}"
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
