"""Sources: file folders in several formats, stored SQL, table names and JDBC relations."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from ledgerline.session import scratch_path
from ledgerline.sources import jdbc, tables


@pytest.fixture(scope="module")
def rows(spark):
    data = [
        (1, "a", decimal.Decimal("1.25"), dt.datetime(2026, 1, 2, 3, 4, 5, 678901)),
        (2, None, None, None),
        (2, None, None, None),
    ]
    return spark.createDataFrame(data, "k bigint, s string, d decimal(18,2), t timestamp")


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", None])
def test_scan_files_round_trip(spark, rows, fmt):
    path = scratch_path(spark, "files")
    writer = rows.repartition(2).write
    if fmt == "json":
        writer = writer.option("timestampFormat", tables.MICROS_TIMESTAMP)
    writer.format(fmt or "parquet").save(path)
    back = tables.scan_files(spark, path, fmt, rows.schema if fmt == "json" else None)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_stored_sql_and_empty_sql(spark, rows):
    rows.createOrReplaceTempView("src_rows")
    spec = {"source_catalog": None, "source_schema": None, "source_table": "src_rows", "transformation_code": " NULL "}
    assert tables.scan_spec_source(spark, spec).count() == 3
    spec["transformation_code"] = "SELECT k\n-- only the first\nFROM src_rows WHERE k = 1"
    assert [r.k for r in tables.scan_spec_source(spark, spec).collect()] == [1]


def test_relation_names(spark):
    assert tables.relation_name(spark, "dev_raw", "crm", "ACCOUNT") == "`dev_raw__crm__ACCOUNT`"
    assert tables.relation_name(spark, None, "crm", "T") == "`crm__T`"


def test_jdbc_relation_and_url():
    assert jdbc.relation("accounts") == "accounts"
    assert jdbc.relation("  SELECT * FROM accounts WHERE x = 1") == "(SELECT * FROM accounts WHERE x = 1) src"
    assert jdbc.jdbc_url("postgresql", "db.local", 5432, "crm") == "jdbc:postgresql://db.local:5432/crm"
