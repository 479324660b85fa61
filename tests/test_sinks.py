"""Writes: counted appends, run-id replacement, atomic snapshots and export round trips."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import sinks
from ledgerline.plans import accounts
from ledgerline.session import scratch_path


def test_count_belongs_to_the_write(spark):
    path = scratch_path(spark, "counted")
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    assert sinks.write_counted(df, path) == 10
    assert sinks.write_counted(df.where("id > 100"), path) == 0
    assert sinks.write_counted(df.where("id < 3"), path) == 3
    assert spark.read.parquet(path).count() == 13


def test_repeating_a_run_replaces_its_rows(spark):
    path = scratch_path(spark, "append")
    schema = "k bigint, v string, bz_run_id string"
    a = spark.createDataFrame([(1, "a", "r1"), (2, "b", "r1"), (3, "c", "r2")], schema)
    assert sinks.write_append(a, path) == 3
    again = spark.createDataFrame([(1, "a2", "r1")], schema)
    assert sinks.write_append(again, path) == 1
    back = sinks.read_appended(spark, path, a.schema)
    assert sorted(map(tuple, back.collect())) == [(1, "a2", "r1"), (3, "c", "r2")]
    assert dict(back.dtypes)["bz_run_id"] == "string"


def test_run_ids_that_look_numeric_stay_text(spark):
    path = scratch_path(spark, "append_text")
    df = spark.createDataFrame([(1, "007")], "k bigint, bz_run_id string")
    sinks.write_append(df, path)
    assert sinks.read_appended(spark, path, df.schema).first()["bz_run_id"] == "007"


def test_snapshot_replaces_everything(spark):
    root = scratch_path(spark, "snap")
    first = spark.createDataFrame([(1, "old"), (2, "old")], "k bigint, v string")
    second = spark.createDataFrame([(2, "new")], "k bigint, v string")
    assert sinks.write_snapshot(spark, first, "snap_test_table", root) == 2
    assert sinks.write_snapshot(spark, second, "snap_test_table", root) == 1
    assert [tuple(r) for r in spark.table("snap_test_table").collect()] == [(2, "new")]


def test_export_round_trip_keeps_awkward_text(spark):
    # Made-up values that stress delimited text: delimiters, quotes, line ends, padding.
    rows = [
        (1, "  padded  ", "tab\there", 'say "hi"', decimal.Decimal("1.50"), dt.datetime(2026, 1, 2, 3, 4, 5, 123456), "x"),
        (2, None, "", "line\nbreak\r\nmore", None, None, "y"),
        (3, "ünïcødé 日本", "|pipe|", ",comma,", decimal.Decimal("-0.01"), dt.datetime(2026, 6, 30), "z"),
    ]
    schema = "id bigint, a string, b string, c string, amount decimal(18,2), at timestamp, notes string"
    df = spark.createDataFrame(rows, schema)
    for sep in ("\t", "|", ","):
        path = scratch_path(spark, "export")
        n = sinks.export_dataset(df, path, "csv", sep, "['notes', 'not_a_column']")
        assert n == 3
        kept = df.drop("notes")
        back = sinks.read_export(spark, path, kept.schema, "csv", sep)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, kept.collect()), key=repr)


def test_failed_snapshot_leaves_the_previous_contents(spark):
    root = scratch_path(spark, "snap_fail")
    first = spark.createDataFrame([(1, "old")], "k bigint, v string")
    sinks.write_snapshot(spark, first, "snap_fail_table", root)
    broken = spark.range(5).select(
        F.col("id").alias("k"), F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.lit("new")).alias("v")
    )
    with pytest.raises(Exception):
        sinks.write_snapshot(spark, broken, "snap_fail_table", root)
    assert [tuple(r) for r in spark.table("snap_fail_table").collect()] == [(1, "old")]


@pytest.mark.parametrize("fmt", ["json", "parquet", "orc"])
def test_export_round_trip_other_formats(spark, fmt):
    rows = [(1, "a\tb", decimal.Decimal("2.50"), dt.datetime(2026, 3, 4, 5, 6, 7, 890123), "x"), (2, None, None, None, "y")]
    df = spark.createDataFrame(rows, "id bigint, s string, amount decimal(18,2), at timestamp, notes string")
    path = scratch_path(spark, "export_" + fmt)
    assert sinks.export_dataset(df, path, fmt, None, "['notes']") == 2
    kept = df.drop("notes")
    back = sinks.read_export(spark, path, kept.schema, fmt, None)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, kept.collect()), key=repr)


def test_repeating_a_run_without_rows_empties_it(spark):
    path = scratch_path(spark, "append_empty")
    schema = "k bigint, bz_run_id string"
    rows = spark.createDataFrame([(1, "r:1"), (2, "r:1")], schema)
    other = spark.createDataFrame([(3, "r2")], schema)
    assert sinks.write_append(rows, path, batch={"bz_run_id": "r:1"}) == 2
    assert sinks.write_append(other, path, batch={"bz_run_id": "r2"}) == 1
    assert sinks.write_append(rows.where("k > 9"), path, batch={"bz_run_id": "r:1"}) == 0
    assert [tuple(r) for r in sinks.read_appended(spark, path, rows.schema).collect()] == [(3, "r2")]
    assert sinks.write_append(rows, path, batch={"bz_run_id": "r:1"}) == 2
    assert sinks.read_appended(spark, path, rows.schema).count() == 3


def test_batches_of_the_change_feed_are_counted_per_append(spark, sf01):
    out = scratch_path(spark, "feed_batches")
    stored = accounts.write_append(spark, sf01, out)
    counts = {(r["append"], r.bz_run_id): r.rows_written for r in spark.read.parquet(f"{out}/written").collect()}
    want = {r.bz_run_id: r["count"] for r in stored.groupBy("bz_run_id").count().collect()}
    assert {run: n for (append, run), n in counts.items() if append == 1} == want
    assert {run: n for (append, run), n in counts.items() if append == 2} == {r: n for r, n in want.items() if r.startswith("b202605")}
