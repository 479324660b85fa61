"""Spec-driven loads: reader choice, incremental watermarks, stamps and failure handling."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest

from ledgerline import schemas
from ledgerline.operators.sinks import current_version
from ledgerline.plans import load
from ledgerline.plans.audit_log import AuditLog, RunContext
from ledgerline.session import scratch_path

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "spec,reader",
    [
        ({"source_type": " DBX ", "transformation_code": " Null "}, "table"),
        ({"source_type": "hana", "transformation_code": "select 1"}, "sql"),
        ({"source_type": "mdm"}, "jdbc"),
        ({"source_type": "blob"}, "files"),
        ({"source_type": "file", "source_file_type": "csv.zip"}, "csv_zip"),
        ({"source_type": "File", "source_file_type": "csv"}, "csv"),
    ],
)
def test_reader_of(spec, reader):
    assert load.reader_of(spec) == reader


def test_unknown_source_type_is_an_error():
    with pytest.raises(ValueError):
        load.reader_of({"source_type": "ftp", "id": 41})


def test_incremental_load_keeps_rows_at_or_after_watermark(spark):
    rows = [(1, "a", dt.datetime(2026, 1, 1)), (2, "b", dt.datetime(2026, 2, 1)), (3, "c", dt.datetime(2026, 3, 1)),
            (4, "d", None)]
    spark.createDataFrame(rows, "k bigint, v string, Row_update_stp timestamp").createOrReplaceTempView("cat__sch__SRC")
    out = scratch_path(spark, "load_test")
    log = AuditLog(spark, f"{out}/logs")
    spec = {
        "id": 7, "source_type": "dbx", "source_catalog": "cat", "source_schema": "sch", "source_table": "SRC",
        "transformation_code": None, "target_table": "bz_src", "primary_key": "['k']", "load_type": "INCREMENTAL",
        "watermark_column": "row_update_stp",
    }
    first = log.start(RunContext(3, "bronze", "r1", dt.datetime(2026, 2, 1, tzinfo=UTC)))
    assert load.load_object(spark, spec, first, log, f"{out}/bronze") == "SUCCESS"
    log.close(first, "SUCCESS", dt.datetime.now(UTC))
    # The first load has no watermark yet (1900-01-01), so only the row without a change
    # time is left out; the next load reads from the first one's time.
    second = log.start(RunContext(3, "bronze", "r2", dt.datetime(2026, 3, 1, tzinfo=UTC)))
    assert load.load_object(spark, spec, second, log, f"{out}/bronze") == "SUCCESS"
    objects = sorted((r.run_id, r.records_read, r.records_written, r.status) for r in log.read("object_run_stats").collect())
    assert objects == [("r1", 3, 3, "SUCCESS"), ("r2", 2, 2, "SUCCESS")]
    loaded = spark.read.parquet(f"{out}/bronze/bz_src").where("bz_run_id = 'r2'").select("k").collect()
    assert sorted(r.k for r in loaded) == [2, 3]


def test_failed_source_is_logged_and_fails_the_run(spark):
    out = scratch_path(spark, "load_fail")
    log = AuditLog(spark, f"{out}/logs")
    spec = {"id": 9, "source_type": "dbx", "source_catalog": "none", "source_schema": "x", "source_table": "MISSING",
            "transformation_code": "null", "target_table": "bz_missing", "primary_key": "[]", "load_type": "SNAPSHOT"}
    ctx = log.start(RunContext(3, "bronze", "r9", dt.datetime(2026, 3, 1, tzinfo=UTC)))
    assert load.load_object(spark, spec, ctx, log, f"{out}/bronze") == "failed"
    assert log.close(ctx, "SUCCESS", dt.datetime.now(UTC)) == "FAILED"
    errors = log.read("error_log").collect()
    assert len(errors) == 1 and errors[0].job_run_id == "r9" and errors[0].level == "ERROR"


def test_specs_of_one_run_that_share_a_target_add_up(spark):
    spark.range(3).createOrReplaceTempView("cat__sch__ONE")
    spark.range(10, 12).createOrReplaceTempView("cat__sch__TWO")
    out = scratch_path(spark, "load_shared")
    log = AuditLog(spark, f"{out}/logs")
    ctx = log.start(RunContext(3, "bronze", "r1", dt.datetime(2026, 2, 1, tzinfo=UTC)))
    for number, table in ((1, "ONE"), (2, "TWO"), (2, "TWO")):
        spec = {"id": number, "source_type": "dbx", "source_catalog": "cat", "source_schema": "sch", "source_table": table,
                "transformation_code": None, "target_table": "bz_both", "primary_key": "['id']", "load_type": "SNAPSHOT"}
        assert load.load_object(spark, spec, ctx, log, f"{out}/bronze") == "SUCCESS"
    assert sorted(r.id for r in spark.read.parquet(f"{out}/bronze/bz_both").collect()) == [0, 1, 2, 10, 11]


def test_relational_specs_name_their_schema_and_ignore_the_word_null():
    assert load.jdbc_source({"source_schema": "crm", "source_table": "T", "transformation_code": " NULL "}) == "crm.T"
    assert load.jdbc_source({"source_schema": None, "source_table": "T"}) == "T"
    assert load.jdbc_source({"source_schema": "crm", "source_table": "T", "transformation_code": "SELECT 1"}) == "SELECT 1"


def layer_spec(number, **values):
    base = dict.fromkeys(schemas.TABLE_MTDT.fieldNames())
    base |= {"id": number, "source_type": "file", "source_file_path": "in/", "load_type": "SNAPSHOT", "job_id": 3, "active_flag": True, "src_delimiter": "|"}
    return tuple((base | values).values())


def test_delimited_files_pass_all_layers_and_failures_stay_apart(spark, tmp_path):
    # Invented files: quoted delimiters and line breaks, a key with two different rows, an archive with two members.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "site.csv").write_text('id|name\n1|"a|b"\n2|"c\nd ""e"""\n')
    with zipfile.ZipFile(tmp_path / "in" / "rep.csv.zip", "w") as archive:
        archive.writestr("x.csv", "id|name\r\n1|\r\n2|b\r\n")
        archive.writestr("y.csv", "id|name\r\n2|c\r\n3|d\r\n")
    specs = spark.createDataFrame(
        [
            layer_spec(1, source_table="site", source_file_type="csv", target_table="bz_site", primary_key="['id']"),
            layer_spec(2, source_table="rep", source_file_type="csv.zip", target_table="bz_rep", primary_key="['ID']"),
            layer_spec(3, source_table="gone", source_file_type="csv", target_table="bz_gone", primary_key="['id']"),
            layer_spec(4, source_table="site", source_file_type="csv", target_table=" ", primary_key="['id']"),
        ],
        schemas.TABLE_MTDT,
    )
    jobs_table = spark.createDataFrame([("", 3, "j")], schemas.JOB_MTDT)
    out = scratch_path(spark, "layers-test")
    log = AuditLog(spark, f"{out}/logs")
    for _ in range(2):
        rows = load.run_layers(spark, specs, jobs_table, 3, "r1", dt.datetime(2026, 1, 1, tzinfo=UTC), log, f"{out}/lake", str(tmp_path))
        got = {r.target_object: (r.layer, r.records_read, r.records_written, r.status) for r in rows.collect()}
        assert got == {
            "bz_site": ("bronze", 2, 2, "SUCCESS"), "sv_site": ("silver", 2, 2, "SUCCESS"), "gd_site": ("gold", 2, 2, "SUCCESS"),
            # Key 2 conflicts, so silver holds fewer live rows than were read.
            "bz_rep": ("bronze", 4, 4, "SUCCESS"), "sv_rep": ("silver", 4, 2, "FAILED"), "gd_rep": ("gold", 2, 2, "SUCCESS"),
            "bz_gone": ("bronze", None, 0, "failed"),
        }
    gold = lambda name: sorted(tuple(r) for r in spark.read.parquet(current_version(f"{out}/lake/gold/{name}")).collect())
    assert gold("gd_site") == [("1", "a|b"), ("2", 'c\nd "e"')]
    assert sorted(r.name for r in spark.read.parquet(f"{out}/lake/quarantine/sv_rep").collect()) == ["b", "c"]
    assert spark.read.parquet(f"{out}/logs/error_log").where("error_message LIKE 'spec 4 is invalid%no_target'").count() == 2
