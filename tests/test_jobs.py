"""Load jobs end to end: bronze runs and reruns, control setup, audits and error logs."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import accounts, jobs, logs
from ledgerline.plans.audit_log import AuditLog
from ledgerline.session import scratch_path

from .test_hashing import chained

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_bronze_load_runs_reconcile_and_replace(spark, sf01):
    out = scratch_path(spark, "bronze_test")
    bronze = jobs.bronze_load_job(spark, sf01, out)
    snap = spark.read.parquet(f"{sf01}/account_snapshot.parquet")
    assert bronze.count() == snap.count()
    per_run = {r[0]: r[1] for r in jobs.rows_per_run(bronze).collect()}
    expected = {
        f"bz_{r[0]:%Y%m%d}": r[1] for r in snap.groupBy("snapshot_date").count().collect()
    }
    assert per_run == expected
    hot = bronze.where((F.col("acct_id") == 7) & (F.col("site_cd") == "S001")).select("composite_hash").distinct()
    assert [r[0] for r in hot.collect()] == [chained([7, "S001"])]
    log = AuditLog(spark, f"{out}/logs")
    objects = log.read("object_run_stats").collect()
    assert len(objects) == len(expected)
    assert all(o.status == "SUCCESS" and o.records_read == o.records_written for o in objects)
    runs = log.read("job_run_stats")
    assert runs.where("status = 'STARTED'").count() == len(expected)
    assert runs.where("status = 'SUCCESS' AND end_ts IS NOT NULL").count() == len(expected)
    first = sorted(expected)[0]
    day = snap.select("snapshot_date").distinct().orderBy("snapshot_date").first()[0]
    again = jobs.bronze_load_job(spark, sf01, out, days=[day])
    assert {r[0]: r[1] for r in jobs.rows_per_run(again).collect()}[first] == expected[first]
    assert again.count() == snap.count()


def test_equal_payloads_share_row_hash(spark, sf01):
    stamped = accounts.stamp_bronze(spark, sf01)
    payload = [c for c in stamped.columns if c not in ("acct_id", "site_cd", "composite_hash", "row_hash", "bz_add_stp", "bz_run_id")]
    per_payload = stamped.groupBy(*payload).agg(F.count_distinct("row_hash").alias("n"))
    assert per_payload.where("n > 1").count() == 0
    sample = stamped.limit(200).collect()
    for r in sample:
        assert r["row_hash"] == chained([_text(r[c]) for c in sorted(payload)])


def _text(v):
    if v is None:
        return None
    if hasattr(v, "strftime"):
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        if getattr(v, "microsecond", 0):
            s += ("." + f"{v.microsecond:06d}").rstrip("0")
        return s
    return str(v)


def test_job_audit_start_gives_fresh_ids(spark, sf01):
    rows = logs.job_audit_start(spark, sf01).collect()
    runs = duckdb.sql(
        f"SELECT count(DISTINCT run_id) FROM '{sf01}/job_run_stats.parquet' WHERE lower(status) = 'started'"
    ).fetchall()[0][0]
    assert len(rows) == runs == len({r.run_id for r in rows})
    assert len({r.audit_id for r in rows}) == len(rows)
    assert all(UUID.match(r.audit_id) and r.status == "STARTED" and r.end_ts is None for r in rows)
    assert all(r.triggered_by is not None for r in rows)
    again = {r.audit_id for r in logs.job_audit_start(spark, sf01).collect()}
    assert again.isdisjoint({r.audit_id for r in rows})


def test_log_errors(spark, sf01):
    rows = logs.log_errors(spark, sf01).collect()
    failed = duckdb.sql(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{sf01}/object_run_stats.parquet' WHERE lower(status) = 'failed')"
    ).fetchall()[0][0]
    assert len(rows) == failed
    assert len({r.error_id for r in rows}) == len(rows)
    assert all(r.error_id.startswith("err_") and UUID.match(r.error_id[4:]) for r in rows)
    assert all(r.level == "ERROR" and r.error_message.startswith("Load failed for ") for r in rows)
    names = dict(
        duckdb.sql(
            f"SELECT job_id, min(job_name) FROM '{sf01}/job_mtdt.parquet' WHERE job_id IS NOT NULL "
            "GROUP BY 1 HAVING count(DISTINCT job_name) = 1"
        ).fetchall()
    )
    assert all(r.job_name == names.get(r.job_id) for r in rows)
    assert [f.name for f in logs.log_errors(spark, sf01).schema.fields] == [f.name for f in schemas.ERROR_LOG.fields]


@pytest.mark.parametrize("job", [jobs.silver_load_job, jobs.gold_publish_job, jobs.cdc_silver_job])
def test_a_run_that_fails_is_closed_in_the_log(spark, sf01, monkeypatch, job):
    def stop(df, path, *args, **kwargs):
        raise OSError("disk full")

    # The jobs write targets through ``sinks``; the logs hold their own reference.
    monkeypatch.setattr(jobs.sinks, "write_counted", stop)
    out = scratch_path(spark, "failed_run")
    with pytest.raises(OSError):
        job(spark, sf01, out)
    log = AuditLog(spark, f"{out}/logs")
    assert sorted(r.status for r in log.read("job_run_stats").collect()) == ["FAILED", "STARTED"]
    assert [r.status.lower() for r in log.read("object_run_stats").collect()] == ["failed"]
    assert [r.error_message for r in log.read("error_log").collect()] == ["OSError: disk full"]
