"""Incremental publishes and feed loads that stop, fail or are repeated."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import sinks
from ledgerline.plans import increments, jobs
from ledgerline.plans.audit_log import AuditLog
from ledgerline.session import scratch_path

from .conftest import normalized

UTC = dt.timezone.utc
CHANGES = "change_id bigint, acct_id bigint, row_update_stp timestamp, ingest_ts timestamp"


def test_a_stopped_or_repeated_publish_gives_the_same_gold(spark, dataset, monkeypatch):
    root, _ = dataset
    whole = normalized(increments.gold_incremental_job(spark, root).collect())
    out = scratch_path(spark, "gold-increments-test")
    log = AuditLog(spark, f"{out}/logs")
    snapshot = spark.read.parquet(f"{root}/account_snapshot.parquet")
    active = jobs.empty_history(spark, snapshot, jobs.KEY, jobs.payload_of(snapshot))
    for number, day in enumerate(jobs.extract_dates(snapshot)):
        active = jobs.merge_extract(spark, snapshot, day, active, log, out).where("sv_curr_vrsn_flg = 'Y'")
        at = jobs.at_hour(day, 3)
        if number == 2:
            # Stopped after the gold table was written and before the control row moved.
            with monkeypatch.context() as patched, pytest.raises(RuntimeError):
                patched.setattr(increments.publish, "advance_control", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
                increments.publish_changes(spark, active, at, log, out)
        increments.publish_changes(spark, active, at, log, out)
        version = sinks.current_version(f"{out}/gd_account")
        increments.publish_changes(spark, active, at, log, out)
        assert sinks.current_version(f"{out}/gd_account") == version
    assert normalized(increments.published_gold(spark, out).collect()) == whole
    (control,) = spark.read.parquet(sinks.current_version(f"{out}/gold_control_tbl")).collect()
    assert (control.table_name, control.is_history) == ("GD_ACCOUNT", False) and control.load_date.astimezone(UTC) == at


def test_the_run_after_a_failed_one_covers_its_period(spark):
    day = lambda d, h=0: dt.datetime(2026, 1, d, h, tzinfo=UTC)
    rows = [(1, 1, day(1, 5), day(1, 6)), (2, 1, day(2, 5), day(2, 6)), (3, 1, day(3, 5), day(3, 6)), (4, 1, day(1, 7), day(3, 8)), (5, 1, day(2), day(2, 1))]
    changes = spark.createDataFrame(rows, CHANGES)
    out = scratch_path(spark, "feed-test")
    log, target = AuditLog(spark, f"{out}/logs"), f"{out}/bronze"
    broken = changes.selectExpr("if(change_id = 2, raise_error('lost'), change_id) AS change_id", "acct_id", "row_update_stp", "ingest_ts")
    assert increments.due_midnights(changes) == [day(2), day(3), day(4)]
    assert increments.load_due_runs(spark, changes, [day(2)], log, target) == ["SUCCESS"]
    assert increments.load_due_runs(spark, broken, [day(3)], log, target) == ["FAILED"]
    assert increments.load_due_runs(spark, changes, [day(4), day(5)], log, target) == ["SUCCESS", "SUCCESS"]
    loaded = sorted((r.bz_run_id, r.change_id) for r in increments.loaded_changes(spark, changes, target).collect())
    # Change 4 was updated before the last watermark and arrived after it: an update-time watermark misses it.
    assert loaded == [("inc_20260102", 1), ("inc_20260104", 2), ("inc_20260104", 3), ("inc_20260104", 5)]
    written = {r.run_id: (r.records_read, r.records_written, r.status) for r in log.read("object_run_stats").collect()}
    assert written == {"inc_20260102": (1, 1, "SUCCESS"), "inc_20260103": (None, 0, "failed"), "inc_20260104": (3, 3, "SUCCESS"), "inc_20260105": (0, 0, "SUCCESS")}
