"""Audit jobs and reports over the run, object and error logs.

Every function takes a Spark session and the folder holding the tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.keys import ts
from ledgerline.operators import audit, quality, runlog, sinks
from ledgerline.operators.columns import conform_to_schema as conform
from ledgerline.session import scratch_path, use_utc
from ledgerline.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def reconcile_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile every bronze object load: rows read against rows written."""
    (log,) = _tables(spark, root, "object_run_stats")
    return audit.reconcile_bronze(log)


def object_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Object-log rows decided from each logged load outcome taken as a call.

    The rows are appended to the object log under ``out`` in one write; returns that log.
    """
    (log,) = _tables(spark, root, "object_run_stats")
    path = f"{out or scratch_path(spark, 'object_audit')}/object_run_stats"
    sinks.write_counted(audit.object_audit(log), path)
    return spark.read.schema(schemas.OBJECT_RUN_STATS).parquet(path)


def job_audit_start(spark: SparkSession, root: str) -> DataFrame:
    """Open a job-run record for every distinct started run of the run log."""
    (runs,) = _tables(spark, root, "job_run_stats")
    started = runs.where(F.lower("status") == "started").dropDuplicates(["run_id"])
    return audit.job_audit_start(started)


def job_audit_end(spark: SparkSession, root: str) -> DataFrame:
    """Close every run that has a closing row, failing runs with a failed object load."""
    runs, log = _tables(spark, root, "job_run_stats", "object_run_stats")
    return audit.job_audit_end(runs, log)


def log_errors(spark: SparkSession, root: str) -> DataFrame:
    """One error-log row per distinct failed object load."""
    log, jobs = _tables(spark, root, "object_run_stats", "job_mtdt")
    failures = log.where(F.lower("status") == "failed").dropDuplicates()
    message = F.concat(F.lit("Load failed for "), F.col("target_object"))
    return audit.log_errors(failures, jobs, message)


def conform_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Run-log rows cast by name to the closing-row schema of the run log."""
    (runs,) = _tables(spark, root, "job_run_stats")
    target = schemas.ddl_schema(
        "audit_id STRING, job_id INT, layer STRING, run_id STRING, status STRING, "
        "start_ts TIMESTAMP, end_ts TIMESTAMP"
    )
    return conform(runs, target)


def run_status_view(spark: SparkSession, root: str) -> DataFrame:
    """One row per job run with its final state and duration."""
    (runs,) = _tables(spark, root, "job_run_stats")
    return runlog.run_status(runs)


def unclosed_runs(spark: SparkSession, root: str, as_of: str = "2026-07-03 00:00:00") -> DataFrame:
    """Runs started more than a day before ``as_of`` that never closed."""
    (runs,) = _tables(spark, root, "job_run_stats")
    return runlog.unclosed_runs(runs, ts(as_of))


def target_failure_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily loads, failures and failure rate per target."""
    (log,) = _tables(spark, root, "object_run_stats")
    return runlog.target_failure_daily(log)


def reconciliation_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Loads logged as successful although rows read and written differ."""
    (log,) = _tables(spark, root, "object_run_stats")
    return runlog.reconciliation_mismatches(log)


def job_object_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Objects each run loaded against the active specs of its job."""
    runs, log, specs = _tables(spark, root, "job_run_stats", "object_run_stats", "table_mtdt")
    return runlog.job_object_coverage(runs, log, specs)


def run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 run duration per job."""
    (runs,) = _tables(spark, root, "job_run_stats")
    return runlog.run_duration_quantiles(runs)


def error_signature_counts(spark: SparkSession, root: str) -> DataFrame:
    """Error messages grouped into signatures per level."""
    (errors,) = _tables(spark, root, "error_log")
    return runlog.error_signature_counts(errors)


def consecutive_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Streaks of three or more consecutive failed loads of one target."""
    (log,) = _tables(spark, root, "object_run_stats")
    return runlog.failure_streaks(log)


def job_run_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily run counts by outcome and mean duration per job."""
    (runs,) = _tables(spark, root, "job_run_stats")
    return runlog.job_run_summary_daily(runs)


def run_object_totals(spark: SparkSession, root: str) -> DataFrame:
    """Objects, failures and rows read and written per job run."""
    (log,) = _tables(spark, root, "object_run_stats")
    return runlog.run_object_totals(log)


def load_volume_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Bronze loads whose size deviates strongly from the target's recent loads."""
    (log,) = _tables(spark, root, "object_run_stats")
    return runlog.volume_anomalies(log)


def sample_rows_per_target(spark: SparkSession, root: str, k: int = 100, seed: int = 7) -> DataFrame:
    """A seeded uniform sample of up to ``k`` distinct object-log rows per target."""
    (log,) = _tables(spark, root, "object_run_stats")
    return runlog.sample_per_group(log, "target_object", k, seed)


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and extra copies of each raw log and source table."""
    names = ("object_run_stats", "job_run_stats", "account_snapshot", "account_changes")
    frames = _tables(spark, root, *names)
    out = None
    for name, df in zip(names, frames):
        counted = quality.row_counts(df, name)
        out = counted if out is None else out.unionByName(counted)
    return out


def failed_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Which objects failed in every failed run, and what does the error log say?"""
    return runlog.failed_run_report(*_tables(spark, root, "job_run_stats", "object_run_stats", "error_log"))
