"""Reconciliation and the job, object and error logs.

Every operator here takes and returns DataFrames, so one call audits any number of runs
and the result is appended to its log in a single write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.keys import fresh_nonce, name_uuid, row_identity
from ledgerline.operators.columns import conform_to_schema


def _is(col: Column, word: str) -> Column:
    return F.lower(col) == word


def reconciled(read: Column, written: Column) -> Column:
    """``SUCCESS`` when the counts are equal, otherwise ``FAILED`` (NULL never equals)."""
    return F.when(read.eqNullSafe(written) & read.isNotNull(), "SUCCESS").otherwise("FAILED")


def reconcile_bronze(object_log: DataFrame) -> DataFrame:
    """Bronze object loads with ``reconciled``: rows read against rows written."""
    return object_log.where(_is(F.col("layer"), schemas.BRONZE)).select(
        "audit_id",
        "target_object",
        "records_read",
        "records_written",
        reconciled(F.col("records_read"), F.col("records_written")).alias("reconciled"),
    )


def reconcile_silver(read: DataFrame, target: DataFrame) -> DataFrame:
    """One row: rows read, live rows of the whole target, and the verdict.

    Both counts come from one pass over the union of the two inputs, so no join is
    needed; each side is pruned to the columns the counts use.
    """
    live = (F.col("sv_delt_flg") == "N") & (F.col("sv_curr_vrsn_flg") == "Y")
    tagged = read.select(F.lit(1).alias("is_read"), F.lit(0).alias("is_live")).unionByName(
        target.select(F.lit(0).alias("is_read"), F.when(live, 1).otherwise(0).alias("is_live"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("is_read"), F.lit(0)).cast("bigint").alias("records_read"),
        F.coalesce(F.sum("is_live"), F.lit(0)).cast("bigint").alias("live_rows"),
    )
    return counts.withColumn("status", reconciled(F.col("records_read"), F.col("live_rows")))


def object_audit(calls: DataFrame, live_rows: Column | None = None) -> DataFrame:
    """Object-log rows from load outcomes, deciding stored status and written count.

    ``calls`` has the object-log columns with the caller's ``status`` and the written
    count in ``records_written``. ``live_rows`` gives the target's live rows for silver
    loads (defaults to ``records_written``).
    """
    live = live_rows if live_rows is not None else F.col("records_written")
    status, layer = F.col("status"), F.col("layer")
    read, written = F.col("records_read"), F.col("records_written")
    success = _is(status, "success")
    stored_status = (
        F.when(success & _is(layer, schemas.BRONZE), reconciled(read, written))
        .when(success & _is(layer, schemas.SILVER), reconciled(read, live))
        .otherwise(status)
    )
    stored_written = F.when(_is(status, "failed"), F.lit(0).cast("bigint")).otherwise(written)
    out = calls.withColumns({"status": stored_status, "records_written": stored_written})
    return conform_to_schema(out, schemas.OBJECT_RUN_STATS)


def job_audit_start(calls: DataFrame, nonce: str | None = None) -> DataFrame:
    """A ``STARTED`` job-run row per call with a new audit id and a NULL end time.

    ``calls`` carries ``job_id``, ``layer``, ``run_id``, ``start_ts``, ``triggered_by`` and
    ``execution_env``. Audit ids are UUID text derived from the run id and a fresh nonce,
    so ids are new for every call yet stable if a task is retried.
    """
    nonce = nonce or fresh_nonce()
    out = calls.select(
        name_uuid(nonce, F.col("run_id").cast("string")).alias("audit_id"),
        F.col("job_id").cast("string").alias("job_id"),
        "layer",
        "run_id",
        F.lit("STARTED").alias("status"),
        F.col("start_ts").cast("timestamp").alias("start_ts"),
        F.lit(None).cast("timestamp").alias("end_ts"),
        F.coalesce(F.col("triggered_by"), F.lit("system")).alias("triggered_by"),
        "execution_env",
    )
    return conform_to_schema(out, schemas.JOB_RUN_STATS)


def closing_rows(run_log: DataFrame) -> DataFrame:
    """The closing row of each run: status not ``started``; greatest end time, then status.

    A partial aggregate per ``audit_id``: a run with many rows never gathers in one task.
    """
    closing = run_log.where(~_is(F.col("status"), "started"))
    best = F.max(F.struct("end_ts", "status", "start_ts", "job_id", "layer", "run_id"))
    return closing.groupBy("audit_id").agg(best.alias("c")).select("audit_id", "c.*")


def failed_runs(object_log: DataFrame) -> DataFrame:
    """Audit ids with at least one failed object load (status ``failed`` in any case)."""
    return (
        object_log.where(_is(F.col("status"), "failed"))
        .select("audit_id")
        .distinct()
        .withColumn("any_failed", F.lit(True))
    )


def job_audit_end(run_log: DataFrame, object_log: DataFrame) -> DataFrame:
    """Close each run: ``FAILED`` if any of its objects failed, else the closing status."""
    closed = closing_rows(run_log).select("audit_id", "status", "end_ts")
    joined = closed.join(failed_runs(object_log), "audit_id", "left")
    return joined.select(
        "audit_id",
        F.when(F.col("any_failed"), F.lit("FAILED")).otherwise(F.col("status")).alias("status"),
        "end_ts",
    )


def log_errors(
    failures: DataFrame, jobs: DataFrame, message: Column, nonce: str | None = None
) -> DataFrame:
    """Error-log rows for failed object loads, conformed to the error log's schema.

    ``job_name`` is taken from the job table when that job id has exactly one distinct
    name. Error ids are ``err_`` plus UUID text derived from the row and a fresh nonce.
    """
    nonce = nonce or fresh_nonce()
    names = (
        jobs.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.count_distinct("job_name").alias("n"), F.max("job_name").alias("name"))
        .select(
            "job_id",
            F.when(F.col("n") == 1, F.col("name")).alias("job_name"),
        )
    )
    # count_distinct ignores NULL: a job listed once with a name and once without has
    # one name.
    rows = failures.withColumn("_id", row_identity(failures.columns))
    out = rows.join(names, "job_id", "left").select(
        F.concat(F.lit("err_"), name_uuid(nonce, F.col("_id"))).alias("error_id"),
        "job_id",
        F.col("run_id").alias("job_run_id"),
        "job_name",
        message.alias("error_message"),
        F.lit("ERROR").alias("level"),
        "layer",
        F.col("load_timestamp").alias("error_timestamp"),
    )
    return conform_to_schema(out, schemas.ERROR_LOG)
