"""Incremental jobs: monthly changes into an existing gold table, and daily loads of the change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions.keys import KEY as KEY_COLUMN, ts, with_key
from ledgerline.operators import publish, sinks
from ledgerline.operators.incremental import watermark_of
from ledgerline.plans.audit_log import AuditLog, ObjectLoad, RunContext
from ledgerline.plans.jobs import KEY, UTC, at_hour, empty_history, extract_dates, merge_extract, payload_of, text_ts
from ledgerline.session import scratch_path, use_utc
from ledgerline.sources.tables import read_table

GOLD_NAME = "GD_ACCOUNT"


def publish_changes(spark: SparkSession, silver: DataFrame, at: dt.datetime, log: AuditLog, out: str) -> None:
    """Bring the gold account table up to the silver versions, as of ``at``.

    The first publish takes every live row. Later ones take only rows updated since the
    control row's ``load_date`` and remove keys deleted since then. The publish log keeps the
    keys that each publish added or changed, partitioned by publish. Log, gold table and
    control row are written in this order, each complete or not at all, and the control row
    moves last: a stopped publish is repeated in full with the same result, and one that is
    already recorded does nothing.
    """
    table, control_table = f"{out}/gd_account", f"{out}/gold_control_tbl"
    stored = sinks.current_version(control_table)
    control = spark.read.parquet(stored) if stored else spark.createDataFrame([], schemas.GOLD_CONTROL)
    load_date, is_history = publish.control_row(control, GOLD_NAME)
    if load_date is not None and load_date.astimezone(UTC) >= at:
        return
    first = is_history or load_date is None
    since = None if first else ts(text_ts(load_date.astimezone(UTC)))
    ctx = RunContext(8, schemas.GOLD, f"gd_{at:%Y%m%d}", at)
    with log.run(ctx, 29, "sv_account", "gd_account", "INCREMENTAL") as ctx:
        changed = publish.rows_to_publish(silver, since, first)
        deleted = publish.keys_deleted_since(silver, KEY, since)
        read_obs = Observation(f"changes_{ctx.audit_id.replace('-', '')}")
        keys = changed.select(*KEY, ts(text_ts(at)).alias("published_at")).observe(read_obs, F.count(F.lit(1)).alias("rows"))
        written = sinks.write_append(keys, f"{out}/publish_log", batch={"publish": f"{at:%Y%m%dT%H%M%S}"})
        gold = None if first else spark.read.schema(changed.schema).parquet(sinks.current_version(table))
        sinks.write_version(publish.apply_publish(gold, changed, deleted, KEY), table)
        sinks.write_version(publish.advance_control(control, GOLD_NAME, text_ts(at)), control_table)
        log.object(ctx, 29, "sv_account", "gd_account", "INCREMENTAL", int(read_obs.get.get("rows", 0)), written, "SUCCESS")


def published_gold(spark: SparkSession, out: str) -> DataFrame:
    """The gold account table with ``published_at``, when each key was last added or changed."""
    gold = spark.read.parquet(sinks.current_version(f"{out}/gd_account"))
    log = spark.read.parquet(f"{out}/publish_log").select(*KEY, "published_at")
    newest = with_key(log, KEY).groupBy(KEY_COLUMN).agg(F.max("published_at").alias("published_at"))
    return with_key(gold, KEY).join(newest, KEY_COLUMN).drop(KEY_COLUMN)


def gold_incremental_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish each month's account changes from silver into the gold table.

    Every extract is merged into silver at midnight of its day and published at 03:00.
    Unchanged rows keep the time of their last publish, deleted keys leave gold, and keys
    that conflict in an extract stay as they were. Returns gold after the last publish.
    """
    use_utc(spark)
    snapshot = read_table(spark, root, "account_snapshot")
    out = out or scratch_path(spark, "gold-increments")
    log = AuditLog(spark, f"{out}/logs")
    active = empty_history(spark, snapshot, KEY, payload_of(snapshot))
    days = extract_dates(snapshot)
    if not days:
        return active.select(*KEY, *payload_of(snapshot), F.lit(None).cast("timestamp").alias("published_at"))
    for day in days:
        active = merge_extract(spark, snapshot, day, active, log, out).where(F.col("sv_curr_vrsn_flg") == "Y")
        publish_changes(spark, active, at_hour(day, 3), log, out)
    return published_gold(spark, out)


# ---------------------------------------------------------------------------- change feed


def due_midnights(changes: DataFrame) -> list[dt.datetime]:
    """Every UTC midnight after the first arrival, up to and including the first after the last."""
    first, last = changes.agg(F.min(F.unix_micros("ingest_ts")), F.max(F.unix_micros("ingest_ts"))).first()
    if first is None:
        return []
    day = 86_400_000_000
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    return [epoch + dt.timedelta(days=d) for d in range(first // day + 1, last // day + 2)]


def load_due_runs(
    spark: SparkSession, changes: DataFrame, due: list[dt.datetime], log: AuditLog, target: str, job_id: int = 2
) -> list[str]:
    """Load the change feed for consecutive daily runs that are due; returns their statuses.

    A run sees what arrived before its start and loads rows updated at or after the start of
    the last successful run before it, which the object log holds for runs of earlier calls.
    Several runs that are due at once share one read and one write; each has its own run id,
    rows and audit row. If the write fails no run leaves rows, all are logged as failed with
    the error, and the watermark stays, so the next successful run covers their period.
    """
    mark = watermark_of(log.read("object_run_stats"), job_id, "bz_account_change").astimezone(UTC)
    marks = [mark, *due[:-1]]
    contexts = log.start_all([RunContext(job_id, schemas.BRONZE, f"inc_{at:%Y%m%d}", at) for at in due])
    runs = F.array(*[
        F.struct(ts(text_ts(at)).alias("bz_add_stp"), ts(text_ts(mark)).alias("mark"), F.lit(ctx.run_id).alias("bz_run_id"))
        for at, mark, ctx in zip(due, marks, contexts)
    ])
    seen = changes.where((F.col("ingest_ts") < ts(text_ts(due[-1]))) & (F.col("row_update_stp") >= ts(text_ts(marks[0]))))
    loads = F.filter(runs, lambda r: (F.col("ingest_ts") < r.bz_add_stp) & (F.col("row_update_stp") >= r.mark))
    rows = seen.select(*changes.columns, F.explode(loads).alias("_run"))
    read_obs = Observation(f"feed_{contexts[0].audit_id.replace('-', '')}")
    counts = [F.count_if(F.col("_run.bz_run_id") == ctx.run_id).alias(ctx.run_id) for ctx in contexts]
    rows = rows.observe(read_obs, *counts).select(*changes.columns, "_run.bz_add_stp", "_run.bz_run_id")
    names = (16, "account_changes", "bz_account_change", "INCREMENTAL")
    try:
        sinks.write_append(rows, target, many_runs=True)
        stored = spark.read.schema("bz_run_id string").parquet(target).where(F.col("bz_run_id").isin([c.run_id for c in contexts]))
        written = {r.bz_run_id: r["count"] for r in stored.groupBy("bz_run_id").count().collect()}
        loads = [ObjectLoad(*names, int(read_obs.get.get(c.run_id, 0)), written.get(c.run_id, 0), "success") for c in contexts]
    except Exception as exc:
        for ctx in contexts:
            log.error(ctx, None, f"{type(exc).__name__}: {exc}")
        loads = [ObjectLoad(*names, None, 0, "failed") for _ in contexts]
    log.objects(list(zip(contexts, loads)))
    return log.close_all(contexts, "SUCCESS", dt.datetime.now(UTC))


def loaded_changes(spark: SparkSession, changes: DataFrame, target: str) -> DataFrame:
    """The bronze change table: every column of the feed, then load time and run id."""
    schema = T.StructType([*changes.schema.fields, T.StructField("bz_add_stp", T.TimestampType()), T.StructField("bz_run_id", T.StringType())])
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())
