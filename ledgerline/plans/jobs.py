"""End-to-end load jobs of the account source: bronze, silver, gold, CDC and export.

Each job reads the source tables from a folder, writes its targets and audit logs under
an output folder (a fresh one under the session's checkpoint root when not given), and
returns the target it built as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions.keys import ts
from ledgerline.operators import columns, history, publish, sinks, versions
from ledgerline.plans.audit_log import AuditLog, RunContext
from ledgerline.functions.storage import exists
from ledgerline.session import cut_lineage, scratch_path, use_utc
from ledgerline.sources.tables import read_table

KEY = list(schemas.ACCOUNT_KEY)
KEY_LIST = "['acct_id','site_cd']"
UTC = dt.timezone.utc


def extract_dates(snapshot: DataFrame) -> list[dt.date]:
    """The extract dates of the account source, oldest first (one value per extract)."""
    return [r[0] for r in snapshot.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def at_hour(day: dt.date, hour: int) -> dt.datetime:
    """``day`` at ``hour``:00 UTC."""
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def text_ts(value: dt.datetime) -> str:
    return value.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")


# ---------------------------------------------------------------------------- bronze


def bronze_run(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    log: AuditLog,
    ctx: RunContext,
    source: str = "ACCOUNT",
    target_name: str = "bz_account",
    mtdt_id: int | None = 1,
) -> str:
    """Stamp one batch, append it to bronze replacing its run id, reconcile and audit it.

    Rows read are observed on the source side and rows written on the write itself, in
    the same pass. A failure is logged to the error log and marks the object and the run
    failed. Returns the run's final status.
    """
    ctx = log.start(ctx)
    try:
        read_obs = Observation(f"read_{ctx.audit_id.replace('-', '')}")
        observed = batch.observe(read_obs, F.count(F.lit(1)).alias("rows"))
        stamped = columns.stamp_bronze(observed, KEY_LIST, ctx.run_id, text_ts(ctx.at))
        written = sinks.write_append(stamped, target, batch={"bz_run_id": ctx.run_id})
        read = int(read_obs.get.get("rows", 0))
        status = log.object(ctx, mtdt_id, source, target_name, "SNAPSHOT", read, written, "success")
    except Exception as exc:
        log.error(ctx, None, f"{type(exc).__name__}: {exc}")
        log.object(ctx, mtdt_id, source, target_name, "SNAPSHOT", None, 0, "failed")
        status = "FAILED"
    return log.close(ctx, "SUCCESS" if status == "SUCCESS" else "FAILED", dt.datetime.now(UTC))


def bronze_schema(snapshot: DataFrame) -> T.StructType:
    """Schema of the bronze account table: source columns plus the bronze stamps."""
    extra = schemas.ddl_schema("composite_hash STRING, row_hash STRING, bz_add_stp TIMESTAMP, bz_run_id STRING")
    return T.StructType(list(snapshot.schema.fields) + list(extra.fields))


def bronze_load_job(
    spark: SparkSession, root: str, out: str | None = None, days: list[dt.date] | None = None
) -> DataFrame:
    """Load every monthly extract into bronze, one audited run per extract.

    Run ids are ``bz_<yyyymmdd>`` and run times the extract day at 02:00 UTC. Running a
    run again replaces that run's rows and nothing else. A failed run is logged and then
    stops the job with an error.
    """
    use_utc(spark)
    snapshot = read_table(spark, root, "account_snapshot")
    out = out or scratch_path(spark, "bronze")
    log = AuditLog(spark, f"{out}/logs")
    target = f"{out}/bz_account"
    for day in days or extract_dates(snapshot):
        batch = snapshot.where(F.col("snapshot_date") == F.lit(day))
        ctx = RunContext(1, schemas.BRONZE, f"bz_{day:%Y%m%d}", at_hour(day, 2))
        if bronze_run(spark, batch, target, log, ctx) != "SUCCESS":
            raise RuntimeError(f"bronze run {ctx.run_id} failed; see the error log under {out}/logs")
    return read_bronze(spark, target, snapshot)


def read_bronze(spark: SparkSession, target: str, snapshot: DataFrame) -> DataFrame:
    schema = bronze_schema(snapshot)
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def rows_per_run(bronze: DataFrame) -> DataFrame:
    """Rows of a bronze table per run id."""
    return bronze.groupBy("bz_run_id").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------------------- silver


def empty_history(spark: SparkSession, rows: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """An empty type 2 history for rows shaped like ``rows``."""
    fields = {f.name: f for f in rows.schema.fields}
    sv = schemas.ddl_schema(
        "sv_start_stp TIMESTAMP, sv_end_stp TIMESTAMP, sv_add_stp TIMESTAMP, sv_add_user_id STRING, "
        "sv_update_stp TIMESTAMP, sv_update_user_id STRING, sv_delt_flg STRING, sv_curr_vrsn_flg STRING"
    )
    schema = T.StructType([fields[c] for c in keys + payload] + list(sv.fields))
    return spark.createDataFrame([], schema)


def payload_of(snapshot: DataFrame) -> list[str]:
    """Columns of the account source that are neither key nor extract date."""
    return [c for c in snapshot.columns if c not in KEY and c != "snapshot_date"]


def merge_extract(
    spark: SparkSession, snapshot: DataFrame, day: dt.date, active: DataFrame, log: AuditLog, out: str, user: str = "loader"
) -> DataFrame:
    """Merge the extract of ``day`` into the silver account table in one audited run.

    ``active`` holds the current versions before it. The extract is reduced to one state per
    key once; quarantine, merge and reconciliation all use that. The merged versions are
    written as a new version of the live table, which readers see once it is complete, and
    those closed by this extract are kept in a table partitioned by extract, so merging an
    extract again replaces them. Returns current and just closed versions.
    """
    at = at_hour(day, 0)
    ctx = RunContext(5, schemas.SILVER, f"sv_{day:%Y%m%d}", at, user)
    with log.run(ctx, 15, "bz_account", "sv_account", "SNAPSHOT") as ctx:
        batch = snapshot.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
        state = cut_lineage(versions.key_state(batch, KEY))
        keys_read, conflicts = state.agg(F.count(F.lit(1)), F.count_if(~F.col("single"))).first()
        rejected = versions.conflicting_rows(batch, KEY, state) if conflicts else batch.limit(0)
        sinks.write_append(rejected, f"{out}/quarantine", batch={"extract": f"{day:%Y%m%d}"})
        merged = versions.apply_snapshot(active, batch, KEY, payload_of(snapshot), text_ts(at), user, state=state)
        current = F.col("sv_curr_vrsn_flg") == "Y"
        live_obs = Observation(f"live_{day:%Y%m%d}_{ctx.audit_id[:8]}")
        observed = merged.observe(live_obs, F.count_if((F.col("sv_delt_flg") == "N") & current).alias("live"))
        written = sinks.write_version(observed, f"{out}/sv_account/live")
        merged = spark.read.schema(active.schema).parquet(sinks.current_version(f"{out}/sv_account/live"))
        sinks.write_append(merged.where(~current), f"{out}/sv_account/closed", batch={"closed_by": f"{day:%Y%m%d}"})
        log.object(ctx, 15, "bz_account", "sv_account", "SNAPSHOT", keys_read, written, "success",
                   live_rows=int(live_obs.get.get("live", 0)))
    return merged


def silver_load_job(
    spark: SparkSession, root: str, out: str | None = None, user: str = "loader"
) -> DataFrame:
    """Replay the monthly extracts in date order into a type 2 silver history.

    Each extract is one merge (new and changed keys open versions, replaced ones close,
    live keys missing from the extract are soft-deleted). Conflicting keys of an extract
    are quarantined and left untouched. Only current versions take part in a merge, so it
    costs the size of the live table and its changes, not of the whole history. Each extract
    is audited with the live rows of the target against the distinct keys read. Returns
    every version.
    """
    use_utc(spark)
    snapshot = read_table(spark, root, "account_snapshot")
    out = out or scratch_path(spark, "silver")
    log = AuditLog(spark, f"{out}/logs")
    active = empty_history(spark, snapshot, KEY, payload_of(snapshot))
    schema = active.schema
    for day in extract_dates(snapshot):
        active = merge_extract(spark, snapshot, day, active, log, out, user).where(F.col("sv_curr_vrsn_flg") == "Y")
    closed_path = f"{out}/sv_account/closed"
    if not exists(closed_path):
        return active
    return spark.read.schema(schema).parquet(closed_path).select(*schema.fieldNames()).unionByName(active)


# ---------------------------------------------------------------------------- gold


def gold_publish_job(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    name: str = "GD_ACCOUNT",
    publish_at: str = "2026-07-01 03:00:00",
    silver_path: str | None = None,
) -> DataFrame:
    """Publish the live rows of the silver account history to gold under its control row.

    With ``is_history`` true, or without a published gold table under ``out``, every live row
    is published; that needs only each key's live state, which is derived from the extracts
    in one pass (``live_from_extracts``) unless a stored silver history is given. Otherwise
    the current gold table takes the rows updated since the control row's ``load_date`` and
    loses the keys deleted since then; the silver history (given, or replayed) supplies the
    update times. Each publish writes a folder named by its time; moving the control row
    to that time makes it the current one, so a stopped publish changes nothing and can be
    repeated. A publish time that is already current returns the stored table.
    """
    use_utc(spark)
    out = out or scratch_path(spark, "gold")
    control_path = f"{out}/gold_control_tbl"
    stored_control = sinks.current_version(control_path)
    control = spark.read.parquet(stored_control) if stored_control else read_table(spark, root, "gold_control_tbl")
    load_date, is_history = publish.control_row(control, name)
    snapshot = read_table(spark, root, "account_snapshot")
    payload = payload_of(snapshot)
    schema = snapshot.select(*KEY, *payload).schema
    at = dt.datetime.strptime(publish_at, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    target = published_folder(out, at)
    current = None
    if load_date is not None:
        # Timestamps are collected in the local zone of the Python process.
        load_date = load_date.astimezone(UTC)
        stored = published_folder(out, load_date)
        if exists(stored):
            current = spark.read.schema(schema).parquet(stored)
            if stored == target:
                return current
    full = is_history or current is None
    if full and silver_path is None:
        gold = versions.live_from_extracts(snapshot, KEY, "snapshot_date")
    else:
        silver = spark.read.parquet(silver_path) if silver_path else silver_load_job(spark, root, f"{out}/silver")
        since = None if full else ts(text_ts(load_date))
        published = publish.rows_to_publish(silver, since, full).select(*KEY, *payload)
        deleted = publish.keys_deleted_since(silver, KEY, since)
        gold = publish.apply_publish(None if full else current, published, deleted, KEY)
    log = AuditLog(spark, f"{out}/logs")
    ctx = RunContext(8, schemas.GOLD, "gd_" + at.strftime("%Y%m%d"), at)
    with log.run(ctx, 29, "sv_account", "gd_account", "INCREMENTAL") as ctx:
        read_obs = Observation(f"gold_{ctx.audit_id.replace('-', '')}")
        gold = gold.select(*KEY, *payload).observe(read_obs, F.count(F.lit(1)).alias("rows"))
        written = sinks.write_counted(gold, target, mode="overwrite")
        sinks.write_version(publish.advance_control(control, name, publish_at), control_path)
        log.object(ctx, 29, "sv_account", "gd_account", "INCREMENTAL", int(read_obs.get.get("rows", 0)), written, "success")
    return spark.read.schema(schema).parquet(target)


def published_folder(out: str, at: dt.datetime) -> str:
    """Where the gold account table published at ``at`` is stored."""
    return f"{out}/gd_account/published_{at:%Y%m%dT%H%M%S}"


# ---------------------------------------------------------------------------- CDC

CHANGE_ORDER = ["seq_ts", "seq_no"]
CHANGE_VALUES = ["acct_name", "tier", "balance", "status", "row_update_stp"]


def cdc_silver_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the whole change feed to an empty current-state table, last change winning.

    Unknown ops are quarantined. The state is a pure function of the feed (the greatest
    ``(seq_ts, seq_no)`` per key), so a restarted run that re-applies changes reaches the
    same table.
    """
    use_utc(spark)
    changes = read_table(spark, root, "account_changes")
    out = out or scratch_path(spark, "cdc_silver")
    state = versions.current_state(changes, KEY, CHANGE_ORDER, CHANGE_VALUES).select(
        *KEY, *CHANGE_VALUES, F.col("seq_no").alias("last_seq_no")
    )
    log = AuditLog(spark, f"{out}/logs")
    ctx = RunContext(5, schemas.SILVER, "sv_cdc", dt.datetime.now(UTC))
    with log.run(ctx, 16, "bz_account_change", "sv_account_change", "CDC") as ctx:
        versions.rejected_changes(changes).write.mode("overwrite").parquet(f"{out}/quarantine")
        written = sinks.write_counted(state, f"{out}/sv_account_change", mode="overwrite")
        log.object(ctx, 16, "bz_account_change", "sv_account_change", "CDC", written, written, "completed")
    return spark.read.schema(state.schema).parquet(f"{out}/sv_account_change")


def cdc_history_job(spark: SparkSession, root: str) -> DataFrame:
    """A type 2 account history from the change feed, one version per effective change."""
    use_utc(spark)
    changes = read_table(spark, root, "account_changes")
    payload = ["acct_name", "tier", "balance", "status"]
    return history.history_from_changes(changes, KEY, payload)


# ---------------------------------------------------------------------------- export


def export_spec(specs: DataFrame, target_table: str) -> dict:
    """The export settings of the spec with ``target_table`` (first such row)."""
    row = specs.where(F.col("target_table") == target_table).select(
        "export_file_type", "export_file_path", "trg_delimiter", "target_exclusions"
    ).first()
    if row is None:
        raise ValueError(f"no spec for target {target_table!r}")
    return row.asDict()


def export_by_spec(spark: SparkSession, df: DataFrame, spec: dict, base: str) -> DataFrame:
    """Export ``df`` as the spec says under ``base`` and read the files back."""
    path = f"{base.rstrip('/')}/{spec['export_file_path'] or ''}".rstrip("/")
    sinks.export_dataset(df, path, spec["export_file_type"], spec["trg_delimiter"], spec["target_exclusions"])
    kept = df.drop(*sinks.excluded_columns(df, spec["target_exclusions"]))
    return sinks.read_export(spark, path, kept.schema, spec["export_file_type"], spec["trg_delimiter"])
