"""Spec-driven loading: one load spec end to end, and every active spec of a job.

``load_object`` resolves the spec's reader, applies the target's watermark for
incremental loads, stamps the batch for bronze, appends it under the run id, reconciles
and writes the object-log row; a failure is written to the error log and the object is
marked failed. ``run_job`` does this for every active spec of a job inside one audited
run. ``run_layers`` takes every valid spec of a job through bronze, silver and gold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import hashing
from ledgerline.operators import columns, control, sinks, versions
from ledgerline.operators.incremental import as_literal, incremental_filter, watermark_of
from ledgerline.plans.audit_log import AuditLog, ObjectLoad, RunContext
from ledgerline.plans.jobs import empty_history, text_ts
from ledgerline.sources import jdbc, tables

UTC = dt.timezone.utc


def reader_of(spec: dict) -> str:
    """The reader a spec needs (see ``control.resolve_sources`` for the same rule on a table)."""
    kind = (spec.get("source_type") or "").strip().lower()
    if kind in control.TABLE_SOURCE_TYPES:
        return "table" if tables.is_empty_sql(spec.get("transformation_code")) else "sql"
    if kind == "mdm":
        return "jdbc"
    if kind == "blob":
        return "files"
    if kind == "file":
        return "csv_zip" if (spec.get("source_file_type") or "").strip().lower() == "csv.zip" else "csv"
    raise ValueError(f"unknown source type {spec.get('source_type')!r} for spec {spec.get('id')}")


def jdbc_source(spec: dict) -> str:
    """What a relational spec reads: its stored SQL if any, else its table with the schema's name."""
    code = spec.get("transformation_code")
    if not tables.is_empty_sql(code):
        return code
    return ".".join(p for p in (spec.get("source_schema"), spec["source_table"]) if p)


def read_source(spark: SparkSession, spec: dict, file_root: str | None = None, jdbc_options: dict | None = None,
                watermark: dt.datetime | None = None) -> DataFrame:
    """The source rows a spec names, read with the reader it needs.

    ``jdbc_options`` holds the connection's ``url`` and properties, and may hold the
    ``partition_column``, ``lower_bound``, ``upper_bound`` and ``num_partitions`` of a
    parallel read.
    """
    reader = reader_of(spec)
    if reader in ("table", "sql"):
        return tables.scan_spec_source(spark, spec)
    path = f"{(file_root or '').rstrip('/')}/{spec.get('source_file_path') or ''}{spec['source_table']}"
    if reader == "files":
        return tables.scan_files(spark, path, spec.get("source_file_type"))
    if reader == "csv":
        return tables.scan_delimited(spark, f"{path}.csv", spec.get("src_delimiter"))
    if reader == "csv_zip":
        return tables.scan_zipped_delimited(spark, f"{path}.csv.zip", spec.get("src_delimiter"))
    if reader == "jdbc":
        opts = dict(jdbc_options or {})
        split = {k: opts.pop(k) for k in ("partition_column", "lower_bound", "upper_bound", "num_partitions") if k in opts}
        column = spec.get("watermark_column") or "row_update_stp"
        return jdbc.scan_jdbc_incremental(
            spark, opts.pop("url"), jdbc_source(spec), column, watermark or dt.datetime(1900, 1, 1), properties=opts, **split
        )
    raise ValueError(f"no reader for spec {spec.get('id')}")


def load_bronze(
    spark: SparkSession, spec: dict, ctx: RunContext, log: AuditLog, target_root: str, file_root: str | None = None,
    jdbc_options: dict | None = None,
) -> ObjectLoad:
    """Read a spec's source and append it to its bronze target (see ``load_object``)."""
    target, source = spec["target_table"], spec.get("source_table")
    load_type = (spec.get("load_type") or "SNAPSHOT").upper()
    mark = None
    if load_type == "INCREMENTAL":
        mark = watermark_of(log.read("object_run_stats"), ctx.job_id, target)
    batch = read_source(spark, spec, file_root, jdbc_options, mark)
    if mark is not None and reader_of(spec) != "jdbc":
        column = spec.get("watermark_column") or "row_update_stp"
        resolved = next((c for c in batch.columns if c.lower() == column.lower()), column)
        batch = incremental_filter(batch, resolved, as_literal(mark))
    read_obs = Observation(f"read_{ctx.audit_id.replace('-', '')}_{spec.get('id')}")
    observed = batch.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    keys = hashing.resolve_keys(observed.columns, hashing.parse_key_list(spec.get("primary_key")))
    stamped = columns.stamp_bronze(observed, str(keys), ctx.run_id, text_ts(ctx.at))
    written = sinks.write_append(stamped, f"{target_root.rstrip('/')}/{target}", batch=bronze_batch(spec, ctx))
    read = int(read_obs.get.get("rows", 0))
    return ObjectLoad(spec.get("id"), source, target, load_type, read, written, "success", schemas.BRONZE)


def bronze_batch(spec: dict, ctx: RunContext) -> dict[str, str]:
    """The partition of a bronze target that one run and spec write."""
    return {"bz_run_id": ctx.run_id, "bz_spec": str(spec.get("source_table") if spec.get("id") is None else spec["id"])}


def layer_target(spec: dict, layer: str) -> str:
    """The name of a spec's table in another layer: ``bz_order`` becomes ``sv_order`` or ``gd_order``."""
    prefix = {schemas.BRONZE: "bz_", schemas.SILVER: "sv_", schemas.GOLD: "gd_"}
    return prefix[layer] + spec["target_table"].removeprefix("bz_")


def merge_silver(spark: SparkSession, spec: dict, ctx: RunContext, lake: str) -> ObjectLoad:
    """Merge the bronze rows of this run and spec into the type 2 silver table.

    A full load also flags keys that are missing from it as deleted. Keys with different
    rows in the batch are left as they were and put in quarantine.
    """
    source, target = spec["target_table"], layer_target(spec, schemas.SILVER)
    load_type = (spec.get("load_type") or "SNAPSHOT").upper()
    batch = spark.read.parquet(f"{lake}/bronze/{source}/{sinks.partition_folder(bronze_batch(spec, ctx))}")
    batch = columns.strip_for_silver(batch)
    named = {k.lower() for k in hashing.parse_key_list(spec.get("primary_key"))}
    keys = [c for c in batch.columns if c.lower() in named]
    if not keys:
        raise ValueError(f"spec {spec.get('id')} names no key column to merge {target} by")
    payload = [c for c in batch.columns if c not in keys]
    table = f"{lake}/silver/{target}"
    stored = sinks.current_version(table)
    history = spark.read.parquet(stored) if stored else empty_history(spark, batch, keys, payload)
    merged = versions.apply_snapshot(history, batch, keys, payload, text_ts(ctx.at), ctx.user, load_type == "SNAPSHOT")
    live_obs = Observation(f"live_{ctx.audit_id.replace('-', '')}_{spec.get('id')}")
    is_live = (F.col("sv_delt_flg") == "N") & (F.col("sv_curr_vrsn_flg") == "Y")
    written = sinks.write_version(merged.observe(live_obs, F.count_if(is_live).alias("live")), table)
    read, live = batch.count(), int(live_obs.get.get("live", 0))
    if read != live:
        conflicts = versions.conflicting_rows(batch, keys)
        sinks.write_append(conflicts, f"{lake}/quarantine/{target}", batch=bronze_batch(spec, ctx))
    return ObjectLoad(spec.get("id"), source, target, load_type, read, written, "success", schemas.SILVER, live)


def publish_live(spark: SparkSession, spec: dict, ctx: RunContext, lake: str) -> ObjectLoad:
    """Replace the gold table with the live silver rows, without hashes and version columns."""
    source, target = layer_target(spec, schemas.SILVER), layer_target(spec, schemas.GOLD)
    live = columns.current_rows(spark.read.parquet(sinks.current_version(f"{lake}/silver/{source}")))
    read_obs = Observation(f"publish_{ctx.audit_id.replace('-', '')}_{spec.get('id')}")
    live = live.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    written = sinks.write_version(columns.strip_for_gold(live), f"{lake}/gold/{target}")
    read = int(read_obs.get.get("rows", 0))
    return ObjectLoad(spec.get("id"), source, target, "SNAPSHOT", read, written, "SUCCESS", schemas.GOLD)


def load_object(
    spark: SparkSession,
    spec: dict,
    ctx: RunContext,
    log: AuditLog,
    target_root: str,
    file_root: str | None = None,
    jdbc_options: dict | None = None,
) -> str:
    """Load one spec into its bronze target within run ``ctx``; returns the stored status.

    Incremental specs keep rows changed at or after the target's watermark (the newest
    successful load in the object log), read as one literal so it is pushed to the
    source. The watermark column defaults to ``row_update_stp``. Batches are stored per run
    and spec (``bz_spec``), so specs of one run that share a target add up.
    """
    try:
        done = load_bronze(spark, spec, ctx, log, target_root, file_root, jdbc_options)
    except Exception as exc:
        log.error(ctx, None, f"{type(exc).__name__}: {exc}")
        load_type = (spec.get("load_type") or "SNAPSHOT").upper()
        done = ObjectLoad(spec.get("id"), spec.get("source_table"), spec["target_table"], load_type, None, 0, "failed")
    return log.objects([(ctx, done)])[0]


def run_job(
    spark: SparkSession,
    specs: DataFrame,
    job_id: int,
    run_id: str,
    run_at: dt.datetime,
    log: AuditLog,
    target_root: str,
    file_root: str | None = None,
    jdbc_options: dict | None = None,
) -> DataFrame:
    """Load every active spec of ``job_id`` in one audited run; returns its object rows.

    The run's closing row is ``FAILED`` when any object failed. Specs are read on the
    driver: they are a control table of a few rows per job.
    """
    active = specs.where(control.is_active() & (F.col("job_id") == job_id)).collect()
    ctx = log.start(RunContext(job_id, schemas.BRONZE, run_id, run_at))
    for row in active:
        load_object(spark, row.asDict(), ctx, log, target_root, file_root, jdbc_options)
    log.close(ctx, "SUCCESS", dt.datetime.now(UTC))
    return log.read("object_run_stats").where(F.col("audit_id") == ctx.audit_id)


def usable_specs(specs: DataFrame, jobs: DataFrame, job_id: int, ctx: RunContext, log: AuditLog) -> list[dict]:
    """The active specs of a job that break no rule; the others are reported in the error log.

    Specs are read on the driver: they are a control table of a few rows per job.
    """
    rules: dict[int | None, set[str]] = {}
    for row in control.spec_violations(specs, jobs).collect():
        rules.setdefault(row.id, set()).add(row.rule)
    active = [r.asDict() for r in specs.where(control.is_active() & (F.col("job_id") == job_id)).collect()]
    for spec in active:
        if spec["id"] in rules:
            log.error(ctx, None, f"spec {spec['id']} is invalid and was not run: {', '.join(sorted(rules[spec['id']]))}")
    return [s for s in active if s["id"] not in rules]


def run_layers(
    spark: SparkSession, specs: DataFrame, jobs: DataFrame, job_id: int, run_id: str, run_at: dt.datetime, log: AuditLog,
    lake: str, file_root: str | None = None, jdbc_options: dict | None = None,
) -> DataFrame:
    """Take every valid active spec of a job through bronze, silver and gold in one audited run.

    Tables are stored under ``lake`` by layer. An object that fails in one layer does not
    enter the next; the other specs go on and the run is closed as ``FAILED``. Running the
    same run id again replaces its bronze rows and merges them again, which changes nothing.
    Returns the run's object-log rows.
    """
    lake = lake.rstrip("/")
    ctx = log.start(RunContext(job_id, schemas.BRONZE, run_id, run_at))
    for spec in usable_specs(specs, jobs, job_id, ctx, log):
        steps = {
            schemas.BRONZE: lambda: load_bronze(spark, spec, ctx, log, f"{lake}/bronze", file_root, jdbc_options),
            schemas.SILVER: lambda: merge_silver(spark, spec, ctx, lake),
            schemas.GOLD: lambda: publish_live(spark, spec, ctx, lake),
        }
        done: list[ObjectLoad] = []
        for layer, step in steps.items():
            try:
                done.append(step())
            except Exception as exc:
                log.error(ctx, None, f"{type(exc).__name__}: {exc}")
                source = done[-1].target if done else spec.get("source_table")
                done.append(ObjectLoad(spec["id"], source, layer_target(spec, layer), "SNAPSHOT", None, 0, "failed", layer))
                break
        log.objects([(ctx, x) for x in done])
    log.close(ctx, "SUCCESS", dt.datetime.now(UTC))
    return log.read("object_run_stats").where(F.col("audit_id") == ctx.audit_id)
