"""Landed field-operations records through bronze into silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.keys import bounded_broadcast
from ledgerline.operators import columns, landing, sinks, versions
from ledgerline.plans.audit_log import AuditLog, ObjectLoad, RunContext
from ledgerline.plans.jobs import UTC, text_ts
from ledgerline.session import cut_lineage, scratch_path, use_utc
from ledgerline.sources import landed
from ledgerline.sources.tables import read_table

KEYS = ["source_table", "acct_id", "site_cd"]
PAYLOAD = [c for c in schemas.LANDING_COLUMNS if c not in KEYS]
RUN_AT = dt.datetime(2026, 7, 2, tzinfo=UTC)


def _quarantine(rows: DataFrame, reason: str) -> DataFrame:
    """File-level or key-level rejections in the columns of ``landed.unfit_records``."""
    path = F.col("source_file") if "source_file" in rows.columns else F.col("file_path")
    record = F.to_json(F.struct(*KEYS, *PAYLOAD)) if "acct_id" in rows.columns else F.lit(None).cast("string")
    return rows.select(path.alias("file_path"), F.lit(None).cast("string").alias("member"), F.lit(reason).alias("reason"), record.alias("record"))


def fieldops_silver_job(
    spark: SparkSession, root: str, out: str | None = None, run_id: str = "fo_20260702", run_at: dt.datetime = RUN_AT
) -> DataFrame:
    """The newest landed record of every source table, account and site.

    Deliveries with exactly one arrived, non-empty file are read: a CSV, or an archive that
    holds only CSV files. Files are parsed in parts on the executors. Every record that fits
    enters bronze with its file's name; silver takes the newest record of each key from all of
    bronze, so the order of files and runs does not matter. Rejected files, records that do
    not fit and keys with different newest records go to quarantine with the reason. Each
    source table has an audit row for bronze and one for silver. A repeated run id replaces
    its bronze rows.
    """
    use_utc(spark)
    manifest = read_table(spark, root, "landing_files")
    out = out or scratch_path(spark, "fieldops")
    log = AuditLog(spark, f"{out}/logs")
    ctx = log.start(RunContext(6, schemas.BRONZE, run_id, run_at))
    try:
        verdicts = landing.folder_verdicts(manifest).where("verdict = 'OK'").select("folder")
        arrived = landing.with_sizes(manifest).where("present")
        valid = arrived.join(bounded_broadcast(cut_lineage(verdicts)), "folder", "left_semi")
        known = F.col("file_path").endswith(".csv") | F.col("file_path").endswith(".csv.zip")
        # Files are parsed once; records, rejections and counts all read the stored result.
        parsed = cut_lineage(landed.parse_contents(valid.where(known), csv_only=True))
        tables = bounded_broadcast(valid.select("file_path", "source_table"))
        records = landed.judged(landed.zip_records(parsed).join(tables, "file_path"))
        fit = records.where("reason = ''").select(*KEYS, *PAYLOAD, F.col("file_path").alias("source_file"))

        rejected = (
            _quarantine(arrived.join(valid.select("file_path"), "file_path", "left_anti").select("file_path"), "invalid delivery folder")
            .unionByName(_quarantine(valid.where(~known).select("file_path"), "unsupported_file_type"))
            .unionByName(landed.zip_problems(parsed).withColumn("record", F.lit(None).cast("string")))
            .unionByName(records.where("reason != ''").select("file_path", "member", "reason", "record"))
        )
        sinks.write_append(rejected, f"{out}/quarantine", batch={"run_id": run_id, "step": "bronze"})
        stamped = columns.stamp_bronze(fit, str(KEYS), run_id, text_ts(run_at))
        sinks.write_append(stamped, f"{out}/bz_fieldops", batch={"bz_run_id": run_id})

        bronze = spark.read.parquet(f"{out}/bz_fieldops")
        rows = bronze.select(*KEYS, *PAYLOAD)
        state = cut_lineage(versions.newest_state(rows, KEYS, "row_update_stp"))
        conflicts = versions.conflicting_newest(bronze.select(*rows.columns, "source_file"), KEYS, "row_update_stp", state)
        sinks.write_append(_quarantine(conflicts, "different newest records"), f"{out}/quarantine", batch={"run_id": run_id, "step": "silver"})
        newest = versions.latest_row_per_key(rows, KEYS, "row_update_stp", state)
        sinks.write_version(columns.stamp_silver(newest, schemas.SILVER, text_ts(run_at), ctx.user), f"{out}/sv_fieldops")
        silver = columns.current_rows(spark.read.parquet(sinks.current_version(f"{out}/sv_fieldops")))

        def per_table(df: DataFrame, table: str = "source_table") -> dict[str, int]:
            return {r[0]: r[1] for r in df.groupBy(table).agg(F.count(F.lit(1))).collect()}

        read, written = per_table(fit), per_table(bronze.where(F.col("bz_run_id") == run_id))
        decided, live = per_table(state.where("single"), "row.source_table"), per_table(silver)
        loads = [ObjectLoad(None, t, f"bz_{t}", "SNAPSHOT", n, written.get(t, 0), "success") for t, n in sorted(read.items())]
        loads += [
            ObjectLoad(None, f"bz_{t}", f"sv_{t}", "SNAPSHOT", n, live.get(t, 0), "success", schemas.SILVER, live.get(t, 0))
            for t, n in sorted(decided.items())
        ]
        if loads:
            log.objects([(ctx, x) for x in loads])
    except Exception as exc:
        log.error(ctx, None, f"{type(exc).__name__}: {exc}")
        log.close(ctx, "FAILED", dt.datetime.now(UTC))
        raise
    log.close(ctx, "SUCCESS", dt.datetime.now(UTC))
    return silver.select(*KEYS, *PAYLOAD)
