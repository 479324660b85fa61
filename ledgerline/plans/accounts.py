"""Jobs and reports over the account source: monthly full extracts and the change feed.

Every function takes a Spark session and the folder holding the tables and returns a
DataFrame. The account key is ``(acct_id, site_cd)`` with NULL matching NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import ordered
from ledgerline.functions.hashing import composite_hash, parse_key_list
from ledgerline.functions.keys import ts
from ledgerline.operators import columns, history, quality, runlog, sinks, versions
from ledgerline.operators.incremental import as_literal, incremental_filter, watermark_of
from ledgerline.session import cut_lineage, scratch_path, use_utc
from ledgerline.sources.tables import read_table

KEY = list(schemas.ACCOUNT_KEY)
CHANGE_ORDER = ["seq_ts", "seq_no"]


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def extract(snapshot: DataFrame, day: str, drop_nested: bool = False) -> DataFrame:
    """One monthly extract of the account source (optionally without tags and contact)."""
    rows = snapshot.where(F.col("snapshot_date") == F.lit(day).cast("date"))
    return rows.drop("tags", "contact") if drop_nested else rows


def incremental_accounts(
    spark: SparkSession, root: str, job_id: int = 1, target: str = "bz_account"
) -> DataFrame:
    """Account rows changed at or after the target's last successful load.

    The watermark is one scalar, so the filter reaches the Parquet scan as a literal.
    """
    snapshot, log = _tables(spark, root, "account_snapshot", "object_run_stats")
    mark = watermark_of(log, job_id, target)
    return incremental_filter(snapshot, "row_update_stp", as_literal(mark))


def key_hash(spark: SparkSession, root: str, key_lists: tuple[str, ...] = ("['site_cd', 'acct_id']", "[]")) -> DataFrame:
    """``composite_hash`` of every change-feed row under each key list."""
    (changes,) = _tables(spark, root, "account_changes")
    out = None
    for text_keys in key_lists:
        keys = parse_key_list(text_keys)
        one = changes.select(
            "change_id", F.lit(text_keys).alias("key_list"), composite_hash(keys).alias("composite_hash")
        )
        out = one if out is None else out.unionByName(one)
    return out


def row_hash(spark: SparkSession, root: str, key_list: str = "['acct_id', 'site_cd']") -> DataFrame:
    """``row_hash`` of every extract row over its non-key columns."""
    (snapshot,) = _tables(spark, root, "account_snapshot")
    rows = snapshot.drop("tags", "contact")
    hashed = columns.add_hashes(rows, key_list)
    return hashed.select("acct_id", "site_cd", "snapshot_date", "row_hash")


def stamp_bronze(
    spark: SparkSession,
    root: str,
    run_id: str = "r20260701",
    run_ts: str = "2026-07-01 02:00:00",
    key_list: str = "['acct_id', 'site_cd']",
) -> DataFrame:
    """The change feed stamped for bronze."""
    (changes,) = _tables(spark, root, "account_changes")
    return columns.stamp_bronze(changes, key_list, run_id, run_ts)


def stamp_silver(
    spark: SparkSession, root: str, at: str = "2026-07-01 00:00:00", user: str = "loader", layer: str = "silver"
) -> DataFrame:
    """The last extract opened as silver versions."""
    (snapshot,) = _tables(spark, root, "account_snapshot")
    return columns.stamp_silver(extract(snapshot, "2026-06-30", drop_nested=True), layer, at, user)


def change_classification(spark: SparkSession, root: str) -> DataFrame:
    """New, changed, unchanged and deleted keys between consecutive extracts."""
    (snapshot,) = _tables(spark, root, "account_snapshot")
    return history.classify_changes(snapshot, KEY, "snapshot_date")


def watermark_missed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changed rows an update-time watermark would miss."""
    (snapshot,) = _tables(spark, root, "account_snapshot")
    return history.missed_by_watermark(snapshot, KEY, "snapshot_date", "row_update_stp")


def latest_row_per_key(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The newest single row of every key across extracts.

    Newest rows of keys that have several different ones are put in quarantine under ``out``.
    """
    (snapshot,) = _tables(spark, root, "account_snapshot")
    out = out or scratch_path(spark, "latest_rows")
    state = cut_lineage(versions.newest_state(snapshot, KEY, "snapshot_date"))
    sinks.write_counted(versions.conflicting_newest(snapshot, KEY, "snapshot_date", state), f"{out}/quarantine", mode="overwrite")
    return versions.latest_row_per_key(snapshot, KEY, "snapshot_date", state).select(*snapshot.columns)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change feed with redelivered copies folded (one row per ``change_id``)."""
    return changes.dropDuplicates(["change_id"])


def cdc_dedup_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per change with the number of copies delivered."""
    (changes,) = _tables(spark, root, "account_changes")
    cols = changes.columns
    return changes.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(*cols, "copies")


def top_changed_accounts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` account keys with the most distinct changes."""
    (changes,) = _tables(spark, root, "account_changes")
    per_key = changes.select(*KEY, "change_id").distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("changes"))
    order = [F.col("changes").desc(), F.col("acct_id").asc(), F.col("site_cd").asc_nulls_first()]
    top = per_key.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *KEY, "changes"
    )


def account_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Monthly change counts per key by kind of change."""
    (changes,) = _tables(spark, root, "account_changes")
    op = F.upper("op")
    rows = distinct_changes(changes)
    return (
        rows.groupBy(*KEY, F.trunc("seq_ts", "month").alias("month"))
        .agg(
            F.count_if(op.isin("I", "U")).alias("upserts"),
            F.count_if(op == "D").alias("deletes"),
            F.count_if(~op.isin("I", "U", "D") | op.isNull()).alias("other"),
        )
        .withColumn("changes", F.col("upserts") + F.col("deletes") + F.col("other"))
    )


def cdc_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Changes that arrived after a newer change of the same key had arrived."""
    (changes,) = _tables(spark, root, "account_changes")
    return history_late_arrivals(distinct_changes(changes), ordered.hot_keys(changes, KEY))


def history_late_arrivals(rows: DataFrame, hot=ordered.FIND_HOT) -> DataFrame:
    """Late changes and how many newer changes of the key overtook each.

    A change is late when the greatest sequence among the key's earlier arrivals exceeds
    its own: a running maximum in arrival order. The changes that can overtake it arrived
    between the earliest arrival of any newer change (a running minimum in descending
    sequence order) and its own arrival, so each late change is matched only with the
    key's arrivals in the hours of that window. Both running values are computed per key
    and day (``ledgerline.functions.ordered``), so a hot key does not sit in one task.
    """
    seq = F.struct("seq_ts", "seq_no")
    base = rows.select("change_id", *KEY, "seq_ts", "seq_no", "ingest_ts")
    marked = ordered.running(
        base, KEY, F.date_trunc("day", "ingest_ts"), [F.col("ingest_ts")], seq, "max", "_newest_before",
        range_order=F.unix_micros("ingest_ts"), hot=hot,
    )
    marked = ordered.running(
        marked, KEY, -F.unix_date(F.to_date("seq_ts")),
        [-F.unix_micros("seq_ts"), -F.col("seq_no")], F.col("ingest_ts"), "min", "_first_newer", hot=hot,
    )
    late = marked.where(F.col("_newest_before") > seq)
    cands = base.select(
        *[F.col(k).alias("o_" + k) for k in KEY],
        F.col("change_id").alias("o_id"),
        F.struct(F.col("seq_ts"), F.col("seq_no")).alias("o_seq"),
        F.col("ingest_ts").alias("o_ingest"),
        F.date_trunc("hour", "ingest_ts").alias("o_hour"),
    )
    hours = F.sequence(
        F.date_trunc("hour", "_first_newer"), F.date_trunc("hour", "ingest_ts"), F.expr("INTERVAL 1 HOUR")
    )
    probes = late.select("*", F.explode(hours).alias("_hour"))
    cond = [probes[k].eqNullSafe(cands["o_" + k]) for k in KEY] + [probes["_hour"] == cands["o_hour"]]
    pairs = probes.join(cands, cond).where(
        (F.col("o_seq") > F.struct(probes["seq_ts"], probes["seq_no"])) & (F.col("o_ingest") < probes["ingest_ts"])
    )
    # Every late change has a pair, so its own columns are kept in the groups and need no second join.
    counts = pairs.groupBy("change_id", *KEY, "seq_ts", "ingest_ts").agg(F.count(F.lit(1)).alias("overtaken_by"))
    return counts.select(
        "change_id",
        *KEY,
        "seq_ts",
        "ingest_ts",
        ((F.unix_micros("ingest_ts") - F.unix_micros("seq_ts")) / 1_000_000.0).alias("lag_s"),
        "overtaken_by",
    )


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys occurring more than once in one extract."""
    (snapshot,) = _tables(spark, root, "account_snapshot")
    return quality.duplicate_keys(snapshot, KEY, "snapshot_date")


def null_key_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of each key column of the extracts and the change feed."""
    snapshot, changes = _tables(spark, root, "account_snapshot", "account_changes")
    return quality.null_counts(snapshot, "account_snapshot", KEY).unionByName(
        quality.null_counts(changes, "account_changes", KEY)
    )


def hash_collision_check(spark: SparkSession, root: str) -> DataFrame:
    """Composite key hashes shared by different keys of the extracts and the feed."""
    changes, snapshot = _tables(spark, root, "account_changes", "account_snapshot")
    keys = changes.select(*KEY).unionByName(snapshot.select(*KEY))
    return quality.hash_collisions(keys, KEY)


def approx_distinct_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct accounts of each extract."""
    (snapshot,) = _tables(spark, root, "account_snapshot")
    return runlog.approx_distinct(snapshot, "snapshot_date", "acct_id")


def scd1_upsert(
    spark: SparkSession, root: str, target_day: str = "2026-05-31", batch_day: str = "2026-06-30", out: str | None = None
) -> DataFrame:
    """The distinct rows of one extract upserted with the next, type 1.

    Batch rows of rejected keys are put in quarantine under ``out``.
    """
    (snapshot,) = _tables(spark, root, "account_snapshot")
    target = extract(snapshot, target_day).dropDuplicates()
    batch = extract(snapshot, batch_day)
    out = out or scratch_path(spark, "upsert")
    sinks.write_counted(versions.conflicting_rows(batch, KEY), f"{out}/quarantine", mode="overwrite")
    return versions.scd1_upsert(target, batch, KEY)


SCD2_PAYLOAD = ["acct_name", "tier", "balance", "status", "opened_on", "row_update_stp"]


def scd2_merge(spark: SparkSession, root: str, base_day: str = "2026-05-31", batch_day: str = "2026-06-30") -> DataFrame:
    """A one-extract type 2 history merged with the next extract."""
    (snapshot,) = _tables(spark, root, "account_snapshot")
    base = versions.single_rows(extract(snapshot, base_day), KEY).select(*KEY, *SCD2_PAYLOAD)
    hist = columns.stamp_silver(base, schemas.SILVER, f"{base_day} 00:00:00", "loader")
    # Distinctness is judged on whole rows, so a key whose rows differ only in tags or
    # contact is skipped too; the merge then compares the payload.
    batch = extract(snapshot, batch_day)
    merged = versions.apply_snapshot(
        hist, batch, KEY, SCD2_PAYLOAD, f"{batch_day} 00:00:00", detect_deletes=False
    )
    return merged.select(
        *KEY, *SCD2_PAYLOAD, "sv_start_stp", "sv_end_stp", "sv_curr_vrsn_flg", "sv_delt_flg"
    )


def soft_delete(spark: SparkSession, root: str, base_day: str = "2026-05-31", snap_day: str = "2026-06-30") -> DataFrame:
    """Live keys of one extract flagged deleted when missing from the next."""
    (snapshot,) = _tables(spark, root, "account_snapshot")
    payload = ["acct_name", "tier", "balance", "status"]
    base = versions.single_rows(extract(snapshot, base_day), KEY).select(*KEY, *payload)
    target = base.select(
        *KEY,
        *payload,
        ts(schemas.OPEN_END).alias("sv_end_stp"),
        ts(f"{base_day} 00:00:00").alias("sv_update_stp"),
        F.lit("N").alias("sv_delt_flg"),
        F.lit("Y").alias("sv_curr_vrsn_flg"),
    )
    return versions.soft_delete(target, extract(snapshot, snap_day), KEY, f"{snap_day} 00:00:00")


def cdc_apply(spark: SparkSession, root: str, base_day: str = "2026-01-31") -> DataFrame:
    """Changes after an extract applied to that extract's current state."""
    snapshot, changes = _tables(spark, root, "account_snapshot", "account_changes")
    payload = ["acct_name", "tier", "balance", "status"]
    target = versions.single_rows(extract(snapshot, base_day), KEY).select(*KEY, *payload)
    recent = changes.where(F.col("seq_ts") > ts(f"{base_day} 00:00:00"))
    return versions.cdc_apply(target, recent, KEY, CHANGE_ORDER, payload)


def count_written(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows stored by two appends to a new target: every change, and none."""
    (changes,) = _tables(spark, root, "account_changes")
    out = out or scratch_path(spark, "count_written")
    every = sinks.write_counted(changes, out)
    none = sinks.write_counted(changes.where(F.col("op") == "Z"), out)
    return spark.createDataFrame(
        [("all", every), ("none", none)], "write_case string, rows_written bigint"
    )


def write_append(spark: SparkSession, root: str, out: str | None = None, repeat_month: str = "2026-05") -> DataFrame:
    """The change feed appended in daily batches, one month's batches appended twice.

    ``out`` holds the target and, under ``written``, the rows written per batch by each append.
    """
    (changes,) = _tables(spark, root, "account_changes")
    out = out or scratch_path(spark, "write_append")
    batches = changes.withColumn("bz_run_id", F.concat(F.lit("b"), F.date_format("ingest_ts", "yyyyMMdd")))
    target, schema = f"{out}/target", batches.schema
    sinks.write_append(batches, target, many_runs=True)
    counts = sinks.rows_per_run(spark, target, schema).withColumn("append", F.lit(1))
    sinks.write_counted(counts, f"{out}/written")
    again = batches.where(F.date_format("ingest_ts", "yyyy-MM") == repeat_month)
    sinks.write_append(again, target, many_runs=True)
    repeated = F.col("bz_run_id").startswith("b" + repeat_month.replace("-", ""))
    counts = sinks.rows_per_run(spark, target, schema).where(repeated).withColumn("append", F.lit(2))
    sinks.write_counted(counts, f"{out}/written")
    return sinks.read_appended(spark, target, schema).select(*batches.columns)


def write_snapshot(
    spark: SparkSession, root: str, table: str | None = None, first_day: str = "2026-01-31", second_day: str = "2026-06-30"
) -> DataFrame:
    """One extract written to a new target, then replaced by a later extract."""
    (snapshot,) = _tables(spark, root, "account_snapshot")
    base = scratch_path(spark, "snapshots")
    table = table or f"accounts_{uuid.uuid4().hex[:12]}"
    sinks.write_snapshot(spark, extract(snapshot, first_day), table, base)
    sinks.write_snapshot(spark, extract(snapshot, second_day), table, base)
    return spark.table(table)


def extract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows of keys that hold two or more distinct rows in one extract, with the extract.

    These are the rows a merge of that extract leaves untouched; they are kept for review
    rather than silently picking one of them.
    """
    (snapshot,) = _tables(spark, root, "account_snapshot")
    return versions.conflicting_rows(snapshot, KEY + ["snapshot_date"])


def account_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where does the latest full extract disagree with what the change feed implies for that day?"""
    snapshot, changes = _tables(spark, root, "account_snapshot", "account_changes")
    (day,) = snapshot.agg(F.max("snapshot_date")).first()
    values = ["acct_name", "tier", "balance", "status"]
    earlier = changes.where(F.col("seq_ts") < F.lit(day).cast("timestamp"))
    state = versions.current_state(earlier, KEY, ["seq_ts", "seq_no", "change_id"], values)
    return history.compare_states(snapshot.where(F.col("snapshot_date") == F.lit(day)), state, KEY, values)


def silver_quarantine_history(spark: SparkSession, root: str) -> DataFrame:
    """Which rows does the silver replay put in quarantine at every extract, and was the key live?"""
    (snapshot,) = _tables(spark, root, "account_snapshot")
    return history.quarantined_rows(snapshot, KEY, "snapshot_date")
