"""Reports over the append-only run, object and error logs.

The logs are append-only and dirty: repeated rows, mixed-case statuses, late closing rows,
padded job ids. Every report first reduces a run to one row with a partial aggregate (a
``max`` of a struct that orders closing rows after started rows), so no report gathers a
run's or a target's rows in one task unless the question is about their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import ordered, text
from ledgerline.functions.keys import bounded_broadcast
from ledgerline.operators.control import is_active


def _lower_is(col: str, word: str) -> Column:
    return F.lower(F.col(col)) == word


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def final_runs(run_log: DataFrame) -> DataFrame:
    """One row per ``audit_id``: its closing row (greatest end time, then status) or, if it
    never closed, its started row. ``closed`` tells which.
    """
    closing = (~_lower_is("status", "started")).alias("closed")
    best = F.max(
        F.struct(closing, "end_ts", "status", "start_ts", "run_id", "job_id", "layer")
    )
    return run_log.groupBy("audit_id").agg(best.alias("r")).select("audit_id", "r.*")


def run_status(run_log: DataFrame) -> DataFrame:
    """The final state and duration of every job run."""
    runs = final_runs(run_log)
    return runs.select(
        "audit_id",
        text.int_text(F.col("job_id")).alias("job_id"),
        F.lower("layer").alias("layer"),
        "run_id",
        text.norm_upper(F.col("status")).alias("status"),
        "start_ts",
        F.when(F.col("closed"), F.col("end_ts")).alias("end_ts"),
        F.when(F.col("closed"), seconds_between(F.col("start_ts"), F.col("end_ts"))).alias("duration_s"),
    )


def unclosed_runs(run_log: DataFrame, as_of: Column, grace_hours: int = 24) -> DataFrame:
    """Runs with no closing row whose first start is more than ``grace_hours`` before
    ``as_of``, with the hours they have been open.
    """
    started = F.when(_lower_is("status", "started"), F.struct("start_ts", "run_id", "job_id"))
    per_run = run_log.groupBy("audit_id").agg(
        F.bool_or(~_lower_is("status", "started")).alias("closed"),
        F.min(started).alias("s"),
    )
    open_runs = per_run.where(~F.col("closed") & F.col("s").isNotNull())
    open_runs = open_runs.where(F.col("s.start_ts") < as_of - F.expr(f"INTERVAL {grace_hours} HOURS"))
    return open_runs.select(
        "audit_id",
        text.int_text(F.col("s.job_id")).alias("job_id"),
        F.col("s.run_id").alias("run_id"),
        F.col("s.start_ts").alias("start_ts"),
        (seconds_between(F.col("s.start_ts"), as_of) / 3600.0).alias("hours_open"),
    )


def stale_targets(specs: DataFrame, object_log: DataFrame, as_of: Column, max_age_hours: int = 48) -> DataFrame:
    """Active spec targets whose last success (any case) at or before ``as_of`` is older
    than ``max_age_hours``, or that never loaded.
    """
    targets = (
        specs.where(is_active() & F.col("job_id").isNotNull() & F.col("target_table").isNotNull())
        .select("job_id", "target_table")
        .distinct()
    )
    ok = object_log.where(_lower_is("status", "success") & (F.col("load_timestamp") <= as_of))
    newest = ok.groupBy("job_id", F.col("target_object").alias("target_table")).agg(
        F.max("load_timestamp").alias("last_success")
    )
    j = targets.join(newest, ["job_id", "target_table"], "left")
    limit = as_of - F.expr(f"INTERVAL {max_age_hours} HOURS")
    return j.select(
        F.col("job_id").cast("int").alias("job_id"),
        "target_table",
        "last_success",
        (F.col("last_success").isNull() | (F.col("last_success") < limit)).alias("stale"),
    )


def target_failure_daily(object_log: DataFrame) -> DataFrame:
    """Loads, failures and failure rate per target and UTC day of the load time."""
    rows = object_log.dropDuplicates()
    return (
        rows.groupBy("target_object", F.to_date("load_timestamp").alias("load_date"))
        .agg(F.count(F.lit(1)).alias("loads"), F.count_if(_lower_is("status", "failed")).alias("failed"))
        .withColumn("failure_rate", F.col("failed") / F.col("loads"))
    )


def reconciliation_mismatches(object_log: DataFrame) -> DataFrame:
    """Distinct loads logged as successful although rows read and written differ."""
    read, written = F.col("records_read"), F.col("records_written")
    bad = ~read.eqNullSafe(written) | read.isNull() | written.isNull()
    return (
        object_log.dropDuplicates()
        .where(_lower_is("status", "success") & bad)
        .withColumn("diff", read - written)
    )


def run_object_totals(object_log: DataFrame) -> DataFrame:
    """Per run: objects loaded and failed, rows read and written, first and last load."""
    return object_log.dropDuplicates().groupBy("audit_id").agg(
        F.max("job_id").alias("job_id"),
        F.count(F.lit(1)).alias("objects"),
        F.count_if(_lower_is("status", "failed")).alias("failed_objects"),
        F.sum("records_read").alias("rows_read"),
        F.sum("records_written").alias("rows_written"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
    )


def job_object_coverage(run_log: DataFrame, object_log: DataFrame, specs: DataFrame) -> DataFrame:
    """For every run, the active spec ids of its job that it loaded, missed, or added."""
    runs = run_log.groupBy("audit_id").agg(F.max(text.int_text(F.col("job_id"))).alias("job_id"))
    expected_ids = (
        specs.where(is_active() & F.col("id").isNotNull())
        .select(F.col("job_id").alias("_job"), F.col("id").alias("mtdt_id"))
        .distinct()
        .withColumn("_expected", F.lit(True))
    )
    expected = expected_ids.groupBy("_job").agg(F.count(F.lit(1)).alias("expected"))
    expected_ids = bounded_broadcast(expected_ids)
    loaded = object_log.where(F.col("mtdt_id").isNotNull()).select("audit_id", "mtdt_id").distinct()
    loaded = loaded.join(runs, "audit_id").join(
        expected_ids,
        (F.col("job_id") == F.col("_job")) & (loaded["mtdt_id"] == expected_ids["mtdt_id"]),
        "left",
    )
    per_run = loaded.groupBy("audit_id").agg(
        F.count_if(F.col("_expected").isNotNull()).alias("loaded"),
        F.count_if(F.col("_expected").isNull()).alias("extra"),
    )
    out = runs.join(per_run, "audit_id", "left").join(
        bounded_broadcast(expected), F.col("job_id") == F.col("_job"), "left"
    )
    exp = F.coalesce(F.col("expected"), F.lit(0)).cast("bigint")
    got = F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint")
    return out.select(
        "audit_id",
        "job_id",
        exp.alias("expected"),
        got.alias("loaded"),
        (exp - got).alias("missing"),
        F.coalesce(F.col("extra"), F.lit(0)).cast("bigint").alias("extra"),
    )


def closed_durations(run_log: DataFrame) -> DataFrame:
    """Per closed run: its job id (as an integer) and duration in seconds."""
    closing = run_log.where(~_lower_is("status", "started"))
    best = closing.groupBy("audit_id").agg(
        F.max(F.struct("end_ts", "status", "start_ts", "job_id")).alias("c")
    )
    return best.select(
        "audit_id",
        text.int_text(F.col("c.job_id")).alias("job_id"),
        seconds_between(F.col("c.start_ts"), F.col("c.end_ts")).alias("duration_s"),
    )


def run_duration_quantiles(run_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile run duration per job.

    ``percentile_approx`` keeps a bounded sketch per job (relative rank error
    ``1 / accuracy``) and merges sketches across partitions.
    """
    d = closed_durations(run_log).where(F.col("duration_s") >= 0)
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("job_id").agg(F.count(F.lit(1)).alias("runs"), q.alias("q")).select(
        "job_id",
        "runs",
        F.col("q")[0].alias("p50_s"),
        F.col("q")[1].alias("p90_s"),
        F.col("q")[2].alias("p99_s"),
    )


def job_run_summary_daily(run_log: DataFrame) -> DataFrame:
    """Daily run counts by outcome and mean duration of closed runs per job."""
    runs = final_runs(run_log)
    status = F.lower(F.col("status"))
    duration = F.when(F.col("closed"), seconds_between(F.col("start_ts"), F.col("end_ts")))
    return runs.groupBy(
        text.int_text(F.col("job_id")).alias("job_id"), F.to_date("start_ts").alias("run_date")
    ).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("closed") & status.isin("success", "completed")).alias("succeeded"),
        F.count_if(F.col("closed") & (status == "failed")).alias("failed"),
        F.count_if(~F.col("closed")).alias("open_runs"),
        F.avg(duration).alias("mean_duration_s"),
    )


def error_signature_counts(errors: DataFrame) -> DataFrame:
    """Error messages grouped into signatures, counted per level with first and last time."""
    return errors.groupBy(
        text.error_signature(F.col("error_message")).alias("signature"),
        text.norm_upper(F.col("level")).alias("level"),
    ).agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("job_id").alias("jobs"),
        F.min("error_timestamp").alias("first_seen"),
        F.max("error_timestamp").alias("last_seen"),
    )


def failure_streaks(object_log: DataFrame, min_length: int = 3) -> DataFrame:
    """Maximal runs of ``min_length`` or more consecutive failed loads of one target.

    Gaps and islands: a failure's streak is named by the number of non-failures before
    it in the target's load order, so one running count replaces any pairwise look-back.
    The count runs per target and day and carries across days, so a busy target is not
    ordered in a single task.
    """
    rows = object_log.dropDuplicates().select("target_object", "load_timestamp", "audit_id", "status")
    failed = _lower_is("status", "failed")
    marked = ordered.running(
        rows.withColumn("_failed", failed),
        ["target_object"],
        F.date_trunc("day", "load_timestamp"),
        [F.col("load_timestamp"), F.col("audit_id"), F.col("status")],
        F.when(F.col("_failed"), 0).otherwise(1),
        "sum",
        "_island",
        include_current=True,
        hot=ordered.hot_keys(object_log, ["target_object"]),
    )
    return (
        marked.where("_failed")
        .groupBy("target_object", "_island")
        .agg(
            F.min("load_timestamp").alias("streak_start"),
            F.max("load_timestamp").alias("streak_end"),
            F.count(F.lit(1)).alias("failures"),
        )
        .where(F.col("failures") >= min_length)
        .drop("_island")
    )


def volume_anomalies(object_log: DataFrame, window: int = 20, min_history: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Bronze loads whose row count is more than ``z_limit`` standard deviations from the
    target's previous ``window`` successful loads (with at least ``min_history``).

    Statistics over the previous ``window`` rows come from exact running totals: each
    candidate's position, count sum and sum of squares in its target's load order
    (running per target and day, carried across days), and the same totals ``window``
    rows earlier, fetched by an equi-join on (target, position). No target is ordered in
    a single task, and the decimal totals make the differences exact.
    """
    c = (
        object_log.dropDuplicates()
        .where(_lower_is("layer", "bronze") & _lower_is("status", "success") & F.col("records_read").isNotNull())
        .select("audit_id", "target_object", "load_timestamp", "records_read")
    )
    exact = "decimal(38,0)"
    totals = ordered.running_many(
        c,
        ["target_object"],
        F.date_trunc("day", "load_timestamp"),
        [F.col("load_timestamp"), F.col("audit_id"), F.col("records_read")],
        {
            "_pos": (F.lit(1).cast("bigint"), "sum"),
            "_s": (F.col("records_read").cast(exact), "sum"),
            "_q": (F.col("records_read").cast(exact) * F.col("records_read").cast(exact), "sum"),
        },
        include_current=True,
        hot=ordered.hot_keys(object_log, ["target_object"]),
    )
    earlier = totals.select(
        F.col("target_object").alias("_t"),
        (F.col("_pos") + window).alias("_at"),
        F.col("_s").alias("_s0"),
        F.col("_q").alias("_q0"),
    )
    j = totals.join(earlier, (totals["target_object"] == earlier["_t"]) & (totals["_pos"] == earlier["_at"] + 1), "left")
    n = F.least(F.col("_pos") - 1, F.lit(window)).cast("bigint")
    s = F.col("_s") - F.col("records_read").cast(exact) - F.coalesce(F.col("_s0"), F.lit(0).cast(exact))
    q = (F.col("_q") - F.col("records_read").cast(exact) * F.col("records_read").cast(exact)
         - F.coalesce(F.col("_q0"), F.lit(0).cast(exact)))
    stats = j.withColumns({"_n": n, "_sn": s, "_qn": q})
    mean = F.col("_sn").cast("double") / F.col("_n")
    var = (F.col("_qn") * F.col("_n") - F.col("_sn") * F.col("_sn")).cast("double") / (F.col("_n") * (F.col("_n") - 1))
    stats = stats.where(F.col("_n") >= min_history).withColumns(
        {"mean_prev": mean, "sd_prev": F.sqrt(F.greatest(var, F.lit(0.0)))}
    )
    z = (F.col("records_read") - F.col("mean_prev")) / F.col("sd_prev")
    return (
        stats.where(F.col("sd_prev") > 0)
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > z_limit)
        .select("audit_id", "target_object", "load_timestamp", "records_read", "mean_prev", "sd_prev", "z")
    )


def sample_per_group(df: DataFrame, group: str, k: int, seed: int) -> DataFrame:
    """A uniform sample of ``min(k, n)`` distinct rows from every group of ``n`` rows.

    Every distinct row gets a pseudo-random rank from a seeded hash of its values, so the
    same seed on the same input gives the same sample however the input is partitioned.
    The ``k`` lowest ranks of a group are a uniform sample without replacement. To avoid
    sorting a large group in one task, each group first keeps only ranks under a
    threshold sized to hold about ``k`` plus a safety margin; groups where that falls
    short (rare) are redone over all their rows.
    """
    from ledgerline.session import cut_lineage

    rows = df.dropDuplicates()
    cols = rows.columns
    u = (F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).cast("double") / F.lit(2.0**64)) + F.lit(0.5)
    # The ranked rows feed several steps; store them once instead of recomputing each.
    ranked = cut_lineage(rows.withColumn("_u", u))
    sizes = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    margin = float(k) + 6.0 * (float(k) ** 0.5) + 20.0
    sizes = sizes.withColumn("_cut", F.least(F.lit(1.0), F.lit(margin) / F.col("_n")))
    sizes = bounded_broadcast(sizes, 1_000_000)
    kept = ranked.join(sizes, group).where(F.col("_u") < F.col("_cut"))
    enough = kept.groupBy(group).agg(F.count(F.lit(1)).alias("_kept")).join(sizes, group)
    short = enough.where(F.col("_kept") < F.least(F.lit(k), F.col("_n"))).select(group)
    redo = ranked.join(short, group, "left_semi").join(sizes, group)
    pool = kept.join(short, group, "left_anti").unionByName(redo)
    best = Window.partitionBy(group).orderBy("_u", *cols)
    return pool.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k).select(*cols)


def approx_distinct(
    df: DataFrame, group: str, col: str, rsd: float = 0.01, exact_below: int = 1_000
) -> DataFrame:
    """Rows and the number of distinct non-NULL ``col`` values per group.

    HyperLogLog++ (relative standard deviation ``rsd``) gives the count of large groups
    from a bounded sketch that merges across partitions. Groups whose estimate is small
    (under twice ``exact_below``) are recounted exactly from their distinct values, which
    are few by definition.
    """
    approx = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(col, rsd).alias("_approx"),
    )
    small = approx.where(F.col("_approx") < 2 * exact_below).select(group)
    exact = (
        df.join(bounded_broadcast(small), group, "left_semi")
        .where(F.col(col).isNotNull())
        .select(group, col)
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return approx.join(exact, group, "left").select(
        group,
        "row_count",
        F.coalesce(F.col("_exact"), F.col("_approx"), F.lit(0)).cast("bigint").alias("approx_accounts"),
    )


def failed_run_report(run_log: DataFrame, object_log: DataFrame, errors: DataFrame) -> DataFrame:
    """For every failed run, its failed objects, and how many errors the error log holds and the first.

    A run failed when any of its run or object rows did. An error names either the run's
    audit id or its run id; both are listed as names of the run and joined as one column.
    """
    is_failed = _lower_is("status", "failed")
    runs = run_log.groupBy("audit_id").agg(
        F.min("start_ts").alias("started_at"), F.max(is_failed).alias("_failed"), F.collect_set("run_id").alias("_run_ids")
    )
    objects = object_log.where(is_failed).groupBy("audit_id").agg(F.sort_array(F.collect_set("target_object")).alias("failed_objects"))
    failed = runs.join(objects, "audit_id", "left").where(F.col("_failed") | F.col("failed_objects").isNotNull())
    names = failed.select("audit_id", F.explode(F.array_union("_run_ids", F.array("audit_id"))).alias("job_run_id"))
    found = names.join(errors.dropDuplicates(["error_id"]), "job_run_id").groupBy("audit_id").agg(
        F.count(F.lit(1)).alias("errors"), F.min(F.struct("error_timestamp", "error_id", "error_message")).alias("_first")
    )
    return failed.join(found, "audit_id", "left").select(
        "audit_id", "started_at", F.coalesce("failed_objects", F.array().cast("array<string>")).alias("failed_objects"),
        F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"), F.col("_first.error_message").alias("first_error"),
    )
