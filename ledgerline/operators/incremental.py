"""Watermarks and incremental filters.

A watermark is the newest ``load_timestamp`` with status exactly ``SUCCESS`` for a job and
target, or ``1900-01-01 00:00:00`` when there is none. Watermarks for all targets come
from one grouped aggregate; a single target's watermark is collected as one scalar so the
incremental filter reaches the scan as a literal and is pushed down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import ordered
from ledgerline.functions.keys import ts

SUCCESS = "SUCCESS"


def successful_loads(object_log: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Object-log rows with status exactly ``SUCCESS`` (optionally at or before ``as_of``)."""
    ok = object_log.where(F.col("status") == SUCCESS)
    if as_of is not None:
        ok = ok.where(F.col("load_timestamp") <= as_of)
    return ok


def latest_watermarks(specs: DataFrame, object_log: DataFrame) -> DataFrame:
    """One row per distinct ``(job_id, target_table)`` of the specs with its watermark.

    The log is reduced by a partial aggregate per ``(job_id, target_object)`` before the
    join, so repeated and out-of-order log rows cost nothing extra and no log row is
    shuffled twice.
    """
    targets = (
        specs.where(F.col("job_id").isNotNull() & F.col("target_table").isNotNull())
        .select("job_id", F.col("target_table").alias("target_object"))
        .distinct()
    )
    newest = (
        successful_loads(object_log)
        .groupBy("job_id", "target_object")
        .agg(F.max("load_timestamp").alias("watermark"))
    )
    return targets.join(newest, ["job_id", "target_object"], "left").select(
        F.col("job_id").cast("int").alias("job_id"),
        "target_object",
        F.coalesce(F.col("watermark"), ts(schemas.NEVER_LOADED)).alias("watermark"),
    )


def watermark_of(object_log: DataFrame, job_id: int, target: str) -> dt.datetime:
    """The watermark of one job and target as a driver-side value (a single scalar)."""
    row = (
        successful_loads(object_log)
        .where((F.col("job_id") == job_id) & (F.col("target_object") == target))
        .agg(F.max("load_timestamp").alias("w"))
        .first()
    )
    if row is None or row["w"] is None:
        return dt.datetime(1900, 1, 1)
    return row["w"]


def as_literal(value: dt.datetime) -> Column:
    """A timestamp literal for a watermark value read back in the UTC session."""
    return ts(value.strftime("%Y-%m-%d %H:%M:%S.%f"))


def incremental_filter(df: DataFrame, column: str, watermark: Column) -> DataFrame:
    """Rows changed at or after the watermark; NULL change times are excluded.

    With a literal watermark the comparison is pushed into the Parquet scan (or into the
    database for JDBC sources).
    """
    return df.where(F.col(column) >= watermark)


def watermarks_at(specs: DataFrame, object_log: DataFrame, days: list[dt.date]) -> DataFrame:
    """The watermark that every target of the specs had at the start of each of ``days``.

    Successful loads are first reduced to the newest before each day; a day's watermark is
    the newest of those up to it.
    """
    every = F.array(*[F.lit(d) for d in sorted(days)])
    next_day = F.get(F.filter(every, lambda d: d.cast("timestamp") > F.col("load_timestamp")), F.lit(0))
    newest = (
        successful_loads(object_log)
        .groupBy("job_id", "target_object", next_day.alias("day"))
        .agg(F.max("load_timestamp").alias("newest"))
    )
    targets = specs.where("job_id is not null and target_table is not null").select("job_id", F.col("target_table").alias("target_object"))
    grid = targets.distinct().select("*", F.explode(every).alias("day"))
    so_far = Window.partitionBy("job_id", "target_object").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    watermark = F.coalesce(F.max("newest").over(so_far), ts(schemas.NEVER_LOADED))
    return grid.join(newest, ["job_id", "target_object", "day"], "left").select("job_id", "target_object", "day", watermark.alias("watermark"))


def watermark_gaps(watermarks: DataFrame, extracts: DataFrame, day: str, changed: str) -> DataFrame:
    """For every watermark, how many rows of its day's extract changed after, at and before it.

    Extracts are reduced to rows per change time. Watermarks are put among these times and
    read their counts off the running totals, so no target meets an extract's rows.
    """
    times = extracts.groupBy(F.col(day).alias("day"), F.col(changed).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    marks = watermarks.select("day", F.col("watermark").alias("at"), F.lit(0).cast("bigint").alias("n")).distinct()
    merged = times.union(marks).groupBy("day", "at").agg(F.sum("n").alias("n"))
    merged = ordered.running(merged, ["day"], F.to_date("at"), [F.col("at")], F.col("n"), "sum", "before")
    total = times.groupBy("day").agg(F.sum("n").alias("total"))
    counts = merged.withColumnRenamed("at", "watermark").join(total, "day")
    before = F.coalesce("before", F.lit(0)).cast("bigint")
    return watermarks.join(counts, ["day", "watermark"]).select(
        F.col("job_id").cast("int").alias("job_id"), "target_object", F.col("day").alias(day), "watermark",
        (F.col("total") - before - F.col("n")).alias("changed_after"), F.col("n").alias("changed_at"), before.alias("changed_before"),
    )
