"""Bucketed running values and neighbours equal plain windows over the whole key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

import pytest

from ledgerline.functions import ordered
from ledgerline.plans import accounts, jobs, logs


@pytest.fixture(params=["1", "1000000000"], ids=["every key bucketed", "plain windows"])
def hot_rows(request, spark):
    """Run a test once with every key above the heavy-key threshold and once with none."""
    old = spark.conf.get(ordered.HOT_ROWS_SETTING, None)
    spark.conf.set(ordered.HOT_ROWS_SETTING, request.param)
    yield request.param
    if old is None:
        spark.conf.unset(ordered.HOT_ROWS_SETTING)
    else:
        spark.conf.set(ordered.HOT_ROWS_SETTING, old)


def _skewed(spark):
    # One hot key (1, NULL) with most rows, spread over many days, and a few small keys.
    n = 20_000
    return spark.range(n).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 13).cast("bigint").alias("k1"),
        F.when(F.col("id") % 10 < 7, F.lit(None)).otherwise(F.lit("s")).alias("k2"),
        (F.timestamp_seconds(F.lit(1_767_225_600) + F.col("id") * 997 % 5_000_000)).alias("t"),
        F.col("id").alias("seq"),
        (F.col("id") * 31 % 17).alias("v"),
    )


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_running_matches_window(spark, hot_rows):
    df = _skewed(spark)
    keys = ["k1", "k2"]
    w = Window.partitionBy(*keys).orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, -1)
    for agg, fn in (("sum", F.sum), ("max", F.max), ("min", F.min)):
        plain = df.withColumn("r", fn("v").over(w))
        got = ordered.running(df, keys, F.date_trunc("day", "t"), [F.col("t"), F.col("seq")], F.col("v"), agg, "r")
        assert _rows(got, ["seq", "r"]) == _rows(plain, ["seq", "r"])


def test_running_by_range_excludes_ties(spark, hot_rows):
    df = _skewed(spark).withColumn("t", F.date_trunc("hour", "t"))
    keys = ["k1", "k2"]
    w = Window.partitionBy(*keys).orderBy(F.unix_micros("t")).rangeBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("r", F.max("v").over(w))
    got = ordered.running(
        df, keys, F.date_trunc("day", "t"), [F.col("t")], F.col("v"), "max", "r", range_order=F.unix_micros("t")
    )
    assert _rows(got, ["seq", "r"]) == _rows(plain, ["seq", "r"])


def test_neighbours_match_lag_and_lead(spark, hot_rows):
    df = _skewed(spark)
    keys = ["k1", "k2"]
    w = Window.partitionBy(*keys).orderBy("seq")
    plain = df.withColumns({"p": F.lag("v").over(w), "n": F.lead("v").over(w)})
    day = F.date_trunc("day", F.timestamp_seconds(F.col("seq") * 600))
    got = ordered.neighbour(df, keys, day, ["seq"], F.col("v"), "p", "prev")
    got = ordered.neighbour(got, keys, day, ["seq"], F.col("v"), "n", "next")
    assert _rows(got, ["seq", "p", "n"]) == _rows(plain, ["seq", "p", "n"])


def test_mixed_hot_and_cold_keys(spark):
    # Only the one large key of the made-up data goes the bucketed way.
    spark.conf.set(ordered.HOT_ROWS_SETTING, "5000")
    try:
        df = _skewed(spark)
        keys = ["k1", "k2"]
        w = Window.partitionBy(*keys).orderBy("seq")
        plain = df.withColumn("p", F.lag("v").over(w))
        got = ordered.neighbour(df, keys, F.date_trunc("day", F.timestamp_seconds(F.col("seq") * 600)), ["seq"], F.col("v"), "p")
        assert _rows(got, ["seq", "p"]) == _rows(plain, ["seq", "p"])
    finally:
        spark.conf.unset(ordered.HOT_ROWS_SETTING)


@pytest.mark.parametrize(
    "plan", [jobs.cdc_history_job, accounts.cdc_late_arrivals, logs.consecutive_failure_streaks, logs.load_volume_anomaly]
)
def test_reports_do_not_depend_on_the_split(spark, sf01, plan):
    spark.conf.set(ordered.HOT_ROWS_SETTING, "50")
    try:
        split = sorted(map(tuple, plan(spark, sf01).collect()), key=repr)
    finally:
        spark.conf.unset(ordered.HOT_ROWS_SETTING)
    plain = sorted(map(tuple, plan(spark, sf01).collect()), key=repr)
    assert split == plain


def test_late_arrivals_are_joined_once(spark, sf01):
    plan = accounts.cdc_late_arrivals(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
