"""Reports without reference SQL, checked against brute force in Python."""

from __future__ import annotations

import io
import zipfile
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

from ledgerline.operators import quality, runlog
from ledgerline.plans import accounts, logs

SEP = {"shipment": ",", "return_note": "|", "price_list": "\t"}
HEADER = ["acct_id", "site_cd", "acct_name", "tier", "balance", "status", "notes", "row_update_stp"]


def _landing(sf01):
    return duckdb.sql(
        f"SELECT file_path, source_table, source_system, content FROM '{sf01}/landing_files.parquet'"
    ).fetchall()


def test_hash_collisions_from_skipped_nulls(spark):
    keys = spark.createDataFrame(
        [(1, None), (None, "1"), (1, None), (2, "S1"), (3, None)], "acct_id bigint, site_cd string"
    )
    got = sorted(((r.acct_id, r.site_cd, r.keys_sharing) for r in quality.hash_collisions(keys, ["acct_id", "site_cd"]).collect()), key=repr)
    assert got == sorted([(1, None, 2), (None, "1", 2)], key=repr)


def test_approx_distinct_accounts(spark, sf01):
    got = {r.snapshot_date: (r.row_count, r.approx_accounts) for r in accounts.approx_distinct_accounts(spark, sf01).collect()}
    exact = dict(
        (d, (n, a))
        for d, n, a in duckdb.sql(
            f"SELECT snapshot_date, count(*), count(DISTINCT acct_id) FROM '{sf01}/account_snapshot.parquet' GROUP BY 1"
        ).fetchall()
    )
    for d, (n, a) in exact.items():
        rows, approx = got[d]
        assert rows == n
        assert approx == a if a < 1000 else abs(approx - a) <= 0.05 * a


def test_approx_distinct_large_groups_stay_close(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 150_000).alias("acct_id"))
    got = {r.g: r.approx_accounts for r in runlog.approx_distinct(df, "g", "acct_id").collect()}
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.count_distinct("acct_id").alias("n")).collect()}
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n


def test_duration_quantiles_within_rank_tolerance(spark, sf01):
    durations = defaultdict(list)
    for r in runlog.closed_durations(spark.read.parquet(f"{sf01}/job_run_stats.parquet")).collect():
        if r.duration_s is not None and r.duration_s >= 0:
            durations[r.job_id].append(r.duration_s)
    for r in logs.run_duration_quantiles(spark, sf01).collect():
        values = sorted(durations[r.job_id])
        n = len(values)
        assert r.runs == n
        slack = max(1, int(0.01 * n))
        for q, got in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            lo = values[max(0, int(q * n) - slack - 1)]
            hi = values[min(n - 1, int(q * n) + slack)]
            assert lo <= got <= hi


def test_sample_per_target(spark, sf01):
    log = spark.read.parquet(f"{sf01}/object_run_stats.parquet")
    sizes = Counter(r.target_object for r in log.dropDuplicates().collect())
    first = logs.sample_rows_per_target(spark, sf01, k=100, seed=11).collect()
    again = logs.sample_rows_per_target(spark, sf01, k=100, seed=11).collect()
    other = logs.sample_rows_per_target(spark, sf01, k=100, seed=12).collect()
    per_target = Counter(r.target_object for r in first)
    assert per_target == Counter({t: min(100, n) for t, n in sizes.items()})
    assert len(set(first)) == len(first)
    assert set(first) <= set(log.collect())
    assert sorted(first, key=repr) == sorted(again, key=repr)
    assert sorted(first, key=repr) != sorted(other, key=repr)


def test_sampling_falls_back_when_threshold_keeps_too_few(spark):
    df = spark.range(0, 5000).select((F.col("id") % 2).alias("g"), "id")
    got = runlog.sample_per_group(df, "g", 2000, seed=1).groupBy("g").count().collect()
    assert sorted((r.g, r[1]) for r in got) == [(0, 2000), (1, 2000)]
