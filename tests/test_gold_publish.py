"""Publishing into an existing gold table keeps unchanged rows and removes deleted keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators import publish, sinks
from ledgerline.plans import jobs
from ledgerline.session import scratch_path


def test_second_publish_updates_the_existing_table(spark, sf01):
    out = scratch_path(spark, "gold_twice")
    silver = jobs.silver_load_job(spark, sf01)
    live = silver.where("sv_delt_flg = 'N' AND sv_curr_vrsn_flg = 'Y'")
    key = F.concat_ws("|", "acct_id", "site_cd")
    changed, gone = [r[0] for r in live.select(key).where("site_cd IS NOT NULL").orderBy("acct_id", "site_cd").limit(2).collect()]
    first_path, second_path = scratch_path(spark, "silver_first"), scratch_path(spark, "silver_second")
    silver.write.parquet(first_path)
    first = jobs.gold_publish_job(spark, sf01, out, silver_path=first_path)
    later = F.lit("2026-07-02 00:00:00").cast("timestamp")
    touched = key.isin(changed, gone) & (F.col("sv_curr_vrsn_flg") == "Y")
    silver.withColumns({
        "sv_update_stp": F.when(touched, later).otherwise(F.col("sv_update_stp")),
        "acct_name": F.when(touched & (key == changed), "renamed").otherwise(F.col("acct_name")),
        "sv_delt_flg": F.when(touched & (key == gone), "Y").otherwise(F.col("sv_delt_flg")),
    }).write.parquet(second_path)
    for _ in range(2):
        second = jobs.gold_publish_job(spark, sf01, out, publish_at="2026-07-03 03:00:00", silver_path=second_path)
        assert second.count() == first.count() - 1
        assert second.where(key == gone).count() == 0
        assert [r.acct_name for r in second.where(key == changed).collect()] == ["renamed"]


def test_changes_since_the_last_load_reach_table_and_control_row(spark):
    schema = "k bigint, v string, sv_update_stp timestamp, sv_delt_flg string, sv_curr_vrsn_flg string"
    day = "timestamp'2026-06-{} 00:00:00'".format
    out = scratch_path(spark, "publish_changes")
    sinks.write_version(spark.createDataFrame([(1, "old"), (2, "old"), (3, "kept"), (None, "old")], "k bigint, v string"), f"{out}/GD_T")
    silver = spark.sql(f"""
        SELECT * FROM VALUES (1L, 'new', {day(10)}, 'N', 'Y'), (1L, 'old', {day(10)}, 'N', 'N'), (2L, 'old', {day(10)}, 'Y', 'Y'),
        (3L, 'early', {day('01')}, 'N', 'Y'), (NULL, 'new', {day('05')}, 'N', 'Y') AS t(k, v, sv_update_stp, sv_delt_flg, sv_curr_vrsn_flg)
    """).to(spark.createDataFrame([], schema).schema)
    control = spark.sql(f"SELECT 'GD_T' AS table_name, {day('05')} AS load_date, false AS is_history")
    for _ in range(2):
        published = publish.publish_changes(silver, control, "GD_T", ["k"], "2026-07-01 00:00:00", out)
        assert {tuple(r) for r in published.collect()} == {(1, "new"), (None, "new")}
        gold = spark.read.parquet(sinks.current_version(f"{out}/GD_T"))
        assert sorted(map(tuple, gold.collect()), key=str) == [(1, "new"), (3, "kept"), (None, "new")]
        (row,) = spark.read.parquet(sinks.current_version(f"{out}/gold_control_tbl")).selectExpr("string(load_date)", "is_history").collect()
        assert tuple(row) == ("2026-07-01 00:00:00", False)
