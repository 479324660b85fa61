"""Type 2 merges and histories against straightforward Python replays of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import history, versions
from ledgerline.plans import jobs
from ledgerline.session import scratch_path

KEY = ["acct_id", "site_cd"]
OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)


def plain(v):
    if isinstance(v, Row):
        return tuple(plain(x) for x in v)
    if isinstance(v, list):
        return tuple(plain(x) for x in v)
    return v


def replay_extracts(rows, payload_cols):
    """Python replay of monthly extracts into versions (the silver rules)."""
    by_key_day = defaultdict(set)
    days = sorted({r["snapshot_date"] for r in rows})
    for r in rows:
        by_key_day[(r["acct_id"], r["site_cd"])].add((r["snapshot_date"], tuple(plain(r[c]) for c in payload_cols)))
    out = []
    for key, entries in by_key_day.items():
        per_day = defaultdict(set)
        for d, p in entries:
            per_day[d].add(p)
        vers = []
        for d in days:
            t = dt.datetime(d.year, d.month, d.day)
            cur = next((v for v in vers if v["curr"] == "Y"), None)
            got = per_day.get(d, set())
            if len(got) >= 2:
                continue
            if len(got) == 1:
                (p,) = got
                if cur is not None and cur["delt"] == "N" and cur["payload"] == p:
                    continue
                if cur is not None:
                    if cur["delt"] == "N":
                        cur["end"] = t
                    cur["curr"], cur["update"] = "N", t
                vers.append({"payload": p, "start": t, "end": OPEN, "delt": "N", "curr": "Y", "update": t})
            elif cur is not None and cur["delt"] == "N":
                cur.update(delt="Y", end=t, update=t)
        for v in vers:
            out.append((key, v["payload"], v["start"], v["end"], v["delt"], v["curr"], v["update"]))
    return sorted(out, key=repr)


def test_silver_replay_matches_python(spark, sf01):
    snap = spark.read.parquet(f"{sf01}/account_snapshot.parquet")
    payload = [c for c in snap.columns if c not in KEY and c != "snapshot_date"]
    expected = replay_extracts(snap.collect(), payload)
    got_rows = jobs.silver_load_job(spark, sf01).collect()
    got = [
        (
            (r["acct_id"], r["site_cd"]),
            tuple(plain(r[c]) for c in payload),
            r["sv_start_stp"],
            r["sv_end_stp"],
            r["sv_delt_flg"],
            r["sv_curr_vrsn_flg"],
            r["sv_update_stp"],
        )
        for r in got_rows
    ]
    assert sorted(got, key=repr) == expected
    assert {r["sv_add_user_id"] for r in got_rows} == {"loader"}


def _history(spark, rows):
    schema = (
        "acct_id bigint, site_cd string, name string, sv_start_stp timestamp, sv_end_stp timestamp, "
        "sv_add_stp timestamp, sv_add_user_id string, sv_update_stp timestamp, sv_update_user_id string, "
        "sv_delt_flg string, sv_curr_vrsn_flg string"
    )
    return spark.createDataFrame(rows, schema)


def test_apply_snapshot_rules_and_idempotence(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    hist = _history(
        spark,
        [
            (1, "A", "same", t0, OPEN, t0, "u", t0, "u", "N", "Y"),
            (2, None, "old", t0, OPEN, t0, "u", t0, "u", "N", "Y"),
            (3, "A", "gone", t0, OPEN, t0, "u", t0, "u", "N", "Y"),
            (4, "A", "back", t0, t0, t0, "u", t0, "u", "Y", "Y"),
            (5, "A", "fight", t0, OPEN, t0, "u", t0, "u", "N", "Y"),
        ],
    )
    batch = spark.createDataFrame(
        [(1, "A", "same"), (2, None, "new"), (4, "A", "back"), (5, "A", "x"), (5, "A", "y"), (6, None, "fresh")],
        "acct_id bigint, site_cd string, name string",
    )
    once = versions.apply_snapshot(hist, batch, KEY, ["name"], "2026-02-01 00:00:00", "loader")
    rows = {(r.acct_id, r.site_cd, r.name, r.sv_start_stp): r for r in once.collect()}
    assert rows[(1, "A", "same", t0)].sv_curr_vrsn_flg == "Y"
    assert rows[(2, None, "old", t0)].sv_end_stp == t1 and rows[(2, None, "old", t0)].sv_curr_vrsn_flg == "N"
    assert rows[(2, None, "new", t1)].sv_curr_vrsn_flg == "Y"
    gone = rows[(3, "A", "gone", t0)]
    assert (gone.sv_delt_flg, gone.sv_curr_vrsn_flg, gone.sv_end_stp) == ("Y", "Y", t1)
    back = rows[(4, "A", "back", t0)]
    assert (back.sv_curr_vrsn_flg, back.sv_update_stp) == ("N", t1)
    assert rows[(4, "A", "back", t1)].sv_delt_flg == "N"
    assert rows[(5, "A", "fight", t0)].sv_curr_vrsn_flg == "Y"
    assert (6, None, "fresh", t1) in rows
    assert len(rows) == 8
    twice = versions.apply_snapshot(once, batch, KEY, ["name"], "2026-02-01 00:00:00", "loader")
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_history_properties(spark, sf01):
    silver = jobs.silver_load_job(spark, sf01)
    per_key = silver.groupBy(*KEY).agg(F.count_if(F.col("sv_curr_vrsn_flg") == "Y").alias("cur"))
    assert per_key.where("cur > 1").count() == 0
    assert history.history_violations(silver, KEY).count() == 0


def replay_changes(rows):
    """Python replay of a change feed into versions (the CDC history rules)."""
    seen, per_key = set(), defaultdict(dict)
    for r in rows:
        if r["change_id"] in seen or (r["op"] or "").upper() not in ("I", "U", "D"):
            continue
        seen.add(r["change_id"])
        k = (r["acct_id"], r["site_cd"])
        best = per_key[k].get(r["seq_ts"])
        if best is None or r["seq_no"] > best["seq_no"]:
            per_key[k][r["seq_ts"]] = r
    out = []
    for k, by_ts in per_key.items():
        vers, live = [], None
        for t in sorted(by_ts):
            r = by_ts[t]
            body = (r["acct_name"], r["tier"], r["balance"], r["status"])
            if r["op"].upper() == "D":
                if live is not None:
                    live.update(end=t, delt="Y")
                    live = None
                continue
            if live is not None and live["body"] == body:
                continue
            if live is not None:
                live.update(end=t, curr="N")
            for v in vers:
                if v["delt"] == "Y":
                    v["curr"] = "N"
            live = {"body": body, "start": t, "end": OPEN, "delt": "N", "curr": "Y"}
            vers.append(live)
        out.extend((k, v["body"], v["start"], v["end"], v["delt"], v["curr"]) for v in vers)
    return sorted(out, key=repr)


def test_cdc_history_matches_python(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/account_changes.parquet")
    expected = replay_changes(feed.collect())
    got = sorted(
        (
            ((r.acct_id, r.site_cd), (r.acct_name, r.tier, r.balance, r.status), r.sv_start_stp, r.sv_end_stp,
             r.sv_delt_flg, r.sv_curr_vrsn_flg)
            for r in jobs.cdc_history_job(spark, sf01).collect()
        ),
        key=repr,
    )
    assert got == expected


def test_cdc_apply_ignores_arrival_order_and_repeats(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/account_changes.parquet")
    values = ["acct_name", "tier", "balance", "status", "row_update_stp"]
    once = versions.current_state(feed, KEY, ["seq_ts", "seq_no"], values)
    twice = versions.current_state(feed.unionByName(feed.orderBy(F.rand(3))), KEY, ["seq_ts", "seq_no"], values)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@pytest.mark.parametrize("day", ["2026-02-28", "2026-06-30"])
def test_latest_row_quarantine(spark, sf01, day):
    snap = spark.read.parquet(f"{sf01}/account_snapshot.parquet").where(F.col("snapshot_date") == F.lit(day))
    bad = versions.conflicting_rows(snap, KEY)
    keys = bad.select(*KEY).distinct().count()
    assert keys == versions.key_state(snap, KEY).where(~F.col("single")).count()
    assert schemas.ACCOUNT_KEY == tuple(KEY)


def test_live_from_extracts_equals_replayed_live_rows(spark, sf01):
    snap = spark.read.parquet(f"{sf01}/account_snapshot.parquet")
    payload = [c for c in snap.columns if c not in KEY and c != "snapshot_date"]
    replayed = jobs.silver_load_job(spark, sf01).where("sv_delt_flg = 'N' AND sv_curr_vrsn_flg = 'Y'")
    direct = versions.live_from_extracts(snap, KEY, "snapshot_date")
    a = sorted((tuple(plain(r[c]) for c in KEY + payload) for r in replayed.collect()), key=repr)
    b = sorted((tuple(plain(r[c]) for c in KEY + payload) for r in direct.collect()), key=repr)
    assert a == b


def test_gold_from_stored_silver_equals_direct(spark, sf01):
    stored_at = scratch_path(spark, "silver_for_gold")
    jobs.silver_load_job(spark, sf01).write.parquet(stored_at)
    stored = jobs.gold_publish_job(spark, sf01, silver_path=stored_at)
    direct = jobs.gold_publish_job(spark, sf01)
    assert sorted(map(plain, stored.collect()), key=repr) == sorted(map(plain, direct.collect()), key=repr)
