"""Property checks on small generated extracts and change feeds, odd rows included."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import history, versions

from .test_versions import OPEN, replay_changes, replay_extracts

KEY = ["acct_id", "site_cd"]
SCHEMA = "acct_id bigint, site_cd string, name string, snapshot_date date"
DAYS = [dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31), dt.date(2026, 4, 30)]

# Made-up keys (a NULL site among them) and payloads; repeats and conflicts happen often.
key = st.tuples(st.sampled_from([1, 2, 3]), st.sampled_from(["A", None]))
row = st.tuples(key, st.sampled_from(["x", "y", None]))
extracts = st.lists(st.lists(row, max_size=6), min_size=1, max_size=4)


def _history_schema():
    return (
        "acct_id bigint, site_cd string, name string, sv_start_stp timestamp, sv_end_stp timestamp, "
        "sv_add_stp timestamp, sv_add_user_id string, sv_update_stp timestamp, sv_update_user_id string, "
        "sv_delt_flg string, sv_curr_vrsn_flg string"
    )


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(extracts)
def test_replay_matches_python_and_repeats_change_nothing(spark, batches):
    rows = [((k1, k2), name, DAYS[i]) for i, b in enumerate(batches) for (k1, k2), name in b]
    data = [(k[0], k[1], name, d) for k, name, d in rows]
    snap = spark.createDataFrame(data, SCHEMA)
    hist = spark.createDataFrame([], _history_schema())
    for i in range(len(batches)):
        batch = snap.where(snap.snapshot_date == DAYS[i]).drop("snapshot_date")
        at = f"{DAYS[i]} 00:00:00"
        hist = versions.apply_snapshot(hist, batch, KEY, ["name"], at)
        again = versions.apply_snapshot(hist, batch, KEY, ["name"], at)
        assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, hist.collect()), key=repr)
        hist = spark.createDataFrame(hist.collect(), _history_schema())
    got = sorted(
        (((r.acct_id, r.site_cd), (r.name,), r.sv_start_stp, r.sv_end_stp, r.sv_delt_flg, r.sv_curr_vrsn_flg,
          r.sv_update_stp) for r in hist.collect()),
        key=repr,
    )
    fake_rows = [{"acct_id": k[0], "site_cd": k[1], "name": n, "snapshot_date": d} for k, n, d in rows]
    for d in DAYS[: len(batches)]:
        fake_rows.append({"acct_id": -1, "site_cd": "pad", "name": "pad", "snapshot_date": d})
    expected = [e for e in replay_extracts(fake_rows, ["name"]) if e[0] != (-1, "pad")]
    assert got == expected
    assert history.history_violations(hist, KEY).count() == 0


ops = st.sampled_from(["I", "U", "D", "u", "X"])
change = st.tuples(key, ops, st.integers(0, 5), st.integers(0, 3), st.sampled_from(["x", "y", None]))


# The source log orders changes: a key has one change per (seq_ts, seq_no). Redeliveries
# repeat whole rows, change_id included.
@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, max_size=12, unique_by=lambda c: (c[0], c[2], c[3])), st.lists(st.integers(0, 11), max_size=3))
def test_feed_history_matches_python(spark, feed, redelivered):
    base = dt.datetime(2026, 1, 1)
    data = []
    for i, ((k1, k2), op, t, n, name) in enumerate(feed):
        payload = (None, None, None, None) if op.upper() == "D" else (name, "T", None, "S")
        data.append((i, k1, k2, op, base + dt.timedelta(days=t), n, *payload))
    data += [data[i] for i in redelivered if i < len(feed)]
    schema = (
        "change_id bigint, acct_id bigint, site_cd string, op string, seq_ts timestamp, seq_no bigint, "
        "acct_name string, tier string, balance decimal(18,2), status string"
    )
    df = spark.createDataFrame(data, schema)
    got = sorted(
        (((r.acct_id, r.site_cd), (r.acct_name, r.tier, r.balance, r.status), r.sv_start_stp, r.sv_end_stp,
          r.sv_delt_flg, r.sv_curr_vrsn_flg)
         for r in history.history_from_changes(df, KEY, ["acct_name", "tier", "balance", "status"]).collect()),
        key=repr,
    )
    expected = replay_changes([r.asDict() for r in df.collect()])
    assert got == expected
    assert all(v[3] == OPEN or v[3] > v[2] for v in got)
