"""Rerun plans, state comparison and quarantine history on small invented tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from ledgerline import schemas
from ledgerline.operators import control, history


def spec(source, target):
    row = dict.fromkeys(schemas.TABLE_MTDT.fieldNames()) | {"source_table": source, "target_table": target, "active_flag": True}
    return tuple(row.values())


def test_rerun_plan_with_a_cycle_and_a_long_chain(spark):
    chain = [f"t{i:02d}" for i in range(21)]
    links = list(zip(chain, chain[1:])) + [("a", "b"), ("b", "c"), ("c", "a"), ("a", "b"), ("x", "x")]
    specs = spark.createDataFrame([spec(*x) for x in links], schemas.TABLE_MTDT)
    at = lambda d, h: dt.datetime(2026, 1, d, h)
    loads = [("t01", at(1, 1), "Failed"), ("b", at(2, 1), "FAILED"), ("x", at(2, 1), "failed"), ("a", at(2, 1), "failed"), ("a", at(2, 2), "SUCCESS"), ("t00", at(3, 1), "failed")]
    log = spark.createDataFrame(loads, "target_object string, load_timestamp timestamp, status string")
    got = {(r.load_date.day, r.target_table): (r.failed, r.run_after) for r in control.rerun_plan(specs, log).collect()}
    want = {(1, t): (t == "t01", [] if t == "t01" else [before]) for before, t in zip(chain, chain[1:])}
    # t00 is no target of a spec, so its failure on the third plans nothing.
    want |= {(2, "a"): (False, ["c"]), (2, "b"): (True, ["a"]), (2, "c"): (False, ["b"]), (2, "x"): (True, [])}
    assert got == want


def test_every_kind_of_difference_with_null_keys(spark):
    ddl = "k bigint, s string, a string, b int"
    extract = [(1, None, "x", 1), (1, None, "x", 1), (2, None, "x", 1), (2, None, "y", 1), (3, None, None, 1), (4, "s", None, None), (5, None, "x", 2)]
    state = [(1, None, "x", 1), (2, None, "x", 1), (5, None, None, 3), (4, "s", None, None), (6, None, "x", 1)]
    got = history.compare_states(spark.createDataFrame(extract, ddl), spark.createDataFrame(state, ddl), ["k", "s"], ["a", "b"])
    assert sorted((r.k, r.s, r.difference, r.differing_columns) for r in got.collect()) == [
        (2, None, "conflict", None), (3, None, "extract_only", None), (5, None, "values", ["a", "b"]), (6, None, "feed_only", None),
    ]


def test_quarantine_history_against_a_step_by_step_replay(spark):
    rng = random.Random(11)
    rows = [(k, None if k % 3 else "s", rng.randrange(2), day) for day in range(7) for k in range(60) for _ in range(rng.choice([0, 1, 1, 2, 3]))]
    live, want = set(), []
    for day in range(7):
        found = defaultdict(list)
        for k, s, v, d in rows:
            if d == day:
                found[k, s].append(v)
        for key, values in found.items():
            if len(set(values)) > 1:
                want += [(*key, v, day, values.count(v), key in live) for v in set(values)]
        conflicts = {key for key, values in found.items() if len(set(values)) > 1}
        live = (live & conflicts) | (set(found) - conflicts)
    got = history.quarantined_rows(spark.createDataFrame(rows, "k bigint, s string, v int, day int"), ["k", "s"], "day")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
