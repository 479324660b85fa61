"""Mined negatives against a search through all rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute(rows, anchor):
    whole = []
    for name, vector, label in rows:
        if name is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            whole.append((name, [math.floor(256 * x) for x in vector], label))
    out = []
    for a, va, la in whole:
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), r, label) for r, v, label in whole if len(v) == len(va))
        for p, positive, _ in [s for s in scored if s[2] == la and s[1] != a][:5]:
            found = [(n, r) for n, r, label in scored if label != la and -80 * p <= -100 * n <= -100 * p][:5]
            out += [(a, positive, i + 1, r, -p, -n) for i, (n, r) in enumerate(found)]
    return sorted(out)


def mined(spark, rows, every=10):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % every == 0).collect())


def clustered(rng, n, dims=6):
    middles = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(4)]
    return [(i, [float(round(m + rng.gauss(0, 0.4), 2)) for m in middles[i % 4]], rng.choice([i % 4, 0, 1])) for i in range(n)]


def single(rows):
    """The rows with components as 32-bit floats, which is what the table holds."""
    import numpy as np

    return [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]


def test_against_all_rows(spark):
    rows = single(clustered(random.Random(2), 400))
    assert mined(spark, rows) == brute(rows, lambda i: i % 10 == 0)


def test_ties_copies_and_unusable_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "ROWS", 16)
    rng = random.Random(3)
    rows = clustered(rng, 60)
    rows += [(i, [0.5] * 6, i % 2) for i in range(100, 180)]
    rows += [(200, None, 1), (201, [0.1] * 6, None), (210, [None] + [0.1] * 5, 1), (220, [float("nan")] * 6, 0), (230, [float("inf")] * 6, 0)]
    rows += [(240, [], 1), (250, [0.3, 0.4], 1), (251, [0.3, 0.5], 1), (252, [0.3, 0.39], 0), (260, [0.0] * 6, 1), (None, [0.5] * 6, 1)]
    rows += [(270, [-0.5] * 6, 1), (280, [0.5] * 6, 3)]
    rows = single(rows)
    assert mined(spark, rows) == brute(rows, lambda i: i % 10 == 0)


def test_scores_beyond_exact_floats(spark):
    rng = random.Random(4)
    rows = single([(i, [rng.choice([3e4, 2.9e4, 1.0, -5e4]) * rng.random() * 8 for _ in range(3)], i % 2) for i in range(80)])
    assert mined(spark, rows) == brute(rows, lambda i: i % 10 == 0)


def test_no_rows_and_no_anchors(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [0.5], 1), (2, [0.5], 2)]) == []
