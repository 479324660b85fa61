"""Ranked documents against scores of every document, and the bounds the index gives."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerline.llm import search, texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, most=20):
    counted = [(d, Counter(terms(t))) for d, t in docs]
    counted = [(d, c, sum(c.values())) for d, c in counted if c]
    n, length = len(counted), sum(x for _, _, x in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        words = terms(text)
        for d, c, size in counted:
            m = 75 + 25 * size * n // length
            score = 0
            for t in words:
                if c[t]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                scored.append((-score, -1 if d is None else d, d))
        out += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scored, key=lambda x: x[:2])[:most])]
    return sorted(out, key=repr)


def test_benchmark_items(spark, dataset):
    root, _ = dataset
    docs = pq.read_table(os.path.join(root, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    items = pq.read_table(os.path.join(root, "benchmark.parquet")).to_pylist()
    got = sorted((tuple(r) for r in search.benchmark_search(spark, root).collect()), key=repr)
    assert got == brute([(d["doc_id"], d["text"]) for d in docs], [(i["item_id"], i["text"]) for i in items])


def invented(rng):
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 900}"
    docs = [(i, " ".join(word() for _ in range(rng.choice([1, 5, 40, 300])))) for i in range(600)]
    docs += [(600 + i, "Same text, same SCORE") for i in range(40)]
    docs += [(700, None), (701, ""), (702, "?!"), (703, "w1 " * 9000 + "rare"), (None, "same text"), (5, "ünï w3 w3"), (5, "ünï w3 w3")]
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 6, 60])))) for i in range(30)]
    items += [(50, None), (51, "..."), (52, "same text"), (52, "same text"), (53, "unknown"), (None, "Rare w1 w1"), (54, "ÜNÏ ünï")]
    return docs, items


def test_ties_repeats_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 9)
    monkeypatch.setattr(search, "DOCUMENTS", 64)
    docs, items = invented(random.Random(6))
    d = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    got = search.search(d, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search.search(docs, items).collect() == []
    assert search.search(items.toDF("doc_id", "text"), docs.toDF("item_id", "text")).collect() == []


def test_bounds_are_never_below_scores_and_leave_documents_out(spark):
    docs, items = invented(random.Random(7))
    docs = [d for d in docs if d[0] is not None and terms(d[1])]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1)
    index = search.build_index(frame)
    (queries,) = search.query_blocks(spark.createDataFrame(items, "id bigint, text string").coalesce(1))
    held = Counter(t for _, text in docs for t in set(terms(text)))
    words = {t: int(texts.words(*texts.utf8(pa.array([t])), texts.alphanumeric_word_bytes())[0].view(np.int64)[0]) for t in held}
    queries.weigh({words[t]: n for t, n in held.items()}, len(docs), sum(len(terms(t)) for _, t in docs))
    bound = {}
    for ids, bounds in search._block_bounds(queries, iter(index.toArrow().to_batches())):
        for i, d in enumerate(ids.tolist()):
            bound.setdefault(d, []).append(bounds[:, i])
    beaten = total = 0
    exact = {(q, d): s for q, _, d, s in brute(docs, [(i, x[1]) for i, x in enumerate(x for x in items if terms(x[1]))], len(docs))}
    for q in range(len(queries.ids)):
        for d, columns in bound.items():
            assert max(c[q] for c in columns) >= exact.get((q, d), 0)
        last = sorted((s for (x, _), s in exact.items() if x == q), reverse=True)[:20]
        beaten += sum(max(c[q] for c in columns) < last[-1] for columns in bound.values()) if len(last) == 20 else 0
        total += len(bound) if len(last) == 20 else 0
    assert beaten > 0.5 * total
