"""Removed repeats against a search of all 400-byte strings."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq

from ledgerline.llm import repeats, suffixes


def brute(docs, size=repeats.LENGTH):
    bodies = [(t or "").encode() for _, t in docs]
    seen = {}
    for body in bodies:
        for i in range(len(body) - size + 1):
            h = hash(body[i: i + size])
            seen[h] = seen.get(h, 0) + 1
    out = []
    for (doc_id, _), body in zip(docs, bodies):
        gone = np.zeros(len(body) + 1, bool)
        last = -1
        for i in range(len(body) - size + 1):
            if seen[hash(body[i: i + size])] > 1:
                gone[max(i, last): i + size] = True
                last = i + size
        gone = gone[:-1]
        kept = np.frombuffer(body, np.uint8)[~gone].tobytes()
        runs = int((gone & ~np.append(False, gone[:-1])[: gone.size]).sum())
        out.append((doc_id, len(body), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def result(spark, docs):
    rows = repeats.without_repeats(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(bytes(r.kept)).hexdigest()) for r in rows), key=repr)


def test_document_table(spark, dataset):
    root, _ = dataset
    docs = pq.read_table(os.path.join(root, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    got = sorted((tuple(r) for r in repeats.document_repeats(spark, root).collect()), key=repr)
    assert got == brute([(d["doc_id"], d["text"]) for d in docs])


def test_planted_repeats(spark):
    # Random texts with passages of lengths around the limit copied between them.
    rng = random.Random(11)
    make = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [make(n) for n in (340, 345, 350, 355, 500, 900)]
    docs = [(i, make(rng.randrange(900)) + rng.choice(passages) + make(rng.randrange(900)) + rng.choice(passages)) for i in range(40)]
    docs += [(50, "ab" * 600), (51, "x" * 400), (52, "x" * 399), (53, "y" * 401), (54, None), (55, ""), (55, ""), (None, passages[5]), (56, docs[0][1]), (57, make(700)), (57, make(700))]
    docs += [(58, docs[-1][1]), (57, docs[-1][1])]
    assert result(spark, docs) == brute(docs)
    assert result(spark, []) == []


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 3, 500)
    order, _ = suffixes.suffix_array(symbols, 500)
    listed = symbols.tolist()
    assert order.tolist() == sorted(range(500), key=lambda i: listed[i:])


def test_passage_in_many_surroundings(spark, monkeypatch):
    # One passage in ever different random surroundings makes cells that are too large for one array.
    monkeypatch.setattr(repeats, "CELL_PIECES", 3)
    rng = random.Random(5)
    make = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passages = [make(n) for n in (398, 401, 430, 700)]
    docs = [(i, make(rng.randrange(300, 500)) + passages[i % 4][: rng.randrange(390, 700)] + make(rng.randrange(500))) for i in range(60)]
    assert result(spark, docs) == brute(docs)
