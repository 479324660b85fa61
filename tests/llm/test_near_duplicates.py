"""Groups of near-duplicate texts against a comparison of all pairs."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow.parquet as pq

from ledgerline.llm import near_duplicates
from tests.llm.test_similarity import brute, edited_copies


def expected(docs):
    return sorted(((*row, row[0] == row[2]) for row in brute(docs, near_duplicates.WORDS)), key=repr)


def result(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    return sorted((tuple(r) for r in near_duplicates.near_duplicates(frame).collect()), key=repr)


def test_document_table(spark, dataset):
    root, _ = dataset
    docs = pq.read_table(os.path.join(root, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    got = sorted((tuple(r) for r in near_duplicates.document_duplicates(spark, root).collect()), key=repr)
    assert got == expected([(d["doc_id"], d["text"]) for d in docs])


def test_edited_copies_near_the_limit(spark):
    docs = edited_copies(5)
    assert result(spark, docs) == expected(docs)


def test_large_group_and_a_text_linked_with_one_member(spark, monkeypatch):
    # Invented texts: one group far wider than the compared neighbourhood, and texts at its edge.
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 4)
    rng = random.Random(8)
    base = [f"w{rng.randrange(5000)}" for _ in range(200)]
    docs = []
    for i in range(150):
        copy = list(base)
        for _ in range(2):
            copy[rng.randrange(200)] = f"x{i}"
        docs.append((i + 10, " ".join(copy)))
    edge = docs[7][1].split()
    for i in range(12):
        edge[i * 15] = "edge"
        docs.append((1000 + i, " ".join(edge)))
    assert result(spark, docs) == expected(docs)


def test_few_pairs_of_a_loosely_alike_family_are_read_in_full(spark, monkeypatch):
    # Invented texts: all share one passage but differ in a third of their shingles, except for two close copies.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(300)]
    docs = []
    for i in range(120):
        copy = list(base)
        for place in rng.sample(range(0, 300, 5), 14):
            copy[place] = f"x{i}"
        docs.append((i, " ".join(copy)))
    docs.append((500, docs[40][1] + " end"))
    compared = []
    confirmed = near_duplicates.confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    assert result(spark, docs) == expected(docs)
    assert sum(compared) < 3 * len(docs)


def test_bitmaps_never_rule_out_a_link():
    rng = np.random.default_rng(2)
    order = near_duplicates.Order.__new__(near_duplicates.Order)
    for n in (1, 4, 50, 3000):
        # Exactly at the limit: 8 shared shingles for one on each side.
        shared, own = (np.unique(rng.integers(0, 2**63, k).astype(np.uint64)) for k in (8 * n, 2 * n))
        sets = np.concatenate([shared, own[:n], shared, own[n:]])
        ends = np.array([0, 9 * n, 18 * n])
        order.size = np.diff(ends)
        order.marks = near_duplicates.marks(sets, ends).view(np.uint64)
        order.sketch = np.zeros((2, 5), np.uint32)
        assert order.possible(np.array([0]), np.array([1]))[0].size == 1


def test_empty_table(spark):
    assert result(spark, []) == []


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    shared, own = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (8000, 2000))
    sets = [np.sort(np.append(shared, own[:1000])), np.sort(np.append(shared, own[1000:]))]
    values = near_duplicates.signatures(np.concatenate(sets), np.array([0, 9000, 18000]))
    assert 0.7 < (values[0] == values[1]).mean() < 0.9
