"""Benchmark matches against a brute-force search over word lists."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerline.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window=10):
    patterns = []
    for name, text in items:
        w = split(text)
        size = min(window, len(w))
        patterns += [(name, tuple(w[i: i + size])) for i in range(len(w) - size + 1) if size]
    by_length = {}
    for name, p in patterns:
        by_length.setdefault(len(p), {}).setdefault(p, set()).add(str(name))
    out = []
    for doc_id, text in docs:
        w = split(text)
        hit, names = set(), set()
        for size, table in by_length.items():
            for i in range(len(w) - size + 1):
                found = table.get(tuple(w[i: i + size]))
                if found:
                    names |= found
                    hit |= set(range(i, i + size))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(names), digest, bool(hit)))
    return sorted(out, key=repr)


# Made-up passages and documents for these tests.
ITEMS = [
    (1, "one two three four five six seven eight nine ten eleven twelve"), (2, "Short item"), (3, None), (4, ""), (5, "..."),
    (10, "two three four five six seven eight nine ten eleven"), (11, "Ünï cödé 42"),
]
DOCS = [
    (1, "Zero ONE, two three four five six seven eight nine ten eleven twelve. End"), (2, None), (3, ""), (4, " \n "),
    (5, "a short-item; short item short"), (5, "a short-item; short item short"), (6, "one two three four five six seven eight nine"),
    (7, "x ünï CÖDÉ 42 ünï cödé 42"), (None, "short item"), (8, "word " * 3000 + "short item " * 50),
    (9, "ten eleven"), (10, "one two three four five six seven eight nine ten"),
]


def result(spark, docs, items):
    d = spark.createDataFrame(docs, "doc_id bigint, text string")
    b = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.benchmark_matches(d, b)
    out = []
    for r in found.collect():
        digest = hashlib.sha256(",".join(r["items"]).encode()).hexdigest()
        out.append((r.row.doc_id, r.n_words, len(r.hit_words), len(r["items"]), digest, bool(r.hit_words)))
    return sorted(out, key=repr)


def test_matches_brute_force(spark):
    assert result(spark, DOCS, ITEMS) == brute(DOCS, ITEMS)


def test_benchmark_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 20)
    assert result(spark, DOCS, ITEMS) == brute(DOCS, ITEMS)


def test_empty_tables(spark):
    assert result(spark, [], ITEMS) == []
    assert result(spark, DOCS, []) == brute(DOCS, [])


def test_clean_documents_stay_with_all_columns(spark):
    docs = spark.createDataFrame([(1, "short item", "x", 3), (2, "clean", None, 4)], "doc_id int, text string, items string, n_words int")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    kept = decontamination.without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(2, "clean", None, 4)]


def test_document_table(spark, dataset):
    root, _ = dataset
    got = sorted((tuple(r) for r in decontamination.document_leaks(spark, root).collect()), key=repr)
    docs = pq.read_table(os.path.join(root, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    items = pq.read_table(os.path.join(root, "benchmark.parquet")).to_pylist()
    assert got == brute([(d["doc_id"], d["text"]) for d in docs], [(i["item_id"], i["text"]) for i in items])


def test_memory_does_not_grow_with_the_texts_received_at_a_time():
    # Invented texts: 6 MB of benchmark words in one batch.
    item = " ".join(f"word{i % 700}" for i in range(2000))
    passages = decontamination.Passages([("a", item)], 10)
    rows = [{"doc_id": i, "text": " ".join(f"word{(i * j) % 700}" for j in range(1500))} for i in range(500)]
    batch = pa.RecordBatch.from_pydict({
        "row": pa.array(rows), "n_words": pa.array([0] * 500), "hit_words": pa.array([[]] * 500, pa.list_(pa.int32())),
        "items": pa.array([[]] * 500, pa.list_(pa.string())),
    })
    tracemalloc.start()
    try:
        found = sum(part.num_rows for part in decontamination._add_matches(iter([batch]), passages, "text"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 500
    assert peak < 120_000_000
