"""Edits, likeness and tree properties of document fingerprints."""

from __future__ import annotations

import hashlib
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline.llm import fingerprints


def test_document_table(spark, dataset):
    root, _ = dataset
    rows = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, root).collect()}
    docs = pq.read_table(os.path.join(root, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    docs = sorted((d["doc_id"], d["text"] or "") for d in docs)
    assert len(rows) == len(docs)
    by_text, close = {}, 0
    for (doc_id, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        r = rows[doc_id]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert by_text.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        close += r.near_edited > 0.5
    assert len(set(by_text.values())) == len(by_text)
    assert close > 0.95 * len(docs)


def test_odd_rows(spark):
    data = [(3, None), (3, ""), (1, "abcdefgh"), (1, "abcdefgh"), (None, "zz\n\nyy"), (2, "🙂🙂🙂🙂"), (2, "other text")]
    docs = spark.createDataFrame([(*d, "x") for d in data], "doc_id bigint, text string, fingerprint string")
    got = fingerprints.edited_fingerprints(docs).collect()
    assert len(got) == len(data)
    edited = {r.edited_text for r in got if r.doc_id == 1}
    assert len(edited) == 1 and edited <= {"abcdef🙂🙂", "abcdefot"}
    single = fingerprints.edited_fingerprints(docs.where("doc_id is null")).collect()
    assert [r.edited_text for r in single] == ["zz\n\nyz"]
    assert fingerprints.edited_fingerprints(docs.where("doc_id = 9")).collect() == []


def test_branches_locate_edits(spark):
    a = "title\nfirst paragraph\n\nsecond section\nits end"
    b = "title\nfirst paragraph, edited\n\nsecond section\nits end\nmore"
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b")
    ).select(fingerprints.changed_paragraphs(F.col("a"), F.col("b")), fingerprints.changed_paragraphs(F.col("a"), F.col("a"))).first()
    assert row[0] == ["0:1", "1:2"] and row[1] == []
