"""Transducer ids against the SentencePiece library, and round trips."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerline.llm import sentencepieces

ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "x\n y", "\n", "🙂ñ中𝄞 ", "a" * 5000, " " * 300 + "b", "ﬁ ①", "<s> </s> <0x41>",
    "  two   three\t\t x", "tttttheeee" * 30, "a",
]


def test_odd_texts_match_library_and_come_back(spark):
    library = SentencePieceProcessor(model_file=sentencepieces.default_model())
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id bigint, text string, row string")
    encoded = sentencepieces.encode(docs)
    rows = sorted(sentencepieces.decode(encoded, into="back").collect())
    assert [r.piece_ids for r in rows] == [library.encode(t or "") for t in ODD]
    assert [r.back for r in rows] == [t or "" for t in ODD]
    assert {r.row for r in rows} == {"kept"}
    assert sentencepieces.encode(docs.limit(0)).collect() == []


def test_document_table(spark, dataset):
    root, _ = dataset
    library = SentencePieceProcessor(model_file=sentencepieces.default_model())
    rows = {r.doc_id: r for r in sentencepieces.document_pieces(spark, root).collect()}
    docs = pq.read_table(os.path.join(root, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    assert len(rows) == len(docs)
    ids = [(d["doc_id"], library.encode(d["text"] or "")) for d in docs]
    expected = spark.createDataFrame(ids, "doc_id bigint, ids array<int>").select("doc_id", F.size("ids"), F.xxhash64("ids"))
    for doc_id, size, digest in expected.collect():
        r = rows[doc_id]
        assert (r.n_pieces, r.ids_hash, r.restored) == (size, digest, True)
