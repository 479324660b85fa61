"""Token files against the tokenizer applied to whole texts."""

from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from ledgerline.llm import token_files


def expected(docs):
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    start, out = 0, []
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_document_table(spark, dataset):
    root, _ = dataset
    got = sorted(tuple(r) for r in token_files.document_tokens(spark, root).collect())
    docs = pq.read_table(os.path.join(root, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    assert got == expected(sorted(((d["doc_id"], d["text"]) for d in docs), key=lambda d: d[0]))


def test_round_trip_of_odd_texts(spark):
    odd = [
        None, "", " ", "  ", " a", "a ", "a  b", "a   b \n c", "\n x", "x  y", "a\tb\t c", "it's we'll 12,5 🙂 ñandú", "a<|endoftext|> b",
        "one two\r\n three", "word " * 40_000,
    ]
    data = [(i // 2, t) for i, t in enumerate(odd)] + [(None, "no id"), (1, " ")]
    docs = spark.createDataFrame([(*d, 5) for d in data], "doc_id bigint, text string, n_tokens int")
    path = tempfile.mkdtemp() + "/tokens"
    token_files.write_token_files(docs, path)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    ordered = sorted(data, key=lambda d: (d[0] is not None, d[0] or 0, d[1] is not None, (d[1] or "").encode()))
    assert [(r.doc_id, r.start, r.n_tokens, zlib.crc32(np.array(r.token_ids, "<u4").tobytes())) for r in rows] == expected(ordered)
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    assert [tokenizer.decode(r.token_ids[:-1], skip_special_tokens=False) for r in rows] == [t or "" for _, t in ordered]


def test_selective_reads_and_encodings(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat(concat('w', id), 20) as text")
    path = tempfile.mkdtemp() + "/tokens"
    token_files.write_token_files(docs, path)
    file = next(f for f in sorted(os.listdir(path)) if f.endswith(".parquet"))
    group = pq.ParquetFile(os.path.join(path, file)).metadata.row_group(0)
    columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
    assert all(c.has_offset_index for c in columns.values())
    assert "RLE_DICTIONARY" in columns["token_ids"].encodings or "DELTA_BINARY_PACKED" in columns["token_ids"].encodings


def test_empty_table(spark):
    path = tempfile.mkdtemp() + "/tokens"
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), path)
    assert token_files.read_token_files(spark, path).collect() == []
