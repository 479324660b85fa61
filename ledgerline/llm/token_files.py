"""Token ids in Parquet files that can be read selectively.

One row per document, in ascending id order over all files: the id, its token ids as a
list column, and small columns that place it in the token stream. Readers fetch only the
columns and, through the page indexes, only the pages they need: a loader can plan its
reads from ``n_tokens`` and ``offset`` without touching a token.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm import texts
from ledgerline.llm.pieces import PieceEncoder, letter_run_starts
from ledgerline.session import scratch_path

ship_by_value(__name__)

# Row groups of 64 MB keep a reader's memory small; pages of 256 KB make the page index
# precise. Version 2 pages delta-encode ids and offsets; token ids get a dictionary.
FILE_LAYOUT = {
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
}


def word_encoder(tokenizer_file: str) -> PieceEncoder:
    """Byte-level BPE through the tokenizer library, asked once per distinct word."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(words: list[str]) -> Iterator[list[int]]:
        for i in range(0, len(words), 10_000):
            for e in tokenizer.encode_batch_fast(words[i: i + 10_000], add_special_tokens=False):
                yield e.ids

    return PieceEncoder(encode, letter_run_starts)


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(
    docs: DataFrame, path: str, *, id_column: str = "doc_id", text: str = "text", tokenizer_file: str | None = None, end_id: int = 2
) -> None:
    """Encode every text, append ``end_id``, and write the token files to the new folder ``path``.

    Files and rows follow ascending id (NULL first; equal ids by text), NULL texts count as
    empty, repeated rows are all written. Texts are shuffled once, before encoding. Each row
    has ``n_tokens`` with the end id, ``file`` (files count up in id order) and ``offset``
    (ids before it in its file).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = tokenizer_file or default_tokenizer()
        encoder = texts.kept_in_worker(f"token encoder {source}", lambda: word_encoder(source))
        file = TaskContext.get().partitionId()
        offset = 0
        for batch in texts.slices(batches, "text"):
            ids, counts = encoder(*texts.utf8(batch.column("text")))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            ends = np.cumsum(counts)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(counts.size, file), pa.int32()), pa.array(offset + ends - counts), pa.array(counts), lists],
                ["id", "file", "offset", "n_tokens", "token_ids"],
            )
            offset += int(ends[-1])

    kind = docs.schema[id_column].dataType.simpleString()
    ordered = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    encoded = ordered.mapInArrow(encode, f"id {kind}, file int, offset bigint, n_tokens bigint, token_ids array<int>")
    encoded.withColumnRenamed("id", id_column).write.options(**FILE_LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The token files with ``start``: how many ids all earlier documents have together."""
    rows = spark.read.parquet(path)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    starts = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "file").withColumn("start", F.col("before") + F.col("offset")).drop("before", "file", "offset")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("token_ids")
        ends = np.cumsum(np.asarray(lists.value_lengths())) * 4
        data = np.ascontiguousarray(np.asarray(lists.flatten()), "<u4").tobytes()
        sums = [zlib.crc32(data[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        kept = [c for c in batch.schema.names if c != "token_ids"]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(sums, pa.int64())], [*kept, "ids_crc32"])


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, read back: where each starts, its length and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(texts.documents(spark, root, "doc_id", "text"), path)
    rows = read_token_files(spark, path).select("doc_id", "start", "n_tokens", "token_ids")
    return rows.mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
