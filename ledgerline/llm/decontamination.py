"""Benchmark decontamination: find benchmark passages that documents repeat word for word.

The words of each shard of documents (the texts a task holds at a time) form a suffix
array. Every suffix of every benchmark item is looked up in it by binary search, which
gives all places where the item's words occur verbatim. Words that no benchmark item uses
cannot be part of a match, so only runs of benchmark words enter the suffix array.

The benchmark reaches the tasks in blocks of bounded size, one pass over the documents
per block; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm import suffixes, texts

ship_by_value(__name__)

# Benchmark characters sent to tasks at a time.
BLOCK_CHARS = 8_000_000
# Text bytes searched at a time; the working arrays take up to a hundred times as much.
SLICE_BYTES = 1_000_000


class Passages:
    """One block of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        data, offsets = texts.utf8(pa.array([t for _, t in items], pa.string()))
        hashes, ranges = texts.words(data, offsets, texts.alphanumeric_word_bytes())
        self.names = [name for name, _ in items]
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        counts = np.diff(ranges)
        owner = np.repeat(np.arange(counts.size), counts)
        place = np.arange(hashes.size)
        size = np.minimum(counts, window)[owner] if hashes.size else counts[:0]
        full = place + size <= ranges[owner + 1] if hashes.size else np.zeros(0, bool)
        start, self.size, self.owner = place[full], size[full], owner[full]
        padded = np.concatenate([codes, np.zeros(window, codes.dtype)])
        self.rows = padded[start[:, None] + np.arange(window)] if start.size else np.zeros((0, window), np.int64)
        self.shortest = int(self.size.min()) if start.size else 0

    def find(self, hashes: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(hit, document, item)``: per word whether a passage covers it, and who matches what."""
        hit = np.zeros(hashes.size, bool)
        none = np.zeros(0, np.int64)
        if hashes.size == 0 or self.shortest == 0:
            return hit, none, none
        code = np.searchsorted(self.vocabulary, hashes)
        code[code == self.vocabulary.size] = 0
        known = self.vocabulary[code] == hashes
        # Runs of known words inside one text, at least as long as the shortest passage.
        document = np.repeat(np.arange(ranges.size - 1), np.diff(ranges))
        opens = known.copy()
        opens[1:] &= ~known[:-1] | (document[1:] != document[:-1])
        run = np.cumsum(opens) - 1
        long_enough = np.bincount(run[known], minlength=1) >= self.shortest
        kept = np.nonzero(known & long_enough[np.maximum(run, 0)])[0]
        if kept.size == 0:
            return hit, none, none
        # One break symbol (0) before each run keeps matches inside it.
        first = np.ones(kept.size, bool)
        first[1:] = run[kept[1:]] != run[kept[:-1]]
        slot = np.arange(kept.size) + np.cumsum(first)
        symbols = np.zeros(slot[-1] + 1, np.int64)
        symbols[slot] = code[kept] + 1
        back = np.zeros(symbols.size, np.int64)
        back[slot] = kept
        order, _ = suffixes.suffix_array(symbols, self.rows.shape[1])
        low, high = suffixes.search(symbols, order, self.rows + 1, self.size)
        found = high - low
        which = np.repeat(np.arange(found.size), found)
        if which.size == 0:
            return hit, none, none
        step = np.arange(which.size) - np.repeat(np.cumsum(found) - found, found)
        place = back[order[low[which] + step]]
        cover = np.zeros(hashes.size + 1, np.int64)
        np.add.at(cover, place, 1)
        np.add.at(cover, place + self.size[which], -1)
        pairs = np.unique(document[place] * len(self.names) + self.owner[which])
        return np.cumsum(cover[:-1]) > 0, pairs // len(self.names), pairs % len(self.names)


def passage_blocks(benchmark: DataFrame, item: str, text: str, window: int) -> Iterator[Passages]:
    """The benchmark in blocks of bounded text size; NULL texts have no words."""
    rows: list[tuple[str, str]] = []
    size = 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        rows.append((row[0] or "", row[1] or ""))
        size += len(rows[-1][1])
        if size >= BLOCK_CHARS:
            yield Passages(rows, window)
            rows, size = [], 0
    yield Passages(rows, window)


def _split(hits: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(hits, kind))


def _add_matches(batches: Iterator[pa.RecordBatch], passages: Passages, text: str) -> Iterator[pa.RecordBatch]:
    """The batches with the matches of one block added to those found earlier."""
    word_byte = texts.alphanumeric_word_bytes()
    for batch in texts.slices(batches, ("row", text), SLICE_BYTES):
        hashes, ranges = texts.words(*texts.utf8(texts.column(batch, ("row", text))), word_byte)
        hit, who, what = passages.find(hashes, ranges)
        rows = batch.num_rows
        owner = np.repeat(np.arange(rows), np.diff(ranges))
        earlier = batch.column("hit_words")
        if len(earlier.flatten()):
            counts = np.asarray(earlier.value_lengths())
            hit[np.asarray(earlier.flatten()) + ranges[np.repeat(np.arange(rows), counts)]] = True
        place = np.nonzero(hit)[0]
        names: list[set[str]] = [set(x) for x in batch.column("items").to_pylist()]
        for d, i in zip(who.tolist(), what.tolist()):
            names[d].add(passages.names[i])
        columns = {c: batch.column(c) for c in batch.schema.names}
        columns["n_words"] = pa.array(np.diff(ranges), pa.int64())
        columns["hit_words"] = _split(place - ranges[owner[place]], np.bincount(owner[place], minlength=rows), pa.int32())
        columns["items"] = pa.array([sorted(x) for x in names], pa.list_(pa.string()))
        yield pa.RecordBatch.from_pydict(columns)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 10
) -> DataFrame:
    """Verbatim benchmark passages in every document.

    Returns one row per input row: ``row`` (a struct of all its columns), ``n_words``,
    ``hit_words`` (places of the words inside any passage, ascending) and ``items`` (names
    of the items with a passage here, sorted as text, each once).

    A passage is ``window`` consecutive words of an item, or the whole item if it has
    fewer. Words are runs of ASCII letters, digits and non-ASCII characters, compared
    with A-Z lower-cased. NULL and empty texts have no words and match nothing; repeated
    rows each get their own result; an empty benchmark gives no hits.
    """
    state = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<int>").alias("hit_words"),
        F.array().cast("array<string>").alias("items"),
    )
    sc = docs.sparkSession.sparkContext
    for passages in passage_blocks(benchmark, item, item_text, window):
        shared = sc.broadcast(passages)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            return _add_matches(batches, shared.value, text)

        state = state.mapInArrow(search, state.schema)
    return state


def without_benchmark(docs: DataFrame, benchmark: DataFrame, *, window: int = 10) -> DataFrame:
    """The documents that repeat no benchmark passage, with all their columns."""
    return benchmark_matches(docs, benchmark, window=window).where(F.size("hit_words") == 0).select("row.*")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How far does each document repeat the benchmark? One row per document."""
    found = benchmark_matches(texts.documents(spark, root, "doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
