"""Text columns as flat byte arrays, and words and shingles hashed with numpy.

Arrow hands a batch of strings to a task as one run of UTF-8 bytes plus offsets. The
helpers here work on that run directly: word borders, word hashes and shingle hashes come
from array operations over the whole run, with no Python object per word.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.shipping import ship_by_value

ship_by_value(__name__)

# Most labelled rows a classifier is fitted on.
LABELLED_ROWS = 200_000

# Most bytes a join side may have to be broadcast.
BROADCAST_BYTES = 64 << 20

T = TypeVar("T")

# Bytes handled at a time inside a task. Working arrays take about 40 times this much.
SLICE_BYTES = 3_000_000

# Rows per Arrow batch sent to a task's Python worker.
BATCH_ROWS = 1000


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The ``documents`` table under ``root``, all columns or only the named ones.

    Also bounds what Python workers receive at a time to ``BATCH_ROWS`` rows, so a batch
    of very long texts fits in memory.
    """
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    table = spark.read.parquet(f"{root}/documents.parquet")
    return table.select(*columns) if columns else table


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; NULL counts as empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if len(column) == 0 or buffers[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(buffers[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` joined with ``labels`` on ``doc_id``, for fitting a classifier.

    At most ``most`` labels are used, chosen by a hash of the id, so they always fit a
    broadcast and the texts are never shuffled.
    """
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(sample), "doc_id")


def broadcast_if_small(df: DataFrame, row_bytes: Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if its rows, ``row_bytes`` each, fit the limit; else as it is.

    Joined with texts, a small side then spares their shuffle; a large one is shuffled.
    The frame is read for the check, so it should be a stored one.
    """
    total = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total <= limit else df


def kept_in_worker(name: str, make: Callable[[], T]) -> T:
    """The value ``make`` gave for ``name`` earlier in this worker process, or a new one.

    Functions shipped by value get fresh module globals in every task, while a worker
    process serves many tasks. Only for caches: a new process starts empty.
    """
    store = sys.modules.setdefault("ledgerline_worker_cache", types.ModuleType("ledgerline_worker_cache"))
    if name not in store.__dict__:
        store.__dict__[name] = make()
    return store.__dict__[name]


def column(batch: pa.RecordBatch, name: str | tuple[str, str]) -> pa.Array:
    """A column by name, or a field of a struct column by both names."""
    if isinstance(name, str):
        return batch.column(name)
    return pc.struct_field(batch.column(name[0]), name[1])


def slices(
    batches: Iterator[pa.RecordBatch], text: str | tuple[str, str], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` text bytes (a longer text comes alone)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = utf8(column(batch, text))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; the last size asked for is kept."""
    known = kept_in_worker("powers", dict)
    if size not in known:
        known.clear()
        known[size] = _new_powers(size)
    return known[size]


def _new_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    inverse = pow(base, -1, 1 << 64)
    up = np.full(size, base, np.uint64)
    down = np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct stays distinct)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of ``data``; ``range_hash`` turns two of them into a hash."""
    if data.size == 0:
        return np.zeros(1, np.uint64)
    up, _ = _powers(1 << int(data.size).bit_length())
    code = mix(np.arange(1, 257, dtype=np.uint64))
    sums = np.empty(data.size + 1, np.uint64)
    sums[0] = 0
    np.cumsum(code[data] * up[: data.size], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, end)``; equal bytes give equal hashes anywhere."""
    _, down = _powers(1 << int(sums.size - 1).bit_length())
    h = (sums[end] - sums[start]) * down[start]
    return mix(h + (end - start).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def spaced_word_bytes() -> np.ndarray:
    """Byte table of word bytes where words are parted by space, tab and line breaks."""
    table = np.ones(256, bool)
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
    return table


def alphanumeric_word_bytes() -> np.ndarray:
    """Byte table of word bytes where words are ASCII letters, digits and all non-ASCII."""
    table = np.zeros(256, bool)
    table[0x30:0x3A] = table[0x61:0x7B] = table[0x41:0x5B] = table[0x80:] = True
    return table


def word_spans(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word reaches from one text into the next."""
    inside = word_byte[data]
    before = np.zeros(data.size, bool)
    before[1:] = inside[:-1]
    after = np.zeros(data.size, bool)
    after[:-1] = inside[1:]
    borders = offsets[(offsets > 0) & (offsets < data.size)]
    before[borders] = False
    after[borders - 1] = False
    return np.nonzero(inside & ~before)[0], np.nonzero(inside & ~after)[0] + 1


def words(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)``: the lower-cased word hashes of all texts and each text's range."""
    if data.size == 0:
        return np.zeros(0, np.uint64), np.zeros(offsets.size, np.int64)
    data = lower_ascii()[data]
    start, end = word_spans(data, offsets, word_byte)
    return range_hash(prefix_sums(data), start, end), np.searchsorted(start, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, owner)`` of every run of ``size`` words; a shorter text is one shingle.

    Texts without words have none. Repeated shingles of a text are all returned.
    """
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(counts.size), counts)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    place = np.arange(hashes.size)
    left = offsets[owner + 1] - place if hashes.size else place
    total = np.zeros(hashes.size, np.uint64)
    factor = mix(np.arange(7, 7 + size, dtype=np.uint64)) | np.uint64(1)
    for i in range(size):
        term = padded[i: i + hashes.size] * factor[i]
        total += np.where(left > i, term, np.uint64(0))
    total = mix(total + np.minimum(left, size).astype(np.uint64))
    keep = (left >= size) | (place == offsets[owner] if hashes.size else left >= size)
    return total[keep], owner[keep]


def distinct_per_owner(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each owner's distinct hashes in rising order, as ``(hashes, owner)``; owners must be in order."""
    hashes = hashes.copy()
    borders = np.append(np.nonzero(np.append(True, owner[1:] != owner[:-1]))[0], owner.size).tolist() if owner.size else []
    for a, b in zip(borders[:-1], borders[1:]):
        hashes[a:b].sort()
    fresh = np.ones(hashes.size, bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], owner[fresh]
