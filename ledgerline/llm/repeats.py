"""Exact substring deduplication: remove text that also occurs anywhere else.

Suffix arrays find repeated strings of ``LENGTH`` bytes, but only texts that meet in one
array can be compared. Places that could match are therefore brought together first: every
string of that length holds one anchor, its smallest ``GRAM``-byte hash, and equal strings
have equal anchors. Surroundings of anchors that occur once cannot repeat and drop out;
equal surroundings count as one; what remains is sorted by what it must share with a match
(the anchor and a good part of the string before or after it), and each shard builds a
suffix array over its pieces by Larsson-Sadakane refinement to find the common strings.
Where too many pieces share that part for one array, they are parted by more of the string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm import ordering, suffixes, texts
from ledgerline.llm.ranking import stored

ship_by_value(__name__)

LENGTH = 400
GRAM = 32
REACH = LENGTH - GRAM
# Bytes of surroundings from which a suffix array takes no further cell.
SHARD_BYTES = 600_000
# Most pieces of a cell that are sorted in one array; larger cells are divided.
CELL_PIECES = 500
# Places of the anchor in a string that a narrow cell stands for, from the first division to the last.
WIDTHS = (185, 24, 3, 1)
# Bytes of text whose anchors are sought at a time.
SLICE_BYTES = 1_000_000


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(place, sums)``: the anchors of all texts and the prefix sums behind their hashes.

    The anchor of a string is the first of its smallest gram hashes.
    """
    sums = texts.prefix_sums(data)
    count = data.size - GRAM + 1
    starts = np.concatenate([np.arange(a, b - LENGTH + 1) for a, b in zip(offsets[:-1], offsets[1:]) if b - a >= LENGTH] or [np.zeros(0, np.int64)])
    if starts.size == 0:
        return starts, sums
    place = np.arange(count)
    low = (texts.range_hash(sums, place, place + GRAM) & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    least = np.minimum(low[starts], low[starts + REACH + 1 - width])
    return np.unique((least & np.uint64(0xFFFFFFFF)).astype(np.int64)), sums


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.slices(batches, "text", SLICE_BYTES):
        data, offsets = texts.utf8(batch.column("text"))
        place, sums = anchors(data, offsets)
        owner = np.searchsorted(offsets, place, "right") - 1
        first = np.maximum(place - REACH, offsets[owner])
        last = np.minimum(place + LENGTH, offsets[owner + 1])
        # A repeated string holds the anchor's gram and half of REACH more before or after it.
        half, grams = REACH // 2, place + GRAM
        left = texts.mix(texts.range_hash(sums, np.maximum(place - half, first), grams)).view(np.int64)
        right = texts.range_hash(sums, place, np.minimum(grams + half, last)).view(np.int64)
        cells = np.stack([left, right], 1)
        exists = np.stack([place - half >= first, grams + half <= last], 1)
        ends = np.concatenate([[0], np.cumsum(exists.sum(1))])
        # The anchor's position is part of the surroundings' identity.
        around = texts.mix(texts.range_hash(sums, first, last) + (place - first).astype(np.uint64))
        columns = {
            "key": batch.column("key").take(pa.array(owner)), "cells": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cells[exists])), "around": pa.array(around.view(np.int64)),
            "at": pa.array(place - offsets[owner]), "before": pa.array((place - first).astype(np.int32)), "after": pa.array((last - place).astype(np.int32)),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.slices(batches, "text", SLICE_BYTES):
        around, before, pieces = [], [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
            data = text.encode()
            for p in places:
                around.append(p["around"])
                before.append(p["before"])
                pieces.append(data[p["at"] - p["before"]: p["at"] + p["after"]])
        yield pa.RecordBatch.from_arrays([pa.array(around, pa.int64()), pa.array(before, pa.int32()), pa.array(pieces, pa.binary())], ["around", "before", "piece"])


def _bytes(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All pieces as one run of bytes, and where each begins and ends."""
    pieces = pieces.cast(pa.large_binary())
    offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset: pieces.offset + len(pieces) + 1]
    return np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def _divide(batches: Iterator[pa.RecordBatch], span: int, width: int) -> Iterator[pa.RecordBatch]:
    """The narrower cells of pieces: one for every ``width`` places where a string's anchor may lie.

    A piece stands for the strings with ``low`` to ``low + span - 1`` bytes before the anchor.
    Strings of one new cell share the bytes that all of them hold (``cell``). Pieces that agree
    in every byte that any of them holds (``extent``) have all these strings in common.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, texts.BATCH_ROWS):
            part = batch.slice(start, texts.BATCH_ROWS)
            data, offsets = _bytes(part.column("piece"))
            sums = texts.prefix_sums(data)
            around, lowest = np.asarray(part.column("around")), np.asarray(part.column("low"))
            anchor = offsets[:-1] + np.asarray(part.column("before"))
            for step in range(0, span, width):
                low = lowest + step
                high = np.minimum(low + min(width, span - step) - 1, REACH)
                has = (low <= REACH) & (anchor - low >= offsets[:-1]) & (anchor + LENGTH - high <= offsets[1:]) & (np.diff(offsets) >= LENGTH)
                place, least, most = anchor[has], low[has], high[has]
                first = np.maximum(place - most, offsets[:-1][has])
                last = np.minimum(place + LENGTH - least, offsets[1:][has])
                inner = texts.range_hash(sums, place - least, place + LENGTH - most)
                outer = texts.range_hash(sums, first, last) + (place - first).astype(np.uint64)
                hashes = [texts.mix(h + least.astype(np.uint64)).view(np.int64) for h in (inner, texts.mix(outer))]
                numbers = [n.astype(np.int32) for n in (least, first - place, last - place)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (around[has], *hashes, *numbers)], ["around", "cell", "extent", "low", "first", "last"])


def repeated_starts(data: np.ndarray, starts: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Which of ``starts`` begin a ``LENGTH``-byte string that also begins at another one.

    Only strings with as many bytes ``before`` their anchor are compared. Equal strings have
    equal anchors, and this keeps a string from being found twice at one place.
    """
    # Refinement starts from hashes of 64 bytes, so the array orders suffixes by those.
    place = np.arange(data.size)
    blocks = texts.range_hash(texts.prefix_sums(data), place, np.minimum(place + 64, data.size))
    _, group = suffixes.suffix_array(blocks, 256, width=64)
    # Equal in the first 256 bytes and in the last 256 means equal in all 400.
    string = (group[starts] * data.size + group[starts + LENGTH - 256]) * LENGTH + before
    _, which, times = np.unique(string, return_inverse=True, return_counts=True)
    return times[which] > 1


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of every piece, relative to its anchor; rows arrive sorted by cell."""
    def stretches(table: pa.Table) -> pa.RecordBatch:
        data, offsets = _bytes(table["piece"].combine_chunks())
        room = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
        owner = np.repeat(np.arange(room.size), room)
        inside = np.arange(owner.size) - np.repeat(np.cumsum(room) - room, room)
        first = np.asarray(table["first"]).astype(np.int64)
        hit = repeated_starts(data, offsets[owner] + inside, -first[owner] - inside) if owner.size else np.zeros(0, bool)
        owner, inside = owner[hit], inside[hit]
        opens = np.append(True, (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1] + 1))[: owner.size]
        closes = np.append(opens[1:], True)[: owner.size]
        who = owner[opens]
        ends = [(inside[opens] + first[who]).astype(np.int32), (inside[closes] + LENGTH + first[who]).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(np.asarray(table["around"])[who]), *map(pa.array, ends)], ["around", "first", "last"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        # Cells are kept whole: only cut where the cell changes.
        cell = np.asarray(batch.column("cell"))
        cut = int(np.searchsorted(cell, cell[-1]))
        if held and cell[0] != held[-1].column("cell")[-1].as_py() and size >= SHARD_BYTES:
            yield stretches(pa.Table.from_batches(held))
            held, size = [], 0
        if cut:
            held.append(batch.slice(0, cut))
            size += held[-1].nbytes
            if size >= SHARD_BYTES:
                yield stretches(pa.Table.from_batches(held))
                held, size = [], 0
        held.append(batch.slice(cut))
        size += held[-1].nbytes
    if held:
        yield stretches(pa.Table.from_batches(held))


def _repeats_among(pieces: DataFrame) -> DataFrame:
    """``around``, ``first`` and ``last``: what the stored ``pieces`` have in common.

    A cell with too many pieces for one array is divided by more and more of the string that
    its pieces must share, in the end by the whole string, so no group has to fit in a task.
    """
    found = []
    undivided, span = pieces.withColumn("low", F.lit(0)), REACH + 1
    for width in WIDTHS:
        cells = stored(
            undivided.mapInArrow(
                partial(_divide, span=span, width=width), "around bigint, cell bigint, extent bigint, low int, first int, last int"
            ),
            "narrow-cells",
        )
        kinds = cells.groupBy("cell", "extent").agg(
            F.count("*").alias("n"), F.min(F.struct("around", "low", "first", "last")).alias("sample")
        )
        kinds = stored(kinds, "cell-extents")
        found.append(cells.join(kinds.where("n > 1").select("cell", "extent"), ["cell", "extent"]).select("around", "first", "last"))
        mixed = kinds.groupBy("cell").agg(F.count("*").alias("kinds")).where("kinds > 1")
        apart = stored(kinds.join(mixed, "cell").select("cell", "kinds", "sample.*"), "unlike-extents")
        few = apart.where(F.col("kinds") <= CELL_PIECES).join(pieces, "around").select(
            "cell", "around", "first", F.substring("piece", F.col("before") + F.col("first") + 1, F.col("last") - F.col("first")).alias("piece")
        )
        # Sorting takes long for few bytes, so the arrays are spread over all partitions.
        spread = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        found.append(few.repartition(spread, "cell").sortWithinPartitions("cell").mapInArrow(_match, "around bigint, first int, last int"))
        undivided, span = apart.where(F.col("kinds") > CELL_PIECES).select("around", "low").join(pieces, "around"), width
        if apart.where(F.col("kinds") > CELL_PIECES).isEmpty():
            break
    return reduce(DataFrame.union, found)


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[{"first": a, "last": b} for a, b in _merged(found)] for found in batch.column("spans").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spans, batch.schema.field("spans").type)], ["key", "spans"])


def repeated_stretches(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``: the repeated byte ranges of documents that have any.

    Ranges ``(first, last)`` are in order and apart from each other. ``key`` is
    ``ordering.document_key``. Rows repeating id and text count as two places.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(ordering.document_key(id_column, text).alias("key"), body.alias("text"))
    key = rows.schema["key"].dataType.simpleString()
    places = stored(rows.mapInArrow(_anchor_rows, f"key {key}, cells array<bigint>, around bigint, at bigint, before int, after int"), "anchors")

    kinds = places.groupBy("around").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at", "before", "after")).alias("sample"), F.first("cells").alias("cells")
    )
    kinds = stored(kinds, "surroundings")
    sample = F.col("sample")
    whole = kinds.where((F.col("n") > 1) & (sample["before"] + sample["after"] >= LENGTH)).select(
        "around", (-sample["before"]).alias("first"), sample["after"].alias("last")
    )
    celled = kinds.select("around", "sample", F.explode("cells").alias("cell"))
    mixed = celled.groupBy("cell").agg(F.count("*").alias("kinds")).where("kinds > 1").select("cell")
    wanted = celled.join(mixed, "cell").groupBy(sample["key"].alias("key")).agg(
        F.collect_set(F.struct("around", "sample.at", "sample.before", "sample.after")).alias("places")
    )
    wanted = texts.broadcast_if_small(stored(wanted, "wanted-places"), 60 + 32 * F.size("places"))
    pieces = rows.join(wanted, "key").select("text", "places").mapInArrow(_cut_out, "around bigint, before int, piece binary")
    # Rows repeating id and text repeat their pieces too, which is right: all their strings occur twice.
    partly = _repeats_among(stored(pieces, "pieces"))
    stretches = whole.union(partly).groupBy("around").agg(F.collect_set(F.struct("first", "last")).alias("stretches"))
    spans = F.transform("stretches", lambda s: F.struct((F.col("at") + s["first"]).alias("first"), (F.col("at") + s["last"]).alias("last")))
    found = places.select("around", "key", "at").join(stretches, "around").select("key", F.explode(spans).alias("span"))
    spans = found.groupBy("key").agg(F.collect_set("span").alias("spans"))
    return stored(spans.mapInArrow(_merge_spans, spans.schema), "repeated-stretches")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: tuple[list, ...] = ([], [], [], [])
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data = (text or "").encode()
            at, kept, cuts = 0, [], [(s["first"], s["last"]) for s in spans or []]
            for first, last in cuts:
                kept.append(data[at:first])
                at = last
            kept.append(data[at:])
            for column, value in zip(columns, (len(data), sum(b - a for a, b in cuts), len(cuts), b"".join(kept))):
                column.append(value)
        numbers = [pa.array(c, pa.int64()) for c in columns[:3]]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *numbers, pa.array(columns[3], pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the bytes covered by a repeated string of ``LENGTH`` bytes.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept`` (the remaining UTF-8 bytes; a cut may fall inside a character).
    Strings never cross documents and are judged on the input. NULL counts as empty.
    """
    found = repeated_stretches(docs, id_column=id_column, text=text)
    rows = docs.select(ordering.document_key(id_column, text).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    joined = rows.join(texts.broadcast_if_small(found, 60 + 24 * F.size("spans")), "key", "left").select(F.col("key.id").alias("id"), "text", "spans")
    return joined.mapInArrow(_without, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document also occurs elsewhere, and what remains?"""
    cleaned = without_repeats(texts.documents(spark, root, "doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
