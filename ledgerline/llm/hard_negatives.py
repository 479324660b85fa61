"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Every positive of an anchor sets an upper limit for its negatives. An anchor's limits cut
the scores into disjoint slots. Each task keeps only its best rows of every slot, so what
is shuffled does not depend on how many rows fall into a slot. A window reaches from its
positive's limit downwards and is therefore answered by the slots from that limit on, best
first; overlapping windows share the same slots.

Anchors are a chosen set of queries. They are taken in blocks of bounded size, each
compared with all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm.ranking import Best, best_rows, stored

ship_by_value(__name__)

# Most anchors, and most components of anchors, that tasks hold at a time.
ANCHORS = 4096
COMPONENTS = 1 << 20
# Rows scored at a time inside a task.
ROWS = 1024
# Components are compared as whole multiples of 1 / SCALE.
SCALE = 256


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components as whole multiples of ``1 / SCALE``, rounded down; Python integers where floats are inexact."""
    scaled = np.floor(vectors * float(SCALE))
    if scaled.size and np.abs(scaled).max() >= 2.0**52:
        return np.array([int(x) for x in scaled.ravel()], object).reshape(scaled.shape)
    return scaled


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    if a.dtype != object and b.dtype != object:
        if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0**50:
            return (a @ b.T).astype(np.int64)
        a, b = a.astype(np.int64), b.astype(np.int64)
    return a.astype(object) @ b.astype(object).T


@dataclass
class Anchors:
    """Some anchors of one vector length, with the scores of their positives once known."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray | None = None


def _rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the usable rows, ascending by id, a bounded number at a time."""
    for batch in batches:
        vectors = batch.column("vector")
        batch = batch.filter(pa.array(np.asarray(vectors.value_lengths().fill_null(-1)) == length))
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
            ids, labels = np.asarray(part.column("id")), np.asarray(part.column("label"))
            good = np.nonzero(np.isfinite(values).all(1))[0]
            good = good[np.argsort(ids[good], kind="stable")]
            if good.size:
                yield ids[good], labels[good], whole_numbers(values[good])


def _positives(anchors: Anchors, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    best = Best(most)
    for ids, labels, vectors in _rows(batches, anchors.vectors.shape[1]):
        same = (anchors.labels[:, None] == labels) & (anchors.ids[:, None] != ids)
        best.add(inner_products(anchors.vectors, vectors), same, ids)
    anchor, score, row = best.found
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (anchor, score, row)], ["anchor", "score", "id"])


def _negatives(anchors: Anchors, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slots = [Best(most) for _ in range(anchors.limits.shape[1] - 1)]
    for ids, labels, vectors in _rows(batches, anchors.vectors.shape[1]):
        scores = inner_products(anchors.vectors, vectors)
        other = anchors.labels[:, None] != labels
        for slot, best in enumerate(slots):
            upper, lower = anchors.limits[:, slot, None], anchors.limits[:, slot + 1, None]
            best.add(scores, other & (scores <= upper) & (scores > lower), ids)
    for slot, best in enumerate(slots):
        anchor, score, row = best.found
        columns = [pa.array(x, pa.int64()) for x in (anchor, np.full(anchor.size, slot), score, row)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "slot", "score", "id"])


def anchor_blocks(rows: DataFrame) -> Iterator[Anchors]:
    """The usable anchors among ``rows`` in blocks of bounded size, each of one vector length."""
    waiting: dict[int, list] = {}

    def block(found: list) -> Anchors:
        ids, labels, vectors = zip(*found)
        return Anchors(np.array(ids, np.int64), np.array(labels), whole_numbers(np.array(vectors, np.float64)))

    for row in rows.toLocalIterator():
        if all(x is not None and np.isfinite(x) for x in row.vector):
            found = waiting.setdefault(len(row.vector), [])
            found.append((row.id, row.label, row.vector))
            if len(found) >= ANCHORS or len(found) * len(row.vector) >= COMPONENTS:
                yield block(waiting.pop(len(row.vector)))
    yield from map(block, waiting.values())


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """The closest rows of another label below each of an anchor's closest rows of its own label.

    Scores are integer inner products of the vectors' components in steps of ``1 / SCALE``;
    equal scores are ordered by id. For each anchor (rows where ``is_anchor`` holds) its
    first ``positives`` other rows of the same label are positives. For each of them, up to
    ``negatives`` rows of other labels are returned, best first, with scores from
    ``least_percent`` percent of the positive's score up to that score; a positive below
    zero has none. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a NULL id, label or vector, or a NULL or non-finite component, take no part.
    Vectors are compared with those of equal length only. Rows sharing an anchor's id are
    not its positives; other repeated rows count each. Scores must stay below 2**56; larger
    ones raise an error.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), is_anchor.alias("is_anchor")
    ).where("id is not null and label is not null and size(vector) > 0")
    result = None
    for anchors in anchor_blocks(rows.where("is_anchor").select("id", "label", "vector")):
        shared = spark.sparkContext.broadcast(anchors)
        near = rows.select("id", "label", "vector").mapInArrow(
            lambda batches, shared=shared: _positives(shared.value, positives, batches), "anchor bigint, score bigint, id bigint"
        )
        near = stored(best_rows(near, ["anchor"], positives), "positives")
        # A bounded number of rows: at most ``positives`` for each anchor of the block.
        lowest = -(2**62)
        limits = np.full((anchors.ids.size, positives + 1), lowest)
        for p in near.collect():
            limits[p.anchor, p.place] = p.score
        shared = spark.sparkContext.broadcast(Anchors(anchors.ids, anchors.labels, anchors.vectors, limits))
        far = rows.select("id", "label", "vector").mapInArrow(
            lambda batches, shared=shared: _negatives(shared.value, negatives, batches), "anchor bigint, slot bigint, score bigint, id bigint"
        )
        # Slots follow each other downwards, so an anchor's rows in order of score are its slots in order.
        best = best_rows(far, ["anchor", "slot"], negatives).groupBy("anchor").agg(
            F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id", "slot"))).alias("found")
        )
        names = spark.createDataFrame([(i, int(x)) for i, x in enumerate(anchors.ids)], "anchor bigint, anchor_id bigint")
        inside = F.filter("found", lambda x: (x.slot >= F.col("place")) & (-100 * x.below >= least_percent * F.col("score")))
        mined = near.join(best, "anchor").join(F.broadcast(names), "anchor").select(
            "anchor_id", F.col("id").alias("positive_id"), "score", F.posexplode(F.slice(inside, 1, negatives)).alias("at", "negative")
        )
        mined = mined.select(
            "anchor_id", "positive_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("negative.id").alias("negative_id"),
            F.col("score").alias("positive_score"), (-F.col("negative.below")).alias("negative_score"),
        )
        mined = stored(mined, "hard-negatives")
        result = mined if result is None else result.union(mined)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return spark.createDataFrame([], schema) if result is None else result
