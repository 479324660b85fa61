"""Near-duplicate texts through an LSH forest of MinHash signatures.

A signature holds the smallest value of a text's shingles under many hash functions. Two
texts agree in each value with a chance equal to their similarity. The values are dealt to
trees, and each tree is the list of all texts sorted by its values. Neighbours in such an
order share the longest prefixes, so they are the candidates: where few texts are alike a
short shared prefix is enough, and in dense regions neighbours agree on more values. Every
link is confirmed on the full shingle sets.

Near copies come in large groups in which any two may be linked. So texts are first linked
with one neighbour each, then with the closest one from another group; after that, only
neighbours that are still in different groups are compared.

Texts of one origin can be alike in great numbers without being similar enough. A bitmap of
each text's shingles shows how many of them another text lacks at least, which rules out most
of those pairs before any full set is read, and never a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm import ordering, texts
from ledgerline.llm.components import components, joined_components
from ledgerline.llm.ranking import stored

ship_by_value(__name__)

WORDS = 4
# Similarity from which two texts are linked, in percent of the union.
PERCENT = 80
TREES = 20
DEPTH = 8
# Values that neighbours must share at least.
PREFIX = 2
# Neighbours on each side that are compared in a dense region.
NEIGHBOURS = 32
# One bit of every value makes up a sketch. Of 160 bits, texts at the limit differ in 16 on
# average; they differ in more than LOOSE with a chance below one in a million.
LOOSE = 39
STRICT = 20
# Bits of the map in which every shingle of a text marks its place.
MARKS = 2048
# Pairs of two groups that are confirmed for each stretch of an order: those with the most similar sketches.
CLOSEST = 8
# Most rows of one order that a task holds at a time.
HELD_ROWS = 200_000
# Pairs whose bitmaps are compared at a time.
COMPARED = 20_000
# Text bytes hashed at a time; the working arrays then stay in the processor's cache.
SLICE_BYTES = 500_000


def shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of the texts in a batch, and where each text's set begins and ends."""
    words = texts.words(*texts.utf8(batch.column("text")), texts.spaced_word_bytes())
    hashes, owner = texts.distinct_per_owner(*texts.shingles(*words, WORDS))
    return hashes, np.searchsorted(owner, np.arange(batch.num_rows + 1))


def signatures(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``TREES * DEPTH`` MinHash values of 16 bits for every set; zeros for empty sets."""
    filled = np.nonzero(np.diff(ends))[0]
    least = np.zeros((ends.size - 1, TREES * DEPTH), np.uint64)
    if filled.size:
        factors = texts.mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
        for i, factor in enumerate(factors):
            least[filled, i] = np.minimum.reduceat(hashes * factor, ends[filled])
    return (texts.mix(least) >> np.uint64(48)).astype(np.uint16)


def marks(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A bitmap of ``MARKS`` bits for every set, with the places of its shingles set."""
    table = np.zeros((ends.size - 1, MARKS), bool)
    table[np.repeat(np.arange(ends.size - 1), np.diff(ends)), (hashes % np.uint64(MARKS)).astype(np.int64)] = True
    return np.packbits(table, axis=1)


def _binary(table: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in table], pa.binary())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.slices(batches, "text", SLICE_BYTES):
        hashes, ends = shingle_sets(batch)
        size = np.diff(ends)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(texts.mix(hashes), dtype=np.uint64)])
        node = texts.mix(total[ends[1:]] - total[ends[:-1]] + size.astype(np.uint64)).view(np.int64)
        values = signatures(hashes, ends)
        tables = [_binary(t) for t in (values, np.packbits(values & 1, axis=1), marks(hashes, ends))]
        columns = [batch.column("key"), pa.array(size, pa.int64()), pa.array(node), *tables]
        yield pa.RecordBatch.from_arrays(columns, ["key", "size", "node", "signature", "sketch", "marks"])


def forest(entries: DataFrame) -> DataFrame:
    """Every tree's order of the entries: rows sorted by tree and values, cut into ranges."""
    width = 2 * DEPTH
    trees = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda t: F.struct(t.alias("tree"), F.col("signature").substr(t * width + 1, F.lit(width)).alias("values")),
    )
    others = [c for c in entries.columns if c != "signature"]
    rows = entries.select(*others, F.explode(trees).alias("t")).select("t.*", *others)
    # Equal values are told apart by node, so that a large group of copies spreads over ranges.
    return rows.repartitionByRange("tree", "values", "node").sortWithinPartitions("tree", "values", "node")


class Order:
    """A stretch of one or more trees' orders."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()

        def fixed(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(table.num_rows, -1)

        self.marks = fixed("marks", np.uint64) if "marks" in table.column_names else None
        self.values = fixed("values", np.uint16)
        self.sketch = fixed("sketch", np.uint32)
        self.node = table.column("node").to_numpy()
        self.size = table.column("size").to_numpy()
        self.group = table.column("group").to_numpy() if "group" in table.column_names else self.node
        tree = table.column("tree").to_numpy()
        opens = np.ones(tree.size, bool)
        opens[1:] = (tree[1:] != tree[:-1]) | (self.values[1:, :PREFIX] != self.values[:-1, :PREFIX]).any(1)
        self.region = np.cumsum(opens)

    def differing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """In how many bits sketches differ; more than any limit where sizes rule a link out."""
        bits = np.bitwise_count(self.sketch[a] ^ self.sketch[b]).sum(1, dtype=np.int64)
        small, large = np.minimum(self.size[a], self.size[b]), np.maximum(self.size[a], self.size[b])
        return np.where(100 * small >= PERCENT * large, bits, 999)

    def possible(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those of the pairs that can be linked, and in how many bits their sketches differ."""
        bits = self.differing(a, b)
        a, b, bits = a[bits <= LOOSE], b[bits <= LOOSE], bits[bits <= LOOSE]
        keep = np.zeros(a.size, bool)
        for i in range(0, a.size, COMPARED):
            x, y = a[i: i + COMPARED], b[i: i + COMPARED]
            # A place marked by one text only stands for at least one shingle that the other lacks.
            differ = self.marks[x] ^ self.marks[y]
            lacking = [np.bitwise_count(differ & self.marks[z]).sum(1, dtype=np.int64) for z in (x, y)]
            shared = np.minimum(self.size[x] - lacking[0], self.size[y] - lacking[1])
            keep[i: i + COMPARED] = 100 * shared >= PERCENT * (self.size[x] + self.size[y] - shared)
        return a[keep], b[keep], bits[keep]

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of neighbours from different groups, one distance after the other."""
        at = np.arange(self.region.size)
        for distance in range(1, NEIGHBOURS + 1):
            at = at[at + distance < self.region.size]
            at = at[self.region[at] == self.region[at + distance]]
            if at.size == 0:
                return
            apart = at[self.group[at] != self.group[at + distance]]
            yield apart, apart + distance

    def strangers(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """In regions wider than ``neighbours`` looks: the few texts outside the largest group, with all others.

        Where many are outside, the region is parted by the next value, and so on.
        """
        edges = np.nonzero(np.diff(self.region, prepend=0, append=self.region[-1] + 1))[0]
        wide = np.nonzero(np.diff(edges) > NEIGHBOURS)[0]
        open_regions = [(int(edges[i]), int(edges[i + 1]), PREFIX) for i in wide]
        while open_regions:
            first, last, depth = open_regions.pop()
            names, group = np.unique(self.group[first:last], return_inverse=True)
            outside = first + np.nonzero(group != np.bincount(group).argmax())[0]
            if names.size == 1:
                continue
            if outside.size <= 2 * NEIGHBOURS:
                for x in outside:
                    others = np.arange(first, last)
                    others = others[self.group[others] != self.group[x]]
                    yield np.full(others.size, x), others
            elif depth < DEPTH:
                value = self.values[first:last, depth]
                cuts = first + np.append(np.append(0, np.nonzero(value[1:] != value[:-1])[0] + 1), last - first)
                open_regions += [(a, b, depth + 1) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()) if b - a > NEIGHBOURS]


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[Order]:
    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= HELD_ROWS:
            yield Order(held)
            held, rows = [], 0
    if held:
        yield Order(held)


def _one_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text that has a possible partner, with its smallest likely one (or none)."""
    none = np.iinfo(np.int64).max
    for order in _orders(batches):
        partner = np.full(order.node.size, none)
        possible = np.zeros(order.node.size, bool)
        for a, b in order.neighbours():
            bits = order.differing(a, b)
            possible[a[bits <= LOOSE]] = possible[b[bits <= LOOSE]] = True
            a, b = a[bits <= STRICT], b[bits <= STRICT]
            # Within one distance every place occurs once on each side.
            partner[a] = np.minimum(partner[a], order.node[b])
            partner[b] = np.minimum(partner[b], order.node[a])
        found = partner[possible]
        yield pa.RecordBatch.from_arrays([pa.array(order.node[possible]), pa.array(found, mask=found == none)], ["node", "partner"])


def _closest_stranger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text's neighbour from another group with the most similar sketch, among those it can be linked with."""
    for order in _orders(batches):
        partner = np.full(order.node.size, -1)
        least = np.full(order.node.size, LOOSE + 1)
        for pairs in order.neighbours():
            a, b, bits = order.possible(*pairs)
            for x, y in ((a, b), (b, a)):
                closer = bits < least[x]
                partner[x[closer]], least[x[closer]] = y[closer], bits[closer]
        found = partner >= 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(order.node[found]), pa.array(least[found]), pa.array(order.node[partner[found]])], ["node", "bits", "partner"]
        )


def _between_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``CLOSEST`` possible pairs of every two groups; two texts without a group are one such pair."""

    def closest(found: list[np.ndarray]) -> np.ndarray:
        table = np.unique(np.concatenate(found), axis=0)
        opens = np.append(True, (table[1:, :2] != table[:-1, :2]).any(1))[: len(table)]
        return table[np.arange(len(table)) - np.nonzero(opens)[0][np.cumsum(opens) - 1] < CLOSEST]

    for order in _orders(batches):
        found = [np.zeros((0, 5), np.int64)]
        for pairs in (order.neighbours(), order.strangers()):
            for a, b in pairs:
                a, b, bits = order.possible(a, b)
                swap = order.group[a] > order.group[b]
                a, b = np.where(swap, b, a), np.where(swap, a, b)
                found.append(np.stack([order.group[a], order.group[b], bits, order.node[a], order.node[b]], axis=1))
                if sum(map(len, found)) > HELD_ROWS:
                    found = [closest(found)]
        table = closest(found)
        yield pa.RecordBatch.from_arrays([pa.array(table[:, 3]), pa.array(table[:, 4])], ["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.slices(batches, "text", SLICE_BYTES):
        hashes, ends = shingle_sets(batch)
        sets = pa.array([hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("node"), sets], ["node", "set"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            shared = np.intersect1d(x, y, assume_unique=True).size
            linked.append(100 * shared >= PERCENT * (x.size + y.size - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def confirmed(pairs: DataFrame, entries: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored ``pairs`` (``a``, ``b``) whose full sets are similar enough, stored."""
    wanted = entries.select("key", "node").join(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "node")
    wanted = texts.broadcast_if_small(stored(wanted, "compared"), F.lit(64))
    sets = rows.join(wanted, "key").select("node", "text").mapInArrow(_sets, "node bigint, set binary")
    # Rows may repeat id and text; one set for each node is enough.
    sets = stored(sets.dropDuplicates(["node"]), "compared-sets")
    x, y = (sets.select(F.col("node").alias(n), F.col("set").alias(s)) for n, s in (("a", "x"), ("b", "y")))
    both = pairs.join(y, "b").join(x, "a").select("a", "b", "x", "y")
    return stored(both.mapInArrow(_confirm, "a bigint, b bigint"), "confirmed")


def _pairs(partners: DataFrame) -> DataFrame:
    """Each pair of a ``node`` and its ``partner`` once, the larger one first."""
    return partners.select(F.greatest("node", "partner").alias("a"), F.least("node", "partner").alias("b")).distinct()


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts linked by a similarity of at least ``PERCENT`` percent of their word shingles.

    Returns one row per input row: the id, ``n_shingles`` (size of its set),
    ``component_id``, the smallest id reachable by links, itself included, and ``kept``,
    true for the row whose own id that is. No pair below the limit is linked. A pair at or
    above it is missed only if no tree brings the two near each other, which a pair exactly
    at the limit does in a few of 100,000 cases among ordinary texts. Between two large
    groups only the most similar pairs are tried, so a single link at the limit among
    thousands of pairs just below it can be missed too.

    Texts with fewer than four words are one shingle; NULL and empty texts have none and
    link with nothing. Rows repeating id and text get the same result each. A NULL id never
    names a group unless all its members have none.
    """
    rows = docs.select(ordering.document_key(id_column, text).alias("key"), F.col(text).alias("text"))
    key = rows.schema["key"].dataType.simpleString()
    sets = stored(rows.mapInArrow(_describe, f"key {key}, size bigint, node bigint, signature binary, sketch binary, marks binary"), "signatures")
    distinct = sets.where("size > 0").groupBy("node").agg(
        F.min("key").alias("key"), *[F.first(c).alias(c) for c in ("size", "signature", "sketch", "marks")]
    )
    entries = stored(distinct, "distinct-sets")

    near = forest(entries.drop("key", "marks")).mapInArrow(_one_neighbour, "node bigint, partner bigint")
    near = stored(near.groupBy("node").agg(F.min("partner").alias("partner")), "neighbours")
    groups = components(confirmed(stored(_pairs(near.where("partner is not null")), "likely-pairs"), entries, rows))

    open_entries = stored(entries.drop("key").join(near.select("node"), "node"), "open-sets")

    def grouped(groups: DataFrame) -> DataFrame:
        named = open_entries.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
        return forest(stored(named.drop("component"), "grouped-sets"))

    closest = grouped(groups).mapInArrow(_closest_stranger, "node bigint, bits bigint, partner bigint")
    closest = closest.groupBy("node").agg(F.min(F.struct("bits", "partner")).alias("closest")).select("node", "closest.partner")
    groups = joined_components(groups, confirmed(stored(_pairs(closest), "closest-pairs"), entries, rows))
    pairs = grouped(groups).mapInArrow(_between_groups, "a bigint, b bigint")
    groups = joined_components(groups, confirmed(stored(pairs.distinct(), "possible-pairs"), entries, rows))

    named = sets.select("key", "size", "node").join(groups, "node", "left")
    named = named.select("key", "size", F.when(F.col("size") > 0, F.coalesce("component", "node")).alias("group"))
    smallest = named.where("size > 0").groupBy("group").agg(F.min("key.id").alias("least"))
    return named.join(smallest, "group", "left").select(
        F.col("key.id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("least", "key.id").alias("component_id")
    ).withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of another, and which one stays? One row per document."""
    return near_duplicates(texts.documents(spark, root, "doc_id", "text"))
