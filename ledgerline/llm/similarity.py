"""Similarity join of texts on their word shingles, exact for any pair of documents.

A text stands for its set of distinct word shingles. Shingles are hashed into groups, and
the counts per group are the text's point. The overlap of two sets is at most the sum of
the smaller count of every group, so an R-tree over the points finds the texts that can
be similar enough; those pairs are then verified on the full sets. The more groups there
are, the fewer different shingles are taken for common ones, and texts that are much alike
but not similar enough are told apart without reading them.

One tree over everything would prune little, as texts of equal length have nearly equal
counts. Trees are therefore built per cell: with shingles in one fixed order, rare ones
first, two similar sets share one among their first few, so each text enters the cells of
those only and no similar pair is missed. Two texts that share several of those are paired
where they meet first. How rare a shingle is comes from a table of
hashed counts over all texts. Its size is fixed; shingles that share a count only make the
order less sharp. Texts that share a long passage, but are not similar, then mostly meet in
no cell, as their own shingles come first.

Groups of near copies would repeat the same pairs in cell after cell. They are joined up
front: texts with the same smallest shingle, in any of a few orders, are compared with one
of them, and later only pairs between different groups are looked at.

The pairs of a large cell are never written down. A cell first names one pair for each text
that has any. Once these are verified, the texts still apart meet in their cells again, now
with their full sets. There all their pairs are tried, and only links between texts that are
not connected yet leave the cell, fewer than it has texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm import ordering, texts
from ledgerline.llm.components import components, joined_components
from ledgerline.session import scratch_path

ship_by_value(__name__)

WORDS = 5
# Similarity from which two texts are linked, in percent of the union.
PERCENT = 80
GROUPS = 256
# Highest count of a group; what a large set has beyond it is counted as one more group.
MOST = 127
# Orders of all shingles whose smallest one brings near copies together.
ORDERS = 6
LEAF = 16
# A text carries the names of its first cells that it shares with another group, which tell where two texts meet first.
FIRST = 6
# Hashed counts of shingles over all texts, summed and sent in parts.
COUNTS = 1 << 20
COUNT_PARTS = 16
# Text bytes hashed at a time; the working arrays then stay in the processor's cache.
SLICE_BYTES = 500_000


def shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``(hashes, owner)`` of the texts in a batch."""
    words = texts.words(*texts.utf8(batch.column("text")), texts.spaced_word_bytes())
    return texts.distinct_per_owner(*texts.shingles(*words, WORDS))


def _set_hashes(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(texts.mix(hashes), dtype=np.uint64)])
    return texts.mix(total[ends[1:]] - total[ends[:-1]] + np.diff(ends).astype(np.uint64)).view(np.int64)


def _rows_of(table: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column with the rows of a table."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * table.shape[1], pa.int32()), pa.array(table.ravel(), kind))


def _bounds(owner: np.ndarray, rows: int) -> np.ndarray:
    return np.searchsorted(owner, np.arange(rows + 1))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: set size, set hash, smallest shingles and group counts."""
    for batch in texts.slices(batches, "text", SLICE_BYTES):
        rows = batch.num_rows
        hashes, owner = shingle_sets(batch)
        ends = _bounds(owner, rows)
        size = np.diff(ends)
        node = _set_hashes(hashes, ends)
        lowest = np.zeros((rows, ORDERS), np.int64)
        if hashes.size:
            for i in range(ORDERS):
                shuffled = texts.mix(hashes + np.uint64(i))
                lowest[size > 0, i] = np.minimum.reduceat(shuffled, ends[:-1][size > 0]).view(np.int64)
        counts = np.bincount(owner * GROUPS + (hashes % np.uint64(GROUPS)).astype(np.int64), minlength=rows * GROUPS)
        points = _rows_of(np.minimum(counts, MOST).astype(np.int8).reshape(rows, GROUPS), pa.int8())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(size, pa.int64()), pa.array(node), _rows_of(lowest, pa.int64()), points],
            ["key", "size", "node", "lowest", "point"],
        )


def _count_rows(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    held = [c.astype(np.int64).tobytes() for c in counts.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(held, pa.binary())], ["part", "counts"])


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the shingles of each hash value occur in this task's texts."""
    counts = np.zeros(COUNTS, np.int64)
    for batch in texts.slices(batches, "text", SLICE_BYTES):
        words = texts.words(*texts.utf8(batch.column("text")), texts.spaced_word_bytes())
        hashes, _ = texts.shingles(*words, WORDS)
        counts += np.bincount((hashes % np.uint64(COUNTS)).astype(np.int64), minlength=COUNTS)
    if counts.any():
        yield _count_rows(dict(enumerate(counts.reshape(COUNT_PARTS, -1))))


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part, whatever number of tasks sent counts for it."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    if total:
        yield _count_rows(total)


def shingle_counts(rows: DataFrame) -> np.ndarray:
    """``COUNTS`` hashed counts of all shingles in the column ``text``."""
    parts = rows.select("text").mapInArrow(_count_shingles, "part int, counts binary").repartition(COUNT_PARTS, "part")
    counts = np.zeros((COUNT_PARTS, COUNTS // COUNT_PARTS), np.int64)
    for part, held in parts.mapInArrow(_add_counts, "part int, counts binary").collect():
        counts[part] = np.frombuffer(held, np.int64)
    return counts.ravel()


def rarity(counts: np.ndarray) -> np.ndarray:
    """Counts on a scale of 16 bits that keeps their order; near equal large counts share a value."""
    return (1000 * np.log2(counts + 1.0)).astype(np.uint16)


def similar(x: pa.Scalar, y: pa.Scalar) -> bool:
    """Whether two full shingle sets, as ``_sets`` packs them, are similar enough."""
    x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
    shared = np.intersect1d(x, y, assume_unique=True).size
    return 100 * shared >= PERCENT * (x.size + y.size - shared)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [similar(x, y) for x, y in zip(batch.column("x"), batch.column("y"))]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.slices(batches, "text", SLICE_BYTES):
        hashes, owner = shingle_sets(batch)
        ends = _bounds(owner, batch.num_rows)
        sets = pa.array([hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("node"), sets], ["node", "set"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def full_sets(pairs: DataFrame, entries: DataFrame, rows: DataFrame) -> DataFrame:
    """The whole shingle set of every node in the stored table ``pairs`` (columns ``a``, ``b``).

    ``entries`` names the document in ``rows`` to read each node's text from. Only texts in
    a pair are read into sets.
    """
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = _stored(entries.join(wanted, "node").select("key", "node"), "wanted-sets")
    sets = rows.join(texts.broadcast_if_small(wanted, F.lit(64)), "key").select("node", "text").mapInArrow(_sets, "node bigint, set binary")
    return _stored(sets.dropDuplicates(["node"]), "full-sets")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose full shingle sets are similar enough."""
    x = sets.select(F.col("node").alias("a"), F.col("set").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("set").alias("y"))
    return pairs.join(y, "b").join(x, "a").select("a", "b", "x", "y").mapInArrow(_verify, "a bigint, b bigint")


def enough(a, b):
    """The least overlap that makes sets of sizes ``a`` and ``b`` similar."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def beyond(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles of each set its group counts leave out."""
    return sizes - points.sum(1, dtype=np.int64)


def most_shared(points: tuple[np.ndarray, np.ndarray], rest: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The largest overlap that the group counts of two sets, and what they leave out, allow."""
    return np.minimum(*points).sum(1, dtype=np.int64) + np.minimum(*rest)


class CountTree:
    """R-tree over group counts, packed in order of set size with ``LEAF`` entries per box."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points[:, 0], sizes))
        self.levels = [(points[self.order], beyond(points, sizes)[self.order], sizes[self.order])]
        while len(self.levels[-1][2]) > LEAF:
            tops, rest, least = self.levels[-1]
            starts = np.arange(0, len(least), LEAF)
            self.levels.append((np.maximum.reduceat(tops, starts), np.maximum.reduceat(rest, starts), np.minimum.reduceat(least, starts)))

    def partners(self, point: np.ndarray, size: int) -> np.ndarray:
        """Entries whose summed smaller counts allow enough overlap with ``point``."""
        own = beyond(point[None], size)
        at = np.arange(len(self.levels[-1][2]))
        for depth in range(len(self.levels) - 1, -1, -1):
            tops, rest, least = self.levels[depth]
            at = at[most_shared((tops[at], point), (rest[at], own)) >= enough(size, least[at])]
            if depth:
                below = len(self.levels[depth - 1][2])
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < below]
        return self.order[at]


Cells = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Tells which of some pairs, given as two entries and their spare overlap each, are kept.
Choice = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def meet_first(cell: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which pairs may share no shingle before this ``cell``, by the first ``FIRST`` cells of each (0: none).

    Where they have some of those in common, the first of these is where the texts meet first.
    """
    common = (x[:, :, None] == y[:, None, :]).any(2) & (x != 0)
    return ~common.any(1) | (x[np.arange(len(x)), common.argmax(1)] == cell)


def one_pair_each(entries: int) -> Choice:
    """Keeps a pair for every entry that has any, its likeliest where first met; fewer pairs than entries."""
    named = np.zeros(entries, bool)

    def choose(x: np.ndarray, y: np.ndarray, spare: np.ndarray) -> np.ndarray:
        kept = []
        order = np.argsort(-spare, kind="stable")
        for side in (x, y):
            fresh = order[~named[side[order]]]
            fresh = fresh[np.unique(side[fresh], return_index=True)[1]]
            named[x[fresh]] = named[y[fresh]] = True
            kept.append(fresh)
        return np.concatenate(kept)

    return choose


def new_links(label: np.ndarray, sets: pa.ChunkedArray) -> Choice:
    """Keeps the pairs with similar ``sets`` that connect entries not connected before."""
    group = label.copy()

    def choose(x: np.ndarray, y: np.ndarray, spare: np.ndarray) -> np.ndarray:
        kept = []
        apart = np.nonzero(group[x] != group[y])[0]
        for i in apart[np.argsort(-spare[apart], kind="stable")].tolist():
            if group[x[i]] != group[y[i]] and similar(sets[int(x[i])], sets[int(y[i])]):
                group[group == group[y[i]]] = group[x[i]]
                kept.append(i)
        return np.array(kept, np.int64)

    return choose


def _possible(
    x: np.ndarray, y: np.ndarray, cells: Cells, rest: np.ndarray, meeting: tuple[np.ndarray, np.ndarray] | None, choose: Choice | None
) -> np.ndarray:
    """Pairs among the entries ``x`` and ``y`` that can be similar: smaller node, larger node, spare overlap.

    Judged by group counts and by what is left of each set. Of two sets whose first common
    shingle is this cell's, all common ones lie from here on. A pair that meets in earlier
    cells too was judged there, so none is lost.
    """
    node, label, size, left, point = cells
    for allowed in (
        lambda: label[x] != label[y],
        lambda: np.minimum(left[x], left[y]) >= enough(size[x], size[y]),
        lambda: slice(None) if meeting is None else meet_first(meeting[0][x], meeting[1][x], meeting[1][y]),
    ):
        keep = allowed()
        x, y = x[keep], y[keep]
    spare = most_shared((point[x], point[y]), (rest[x], rest[y])) - enough(size[x], size[y])
    keep = np.nonzero(spare >= 0)[0]
    if choose:
        keep = keep[choose(x[keep], y[keep], spare[keep])]
    x, y = x[keep], y[keep]
    return np.stack([np.minimum(node[x], node[y]), np.maximum(node[x], node[y]), spare[keep]], 1)


def _cell_pairs(
    starts: np.ndarray, cells: Cells, meeting: tuple[np.ndarray, np.ndarray] | None = None, choose: Choice | None = None
) -> np.ndarray:
    """Pairs that can be similar in the cells between ``starts``; all of them, or those that ``choose`` keeps.

    With ``meeting``, the cell and the first cells of every entry, pairs that meet in an
    earlier cell are left to that one.
    Cells that fit one leaf need no tree; all those of one length are compared at once.
    """
    length = np.diff(starts)
    rest = beyond(cells[4], cells[2])
    found = [np.zeros((0, 3), np.int64)]
    for n in np.unique(length[(length > 1) & (length <= LEAF)]).tolist():
        x, y = np.triu_indices(n, 1)
        first = starts[:-1][length == n][:, None]
        found.append(_possible((first + x).ravel(), (first + y).ravel(), cells, rest, meeting, choose))
    for i in np.nonzero(length > LEAF)[0].tolist():
        a, b = int(starts[i]), int(starts[i + 1])
        size, point = cells[2][a:b], cells[4][a:b]
        tree = CountTree(point, size)
        for j in range(b - a):
            near = tree.partners(point[j], int(size[j]))
            near = near[near > j]
            found.append(_possible(np.full(near.size, a + j), a + near, cells, rest, meeting, choose))
    return np.concatenate(found)


def _points(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, GROUPS)


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose group counts allow enough overlap."""
    for batch in batches:
        x, y = (np.asarray(batch.column(f"size_{n}")) for n in "ab")
        points = [_points(batch.column(f"point_{n}")) for n in "ab"]
        keep = most_shared(points, (beyond(points[0], x), beyond(points[1], y))) >= enough(x, y)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows with no cell cut in two; they arrive sorted by cell, and a cell may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        cell = np.asarray(batch.column("cell"))
        cut = int(np.searchsorted(cell, cell[-1]))
        if held and (cut or held[-1].column("cell")[-1].as_py() != cell[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _chosen_pairs(table: pa.Table, choose: Choice) -> dict[str, np.ndarray]:
    """The chosen pairs ``(a, b)`` of nodes with their cell, spare overlap and groups ``(low, high)``."""
    cell, node, label, size, left = (np.asarray(table[c]) for c in ("cell", "node", "label", "size", "left"))
    first = np.asarray(table["first"].combine_chunks().flatten()).reshape(-1, FIRST)
    starts = np.append(np.nonzero(np.append(True, cell[1:] != cell[:-1]))[0], cell.size)
    entries = np.arange(cell.size), label, size, left, _points(table["point"].combine_chunks())
    x, y, spare = _cell_pairs(starts, entries, (cell, first), choose).T
    nodes, groups = (node[x], node[y]), (label[x], label[y])
    ends = {"a": np.minimum(*nodes), "b": np.maximum(*nodes), "low": np.minimum(*groups), "high": np.maximum(*groups)}
    return {"cell": cell[x], "spare": spare.copy(), **ends}


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every cell, one pair that can be similar for each node that has any."""
    for table in _whole_cells(batches):
        pairs = _chosen_pairs(table, one_pair_each(table.num_rows))
        yield pa.RecordBatch.from_pydict({n: pa.array(pairs[n]) for n in ("cell", "a", "b", "spare", "low", "high")})


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all similar nodes of every cell, judged by their full sets."""
    for table in _whole_cells(batches):
        pairs = _chosen_pairs(table, new_links(np.asarray(table["label"]), table["set"]))
        yield pa.RecordBatch.from_pydict({n: pa.array(pairs[n]) for n in "ab"})


def _grouped(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Key, set size and group of every row; texts without words are in no group (NULL)."""
    spark = docs.sparkSession
    rows = docs.select(ordering.document_key(id_column, text).alias("key"), F.col(text).alias("text"))
    key = rows.schema["key"].dataType.simpleString()
    described = f"key {key}, size bigint, node bigint, lowest array<bigint>, point array<tinyint>"
    sets = _stored(rows.mapInArrow(_describe, described), "shingle-sets")

    # One entry per distinct set, and the document its text is read from.
    entries = sets.where("size > 0").groupBy("node").agg(
        F.min("key").alias("key"), F.first("size").alias("size"), F.first("lowest").alias("lowest"), F.first("point").alias("point")
    )
    entries = _stored(entries, "distinct-sets")

    # Near copies: compare each set with one of those sharing its smallest shingle in some order.
    # That one is the set whose smallest shingles are shared most, as it has the fewest edits.
    first = ["order", "first"]
    placed = entries.select("node", F.posexplode("lowest").alias(*first))
    shared = placed.join(placed.groupBy(first).agg(F.count("*").alias("n")).where("n > 1"), first)
    shared = _stored(shared, "shared-first-shingles")
    weight = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    heads = shared.join(weight, "node").groupBy(first).agg(F.max(F.struct("weight", "node")).alias("head"))
    stars = shared.join(heads, first).select(F.col("head.node").alias("a"), F.col("node").alias("b")).where("a != b").distinct()
    x, y = (entries.select(F.col("node").alias(n), F.col("size").alias(f"size_{n}"), F.col("point").alias(f"point_{n}")) for n in "ab")
    stars = _stored(stars.join(x, "a").join(y, "b").mapInArrow(_close, "a bigint, b bigint"), "stars")
    copies = _stored(verified(stars, full_sets(stars, entries, rows)), "near-copies")
    labels = components(copies)

    # All other pairs, through the cells of each set's first shingles.
    shared = spark.sparkContext.broadcast(rarity(shingle_counts(rows)))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = shared.value
        for batch in texts.slices(batches, "text", SLICE_BYTES):
            hashes, owner = shingle_sets(batch)
            node = _set_hashes(hashes, _bounds(owner, batch.num_rows))
            _, first = np.unique(node, return_index=True)
            # Copies within the slice enter the cells once.
            single = np.zeros(batch.num_rows, bool)
            single[first] = True
            hashes, owner = hashes[single[owner]], owner[single[owner]]
            ends = _bounds(owner, batch.num_rows)
            size = np.diff(ends)
            taken = size - -(-PERCENT * size // 100) + 1
            # Hashes of a text are in order, so a stable sort leaves equally rare ones in it.
            rank = rare[(hashes % np.uint64(COUNTS)).astype(np.int64)]
            spans = [(a, b, n) for a, b, n in zip(ends[:-1].tolist(), ends[1:].tolist(), taken.tolist()) if b > a]
            kept = np.concatenate([np.zeros(0, np.int64), *(a + np.argsort(rank[a:b], kind="stable")[:n] for a, b, n in spans)])
            place = np.concatenate([np.zeros(0, np.int64), *(np.arange(n) for _, _, n in spans)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[kept].view(np.int64)), pa.array(node[owner[kept]]), pa.array(place)], ["cell", "node", "place"]
            )

    cells = _stored(rows.select("text").mapInArrow(first_shingles, "cell bigint, node bigint, place bigint"), "cells")
    busy = cells.groupBy("cell").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("cell")
    def between_groups(members: DataFrame) -> DataFrame:
        """The members of cells that hold several groups, with their group as ``label``."""
        known = entries.select("node").join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
        placed = _stored(members.join(known, "node"), "cell-members")
        mixed = placed.groupBy("cell").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("cell")
        return placed.join(mixed, "cell")

    def described(members: DataFrame) -> DataFrame:
        return members.join(entries.select("node", "size", "point"), "node").withColumn("left", F.col("size") - F.col("place")).drop("place")

    def by_cell(members: DataFrame) -> DataFrame:
        return members.repartition("cell").sortWithinPartitions("cell")

    of_node = Window.partitionBy("node")
    members = between_groups(cells.join(busy, "cell").distinct()).withColumn("nth", F.row_number().over(of_node.orderBy("place")))
    # Texts in fewer cells have zeros in place of the rest.
    first = [F.coalesce(F.max(F.when(F.col("nth") == i + 1, F.col("cell"))).over(of_node), F.lit(0)) for i in range(FIRST)]
    members = _stored(members.withColumn("first", F.array(*first)).drop("nth"), "placed-members")
    candidates = by_cell(described(members)).mapInArrow(_search, "cell bigint, a bigint, b bigint, spare bigint, low bigint, high bigint")
    candidates = _stored(candidates, "candidates")

    # One link joins two groups, so their likeliest pair goes first.
    full = full_sets(candidates, entries, rows)
    likeliest = candidates.groupBy("low", "high").agg(F.max(F.struct("spare", "a", "b")).alias("pair"))
    likeliest = _stored(likeliest.select("pair.a", "pair.b"), "likeliest-pairs")
    labels = joined_components(labels, _stored(verified(likeliest, full), "joined-groups"))

    # A cell with one pair has no other. In the rest, nodes that are still apart meet again.
    met = candidates.groupBy("cell").agg(F.count("*").alias("pairs"), F.min(F.struct("a", "b")).alias("pair"))
    single = _stored(met.where("pairs = 1").select("pair.*").distinct().join(likeliest, ["a", "b"], "left_anti"), "single-pairs")
    crowded = candidates.join(met.where("pairs > 1").select("cell"), "cell")
    paired = crowded.select("cell", F.explode(F.array("a", "b")).alias("node")).distinct()
    apart = _stored(described(between_groups(members.drop("label").join(paired, ["cell", "node"]))), "nodes-apart")
    links = by_cell(apart.join(full, "node")).mapInArrow(_link, "a bigint, b bigint")
    labels = joined_components(labels, _stored(links.union(verified(single, full)), "links"))

    named = sets.select("key", "size", "node").join(labels, "node", "left")
    group = F.when(F.col("size") > 0, F.coalesce("component", "node"))
    return named.select("key", "size", group.alias("group"))


def similar_groups(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts connected by links of at least ``PERCENT`` percent similarity.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links, itself included. Texts with
    fewer than five words are one shingle; NULL and empty texts have none and link with
    nothing. Rows repeating id and text get the same result each. A NULL id never names a
    component unless all its members have none.
    """
    named = _grouped(docs, id_column, text)
    smallest = named.where("size > 0").groupBy("group").agg(F.min("key.id").alias("least"))
    return named.join(smallest, "group", "left").select(
        F.col("key.id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("least", "key.id").alias("component_id")
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of similar texts: the one with the smallest id.

    A NULL id comes after all others; among texts sharing the smallest id one is chosen by
    digest. Texts without words are in no group and stay. Rows that repeat id and text stay
    once.
    """
    rows = _grouped(docs, "doc_id", "text").groupBy("key", "group").agg(F.count("*").alias("n"))
    rows = rows.select("group", F.struct(F.col("key.id").isNull().alias("unnamed"), "key", "n").alias("row"))
    grouped = rows.where("group is not null").groupBy("group").agg(F.min("row").alias("row"))
    kept = _stored(grouped.select("row.*").union(rows.where("group is null").select("row.*")), "kept-documents")
    key = ordering.document_key("doc_id", "text")

    def those(keys: DataFrame) -> DataFrame:
        keys = texts.broadcast_if_small(keys.select("key"), F.lit(32))
        return docs.join(keys, keys.key.eqNullSafe(key), "left_semi")

    return those(kept.where("n = 1")).union(those(kept.where("n > 1")).dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other? One row per document."""
    return similar_groups(texts.documents(spark, root, "doc_id", "text"))
