"""Ranked lexical search through an index of bit-sliced Bloom signatures.

Every document has a Bloom signature of its terms. Signatures of similar size lie together
in blocks, stored by bit: one slice is a bitmap over the block's documents. The slices of a
term, combined by AND, show every document that holds the term, and a few that don't. How
often a term occurs is kept in steps, as further terms. Weighted sums of these bitmaps are
thus never below a document's score.

A search first scores the documents with the highest bounds of each query. The last of the
wanted places gives a score to beat; every document whose bound reaches it is then scored
exactly on its whole text, so the bounds save work and change no result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm import texts
from ledgerline.llm.ranking import Best, best_rows, stored

ship_by_value(__name__)

# Occurrences from which a term counts as a further term of its document.
STEPS = (1, 2, 4, 8)
# Signature bits per entry, at least, and bits set for each entry.
BITS = 12
HASHES = 4
# Most words and queries searched for at a time, and documents compared with them at a time.
QUERY_WORDS = 20_000
QUERIES = 1000
DOCUMENTS = 256

INDEX = "width int, id array<bigint>, n_words array<bigint>, most array<bigint>, slices binary, term array<bigint>, holders array<bigint>"


def bits_of(terms: np.ndarray, step: int, width: int) -> np.ndarray:
    """Places of the bits of terms that occur at least ``STEPS[step]`` times: one row per term."""
    salts = texts.mix(np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(step * HASHES))
    return (texts.mix(terms[:, None] ^ salts) & np.uint64(width - 1)).astype(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.array([values], pa.list_(pa.int64()))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in INDEX.split(", ")]
    for batch in texts.slices(batches, "text"):
        hashes, ranges = texts.words(*texts.utf8(batch.column("text")), texts.alphanumeric_word_bytes())
        ids, n_words = np.asarray(batch.column("id")), np.diff(ranges)
        owner = np.repeat(np.arange(ids.size), n_words)
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        first = np.nonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))[0] if hashes.size else owner
        times = np.diff(np.append(first, hashes.size))
        hashes, owner = hashes[first], owner[first]
        most = np.zeros(ids.size, np.int64)
        np.maximum.at(most, owner, times)
        entries = np.zeros(ids.size, np.int64)
        for least in STEPS:
            entries += np.bincount(owner[times >= least], minlength=ids.size)
        widths = 1 << np.ceil(np.log2(np.maximum(entries * BITS, 64))).astype(np.int64)
        term, holders = np.unique(hashes, return_counts=True)
        term = term.view(np.int64)
        for width in np.unique(widths[n_words > 0]).tolist():
            members = np.nonzero((widths == width) & (n_words > 0))[0]
            place = np.full(ids.size, -1)
            place[members] = np.arange(members.size)
            table = np.zeros((width, members.size), bool)
            for step, least in enumerate(STEPS):
                chosen = (times >= least) & (place[owner] >= 0)
                table[bits_of(hashes[chosen], step, width), place[owner[chosen], None]] = True
            slices = pa.array([np.packbits(table, axis=1).tobytes()], pa.binary())
            row = [pa.array([width], pa.int32()), _lists(ids[members]), _lists(n_words[members]), _lists(most[members]), slices, _lists(term), _lists(holders)]
            yield pa.RecordBatch.from_arrays(row, names)
            # A slice of the table counts its terms once.
            term = holders = term[:0]


def build_index(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The search index of ``docs``, stored: signatures in blocks, and how many documents hold each term.

    Documents without a term are left out. A NULL id is kept as the lowest number there is.
    """
    rows = docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(-(2**63) + 1)).alias("id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(_index, INDEX), "search-index")


@dataclass
class Queries:
    """Some queries: the places of their words in ``terms``, query after query from ``starts``."""

    ids: list
    terms: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    weights: np.ndarray | None = None
    documents: int = 0
    total_words: int = 0

    def weigh(self, holders: dict[int, int], documents: int, total_words: int) -> None:
        """Set the terms' weights from the numbers of documents that hold them."""
        held = [holders.get(t, 0) for t in self.terms.view(np.int64).tolist()]
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held]
        self.weights, self.documents, self.total_words = np.array(weights, np.int64), documents, total_words

    def shares(self, times: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to the score of documents that hold it ``times`` times."""
        length = 75 + 25 * n_words * self.documents // self.total_words
        return 1_000_000_000 * times // (1000 * times + 12 * length)

    def bounds(self, width: int, n_words: np.ndarray, most: np.ndarray, slices: np.ndarray) -> np.ndarray:
        """For each query and document of a block, a number that its score cannot exceed."""
        total = np.zeros((self.starts.size, n_words.size))
        present, share = None, np.zeros(n_words.size, np.int64)
        for step in range(len(STEPS)):
            bits = np.bitwise_and.reduce(slices[bits_of(self.terms, step, width)], axis=1)
            present = bits if present is None else present & bits
            highest = np.minimum(STEPS[step + 1] - 1, most) if step + 1 < len(STEPS) else most
            reached = self.shares(highest, n_words)
            weighted = np.unpackbits(present, axis=1)[:, : n_words.size] * self.weights.astype(np.float32)[:, None]
            total += np.add.reduceat(weighted[self.words], self.starts, axis=0) * (reached - share)
            share = reached
        # Allows for the rounding of the sums.
        return np.ceil(total * (1 + 1e-5)).astype(np.int64)

    def scores(self, hashes: np.ndarray, owner: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Exact scores of documents, given the terms of their whole texts."""
        place = np.minimum(np.searchsorted(self.terms, hashes), self.terms.size - 1)
        known = self.terms[place] == hashes
        times = np.bincount(place[known] * n_words.size + owner[known], minlength=self.terms.size * n_words.size)
        value = self.shares(times.reshape(self.terms.size, -1), n_words) * self.weights[:, None]
        return np.add.reduceat(value[self.words], self.starts, axis=0)


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """Queries (``id``, ``text``) with at least one term, in blocks of bounded size."""

    def blocks(rows: list) -> Iterator[Queries]:
        hashes, ranges = texts.words(*texts.utf8(pa.array([r.text for r in rows], pa.string())), texts.alphanumeric_word_bytes())
        filled = np.nonzero(np.diff(ranges))[0]
        if filled.size:
            terms, words = np.unique(hashes, return_inverse=True)
            yield Queries([rows[i].id for i in filled], terms, words, ranges[filled])

    waiting, size = [], 0
    for row in queries.toLocalIterator():
        waiting.append(row)
        size += len(row.text or "") // 2 + 1
        if size >= QUERY_WORDS or len(waiting) == QUERIES:
            yield from blocks(waiting)
            waiting, size = [], 0
    if waiting:
        yield from blocks(waiting)


def _holders(queries: Queries, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per query term, the documents that hold it, summed over a task's part of the index."""
    total = np.zeros(queries.terms.size, np.int64)
    for batch in batches:
        term = np.asarray(batch.column("term").flatten()).view(np.uint64)
        place = np.minimum(np.searchsorted(queries.terms, term), queries.terms.size - 1)
        known = queries.terms[place] == term
        np.add.at(total, place[known], np.asarray(batch.column("holders").flatten())[known])
    yield pa.RecordBatch.from_arrays([pa.array(queries.terms.view(np.int64)), pa.array(total)], ["term", "n"])


def _block_bounds(queries: Queries, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids, ascending, and bounds of all indexed documents, a bounded number at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            width = batch.column("width")[i].as_py()
            ids, n_words, most = (batch.column(c)[i].values.to_numpy() for c in ("id", "n_words", "most"))
            slices = np.frombuffer(batch.column("slices")[i].as_buffer(), np.uint8).reshape(width, -1)
            for first in range(0, ids.size, DOCUMENTS):
                part = slice(first, first + DOCUMENTS)
                order = np.argsort(ids[part], kind="stable")
                bounds = queries.bounds(width, n_words[part], most[part], slices[:, first // 8: (first + DOCUMENTS) // 8])
                yield ids[part][order], bounds[:, order]


def _ranked(best: Best) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best.found], ["query", "score", "id"])


def _promising(queries: Queries, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    best = Best(most)
    for ids, bounds in _block_bounds(queries, batches):
        best.add(bounds, bounds > 0, ids)
    yield _ranked(best)


def _reaching(queries: Queries, least: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, bounds in _block_bounds(queries, batches):
        yield pa.RecordBatch.from_arrays([pa.array(ids[(bounds >= least[:, None]).any(0)])], ["id"])


def _score(queries: Queries, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    best = Best(most)
    for batch in texts.slices(batches, "text"):
        hashes, ranges = texts.words(*texts.utf8(batch.column("text")), texts.alphanumeric_word_bytes())
        ids = np.asarray(batch.column("id"))
        for first in range(0, ids.size, DOCUMENTS):
            n_words = np.diff(ranges[first: first + DOCUMENTS + 1])
            found = hashes[ranges[first]: ranges[first + n_words.size]]
            scores = queries.scores(found, np.repeat(np.arange(n_words.size), n_words), n_words)
            order = np.argsort(ids[first: first + DOCUMENTS], kind="stable")
            best.add(scores[:, order], scores[:, order] > 0, ids[first: first + DOCUMENTS][order])
    yield _ranked(best)


def search(
    docs: DataFrame, queries: DataFrame, *, id_column: str = "doc_id", text: str = "text", query_id: str = "item_id",
    query_text: str = "text", most: int = 20, index: DataFrame | None = None,
) -> DataFrame:
    """The ``most`` best documents for every query: ``query_id``, ``rank``, ``id_column``, ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    A score adds up, over the query's words with repeats, the word's weight (higher for terms
    that fewer documents hold) times a share that grows with the word's occurrences in the
    document and falls with the document's length. Equal scores are ordered by id; documents
    that share no word with a query are not returned for it.

    NULL and empty texts have no terms. Repeated rows are documents of their own, and a
    repeated query is answered each time. A document with a NULL id comes before others of
    equal score. ``index`` takes the result of ``build_index`` for the same documents.
    """
    spark = docs.sparkSession
    lowest = -(2**63) + 1
    index = build_index(docs, id_column=id_column, text=text) if index is None else index
    rows = docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(lowest)).alias("id"), F.col(text).alias("text"))
    size = index.select(
        F.sum(F.size("id")).alias("documents"), F.sum(F.aggregate("n_words", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("words")
    ).first()
    ranked = "query bigint, score bigint, id bigint"
    kinds = {**dict(docs.dtypes), query_id: dict(queries.dtypes)[query_id]}
    result = spark.createDataFrame([], f"`{query_id}` {kinds[query_id]}, rank int, `{id_column}` {kinds[id_column]}, score bigint")
    if not size.documents:
        return result
    for block in query_blocks(queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))):
        shared = spark.sparkContext.broadcast(block)
        held = index.select("term", "holders").mapInArrow(lambda b, q=shared: _holders(q.value, b), "term bigint, n bigint")
        block.weigh({r.term: r.n for r in held.groupBy("term").agg(F.sum("n").alias("n")).collect()}, size.documents, size.words)
        shared = spark.sparkContext.broadcast(block)

        def scored(ids: DataFrame, q=shared) -> DataFrame:
            ids = texts.broadcast_if_small(ids, F.lit(16))
            chosen = rows.join(ids, "id", "left_semi")
            return best_rows(chosen.mapInArrow(lambda b: _score(q.value, most, b), ranked), ["query"], most)

        signatures = index.select("width", "id", "n_words", "most", "slices")
        promising = best_rows(signatures.mapInArrow(lambda b, q=shared: _promising(q.value, most, b), ranked), ["query"], most)
        # The score of the last wanted place among these: nothing below it can be in the result.
        least = np.ones(len(block.ids), np.int64)
        for r in scored(stored(promising.select("id").distinct(), "promising")).where(F.col("place") == most - 1).collect():
            least[r.query] = r.score
        reaching = signatures.mapInArrow(lambda b, q=shared, least=least: _reaching(q.value, least, b), "id bigint")
        found = scored(stored(reaching.distinct(), "reaching"))
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query bigint, name {kinds[query_id]}")
        found = stored(found.join(F.broadcast(names), "query"), "ranked")
        result = result.union(found.select(
            "name", (F.col("place") + 1).cast("int"), F.when(F.col("id") > lowest, F.col("id")).cast(kinds[id_column]), "score"
        ))
    return result


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are closest in words to each benchmark item? The best 20 for each."""
    return search(texts.documents(spark, root, "doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
