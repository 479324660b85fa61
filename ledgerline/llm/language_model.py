"""Language-model scores: how well each word of a text follows from its neighbours on both sides.

A small network reads the word before and the word after a place and gives the
probability of every word class at it. Frequent words are classes of their own, all
others fall into classes by length and ending. Within such a class, a word is as likely as
the corpus shows it beside the classes of its two neighbours. The summed log-probabilities
of all words (a masked pseudo-likelihood) score a text.

Every word of the corpus is counted, however many there are. These counts stay in a table
on shared storage and meet the words of the texts in a join by word.

The network learns from every window of the corpus. Windows are counted over all
documents first; equal ones are trained on once, with their count. Shards of the counts
train in parallel, and their parameters are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm import texts
from ledgerline.session import scratch_path

ship_by_value(__name__)

# Class 0 stands for the edge of a text, 1 to 48 for shapes of rare words, the rest for
# frequent words.
SHAPES = 48
CLASSES = 256
HIDDEN = 32
ROUNDS = 6
STEPS = 30
RATE = 0.05

# What a word is counted beside: the class on its left, the class on its right, or anything.
ANYWHERE = 2 * CLASSES
BESIDE = ANYWHERE + 1

# Texts whose words are sent to the join together; places hold their number in 16 bits.
TEXTS = 1 << 16

# Word sums a task gathers before it adds them up by text.
SUMS = 2_000_000


def _word_table(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, shapes, offsets)`` of the words of all texts."""
    if data.size == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(offsets.size, np.int64)
    data = texts.lower_ascii()[data]
    start, end = texts.word_spans(data, offsets, texts.spaced_word_bytes())
    last = data[end - 1]
    ending = np.where((last >= 0x61) & (last <= 0x7A), 0, np.where(last >= 0x80, 1, 2))
    shape = 1 + np.minimum(end - start, 16) - 1 + 16 * ending
    return texts.range_hash(texts.prefix_sums(data), start, end), shape, np.searchsorted(start, offsets)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.slices(batches, "text"):
        word, n = np.unique(_word_table(*texts.utf8(batch.column("text")))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


class Vocabulary:
    """Maps word hashes to classes, and knows how often the words of a class stand where.

    ``spread`` is each class's log number of different words, with one for all unseen ones.
    ``seen`` and ``different`` count the words of each class (rows) and the different ones
    beside each neighbour class (columns). ``repeats`` names the table of single words.
    """

    def __init__(self, frequent: list[int]):
        hashes = np.array(frequent, np.int64).view(np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.classes = order + SHAPES + 1
        self.spread = np.zeros(CLASSES)
        self.seen = np.zeros((SHAPES + 1, BESIDE))
        self.different = np.zeros((SHAPES + 1, BESIDE))
        self.repeats = ""

    def windows(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(context, class, offsets)`` of every word; a context packs the classes left and right."""
        return self.word_windows(data, offsets)[1:]

    def word_windows(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The hash of every word, then what ``windows`` gives."""
        hashes, classes, ranges = _word_table(data, offsets)
        if self.hashes.size and hashes.size:
            at = np.minimum(np.searchsorted(self.hashes, hashes), self.hashes.size - 1)
            classes = np.where(self.hashes[at] == hashes, self.classes[at], classes)
        left, right = np.zeros_like(classes), np.zeros_like(classes)
        left[1:], right[:-1] = classes[:-1], classes[1:]
        filled = np.nonzero(np.diff(ranges) > 0)[0]
        left[ranges[filled]] = 0
        right[ranges[filled + 1] - 1] = 0
        return hashes, left * CLASSES + right, classes, ranges

    def log_share(self, shape: np.ndarray, context: np.ndarray, repeats: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The log-probability of words within their classes, given both neighbour classes.

        ``repeats`` tells how often each word was seen beside the given classes after the
        first time. A first sighting only shows that new words occur there, so it adds to the
        share that is dealt by the word's probability anywhere (absolute discounting by one).
        Thus a text of the corpus gains nothing from having been counted itself.
        """

        def share(beside: np.ndarray, below: np.ndarray) -> np.ndarray:
            seen = self.seen[shape, beside]
            return np.where(seen > 0, (repeats(beside) + self.different[shape, beside] * below) / np.maximum(seen, 1), below)

        anywhere = share(np.full_like(context, ANYWHERE), np.exp(-self.spread[shape]))
        return np.log((share(context // CLASSES, anywhere) + share(CLASSES + context % CLASSES, anywhere)) / 2)


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Runs of ``values`` between ``edges`` as a binary column."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), edges.size - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """``(values, row)`` of a binary column made by ``_binary``; NULL has no values."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    return data.view(kind), np.repeat(np.arange(len(column)), np.diff(offsets) // np.dtype(kind).itemsize)


def _rare_words(hashes: np.ndarray, context: np.ndarray, classes: np.ndarray, ranges: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """``(word, shape, places)`` of the different rare words; a place packs text number and context."""
    rare = np.nonzero(classes <= SHAPES)[0]
    order = rare[np.argsort(hashes[rare])]
    word = hashes[order]
    first = np.nonzero(np.concatenate([np.ones(min(word.size, 1), bool), word[1:] != word[:-1]]))[0]
    owner = np.repeat(np.arange(ranges.size - 1), np.diff(ranges))
    places = (owner[order] * CLASSES**2 + context[order]).astype(np.uint32)
    return pa.array(word[first].view(np.int64)), pa.array(classes[order[first]]), _binary(places, np.append(first, word.size))


def _count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From places sorted by word: the repeats of each word, and at last the sums of each class."""
    seen, different = np.zeros((2, (SHAPES + 1) * BESIDE), np.int64)
    names = ["word", "repeats", "place", "seen", "different"]

    def closed(word: np.ndarray, shape: np.ndarray, key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        nonlocal seen, different
        place = shape[key // BESIDE] * BESIDE + key % BESIDE
        seen += np.bincount(place, n, seen.size).astype(np.int64)
        different += np.bincount(place, minlength=seen.size)
        key, n = key[n > 1], n[n > 1]
        owner, first = np.unique(key // BESIDE, return_index=True)
        packed = _binary((n - 1) * 1024 + key % BESIDE, np.append(first, key.size))
        empty = pa.nulls(owner.size, pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(word[owner]), packed, empty, empty, empty], names)

    # The last word of a batch stays open, since the next batch may go on with it.
    word, shape, key, n = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows == 0:
            continue
        places, row = _unpacked(batch.column("places"), np.uint32)
        words = np.concatenate([word, np.asarray(batch.column("word"))])
        shapes = np.concatenate([shape, np.asarray(batch.column("shape"))])
        fresh = np.concatenate([[True], words[1:] != words[:-1]])
        owner = (np.cumsum(fresh) - 1)[word.size:][row] * BESIDE
        context = places.astype(np.int64) % CLASSES**2
        keys = np.concatenate([key, owner + context // CLASSES, owner + CLASSES + context % CLASSES, owner + ANYWHERE])
        weights = np.concatenate([n, np.ones(3 * owner.size, np.int64)])
        key, at = np.unique(keys, return_inverse=True)
        n = np.bincount(at, weights).astype(np.int64)
        words, shapes = words[fresh], shapes[fresh]
        last = np.searchsorted(key, (words.size - 1) * BESIDE)
        yield closed(words, shapes, key[:last], n[:last])
        word, shape, key, n = words[-1:], shapes[-1:], key[last:] % BESIDE, n[last:]
    yield closed(word, shape, key, n)
    place = np.nonzero(seen)[0]
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(place.size, pa.int64()), pa.nulls(place.size, pa.binary()), pa.array(place), pa.array(seen[place]), pa.array(different[place])], names
    )


def learn_vocabulary(docs: DataFrame, *, text: str = "text") -> Vocabulary:
    """The most frequent words of the corpus, and how often every other word stands beside which classes."""
    rows = docs.select(F.col(text).alias("text"))
    counts = rows.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = [r.word for r in counts.orderBy(F.desc("n"), "word").limit(CLASSES - SHAPES - 1).collect()]
    vocabulary = Vocabulary(frequent)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            found = _rare_words(*shared.value.word_windows(*texts.utf8(batch.column("text"))))
            yield pa.RecordBatch.from_arrays(list(found), ["word", "shape", "places"])

    repeats = scratch_path(docs.sparkSession, "word-repeats")
    placed = rows.mapInArrow(places, "word bigint, shape bigint, places binary").repartition("word").sortWithinPartitions("word")
    placed.mapInArrow(_count_repeats, "word bigint, repeats binary, place bigint, seen bigint, different bigint").write.parquet(repeats)
    sums = docs.sparkSession.read.parquet(repeats).where("word is null").groupBy("place").agg(F.sum("seen").alias("seen"), F.sum("different").alias("different"))
    for r in sums.collect():
        vocabulary.seen.flat[r.place], vocabulary.different.flat[r.place] = r.seen, r.different
    vocabulary.spread[: SHAPES + 1] = np.log(vocabulary.different[:, ANYWHERE] + 1)
    vocabulary.repeats = repeats
    return vocabulary


class Network:
    """Embeddings of both neighbours, one hidden layer, and a softmax over the classes."""

    SIZES = ((CLASSES, HIDDEN), (CLASSES, HIDDEN), (HIDDEN, CLASSES), (1, CLASSES))

    def __init__(self, values: np.ndarray | None = None):
        if values is None:
            rng = np.random.default_rng(1)
            values = np.concatenate([rng.normal(0, 0.1, a * b) for a, b in self.SIZES])
            values[-CLASSES:] = 0
        self.values = values.astype(np.float32)

    def parts(self) -> list[np.ndarray]:
        out, at = [], 0
        for a, b in self.SIZES:
            out.append(self.values[at: at + a * b].reshape(a, b))
            at += a * b
        return out

    def log_probabilities(self, context: np.ndarray) -> np.ndarray:
        """One row per context: the log-probability of every class there."""
        return self._forward(context)[1]

    def _forward(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right, out, bias = self.parts()
        hidden = np.tanh(left[context // CLASSES] + right[context % CLASSES])
        logits = hidden @ out + bias
        logits -= logits.max(1, keepdims=True)
        return hidden, logits - np.log(np.exp(logits).sum(1, keepdims=True))

    def train(self, context: np.ndarray, counts: np.ndarray, steps: int) -> None:
        """Adam steps on the full shard; ``counts`` has a row of class counts per context."""
        total = counts.sum()
        seen = counts.sum(1, keepdims=True)
        mean, square = np.zeros_like(self.values), np.zeros_like(self.values)
        for step in range(1, steps + 1):
            hidden, logs = self._forward(context)
            error = (np.exp(logs) * seen - counts) / total
            inner = (error @ self.parts()[2].T) * (1 - hidden**2)
            grads = [np.zeros((CLASSES, HIDDEN), np.float32), np.zeros((CLASSES, HIDDEN), np.float32)]
            np.add.at(grads[0], context // CLASSES, inner)
            np.add.at(grads[1], context % CLASSES, inner)
            slope = np.concatenate([g.ravel() for g in (*grads, hidden.T @ error, error.sum(0))])
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            self.values -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def learn_network(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> Network:
    """A network trained on all windows of ``docs``.

    The table of distinct windows has at most ``CLASSES`` cubed rows; each shard holds the
    windows of its own contexts, and the driver sees one parameter vector per shard.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            context, word, _ = shared.value.windows(*texts.utf8(batch.column("text")))
            window, n = np.unique(context * CLASSES + word, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(window // CLASSES), pa.array(window % CLASSES), pa.array(n)], ["context", "word", "n"])

    path = scratch_path(spark, "windows")
    rows = docs.select(F.col(text).alias("text"))
    counted = rows.mapInArrow(count, "context bigint, word bigint, n bigint").groupBy("context", "word").agg(F.sum("n").alias("n"))
    counted.repartition(8, "context").write.parquet(path)
    windows = spark.read.parquet(path).repartition(8, "context")
    network = Network()
    for _ in range(ROUNDS):
        start = network.values

        def improve(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            columns = [[np.asarray(b.column(c)) for c in ("context", "word", "n")] for b in batches]
            if sum(len(c[0]) for c in columns):
                context, word, n = (np.concatenate(c) for c in zip(*columns))
                contexts, row = np.unique(context, return_inverse=True)
                counts = np.zeros((contexts.size, CLASSES), np.float32)
                counts[row, word] = n
                own = Network(start)
                own.train(contexts, counts, STEPS)
                yield pa.RecordBatch.from_arrays([pa.array([own.values.tobytes()], pa.binary()), pa.array([float(n.sum())])], ["parameters", "n"])

        found = windows.mapInArrow(improve, "parameters binary, n double").collect()
        if found:
            weights = [r.n for r in found]
            network = Network(np.average([np.frombuffer(r.parameters, np.float32) for r in found], axis=0, weights=weights))
    return network


def _add_word_shares(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by word, repeats before places: what its rare words add to each text's sum.

    Rows of texts pass through.
    """
    names = ["at", "id", "n_words", "log_likelihood"]
    open_word, open_repeats = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting, size, kind = [], 0, pa.null()

    def added() -> pa.RecordBatch:
        text, row = np.unique(np.concatenate([w[0] for w in waiting]), return_inverse=True)
        sums = np.bincount(row, np.concatenate([w[1] for w in waiting]))
        return pa.RecordBatch.from_arrays([pa.array(text), pa.nulls(text.size, kind), pa.nulls(text.size, pa.int64()), pa.array(sums)], names)

    for batch in batches:
        if batch.num_rows == 0:
            continue
        kind = batch.column("id").type
        whole = batch.filter(pc.is_valid(batch.column("n_words")))
        if whole.num_rows:
            yield whole.select(names)
        words = np.concatenate([open_word, np.asarray(batch.column("word"))])
        owner = np.cumsum(np.concatenate([[True], words[1:] != words[:-1]])) - 1
        own = owner[open_word.size:] * BESIDE
        packed, row = _unpacked(batch.column("repeats"), np.int64)
        known = np.concatenate([open_repeats % 1024, own[row] + packed % 1024])
        packed = np.concatenate([open_repeats, packed])
        open_word, open_repeats = words[-1:], packed[known >= owner[-1] * BESIDE]
        places, row = _unpacked(batch.column("places"), np.uint32)
        if places.size:
            word, places = own[row], places.astype(np.int64)

            def repeats(beside: np.ndarray, word=word, known=np.append(known, -1), n=np.append(packed // 1024, 0)) -> np.ndarray:
                at = np.searchsorted(known[:-1], word + beside)
                return np.where(known[at] == word + beside, n[at], 0)

            shape = np.asarray(batch.column("shape").fill_null(0))[row]
            text = np.asarray(batch.column("at").fill_null(0))[row] + places // CLASSES**2
            waiting.append((text, vocabulary.log_share(shape, places % CLASSES**2, repeats)))
            size += text.size
        if size >= SUMS:
            yield added()
            waiting, size = [], 0
    if waiting:
        yield added()


def score_texts(docs: DataFrame, vocabulary: Vocabulary, network: Network, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_words`` and ``log_likelihood``, the summed log-probability.

    NULL and empty texts have no words and 0 as their sum; repeated rows score alike.
    The network's part is summed where the texts are read. Only the rare words with their
    places move to the table of word counts, and their sums back to the row they came from,
    known by its position in its partition.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, network))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = shared.value
        names = ["word", "shape", "places", "at", "id", "n_words", "log_likelihood"]
        at = TaskContext.get().partitionId() << 40
        for batch in (b.slice(i, TEXTS) for b in texts.slices(batches, "text") for i in range(0, b.num_rows, TEXTS)):
            hashes, context, word, ranges = vocabulary.word_windows(*texts.utf8(batch.column("text")))
            contexts, row = np.unique(context, return_inverse=True)
            logs = np.zeros(context.size)
            order = np.argsort(row, kind="stable")
            edges = np.searchsorted(row[order], np.arange(0, contexts.size + 4096, 4096))
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                part = order[a:b]
                logs[part] = network.log_probabilities(contexts[i * 4096: (i + 1) * 4096])[row[part] - i * 4096, word[part]]
            total = np.concatenate([[0], np.cumsum(logs)])
            sums = total[ranges[1:]] - total[ranges[:-1]]
            own = at + np.arange(batch.num_rows)
            none = [pa.nulls(own.size, t) for t in (pa.int64(), pa.binary())]
            spread = pa.array(texts.mix(own.astype(np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays([spread, *none, pa.array(own), batch.column("id"), pa.array(np.diff(ranges), pa.int64()), pa.array(sums)], names)
            found = _rare_words(hashes, context, word, ranges)
            n = len(found[0])
            empty = [pa.nulls(n, t) for t in (batch.column("id").type, pa.int64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([*found, pa.array(np.full(n, at)), *empty], names)
            at += batch.num_rows

    kind = docs.schema[id_column].dataType.simpleString()
    scored = f"at bigint, id {kind}, n_words bigint, log_likelihood double"
    known = spark.read.parquet(vocabulary.repeats).where("word is not null").select("word", "repeats")
    placed = rows.mapInArrow(score, f"word bigint, shape bigint, places binary, {scored}")
    sorted_words = placed.unionByName(known, allowMissingColumns=True).repartition("word").sortWithinPartitions("word", "at")
    sums = sorted_words.mapInArrow(lambda batches: _add_word_shares(shared.value[0], batches), scored)
    return sums.groupBy("at").agg(
        F.first("id", ignorenulls=True).alias(id_column), F.sum("n_words").alias("n_words"), F.sum("log_likelihood").alias("log_likelihood")
    ).drop("at")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How fluent is each document by a model of the whole corpus? Sum and mean per word."""
    docs = texts.documents(spark, root, "doc_id", "text")
    vocabulary = learn_vocabulary(docs)
    scored = score_texts(docs, vocabulary, learn_network(docs, vocabulary))
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
