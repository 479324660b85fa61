"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: look-alike letters and digits standing in for letters become the
plain letter, everything that is not part of a word becomes a space. A word's weight is
how much more often toxic documents hold it than others (log odds). An Aho-Corasick
automaton finds all lexicon words in one pass over a text; words inside an exception
phrase do not count. The weights found, set against the text's length, give the score
through a logistic curve fitted on labelled documents the lexicon was not learned from.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm import texts

ship_by_value(__name__)

# Characters written in place of the letters below them.
LOOKALIKES = (
    "0134578@$" "авеіјкмнорстухѕ" "αβεικνορτυχ",
    "oieastbas" "abeijkmhopctyxs" "abeiknoptux",
)

# Phrases in which a lexicon word is no insult.
EXCEPTIONS = ("clown fish", "clown car", "trash can", "trash bin", "pond scum", "stupid mistake", "sore loser")

# A lexicon word occurs in this many toxic documents or more, and at least this log odds.
LEAST_DOCUMENTS = 4
LEAST_WEIGHT = 2.0
# Labelled documents the score curve is fitted on, at most.
CURVE_ROWS = 50_000


class Folding(dict):
    """Translation table for ``str.translate``; characters are worked out when first met."""

    def __init__(self) -> None:
        super().__init__({ord(a): b for a, b in zip(*LOOKALIKES)})

    def __missing__(self, code: int) -> str:
        lower = chr(code).lower()
        self[code] = self.get(ord(lower), lower) if lower.isalnum() and len(lower) == 1 else " "
        return self[code]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folding = Folding()
    for batch in texts.slices(batches, "text"):
        toxic, other = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            (toxic if label else other).update(set((text or "").translate(folding).split()))
        words = list(toxic | other)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array([toxic[w] for w in words], pa.int64()), pa.array([other[w] for w in words], pa.int64())],
            ["word", "toxic", "other"],
        )


def learn_lexicon(labelled: DataFrame, *, text: str = "text", label: str = "toxic") -> dict[str, float]:
    """Weights of the words that mark toxic documents; repeated rows count each time."""
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), (F.col(label) == 1).alias("toxic"))
    totals = rows.agg(F.sum(F.col("toxic").cast("int")), F.count("*")).first()
    n_toxic = totals[0] or 0
    n_other = totals[1] - n_toxic
    counts = rows.mapInArrow(_count_words, "word string, toxic bigint, other bigint").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n_other + 1))
    strong = counts.where(F.col("toxic") >= LEAST_DOCUMENTS).select("word", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT)
    return {r.word: r.weight for r in strong.collect()}


def _automaton(lexicon: dict[str, float], exceptions: Sequence[str]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, weight in lexicon.items():
        found.add_word(f" {word} ", (len(word), weight))
    for phrase in exceptions:
        folded = " ".join(phrase.translate(Folding()).split())
        found.add_word(f" {folded} ", (len(folded), None))
    if len(found):
        found.make_automaton()
    return found


def _features(text: str, folding: Folding, automaton) -> tuple[float, float, float]:
    """Total weight found, weight per square root of the word count, and hits, each on a log scale."""
    words = text.translate(folding).split()
    hits, excused = [], []
    if words and len(automaton):
        for end, (size, weight) in automaton.iter(f" {' '.join(words)} "):
            (excused if weight is None else hits).append((end - size, end, weight))
    weights = [w for a, b, w in hits if not any(c <= a and b <= d for c, d, _ in excused)]
    total = sum(weights)
    return math.log1p(total), math.log1p(10 * total / max(len(words), 1)), float(bool(weights))


def weigh(docs: DataFrame, lexicon: dict[str, float], *, text: str = "text", exceptions: Sequence[str] = EXCEPTIONS) -> DataFrame:
    """Per row of ``docs``: ``row``, its columns but the text, and ``evidence``, what a score is made of."""
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, tuple(exceptions)))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding, automaton = Folding(), _automaton(*shared.value)
        for batch in batches:
            found = [_features(t or "", folding, automaton) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.list_(pa.float64()))], ["row", "evidence"])

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(find, f"row {row_type}, evidence array<double>")


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic regression by Newton steps with a small ridge; the constant comes first."""
    x = np.hstack([np.ones((len(evidence), 1)), evidence])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (toxic - p) - 0.1 * beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), slope)
    return beta.tolist()


def curve_score(evidence: Column, beta: list[float]) -> Column:
    total = F.lit(beta[0])
    for i, b in enumerate(beta[1:]):
        total = total + F.lit(b) * evidence[i]
    return 1 / (1 + F.exp(-total))


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, *, id_column: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """``docs`` without its text, plus ``score`` between 0 and 1 (higher: more likely toxic).

    A column of ``docs`` that is already named ``score`` is replaced.

    ``labelled`` holds texts with a 0/1 ``label``; rows without a label are left out. One
    third of it, by a checksum of the id, fits the score curve, the rest the lexicon. NULL
    and empty texts have no words and get the score of a text without findings; repeated
    rows are scored alike. Without any labelled rows every score is 0.5.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    for_curve = F.pmod(F.crc32(F.concat(F.lit("curve"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))), F.lit(3)) == 0
    lexicon = learn_lexicon(labelled.where(~for_curve), text=text, label=label)
    curve = weigh(labelled.where(for_curve).select(F.col(id_column).alias("id"), F.col(label).alias("label"), F.col(text).alias("text")), lexicon)
    rows = curve.orderBy(F.xxhash64("row.id"), "row.id", "row.label", "evidence").limit(CURVE_ROWS).collect()
    beta = fit_curve(np.array([r.evidence for r in rows]).reshape(len(rows), 3), np.array([float(r.row.label == 1) for r in rows]))
    weighed = weigh(docs.drop("score"), lexicon, text=text)
    return weighed.select("row.*", curve_score(F.col("evidence"), beta).alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic is each document? A quarter of the labels is held out to test the scores."""
    docs = texts.documents(spark, root, "doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    scored = score_toxicity(docs, texts.labelled_documents(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
