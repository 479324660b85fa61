"""Quality classifier: text evidence of each document weighed with what its site is like.

Hierarchical empirical Bayes in three levels. The global prior is the share of good
documents among the labelled ones. A host's posterior is the mean of its documents'
classifier probabilities, drawn towards the global prior; a path's posterior is drawn
towards its host's. How strongly follows from how much hosts really differ, so hosts and
paths with few documents stay near the level above. A document's score combines its own
evidence with its path's posterior.

Evidence is a table of log-likelihood ratios per binned text feature, counted over all
labelled documents. Everything is grouped aggregation; texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.keys import bounded_broadcast
from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm import texts
from ledgerline.session import scratch_path

ship_by_value(__name__)

BINS = 20
# Documents scoring below this are rejected.
ACCEPTED = 0.3
# Text bytes measured at a time; the working arrays take up to a hundred times as much.
SLICE_BYTES = 1_000_000


def _distinct_share(data: np.ndarray, offsets: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Per text, the share of different ones among its words (runs of bytes marked in ``parts``)."""
    hashes, ranges = texts.words(data, offsets, parts)
    counts = np.diff(ranges)
    owner = np.repeat(np.arange(counts.size), counts)
    _, first = np.unique(texts.mix(hashes + texts.mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)
    return np.bincount(owner[first], minlength=counts.size) / np.maximum(counts, 1)


def feature_bins(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bin numbers of the features of each text, from 0 to ``BINS``; one row per text.

    Share of symbols, of capitals, of distinct words and of distinct lines; text length on
    a log scale.
    """
    def per_text(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[offsets[1:]] - total[offsets[:-1]]

    symbol = np.zeros(256, bool)
    symbol[list(b"!#$%&*+<=>@[]^_{|}~")] = True
    capital = np.zeros(256, bool)
    capital[0x41:0x5B] = True
    capitals = capital[data]
    # Accented Latin capitals: 0xC3 and a byte from 0x80 to 0x9E.
    capitals[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    size = per_text((data & 0xC0) != 0x80)
    lines = np.ones(256, bool)
    lines[0x0A] = False
    values = [
        2 * per_text(symbol[data]) / np.maximum(size, 1),
        per_text(capitals) / np.maximum(size, 1),
        _distinct_share(data, offsets, texts.spaced_word_bytes()),
        _distinct_share(data, offsets, lines),
        np.log1p(size) / 15,
    ]
    return np.minimum(np.floor(np.stack(values, 1) * BINS), BINS).astype(np.int32)


def with_bins(docs: DataFrame, text: str) -> DataFrame:
    """``row`` (a struct of all input columns) and ``bins``, the text's feature bins."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, ("row", text), SLICE_BYTES):
            bins = feature_bins(*texts.utf8(texts.column(batch, ("row", text))))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bins) + 1) * bins.shape[1], pa.int32()), pa.array(bins.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists], ["row", "bins"])

    return rows.mapInArrow(measure, f"row {rows.schema['row'].dataType.simpleString()}, bins array<int>")


def learn_evidence(labelled: DataFrame, *, text: str = "text", label: str = "quality") -> tuple[float, dict[tuple[int, int], float]]:
    """``(prior, weights)``: the share of good documents and each (feature, bin)'s log-likelihood ratio.

    The table has at most features x bins rows whatever the input. Rare bins are drawn to 0.
    """
    known = labelled.where(F.col(label).isNotNull()).select(text, label)
    rows = with_bins(known, text).select((F.col(f"row.{label}") == 1).cast("int").alias("good"), "bins")
    counts = rows.select("good", F.posexplode("bins").alias("feature", "bin")).groupBy("feature", "bin").agg(
        F.sum("good").alias("good"), F.count("*").alias("n")
    )
    found = counts.collect()
    n = sum(r.n for r in found if r.feature == 0)
    good = sum(r.good for r in found if r.feature == 0)
    prior = (good + 1) / (n + 2)
    weights = {}
    for r in found:
        # One pseudo-document at the prior's odds.
        share_good = (r.good + prior) / (good + 1)
        share_bad = (r.n - r.good + 1 - prior) / (n - good + 1)
        weights[r.feature, r.bin] = math.log(share_good / share_bad)
    return prior, weights


def evidence(bins: Column, weights: dict[tuple[int, int], float]) -> Column:
    """Summed log-likelihood ratios of a text; bins never seen in training count nothing."""
    if not weights:
        return F.lit(0.0)
    table = F.create_map(*[F.lit(x) for (f, b), w in sorted(weights.items()) for x in (f * 100 + b, w)])
    terms = F.transform(bins, lambda b, i: F.coalesce(F.try_element_at(table, i * 100 + b), F.lit(0.0)))
    return F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_posteriors(judged: DataFrame, prior: float, host: str, path: Sequence[str]) -> DataFrame:
    """Good-document rates per host and path, shrunk towards the level above.

    ``judged`` has the host and path columns and ``likely``, each document's probability
    from its own text. Returns ``site`` (struct of host and path columns), ``host_rate``
    and ``path_rate``.
    """
    paths = judged.groupBy(F.struct(host, *path).alias("site")).agg(F.sum("likely").alias("sum"), F.count("*").alias("n"))
    # Stored, as the texts behind it would otherwise be judged again for every use.
    stored = scratch_path(judged.sparkSession, "site-sums")
    paths.write.parquet(stored)
    paths = judged.sparkSession.read.parquet(stored)
    hosts = paths.groupBy(F.struct(F.col(f"site.{host}")).alias("host")).agg(F.sum("sum").alias("host_sum"), F.sum("n").alias("host_n"))
    # Variance between hosts beyond what drawing documents at random would give.
    mean = F.col("host_sum") / F.col("host_n")
    spread, chance = hosts.agg(
        F.sum(F.col("host_n") * (mean - prior) ** 2) / F.sum("host_n"), F.count("*") * prior * (1 - prior) / F.sum("host_n")
    ).first()
    between = max((spread or 0.0) - (chance or 0.0), 1e-4)
    strength = max(prior * (1 - prior) / between - 1, 1.0)
    rated = hosts.select("host", ((F.col("host_sum") + strength * prior) / (F.col("host_n") + strength)).alias("host_rate"))
    return (
        paths.withColumn("host", F.struct(F.col(f"site.{host}")))
        .join(rated, "host")
        .select("site", "host_rate", ((F.col("sum") + strength * F.col("host_rate")) / (F.col("n") + strength)).alias("path_rate"))
    )


def judge(
    docs: DataFrame, labelled: DataFrame, *, text: str = "text", label: str = "quality", host: str = "source", path: Sequence[str] = ("lang",)
) -> DataFrame:
    """Every input row as struct ``row``, with ``evidence``, ``host_rate``, ``path_rate`` and ``score``.

    ``labelled`` holds texts with a 0/1 ``label`` (NULL labels are left out). NULL hosts
    and paths are sites of their own; NULL and empty texts are judged as empty; repeated
    rows are judged alike. Without labels every document scores 0.5 and is accepted.
    """
    prior, weights = learn_evidence(labelled, text=text, label=label)
    site = F.struct(*[F.col(f"row.{c}").alias(c) for c in (host, *path)])
    told = evidence(F.col("bins"), weights)
    likely = 1 / (1 + F.exp(-(told + math.log(prior / (1 - prior)))))
    judged = with_bins(docs.select(host, *path, text), text).select(site.alias("site"), likely.alias("likely"))
    sites = site_posteriors(judged.select("site.*", "likely"), prior, host, path)
    rows = with_bins(docs, text).select("row", site.alias("site"), told.alias("evidence"))
    score = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("path_rate")))))
    return rows.join(bounded_broadcast(sites), "site").select("row", "evidence", "host_rate", "path_rate", score.alias("score"))


def accepted(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents good enough to train on, with all their columns."""
    return judge(docs, labelled).where(F.col("score") >= ACCEPTED).select("row.*")


def labelled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Texts with their quality labels."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    return texts.labelled_documents(texts.documents(spark, root, "doc_id", "text"), labels)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to train on, and how much does their site say about it?"""
    found = judge(texts.documents(spark, root, "doc_id", "text", "source", "lang"), labelled_documents(spark, root))
    return found.select("row.doc_id", "evidence", "host_rate", "path_rate", "score", (F.col("score") >= ACCEPTED).alias("accepted"))
