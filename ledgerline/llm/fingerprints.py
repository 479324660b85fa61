"""Document fingerprints: a Merkle tree over sections and paragraphs, in SQL functions only.

A text is cut after empty lines into sections, a section at line breaks into paragraphs.
Paragraph digests hash into section digests and those into the root, so equal roots mean
equal texts. The fingerprint is text::

    <root>:<section>;<section>...    section = <paragraph>,<paragraph>...

where a paragraph is written as one short mark per ``BLOCK`` characters. Comparing two
fingerprints branch by branch shows where texts differ; the share of common marks tells
how alike they are. An edit changes marks in its own paragraph only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import ordering, texts

BLOCK = 32
MARK = 6


def _sections(text: Column) -> Column:
    return F.split(text, r"(?<=\n\n)")


def root(text: Column) -> Column:
    """SHA-256 root of the tree; equal exactly for equal texts."""
    def section(s: Column) -> Column:
        return F.sha2(F.concat_ws("", F.transform(F.split(s, "\n"), lambda p: F.sha2(p, 256))), 256)

    return F.sha2(F.concat_ws("", F.transform(_sections(text), section)), 256)


def branches(text: Column) -> Column:
    """The marks of all paragraphs, sections parted by ``;`` and paragraphs by ``,``."""
    def paragraph(p: Column) -> Column:
        blocks = F.regexp_extract_all(p, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
        return F.concat_ws("", F.transform(blocks, lambda b: F.substring(F.md5(b), 1, MARK)))

    def section(s: Column) -> Column:
        return F.concat_ws(",", F.transform(F.split(s, "\n"), paragraph))

    return F.concat_ws(";", F.transform(_sections(text), section))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(root(text), F.lit(":"), branches(text))


def marks(print_: Column) -> Column:
    """The distinct marks of a fingerprint, to compare with ``likeness``."""
    return F.array_distinct(F.regexp_extract_all(F.substring_index(print_, ":", -1), F.lit(f"[0-9a-f]{{{MARK}}}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of marks in common between two lists of ``marks``: 1 for the same set, 0 for none."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Where two fingerprints differ: ``section:paragraph`` positions from 0, in order."""
    def padded(x: Column, y: Column) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.size(x), F.size(y)) - 1)

    left, right = F.split(F.substring_index(a, ":", -1), ";"), F.split(F.substring_index(b, ":", -1), ";")

    def in_section(i: Column) -> Column:
        x = F.split(F.coalesce(F.get(left, i), F.lit("")), ",")
        y = F.split(F.coalesce(F.get(right, i), F.lit("")), ",")
        differing = F.filter(padded(x, y), lambda j: ~F.get(x, j).eqNullSafe(F.get(y, j)))
        return F.transform(differing, lambda j: F.concat_ws(":", i, j))

    return F.flatten(F.transform(padded(left, right), in_section))


def edited_fingerprints(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text, of an edit of it, and of the document after it.

    The edit replaces the last quarter of a text by the start of the next document's text
    (by ascending id, after the last the first; NULL ids come first, equal ids go by text
    digest). Returns one row per input row: the id, ``n_chars``, ``edited_text``,
    ``fingerprint``, ``edited_fingerprint`` and ``next_fingerprint``. NULL texts count as
    empty. A single document is its own successor.

    Texts are shuffled once, by key; what moves on to the preceding document is its
    replacement text and the fingerprint.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(ordering.document_key(id_column, text).alias("key"), body.alias("body"))
    keys = docs.select(ordering.document_key(id_column, text).alias("key"), F.char_length(body).alias("n_chars"))
    follows = ordering.with_next(keys.dropDuplicates(["key"])).select(
        F.col("next_key").alias("key"), F.col("key").alias("owner"), F.floor(F.col("n_chars") / 4).cast("int").alias("take")
    )
    rows = rows.withColumn("fingerprint", fingerprint(F.col("body")))
    given = (
        rows.join(follows, "key")
        .select(F.col("owner").alias("key"), F.expr("left(body, take)").alias("tail"), F.col("fingerprint").alias("next_fingerprint"))
        .dropDuplicates(["key"])
    )
    size = F.char_length("body")
    kept = F.substr("body", F.lit(1), (size - F.floor(size / 4)).cast("int"))
    return (
        rows.join(given, "key")
        .select(
            F.col("key.id").alias(id_column), size.cast("bigint").alias("n_chars"),
            F.concat(kept, "tail").alias("edited_text"), "fingerprint", "next_fingerprint",
        )
        .withColumn("edited_fingerprint", fingerprint(F.col("edited_text")))
    )


def document_fingerprints(spark: SparkSession, root_dir: str) -> DataFrame:
    """How well do fingerprints recognise an edited document, against an unrelated one?"""
    prints = edited_fingerprints(texts.documents(spark, root_dir, "doc_id", "text"))
    own, edited, following = (marks(F.col(c)) for c in ("fingerprint", "edited_fingerprint", "next_fingerprint"))
    return prints.select("*", own.alias("own"), edited.alias("edited"), following.alias("following")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
