"""Secret scans over every version of every file, each distinct text scanned once.

A blob ledger keeps one row per scanned text, named by the text's SHA-256, and rule
version. A scan looks up the texts it is given, reads only those the ledger lacks for the
current rules, appends what it found, and joins the findings back to all paths holding
the text. Ledger rows are facts that can be written twice without harm, so a scan that
stops half-way is simply run again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm import texts
from ledgerline.session import scratch_path

ship_by_value(__name__)

# A private key reaches from its BEGIN line through its END line. Where that line is missing,
# it reaches through the encryption fields and base64 runs that follow, which may be quoted,
# indented or joined by written-out line breaks. The last run may be short.
_KEY_END = r"[^-]*+(?:-(?!----(?:BEGIN|END)\x20)[^-]*+)*+-----END\x20[A-Z ]{0,40}PRIVATE KEY-----"
_KEY_GAP = r"""(?:[\s"'+,;>|#*]|-(?!-)|\\+[nr])"""
_KEY_RUNS = (
    rf"(?:{_KEY_GAP}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:{_KEY_GAP}*+[A-Za-z0-9+/]{{16,}}+=*+)++(?:(?<!=){_KEY_GAP}++[A-Za-z0-9+/]++=*+)?)?"
)

# Secret kinds: name, pattern, flags, and how long the named group (0: all) must be.
RULES = (
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I, 2, 12),
    ("access", r"AKIA[A-Z0-9]+", re.A, 0, 18),
    ("hex", r"[0-9a-f]{16,}", re.A, 0, 16),
    ("private_key", rf"-----BEGIN [A-Z ]{{0,40}}PRIVATE KEY-----(?:{_KEY_END}|{_KEY_RUNS})", re.A, 0, 1),
)
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]

SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules string, spans {SPANS}"


def blob_id(text: str | Column) -> Column:
    """The content address of a text; NULL is the empty text."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def find_spans(text: str) -> list[dict]:
    """All secrets in ``text`` by start, then by the order of ``RULES``.

    Matches of one kind are leftmost and do not overlap; too short ones are dropped
    after matching. Positions count characters, ends are exclusive.
    """
    found = []
    for rank, (kind, pattern, flags, group, least) in enumerate(RULES):
        for m in re.finditer(pattern, text, flags):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, m.end(), kind))
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = [find_spans(t or "") for t in batch.column("text").to_pylist()]
        rules = pa.array([RULES_VERSION] * batch.num_rows, pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("blob"), rules, pa.array(spans, kind)], ["blob", "rules", "spans"])


def update_ledger(versions: DataFrame, ledger: str, *, path: str, text: str) -> DataFrame:
    """Scan the texts of ``versions`` that ``ledger`` lacks; return its rows for the current rules.

    ``path`` names a column telling rows apart. Among paths with equal text only one is
    read (rows repeating path and text may each be read, which changes nothing). The result has one row per blob.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == RULES_VERSION)
    rows = versions.select(blob_id(text).alias("blob"), F.struct(path).alias("at"), F.col(text).alias("text"))
    new = rows.groupBy("blob").agg(F.min("at").alias("at")).join(known.select("blob"), "blob", "left_anti")
    rows.join(new, ["blob", "at"]).select("blob", "text").mapInArrow(_scan, LEDGER).write.mode("append").parquet(ledger)
    spark.catalog.refreshByPath(ledger)
    return spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == RULES_VERSION).dropDuplicates(["blob"])


def scan_versions(versions: DataFrame, ledger: str, *, path: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in every version: ``versions`` without its text, plus ``secrets`` (a list of spans).

    A column of ``versions`` that is already named ``secrets`` is replaced.
    One row per input row; repeated rows each keep theirs. NULL and empty texts have an
    empty list. ``ledger`` is a folder on shared storage, created when missing. Blobs
    without findings are left out of the last join, so it moves only keys and findings.
    """
    found = update_ledger(versions, ledger, path=path, text=text).where(F.size("spans") > 0)
    rows = versions.select(F.struct(*[c for c in versions.columns if c not in (text, "secrets")]).alias("row"), blob_id(text).alias("blob"))
    return rows.join(found.select("blob", "spans"), "blob", "left").select(
        "row.*", F.coalesce("spans", F.array().cast(SPANS)).alias("secrets")
    )


def _redacted(text: str, spans: list[dict], mask: str) -> str:
    parts, at = [], 0
    for s in spans:
        if s["end"] > at:
            if s["start"] >= at:
                parts += [text[at: s["start"]], mask]
            at = s["end"]
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, ledger: str, *, path: str = "doc_id", text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay."""
    found = update_ledger(docs, ledger, path=path, text=text).where(F.size("spans") > 0)
    rows = docs.select(F.struct(*docs.columns).alias("row"), blob_id(text).alias("blob"))
    joined = rows.join(found.select("blob", "spans"), "blob", "left")

    @F.udf("string", useArrow=True)
    def clean(value, spans):
        return _redacted(value or "", spans or [], mask)

    masked = F.when(F.col("spans").isNull(), F.col(f"row.{text}")).otherwise(clean(f"row.{text}", "spans"))
    return joined.select(*[masked.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Which secrets does each document hold, and where? One row per document.

    ``base_sha256`` digests the spans of the three basic kinds; ``spans`` lists them all.
    """
    found = scan_versions(texts.documents(spark, root, "doc_id", "text"), scratch_path(spark, "secret-ledger"))
    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
    )
