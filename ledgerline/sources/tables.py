"""Sources named by a load spec: catalog tables, stored SQL and folders of files."""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.shipping import ship_by_value
from ledgerline.sources import landed

ship_by_value(__name__)

# Reader options that keep microsecond timestamps in text formats.
MICROS_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def relation_name(spark: SparkSession, catalog: str | None, schema: str | None, table: str) -> str:
    """The name under which a spec's source table is read.

    A configured catalog keeps the three-part name. Otherwise the session catalog has a
    single namespace level, so the parts are joined with ``__`` into one identifier.
    """
    parts = [p for p in (catalog, schema, table) if p]
    if catalog and spark.conf.get(f"spark.sql.catalog.{catalog}", None):
        return ".".join(f"`{p}`" for p in parts)
    return "`" + "__".join(parts) + "`"


def is_empty_sql(code: str | None) -> bool:
    """True when stored SQL is NULL, blank, or the word ``null`` in any case."""
    return code is None or code.strip().lower() in ("", "null")


def scan_table(spark: SparkSession, catalog: str | None, schema: str | None, table: str) -> DataFrame:
    """The whole source table a spec names, unchanged."""
    return spark.table(relation_name(spark, catalog, schema, table))


def scan_sql(spark: SparkSession, code: str) -> DataFrame:
    """The result of the SQL text stored in a spec; the spec's table name is not used."""
    return spark.sql(code)


def scan_spec_source(spark: SparkSession, spec: dict) -> DataFrame:
    """Read a catalog source of a spec: the stored SQL if any, else the whole table."""
    code = spec.get("transformation_code")
    if is_empty_sql(code):
        return scan_table(spark, spec.get("source_catalog"), spec.get("source_schema"), spec["source_table"])
    return scan_sql(spark, code)


def scan_files(
    spark: SparkSession,
    path: str,
    file_type: str | None = None,
    schema: T.StructType | str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A folder of files in the spec's format (Parquet by default).

    Text formats take the given schema so values come back with the source's types and
    no inference pass runs; JSON timestamps are read with microseconds.
    """
    fmt = (file_type or "parquet").strip().lower()
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.option("timestampFormat", MICROS_TIMESTAMP)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def scan_csv_multiline(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A CSV sheet whose quoted fields hold line breaks and doubled quotes (such as SQL).

    Fields are read as written: no white space is trimmed, quotes inside quoted fields
    are doubled, and a record may span lines. With a schema no inference pass runs.
    """
    reader = spark.read.options(
        header="true",
        multiLine="true",
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_delimited(spark: SparkSession, path: str, delimiter: str | None = None) -> DataFrame:
    """A delimited file, or a folder of them, with a header; all columns are text.

    Types are not inferred: they would take a second pass and could change with the
    contents from one load to the next.
    """
    return spark.read.options(
        header="true", sep=delimiter or ",", multiLine="true", quote='"', escape='"',
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(path)


def _archive_records(sep: str, headers: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for data in pdf["content"]:
                with zipfile.ZipFile(io.BytesIO(bytes(data))) as archive:
                    for info in archive.infolist():
                        if not info.filename.endswith(".csv"):
                            continue
                        with archive.open(info) as content:
                            records = landed.csv_records(content, sep)
                            records = itertools.islice(records, 1) if headers else itertools.islice(records, 1, None)
                            while part := list(itertools.islice(records, landed.PART_RECORDS)):
                                yield pd.DataFrame({"fields": part})

    return run


def scan_zipped_delimited(spark: SparkSession, path: str, delimiter: str | None = None) -> DataFrame:
    """Every ``.csv`` member of an archive, or of a folder of archives; all columns are text.

    Members must share one header, otherwise this raises ``ValueError``. Empty fields are
    NULL; missing fields at a record's end are NULL too and surplus ones are dropped. An
    unreadable archive fails the read.
    """
    archives = spark.read.format("binaryFile").load(path).select("content")
    headers = archives.mapInPandas(_archive_records(delimiter or ",", True), "fields array<string>").distinct().limit(2).collect()
    if len(headers) != 1:
        raise ValueError(f"{'different headers' if headers else 'no CSV member'} in the archives under {path}")
    records = archives.mapInPandas(_archive_records(delimiter or ",", False), "fields array<string>")
    return records.select(*[F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(n) for i, n in enumerate(headers[0].fields)])


__all__ = [
    "MICROS_TIMESTAMP",
    "is_empty_sql",
    "read_table",
    "relation_name",
    "scan_csv_multiline",
    "scan_delimited",
    "scan_files",
    "scan_spec_source",
    "scan_sql",
    "scan_table",
    "scan_zipped_delimited",
]
