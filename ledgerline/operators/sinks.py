"""Writes: counted appends, run-replaceable appends, atomic snapshots and exports.

Every write reports the rows it stored through an ``Observation`` attached to the write
itself, so the count belongs to this write alone and needs no second scan of the target.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.hashing import parse_key_list
from ledgerline.functions.storage import exists, list_dirs

# Text options under which delimited exports read back exactly: fields quoted where
# needed with doubled quotes, padding kept, NULL as an empty unquoted field and empty
# text as "", microsecond times.
CSV_ROUND_TRIP = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Quoted empty text reads back as this marker (unquoted empty is NULL), then as ''.
EMPTY_TEXT_MARK = "\u0000"
CSV_READ_BACK = {
    "escape": '"',
    "emptyValue": EMPTY_TEXT_MARK,
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_counted(
    df: DataFrame,
    path: str,
    mode: str = "append",
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict | None = None,
) -> int:
    """Write ``df`` and return the number of rows this write stored (0 when empty)."""
    obs = Observation(f"written_{uuid.uuid4().hex}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if options:
        writer = writer.options(**options)
    writer.save(path)
    return int(obs.get.get("rows", 0))


def partition_folder(values: dict[str, str]) -> str:
    """The relative folder of one partition, with special characters escaped as Spark does."""
    escaped = {c: re.sub(r"[\x00-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda m: f"%{ord(m[0]):02X}", v) for c, v in values.items()}
    return "/".join(f"{c}={v}" for c, v in escaped.items())


def write_append(
    df: DataFrame, path: str, run_column: str = "bz_run_id", many_runs: bool = False, batch: dict[str, str] | None = None
) -> int:
    """Append stamped rows, partitioned by run id, replacing any earlier rows of the same
    run ids (dynamic partition overwrite). Returns the rows written.

    Rerunning a run therefore replaces its batch instead of duplicating it, and a run
    stopped part-way leaves nothing behind once it is run again. A write of a single run
    names it in ``batch`` (``{"bz_run_id": "r1"}``), so that a rerun without rows empties the
    batch as well; further entries keep writers apart that share a target within one run.
    ``many_runs`` gathers each run's rows before the write, so that not every task writes a
    file for every run; large runs are split over several tasks.
    """
    parts = list(batch) if batch else [run_column]
    if batch:
        df = df.withColumns({c: F.lit(v) for c, v in batch.items()})
    if many_runs:
        df = df.hint("rebalance", run_column)
    options = {"partitionOverwriteMode": "dynamic"}
    written = write_counted(df, path, mode="overwrite", partition_by=parts, options=options)
    if batch and written == 0:
        write_counted(df.limit(0).drop(*parts), f"{path.rstrip('/')}/{partition_folder(batch)}", mode="overwrite")
    return written


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a run-partitioned target with an explicit schema, keeping run ids as text."""
    return spark.read.schema(schema).parquet(path)


def rows_per_run(spark: SparkSession, path: str, schema, run_column: str = "bz_run_id") -> DataFrame:
    """``rows_written`` of every run in a run-partitioned target, without reading its data columns."""
    stored = read_appended(spark, path, schema)
    return stored.groupBy(run_column).agg(F.count(F.lit(1)).alias("rows_written"))


def write_snapshot(spark: SparkSession, df: DataFrame, table: str, root: str) -> int:
    """Replace catalog table ``table`` with a full extract; readers never see half of it.

    The extract is written to a new folder under ``root``; only then is the table pointed
    at it (a catalog metadata change), so a reader sees the old or the new contents.
    Returns the rows written.
    """
    location = f"{root.rstrip('/')}/{table}/v_{uuid.uuid4().hex}"
    n = write_counted(df, location, mode="errorifexists")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE `{table}` SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return n


def write_version(df: DataFrame, table: str) -> int:
    """Write ``df`` as a new version of the table stored under the folder ``table``.

    Readers (``current_version``) move to it once it is complete, so a write that stops
    leaves the table as it was. Returns the rows written.
    """
    name = f"v_{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:8]}"
    return write_counted(df, f"{table.rstrip('/')}/{name}", mode="errorifexists")


def current_version(table: str) -> str | None:
    """The folder of the newest complete version of a table, or None if it has none.

    Complete versions carry the ``_SUCCESS`` file that Spark leaves when a write ends.
    """
    base = table.rstrip("/")
    complete = [d for d in list_dirs(base) if d.startswith("v_") and exists(f"{base}/{d}/_SUCCESS")]
    return f"{base}/{max(complete)}" if complete else None


def excluded_columns(df: DataFrame, exclusions: str | None) -> list[str]:
    """Columns of ``df`` named in list text of exclusions; absent names are ignored."""
    names = {n.lower() for n in parse_key_list(exclusions)}
    return [c for c in df.columns if c.lower() in names]


def export_dataset(
    df: DataFrame, path: str, file_type: str | None, delimiter: str | None, exclusions: str | None
) -> int:
    """Write ``df`` minus excluded columns to ``path`` in the export format.

    Delimited exports carry a header; text holding the delimiter, quotes or line ends is
    quoted and padding is kept, so every value survives. Returns the rows written.
    """
    out = df.drop(*excluded_columns(df, exclusions))
    fmt = (file_type or "parquet").strip().lower()
    if fmt == "csv":
        opts = dict(CSV_ROUND_TRIP, header="true", sep=delimiter or ",")
        return write_counted(out, path, mode="overwrite", fmt="csv", options=opts)
    if fmt == "json":
        opts = {"timestampFormat": CSV_ROUND_TRIP["timestampFormat"], "ignoreNullFields": "false"}
        return write_counted(out, path, mode="overwrite", fmt="json", options=opts)
    return write_counted(out, path, mode="overwrite", fmt=fmt)


def read_export(spark: SparkSession, path: str, schema, file_type: str | None, delimiter: str | None) -> DataFrame:
    """Read an export back with its header, delimiter and the dataset's types."""
    fmt = (file_type or "parquet").strip().lower()
    if fmt == "csv":
        opts = dict(CSV_READ_BACK, header="true", sep=delimiter or ",")
        raw = spark.read.schema(schema).options(**opts).csv(path)
        text_cols = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
        return raw.select(
            *[
                F.when(F.col(c) == EMPTY_TEXT_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if c in text_cols else F.col(c)
                for c in raw.columns
            ]
        )
    if fmt == "json":
        return spark.read.schema(schema).option("timestampFormat", CSV_READ_BACK["timestampFormat"]).json(path)
    return spark.read.schema(schema).format(fmt).load(path)
