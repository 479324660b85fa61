"""Incremental reads from relational sources over JDBC.

The watermark filter is an ordinary ``where`` on a literal, which Spark pushes into the
database's ``WHERE`` clause, and the read is split over several connections by a numeric
or time partition column. The source may be a table name or a query text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_url(kind: str, host: str, port: int | str, database: str) -> str:
    """``jdbc:<kind>://<host>:<port>/<database>``."""
    return f"jdbc:{kind}://{host}:{port}/{database}"


def relation(table_or_query: str) -> str:
    """A table name as it is, or a query text wrapped as a derived table."""
    text = table_or_query.strip()
    if text.lower().startswith(("select", "with")):
        return f"({text}) src"
    return text


def scan_jdbc_incremental(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    watermark_column: str,
    watermark: dt.datetime,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Rows of a table or query changed at or after ``watermark``, filtered in the database.

    With ``partition_column`` and bounds the read runs as ``num_partitions`` parallel
    range queries; the bounds only split the work, no row is dropped outside them.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", relation(table_or_query))
    reader = reader.option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None and lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    mark = F.lit(watermark.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    return reader.load().where(F.col(watermark_column) >= mark)
