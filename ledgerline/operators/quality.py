"""Data-quality reports over sources and logs: duplicates, NULL keys and hash collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.hashing import composite_hash


def duplicate_keys(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keys occurring more than once in one extract: repeats versus conflicting rows.

    Two partial aggregates (per distinct row, then per key), so a hot key is counted on
    the map side rather than gathered.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(version, *keys).agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_key.where(F.col("row_count") >= 2).select(
        version, *keys, "row_count", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )


def row_counts(df: DataFrame, name: str) -> DataFrame:
    """One row: the table's name, its rows, its distinct rows and the extra copies."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
    )


def null_counts(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Per column: rows where it is NULL, and all rows of the table (one pass)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.col(f"_null_{i}").alias("null_rows"),
                        F.col("_total").alias("total_rows"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def hash_collisions(keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys whose ``composite_hash`` is shared with another distinct key.

    Keys are hashed once; the shared hashes are found by a grouped count and joined back
    to their keys. NULL parts are skipped by the hash, so ``(1, NULL)`` and ``(NULL, ...)``
    style collisions are found along with true 64-bit ones.
    """
    distinct = keys_df.select(*keys).distinct().withColumn("composite_hash", composite_hash(list(keys)))
    shared = (
        distinct.groupBy("composite_hash")
        .agg(F.count(F.lit(1)).alias("keys_sharing"))
        .where(F.col("keys_sharing") > 1)
    )
    return distinct.join(shared, "composite_hash").select("composite_hash", *keys, "keys_sharing")
