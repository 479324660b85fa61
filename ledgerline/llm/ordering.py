"""Order of all documents by id, worked out on keys alone and without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.session import scratch_path


def document_key(id_column: str, text: str) -> Column:
    """Id and text digest as one struct: rows are the same document if both agree, NULLs too."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest"))


def with_next(keys: DataFrame) -> DataFrame:
    """``keys`` (distinct values in ``key``) with ``next_key``: the following key, after the last the first.

    Keys are range-partitioned and stored once. Followers inside a range come from a
    window per range; only one row per range is needed to link the ranges.
    """
    path = scratch_path(keys.sparkSession, "document-order")
    keys.repartitionByRange("key").withColumn("part", F.spark_partition_id()).write.parquet(path)
    stored = keys.sparkSession.read.parquet(path)
    parts = stored.groupBy("part").agg(F.min("key").alias("first"))
    in_order = Window.orderBy("part")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    links = parts.select("part", F.coalesce(F.lead("first").over(in_order), F.first("first").over(everything)).alias("link"))
    follower = F.lead("key").over(Window.partitionBy("part").orderBy("key"))
    return (
        stored.withColumn("follower", follower)
        .join(links, "part")
        .withColumn("next_key", F.coalesce("follower", "link"))
        .drop("part", "follower", "link")
    )
