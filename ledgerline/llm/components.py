"""Connected components of a link table, kept in tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.session import scratch_path


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links`` (columns ``a``, ``b``; no NULLs).

    A component is named by its smallest node. Each round hangs a node's neighbours onto
    the smallest of them, first the larger ones and then the smaller ones, until every
    component is a star; long chains halve with every round. A round sorts the links twice
    and tells by itself whether it moved any. Rounds are stored, so plans stay short and a
    lost executor costs one round at most.
    """
    spark = links.sparkSession
    a, b = F.col("a"), F.col("b")
    # Neighbours in rising order: the first is the smallest, and repeated links are side by side.
    around = Window.partitionBy("a").orderBy("b")
    edges = links.where(a != b)
    while True:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(b.alias("a"), a.alias("b")))))
        met = both.select("a", "b", F.least("a", F.min("b").over(around)).alias("m"), F.lag("b").over(around).alias("last"))
        outer = met.where((b > a) & ~b.eqNullSafe(F.col("last"))).select(b.alias("a"), F.col("m").alias("b"), (F.col("m") != a).alias("moved"))
        least = outer.select("a", "b", "moved", F.min("b").over(around).alias("m"))
        inner = least.select(F.when(b == F.col("m"), a).otherwise(b).alias("a"), F.col("m").alias("b"), (F.col("moved") | (b != F.col("m"))).alias("moved"))
        seen = Observation()
        path = scratch_path(spark, "links")
        inner.observe(seen, F.max("moved").alias("moved")).select("a", "b").write.parquet(path)
        edges = spark.read.parquet(path)
        if not seen.get.get("moved"):
            break
    return edges.select(a.alias("node"), b.alias("component")).union(edges.select(b.alias("node"), b.alias("component")).distinct())


def joined_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components of ``links`` together with those links that gave ``groups``, a result of ``components``."""
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links.select("a", "b")))
