"""Keeping the best rows of many groups: inside tasks while batches pass, and across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.shipping import ship_by_value
from ledgerline.session import scratch_path

ship_by_value(__name__)


class Best:
    """The best ``most`` rows of every group seen so far: highest score first, ties by smaller id."""

    def __init__(self, most: int):
        self.most = most
        self.found: list[np.ndarray] = [np.zeros(0, np.int64)] * 3

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows, ascending by id: ``scores[g, r]`` where ``allowed[g, r]``."""
        busy = np.nonzero(allowed.any(1))[0]
        if busy.size == 0:
            return
        scores, allowed = scores[busy], allowed[busy]
        # One number per score and place orders rows as wanted and is never tied.
        rank = scores * ids.size + np.arange(ids.size - 1, -1, -1)
        least = rank.min() - 1
        rank = np.where(allowed, rank, least)
        if ids.size > self.most:
            rank = np.partition(rank, ids.size - self.most, axis=1)[:, -self.most:]
        group, place = np.nonzero(rank > least)
        rank = rank[group, place]
        new = [busy[group], (rank // ids.size).astype(np.int64), ids[ids.size - 1 - (rank % ids.size).astype(np.int64)]]
        group, score, row = (np.concatenate(x) for x in zip(self.found, new))
        order = np.lexsort((row, -score, group))
        group = group[order]
        kept = order[np.arange(group.size) - np.searchsorted(group, group) < self.most]
        self.found = [x[kept] for x in (np.concatenate(y) for y in zip(self.found, new))]


def best_rows(df: DataFrame, group: list[str], most: int) -> DataFrame:
    """The ``most`` rows of every group with the highest ``score``, ties by smaller ``id``, numbered from 0 in ``place``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return df.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < most)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
