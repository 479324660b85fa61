"""Keys, literals and identifiers used across operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts(text: str) -> Column:
    """A timestamp literal read in the session zone (UTC in every job)."""
    return F.lit(text).cast("timestamp")


KEY = "_key"


def key_struct(keys: Sequence[str], prefix: str = "") -> Column:
    """All key columns as one struct named by the plain key names.

    Struct equality treats NULL fields as equal and the struct itself is never NULL, so
    grouping, partitioning and joining on this one column matches keys with NULL equal
    to NULL. Because aggregates and joins use the same column, a join right after a
    grouping by key reuses the grouping's partitioning instead of shuffling again.
    """
    return F.struct(*[F.col(prefix + k).alias(k) for k in keys])


def with_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the key struct column ``_key`` (kept if already there)."""
    return df if KEY in df.columns else df.withColumn(KEY, key_struct(keys))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, prefix: str = "r_"
) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; right-side columns get ``prefix``.

    Both sides are joined on their ``_key`` struct (see ``key_struct``); the result keeps
    one ``_key`` column.
    """
    lhs = with_key(left, keys)
    rhs = with_key(right, keys)
    rhs = rhs.select(F.col(KEY), *[F.col(c).alias(prefix + c) for c in rhs.columns if c != KEY])
    return lhs.join(rhs, KEY, how)


def row_struct(columns: Sequence[str]) -> Column:
    """All named columns as one struct, for whole-row comparison with NULL equal to NULL."""
    return F.struct(*[F.col(c) for c in columns])


def fresh_nonce() -> str:
    """Random text that makes identifiers of one call differ from those of any other."""
    return uuid.uuid4().hex


def name_uuid(nonce: str, name: Column) -> Column:
    """A UUID text derived from ``nonce`` and ``name``.

    Distinct names give distinct ids and a recomputed task gives the same ids, unlike
    ``uuid()``, so a retried write never mints a second id for the same row.
    """
    h = F.md5(F.concat(F.lit(nonce + ":"), name))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def row_identity(columns: Sequence[str]) -> Column:
    """Text that differs between rows that differ in any column, NULLs included."""
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"},
    )


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is returned
    as it is and the join shuffles (adaptive execution may still broadcast it from its
    measured size).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
