"""Layer columns: stamping, stripping, lineage, schema conformance and live-row filters.

All of these are narrow projections or filters: none shuffles, and each emits one
projection so Catalyst keeps it inside a single code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions import hashing, text
from ledgerline.functions.keys import ts


def _layer(layer: str) -> str:
    name = (layer or "").strip().lower()
    if name not in (schemas.BRONZE, schemas.SILVER, schemas.GOLD):
        raise ValueError(f"unknown layer: {layer!r}")
    return name


def add_hashes(df: DataFrame, key_list: str | None) -> DataFrame:
    """Add ``composite_hash`` and ``row_hash`` for the keys named in ``key_list`` text."""
    keys = hashing.resolve_keys(df.columns, hashing.parse_key_list(key_list))
    return df.withColumns(
        {
            "composite_hash": hashing.composite_hash(keys),
            "row_hash": hashing.row_hash(df.columns, keys),
        }
    )


def stamp_bronze(df: DataFrame, key_list: str | None, run_id: str, run_ts: Column | str) -> DataFrame:
    """Payload plus ``composite_hash``, ``row_hash``, ``bz_add_stp`` and ``bz_run_id``.

    Hashes are computed over the source columns only, before any lineage column is
    added, so reloading the same rows gives the same hashes.
    """
    stamp = ts(run_ts) if isinstance(run_ts, str) else run_ts
    keys = hashing.resolve_keys(df.columns, hashing.parse_key_list(key_list))
    return df.select(
        *[F.col(c) for c in df.columns],
        hashing.composite_hash(keys).alias("composite_hash"),
        hashing.row_hash(df.columns, keys).alias("row_hash"),
        stamp.cast("timestamp").alias("bz_add_stp"),
        F.lit(run_id).cast("string").alias("bz_run_id"),
    )


def stamp_silver(df: DataFrame, layer: str, at: Column | str, user: Column | str) -> DataFrame:
    """Open a version for every row entering silver; other layers pass through unchanged.

    Start, add and update times are ``at``; the end is open; both users are ``user``;
    deleted is ``N`` and current is ``Y``.
    """
    if _layer(layer) != schemas.SILVER:
        return df
    when = ts(at) if isinstance(at, str) else at
    who = F.lit(user) if isinstance(user, str) else user
    return df.select(
        *[F.col(c) for c in df.columns],
        when.alias("sv_start_stp"),
        ts(schemas.OPEN_END).alias("sv_end_stp"),
        when.alias("sv_add_stp"),
        who.alias("sv_add_user_id"),
        when.alias("sv_update_stp"),
        who.alias("sv_update_user_id"),
        F.lit("N").alias("sv_delt_flg"),
        F.lit("Y").alias("sv_curr_vrsn_flg"),
    )


def _drop_ignoring_case(df: DataFrame, names: Sequence[str]) -> DataFrame:
    lowered = {n.lower() for n in names}
    return df.select([F.col(c) for c in df.columns if c.lower() not in lowered])


def strip_for_silver(df: DataFrame) -> DataFrame:
    """Drop the seven bronze bookkeeping columns; hashes and ``bz_run_id`` stay."""
    return _drop_ignoring_case(df, schemas.BRONZE_DROP_FOR_SILVER)


def strip_for_gold(df: DataFrame, layer: str = schemas.GOLD) -> DataFrame:
    """For gold, drop both hashes and the eight silver version columns; filter no rows.

    Bronze and silver return the input unchanged; an unknown layer raises ``ValueError``.
    """
    if _layer(layer) != schemas.GOLD:
        return df
    return _drop_ignoring_case(df, schemas.HASH_COLUMNS + schemas.SILVER_COLUMNS)


def add_file_lineage(
    df: DataFrame, load_ts: Column | str, source_system: Column, source_file: Column
) -> DataFrame:
    """Add ``load_timestamp``, ``source_system`` and ``source_file`` to rows read from files."""
    stamp = ts(load_ts) if isinstance(load_ts, str) else load_ts
    return df.withColumns(
        {
            "load_timestamp": stamp.cast("timestamp"),
            "source_system": source_system.cast("string"),
            "source_file": source_file.cast("string"),
        }
    )


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast by name to ``schema``, in its column order, dropping extra columns.

    A missing column raises ``ValueError``; a value that cannot be cast raises when the
    plan runs. Integer columns read from text ignore surrounding white space.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns missing for the target schema: {missing}")
    source_types = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        name = by_lower[f.name.lower()]
        col = F.col(name)
        if source_types[name] == "string" and isinstance(
            f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
        ):
            col = text.strip_space(col)
        cols.append(col.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def current_rows(df: DataFrame) -> DataFrame:
    """Live silver rows: ``sv_delt_flg = 'N'`` and ``sv_curr_vrsn_flg = 'Y'``, exactly."""
    return df.where((F.col("sv_delt_flg") == "N") & (F.col("sv_curr_vrsn_flg") == "Y"))


def rewrite_env_prefix(df: DataFrame, columns: Sequence[str], env: str) -> DataFrame:
    """Rewrite ``dev_``/``stg_``/``prd_`` word prefixes to ``<env>_`` in the given columns."""
    return df.withColumns({c: text.rewrite_env_prefix(F.col(c), env) for c in columns})
