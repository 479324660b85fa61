"""Publishing silver to gold under the gold control table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.keys import KEY, ts, with_key
from ledgerline.operators import sinks
from ledgerline.operators.columns import current_rows, strip_for_gold
from ledgerline.operators.incremental import as_literal


def control_row(control: DataFrame, name: str) -> tuple[dt.datetime | None, bool]:
    """``(load_date, is_history)`` of the control row named exactly ``name``.

    A missing row means never published: everything is history.
    """
    row = control.where(F.col("table_name") == name).select("load_date", "is_history").first()
    if row is None:
        return None, True
    return row["load_date"], bool(row["is_history"]) if row["is_history"] is not None else True


def rows_to_publish(silver: DataFrame, load_date: Column | None, is_history: bool) -> DataFrame:
    """Live silver rows without audit columns; only those updated since ``load_date``
    unless the target is still being loaded from history."""
    live = current_rows(silver)
    if not is_history and load_date is not None:
        live = live.where(F.col("sv_update_stp") >= load_date)
    return strip_for_gold(live)


def keys_deleted_since(silver: DataFrame, keys: Sequence[str], load_date: Column | None) -> DataFrame:
    """Keys whose current silver row is flagged deleted (since ``load_date`` if given)."""
    gone = silver.where((F.col("sv_delt_flg") == "Y") & (F.col("sv_curr_vrsn_flg") == "Y"))
    if load_date is not None:
        gone = gone.where(F.col("sv_update_stp") >= load_date)
    return gone.select(*keys).distinct()


def apply_publish(gold: DataFrame | None, published: DataFrame, deleted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The gold table after publishing: changed keys replaced, deleted keys removed."""
    if gold is None:
        return published
    gone = with_key(published, keys).select(KEY).unionByName(with_key(deleted, keys).select(KEY))
    kept = with_key(gold, keys).join(gone, KEY, "left_anti").drop(KEY)
    return kept.unionByName(published.select(*gold.columns))


def advance_control(control: DataFrame, name: str, at: Column | str) -> DataFrame:
    """The control table with row ``name`` (added if missing) set to ``load_date = at`` and not history."""
    when = ts(at) if isinstance(at, str) else at
    hit = F.col("table_name") == name
    if control.where(hit).isEmpty():
        never = control.sparkSession.createDataFrame([(name, None, True)], schemas.GOLD_CONTROL)
        control = control.select(*schemas.GOLD_CONTROL.fieldNames()).unionByName(never)
    return control.select(
        "table_name",
        F.when(hit, when).otherwise(F.col("load_date")).alias("load_date"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_history")).alias("is_history"),
    )


def publish_changes(silver: DataFrame, control: DataFrame, name: str, keys: Sequence[str], at: str, out: str) -> DataFrame:
    """Publish the silver changes since the last load of gold table ``name``; returns the rows published.

    The table is kept in versions under ``out/name`` and the control table under
    ``out/gold_control_tbl``. Published keys are replaced and keys deleted in silver are
    removed; only then does the control row move to ``at``, so a stopped publish can be repeated.
    """
    load_date, is_history = control_row(control, name)
    # Timestamps are collected in the local zone of the Python process.
    since = None if is_history or load_date is None else as_literal(load_date.astimezone(dt.timezone.utc))
    published = rows_to_publish(silver, since, is_history)
    stored = None if is_history else sinks.current_version(f"{out}/{name}")
    gold = silver.sparkSession.read.parquet(stored) if stored else None
    sinks.write_version(apply_publish(gold, published, keys_deleted_since(silver, keys, since), keys), f"{out}/{name}")
    sinks.write_version(advance_control(control, name, at), f"{out}/gold_control_tbl")
    return published
