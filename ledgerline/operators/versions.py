"""Keyed merges: snapshot states, type 1 upserts, type 2 histories, soft deletes and CDC.

Keys match with NULL equal to NULL. Per-key decisions are made with partial aggregates
(``min``/``max`` of row structs) rather than by gathering a key's rows: a key that holds a
large share of the input reduces to a handful of values on the map side before any
shuffle. Merges are one full outer join of the live versions with the per-key batch
state; closed versions never take part in the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.keys import KEY, key_struct, null_safe_join, row_struct, ts, with_key

LIVE_OPS = ("I", "U")
DELETE_OP = "D"


def key_state(batch: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per key (and ``by`` group): whether it holds exactly one distinct row.

    Returns the key struct ``_key``, the key and ``by`` columns, ``single`` (true when
    every row of the key is equal over all columns, NULL equal to NULL) and ``row``, the
    struct of that row.
    """
    whole = row_struct([c for c in batch.columns if c != KEY])
    state = batch.groupBy(key_struct(keys).alias(KEY), *by).agg(
        F.min(whole).alias("lo"), F.max(whole).alias("row")
    )
    return state.select(
        KEY,
        *[F.col(f"{KEY}.{k}").alias(k) for k in keys],
        *by,
        F.col("lo").eqNullSafe(F.col("row")).alias("single"),
        "row",
    )


def single_rows(batch: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The row of every key that holds exactly one distinct row; conflicting keys dropped."""
    return key_state(batch, keys, by).where("single").select("row.*")


def conflicting_rows(batch: DataFrame, keys: Sequence[str], state: DataFrame | None = None) -> DataFrame:
    """Rows of keys that hold two or more distinct rows: the quarantine of a merge.

    ``state`` takes the batch's ``key_state`` where that is already known.
    """
    state = key_state(batch, keys) if state is None else state
    bad = state.where(~F.col("single")).select(KEY)
    return with_key(batch, keys).join(bad, KEY, "left_semi").drop(KEY)


def apply_snapshot(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    at: Column | str,
    user: str = "loader",
    detect_deletes: bool = True,
    state: DataFrame | None = None,
) -> DataFrame:
    """Merge one extract into a type 2 history and return every version afterwards.

    New key, or a live key whose payload differs: a version opens at ``at`` and the
    replaced one ends at ``at`` and stops being current. A deleted key that returns: its
    row stops being current and a version opens. A live key absent from a full extract
    (``detect_deletes``): flagged deleted, ended at ``at``, still current. Keys with two or
    more distinct rows in the batch are left untouched. Applying a batch twice changes
    nothing.
    """
    when = ts(at) if isinstance(at, str) else at
    version_cols = list(keys) + list(payload) + list(schemas.SILVER_COLUMNS)
    history = history.select(*version_cols)
    closed = history.where(F.col("sv_curr_vrsn_flg") != "Y")
    active = history.where(F.col("sv_curr_vrsn_flg") == "Y").withColumn("_in", F.lit(True))
    state = (key_state(batch, keys) if state is None else state).select(
        KEY, *keys, "single", *[F.col(f"row.{c}").alias(c) for c in payload]
    ).withColumn("_in", F.lit(True))

    j = null_safe_join(active, state, keys, "full_outer", prefix="b_")
    a_in = F.coalesce(F.col("_in"), F.lit(False))
    b_in = F.coalesce(F.col("b__in"), F.lit(False))
    b_single = b_in & F.coalesce(F.col("b_single"), F.lit(False))
    deleted = F.col("sv_delt_flg") == "Y"
    same = row_struct(list(payload)).eqNullSafe(F.struct(*[F.col("b_" + c).alias(c) for c in payload]))
    replaced = a_in & b_single & ~deleted & ~same
    returned = a_in & b_single & deleted
    vanished = a_in & ~b_in & ~deleted if detect_deletes else F.lit(False)
    opens = b_single & (~a_in | deleted | ~same)

    old = F.when(
        a_in,
        F.struct(
            *[F.col(k) for k in keys],
            *[F.col(c) for c in payload],
            F.col("sv_start_stp"),
            F.when(replaced | vanished, when).otherwise(F.col("sv_end_stp")).alias("sv_end_stp"),
            F.col("sv_add_stp"),
            F.col("sv_add_user_id"),
            F.when(replaced | returned | vanished, when)
            .otherwise(F.col("sv_update_stp"))
            .alias("sv_update_stp"),
            F.when(replaced | returned | vanished, F.lit(user))
            .otherwise(F.col("sv_update_user_id"))
            .alias("sv_update_user_id"),
            F.when(vanished, F.lit("Y")).otherwise(F.col("sv_delt_flg")).alias("sv_delt_flg"),
            F.when(replaced | returned, F.lit("N"))
            .otherwise(F.col("sv_curr_vrsn_flg"))
            .alias("sv_curr_vrsn_flg"),
        ),
    )
    new = F.when(
        opens,
        F.struct(
            *[F.col("b_" + k).alias(k) for k in keys],
            *[F.col("b_" + c).alias(c) for c in payload],
            when.alias("sv_start_stp"),
            ts(schemas.OPEN_END).alias("sv_end_stp"),
            when.alias("sv_add_stp"),
            F.lit(user).alias("sv_add_user_id"),
            when.alias("sv_update_stp"),
            F.lit(user).alias("sv_update_user_id"),
            F.lit("N").alias("sv_delt_flg"),
            F.lit("Y").alias("sv_curr_vrsn_flg"),
        ),
    )
    merged = j.select(F.inline(F.filter(F.array(old, new), lambda v: v.isNotNull())))
    return closed.unionByName(merged.select(*version_cols))


def soft_delete(
    target: DataFrame, snapshot: DataFrame, keys: Sequence[str], at: Column | str, user: str | None = None
) -> DataFrame:
    """Flag live target keys absent from a full snapshot as deleted; keep every row.

    Only the snapshot's distinct keys take part in the join. A flagged row gets
    ``sv_delt_flg = 'Y'``, its end and update time set to ``at`` and stays current.
    """
    when = ts(at) if isinstance(at, str) else at
    present = with_key(snapshot, keys).select(KEY).distinct().withColumn("_seen", F.lit(True))
    j = null_safe_join(target, present, keys, "left", prefix="s_")
    live = (F.col("sv_delt_flg") == "N") & (F.col("sv_curr_vrsn_flg") == "Y")
    gone = live & F.col("s__seen").isNull()
    changes = {
        "sv_delt_flg": F.when(gone, F.lit("Y")).otherwise(F.col("sv_delt_flg")),
        "sv_end_stp": F.when(gone, when).otherwise(F.col("sv_end_stp")),
        "sv_update_stp": F.when(gone, when).otherwise(F.col("sv_update_stp")),
    }
    if user is not None and "sv_update_user_id" in target.columns:
        changes["sv_update_user_id"] = F.when(gone, F.lit(user)).otherwise(F.col("sv_update_user_id"))
    return j.withColumns(changes).select(*target.columns)


def scd1_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows replace target rows of the same key; all other target rows stay.

    A key with two or more distinct batch rows is rejected and keeps its target rows
    (see ``conflicting_rows`` for the quarantine). Applying the same batch twice gives
    the same result.
    """
    state = key_state(batch, keys).where("single")
    accepted = state.select("row.*").select(*target.columns)
    kept = with_key(target, keys).join(state.select(KEY), KEY, "left_anti").drop(KEY)
    return kept.unionByName(accepted)


def accepted_changes(changes: DataFrame, op: str = "op") -> DataFrame:
    """Changes whose op, ignoring case, is an insert, update or delete."""
    return changes.where(F.upper(F.col(op)).isin(*LIVE_OPS, DELETE_OP))


def rejected_changes(changes: DataFrame, op: str = "op") -> DataFrame:
    """Changes with any other op: the quarantine of a change apply."""
    return changes.where(~F.upper(F.col(op)).isin(*LIVE_OPS, DELETE_OP) | F.col(op).isNull())


def last_change(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], op: str = "op"
) -> DataFrame:
    """The winning accepted change per key: greatest ``order``; copies do not matter.

    Returns ``_key``, the keys, ``is_delete``, the ``order`` columns and ``values``. A
    partial ``max`` of a struct, so a hot key is reduced on the map side.
    """
    win = F.max(
        F.struct(
            *[F.col(c) for c in order],
            (F.upper(F.col(op)) == DELETE_OP).alias("is_delete"),
            *[F.col(c) for c in values],
        )
    )
    return (
        accepted_changes(changes, op)
        .groupBy(key_struct(keys).alias(KEY))
        .agg(win.alias("w"))
        .select(KEY, *[F.col(f"{KEY}.{k}").alias(k) for k in keys], "w.*")
    )


def cdc_apply(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    op: str = "op",
) -> DataFrame:
    """Apply insert, update and delete records; the last record per key wins.

    A winning delete removes the key, a winning upsert sets ``values`` from the change,
    and keys without changes keep their target row. Arrival order does not matter and
    applying the same changes twice gives the same result.
    """
    winners = last_change(changes, keys, order, values, op).withColumn("_chg", F.lit(True))
    j = null_safe_join(target.select(*keys, *values), winners, keys, "full_outer", prefix="c_")
    has_change = F.col("c__chg").isNotNull()
    out = j.where(~has_change | ~F.col("c_is_delete")).select(
        *[F.when(has_change, F.col("c_" + k)).otherwise(F.col(k)).alias(k) for k in keys],
        *[F.when(has_change, F.col("c_" + v)).otherwise(F.col(v)).alias(v) for v in values],
    )
    return out


def current_state(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], op: str = "op"
) -> DataFrame:
    """The current-state table that a change feed produces from nothing."""
    return (
        last_change(changes, keys, order, values, op)
        .where(~F.col("is_delete"))
        .drop("is_delete", KEY)
    )


def newest_state(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per key its newest ``version`` (NULL being oldest), whether that holds one distinct row, and the row.

    Two partial aggregates: per key and version (is the row single?), then per key (the
    newest version). Returns ``_key``, ``newest``, ``single`` and ``row``.
    """
    per_version = key_state(df, keys, by=[version])
    newest = per_version.groupBy(KEY).agg(F.max(F.struct(F.col(version).alias("newest"), "single", "row")).alias("n"))
    return newest.select(KEY, "n.*")


def latest_row_per_key(df: DataFrame, keys: Sequence[str], version: str, state: DataFrame | None = None) -> DataFrame:
    """The newest row of every key whose newest ``version`` holds exactly one distinct row.

    Keys whose newest version conflicts are left out (see ``conflicting_newest``).
    ``state`` takes the ``newest_state`` of ``df`` where that is already known.
    """
    state = newest_state(df, keys, version) if state is None else state
    return state.where("single").select("row.*")


def conflicting_newest(df: DataFrame, keys: Sequence[str], version: str, state: DataFrame | None = None) -> DataFrame:
    """The newest rows of every key whose newest ``version`` holds two or more distinct rows."""
    state = newest_state(df, keys, version) if state is None else state
    bad = state.where(~F.col("single")).select(F.struct(KEY, "newest").alias("_at"))
    return with_key(df, keys).withColumn("_at", F.struct(KEY, F.col(version).alias("newest"))).join(bad, "_at", "left_semi").drop("_at", KEY)


def live_from_extracts(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The live row of every key after replaying all full extracts in ``version`` order.

    Equal to the live rows of the type 2 history that ``apply_snapshot`` builds extract by
    extract, without building it: walking back from the last extract over extracts where
    the key conflicts (two or more distinct rows), the first other extract must hold the
    key with exactly one distinct row. Per key and extract the state is a partial
    aggregate; the walk back is a window over at most one row per extract of a key.
    """
    dates = df.select(version).distinct()
    ranked = dates.select(version, F.row_number().over(Window.orderBy(version)).alias("_i"))
    last = ranked.agg(F.max("_i")).first()[0] or 0
    ranked = F.broadcast(ranked) if last <= 100_000 else ranked
    state = key_state(df, keys, by=[version]).join(ranked, version)
    by_key = Window.partitionBy(KEY).orderBy("_i")
    nxt = F.lead("_i").over(by_key)
    gap_after = F.when(nxt.isNull(), F.col("_i") < F.lit(last)).otherwise(nxt > F.col("_i") + 1)
    marked = state.withColumn("_gap", gap_after)
    per_key = marked.groupBy(KEY).agg(
        F.max(F.when(F.col("single"), F.struct("_i", "row"))).alias("_s"),
        F.max(F.when(F.col("_gap"), F.col("_i"))).alias("_g"),
    )
    live = per_key.where(F.col("_s").isNotNull() & (F.col("_g").isNull() | (F.col("_g") < F.col("_s._i"))))
    return live.select("_s.row.*")
