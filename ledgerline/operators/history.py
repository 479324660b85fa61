"""Type 2 histories: building them from change feeds, reading them, checking them, and
comparing consecutive full extracts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import ordered
from ledgerline.functions.keys import KEY, bounded_broadcast, null_safe_join, row_struct, ts, with_key
from ledgerline.operators.versions import DELETE_OP, accepted_changes, key_state


def history_from_changes(
    changes: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    time_col: str = "seq_ts",
    tie_col: str = "seq_no",
    op: str = "op",
) -> DataFrame:
    """One version per effective change of a change feed.

    Per key and ``time_col`` only the change with the greatest ``tie_col`` counts (this
    also folds redelivered copies). In time order: an upsert whose payload differs from
    the live version, or with none live, opens ``[t, open end)`` and closes the live one
    at ``t``; an equal upsert does nothing. A delete of a live version flags it deleted,
    ends it at ``t`` and keeps it current; a later upsert makes it not current and opens
    a version. A delete with nothing live does nothing.

    The state after each change depends only on that change, so every decision needs
    just the previous change of the key and the next effective one. Both are found per
    key and day (see ``ledgerline.functions.ordered``), so a key with a large share of
    the feed is still spread over many tasks.
    """
    is_del = (F.upper(F.col(op)) == DELETE_OP).alias("is_delete")
    events = (
        accepted_changes(changes, op)
        .groupBy(*keys, time_col)
        .agg(F.max(F.struct(F.col(tie_col), is_del, *[F.col(c) for c in payload])).alias("e"))
        .select(*keys, time_col, "e.is_delete", *[F.col(f"e.{c}").alias(c) for c in payload])
    )
    day = F.date_trunc("day", F.col(time_col))
    body = row_struct(list(payload))
    hot = ordered.hot_keys(changes, keys)
    events = ordered.neighbour(
        events, keys, day, [time_col], F.struct(F.col("is_delete").alias("d"), body.alias("b")), "_prev", "prev",
        hot=hot,
    )
    prev_del = F.col("_prev.d")
    opens = ~F.col("is_delete") & (prev_del.isNull() | prev_del | ~body.eqNullSafe(F.col("_prev.b")))
    ends = F.col("is_delete") & prev_del.isNotNull() & ~prev_del
    effective = events.withColumns({"_opens": opens, "_ends": ends}).where("_opens OR _ends").drop("_prev")
    linked = ordered.neighbour(
        effective, keys, day, [time_col],
        F.struct(F.col(time_col).alias("t"), F.col("is_delete").alias("d")), "_n1", "next", hot=hot,
    )
    last = with_key(effective, keys).groupBy(KEY).agg(F.max(time_col).alias("_last"))
    linked = null_safe_join(linked.where("_opens"), last, keys, "left", prefix="l_")
    return linked.select(
        *keys,
        *payload,
        F.col(time_col).alias("sv_start_stp"),
        F.coalesce(F.col("_n1.t"), ts(schemas.OPEN_END)).alias("sv_end_stp"),
        F.when(F.col("_n1.d"), F.lit("Y")).otherwise(F.lit("N")).alias("sv_delt_flg"),
        F.when(F.col("_n1").isNull(), F.lit("Y"))
        .when(F.col("_n1.d") & (F.col("_n1.t") == F.col("l__last")), F.lit("Y"))
        .otherwise(F.lit("N"))
        .alias("sv_curr_vrsn_flg"),
    )


def as_of(history: DataFrame, instant: Column | str) -> DataFrame:
    """Versions valid at ``instant``: ``sv_start_stp <= instant < sv_end_stp``."""
    t = ts(instant) if isinstance(instant, str) else instant
    return history.where((F.col("sv_start_stp") <= t) & (t < F.col("sv_end_stp")))


def history_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and rule, the number of violations of a version history.

    ``multiple_current``: rows flagged current when a key has more than one.
    ``overlap``: unordered pairs of rows whose half-open intervals intersect, counted by a
    sweep over interval starts and ends (no pairs are materialised).
    ``end_before_start``: rows that end before they start.
    """
    per_key = history.groupBy(*keys).agg(
        F.count_if(F.col("sv_curr_vrsn_flg") == "Y").alias("cur"),
        F.count_if(F.col("sv_end_stp") < F.col("sv_start_stp")).alias("ebs"),
    )
    simple = per_key.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.lit("multiple_current").alias("rule"),
                         F.when(F.col("cur") > 1, F.col("cur")).otherwise(0).alias("violations")),
                F.struct(F.lit("end_before_start").alias("rule"), F.col("ebs").alias("violations")),
            )
        ),
    )
    spans = history.where(F.col("sv_start_stp") < F.col("sv_end_stp"))
    # An interval ending at t does not meet one starting at t, so ends sort first.
    points = spans.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("sv_start_stp").alias("at"), F.lit(1).alias("kind"), F.lit(1).alias("step")),
                F.struct(F.col("sv_end_stp").alias("at"), F.lit(0).alias("kind"), F.lit(-1).alias("step")),
            )
        ),
    )
    swept = ordered.running(
        points, keys, F.date_trunc("day", F.col("at")), [F.col("at"), F.col("kind")], F.col("step"), "sum",
        "open_before", hot=ordered.hot_keys(history, keys),
    )
    overlaps = (
        swept.withColumn("open_before", F.coalesce(F.col("open_before"), F.lit(0)))
        .where(F.col("kind") == 1)
        .groupBy(*keys)
        .agg(F.sum("open_before").cast("bigint").alias("violations"))
        .select(*keys, F.lit("overlap").alias("rule"), "violations")
    )
    return (
        simple.unionByName(overlaps)
        .where(F.col("violations") > 0)
        .select(*keys, "rule", F.col("violations").cast("bigint").alias("violations"))
    )


def _extract_pairs(df: DataFrame, version: str) -> DataFrame:
    """Map each extract date to the next one (a small frame: one row per extract)."""
    dates = df.select(version).distinct()
    step = Window.orderBy(version)
    return bounded_broadcast(
        dates.select(F.col(version).alias("_d"), F.lead(version).over(step).alias("_next"))
    )


def compare_extracts(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Distinct (key, payload) rows of consecutive extracts lined up against each other.

    Returns the key, the payload columns, ``compared`` (the later extract's date) and the
    flags ``in_prev`` / ``in_cur``. Rows are compared exactly with NULL equal to NULL.
    Everything is grouped, never joined row to row, so repeated rows and hot keys cost
    only map-side work.
    """
    payload = [c for c in df.columns if c not in keys and c != version]
    pairs = _extract_pairs(df, version)
    tagged = df.join(pairs, df[version] == pairs["_d"], "inner").select(
        *keys,
        *payload,
        F.inline(
            F.array(
                F.struct(F.col(version).alias("compared"), F.lit(False).alias("prev_side")),
                F.struct(F.col("_next").alias("compared"), F.lit(True).alias("prev_side")),
            )
        ),
    )
    tagged = tagged.where(F.col("compared").isNotNull())
    first = df.agg(F.min(version)).first()[0]
    tagged = tagged.where(F.col("prev_side") | (F.col("compared") != F.lit(first)))
    return tagged.groupBy(*keys, *payload, "compared").agg(
        F.bool_or("prev_side").alias("in_prev"), F.bool_or(~F.col("prev_side")).alias("in_cur")
    )


def classify_changes(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """New, changed, unchanged and deleted keys between each pair of consecutive extracts.

    A key's value in an extract is the set of its distinct payload rows.
    """
    rows = compare_extracts(df, keys, version)
    per_key = rows.groupBy(*keys, "compared").agg(
        F.bool_or("in_prev").alias("p"),
        F.bool_or("in_cur").alias("c"),
        F.bool_and(F.col("in_prev") & F.col("in_cur")).alias("same"),
    )
    return (
        per_key.groupBy(F.col("compared").alias(version))
        .agg(
            F.count_if(F.col("c") & ~F.col("p")).alias("new_keys"),
            F.count_if(F.col("c") & F.col("p") & ~F.col("same")).alias("changed_keys"),
            F.count_if(F.col("c") & F.col("p") & F.col("same")).alias("unchanged_keys"),
            F.count_if(F.col("p") & ~F.col("c")).alias("deleted_keys"),
        )
    )


def missed_by_watermark(
    df: DataFrame, keys: Sequence[str], version: str, update_col: str
) -> DataFrame:
    """Changed rows of each later extract whose update time lags the previous extract's
    newest update time, the watermark an incremental load would have used.
    """
    rows = compare_extracts(df, keys, version)
    marks = df.groupBy(version).agg(F.max(update_col).alias("watermark"))
    pairs = _extract_pairs(df, version).where(F.col("_next").isNotNull())
    marks = bounded_broadcast(
        marks.join(pairs, marks[version] == pairs["_d"]).select(
            F.col("_next").alias("compared"), "watermark"
        )
    )
    changed = rows.where(F.col("in_cur") & ~F.col("in_prev")).join(marks, "compared")
    return changed.where(
        F.col(update_col).isNull() | (F.col(update_col) < F.col("watermark"))
    ).select(
        F.col("compared").alias(version), *keys, update_col, "watermark"
    )


def compare_states(extract: DataFrame, state: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Every key on which a full extract and an independently kept ``state`` disagree.

    ``difference`` is ``conflict`` (the extract holds different values for the key),
    ``extract_only``, ``feed_only`` or ``values``; for the last, ``differing_columns`` names
    the columns. NULL equals NULL in keys and values; repeated extract rows count once.
    """
    left = key_state(extract.select(*keys, *values), keys).select(*keys, "single", "row")
    right = state.select(*keys, F.struct(*values).alias("now"))
    both = null_safe_join(left, right, keys, "full_outer", prefix="s_")
    in_extract, in_state = F.col("single").isNotNull(), F.col("s_now").isNotNull()
    names = F.array_compact(F.array(*[F.when(~F.col(f"row.{v}").eqNullSafe(F.col(f"s_now.{v}")), F.lit(v)) for v in values]))
    difference = (
        F.when(in_extract & ~F.col("single"), "conflict")
        .when(~in_state, "extract_only")
        .when(~in_extract, "feed_only")
        .when(F.size(names) > 0, "values")
    )
    found = both.select(*[F.col(f"{KEY}.{k}").alias(k) for k in keys], difference.alias("difference"), names.alias("_names"))
    return found.where("difference is not null").select(
        *keys, "difference", F.when(F.col("difference") == "values", F.col("_names")).alias("differing_columns")
    )


def quarantined_rows(extracts: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per extract, the different rows of every conflicting key, how often each occurs, and whether the key was live.

    Replaying extracts leaves a conflicting key as it was, so ``live_before`` looks at the
    key's latest earlier extract without a conflict, where a missing key counts as not live.
    A key's consecutive extracts form runs: before the first of a run the key was missing, so
    it was live just when an earlier extract of the same run held it without a conflict.
    """
    numbered = extracts.select(version).distinct().select(version, F.row_number().over(Window.orderBy(version)).alias("_i"))
    state = key_state(extracts, keys, by=[version]).select(KEY, version, "single").join(bounded_broadcast(numbered), version)
    in_order = Window.partitionBy(KEY).orderBy("_i")
    runs = state.withColumn("_run", F.col("_i") - F.row_number().over(in_order))
    earlier = Window.partitionBy(KEY, "_run").orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("live_before", F.coalesce(F.max("single").over(earlier), F.lit(False)))
    bad = runs.where(~F.col("single")).select(F.struct(KEY, version).alias("_at"), "live_before")
    rows = with_key(extracts, keys).withColumn("_at", F.struct(KEY, version)).join(bad, "_at")
    return rows.groupBy(*extracts.columns, "live_before").agg(F.count(F.lit(1)).alias("copies")).select(*extracts.columns, "copies", "live_before")
