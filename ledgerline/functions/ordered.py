"""Order-dependent values per key that stay parallel when one key holds most rows.

A window partitioned by a key alone puts all of that key's rows in one task. Here each
key is also split into ordered buckets (for example the day of the ordering time), the
window runs per ``(key, bucket)``, and what a row needs from earlier or later buckets is
carried in from a small per-bucket summary: one row per ``(key, bucket)``, combined by a
window over buckets, then joined back. The result equals the window over the whole key.

``bucket`` must be a column that never decreases along ``order`` (a coarser version of
the leading order column).

Only keys with more rows than a threshold take the bucketed path; the others use an
ordinary window partitioned by key, which is cheaper when no key is large. The heavy keys
are found with one partial aggregate; at most ``total rows / threshold`` keys can pass,
and the list is checked against ``MAX_HOT_KEYS`` before it is broadcast. The threshold
is the session setting ``spark.ledgerline.hotKeyRows`` (default 250,000 rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import KEY, with_key

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}

HOT_ROWS_SETTING = "spark.ledgerline.hotKeyRows"
DEFAULT_HOT_ROWS = 250_000
MAX_HOT_KEYS = 10_000


def hot_key_threshold(df: DataFrame) -> int:
    """Rows above which a key is split into buckets."""
    value = df.sparkSession.conf.get(HOT_ROWS_SETTING, None)
    return int(value) if value else DEFAULT_HOT_ROWS


# Default of ``hot=``: find the heavy keys of the frame being processed.
FIND_HOT = object()
_FIND = FIND_HOT


def hot_keys(df: DataFrame, keys: Sequence[str]):
    """The heavy keys of ``df``: ``None`` when no key is heavy, ``"all"`` when too many
    are, else a broadcast frame of their ``_key`` values.

    Only the key columns are read, so computing this on the raw input of a longer plan
    (and passing it to each step with ``hot=``) costs one pruned scan and a partial
    aggregate. Counting raw rows over-counts repeats, which only errs toward splitting.
    """
    threshold = hot_key_threshold(df)
    counted = (
        with_key(df, keys).groupBy(KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > threshold).select(KEY)
    )
    hot = counted.limit(MAX_HOT_KEYS + 1).collect()
    if not hot:
        return None
    if len(hot) > MAX_HOT_KEYS:
        return "all"
    return F.broadcast(df.sparkSession.createDataFrame(hot, counted.schema))


def _split(df: DataFrame, keys: Sequence[str], plain, bucketed, hot=_FIND) -> DataFrame:
    if hot is _FIND:
        hot = hot_keys(df, keys)
    if hot is None:
        return plain(df)
    if isinstance(hot, str):
        return bucketed(df)
    keyed = with_key(df, keys)
    cold_part = plain(keyed.join(hot, KEY, "left_anti"))
    hot_part = bucketed(keyed.join(hot, KEY, "left_semi"))
    out = cold_part.unionByName(hot_part)
    return out if KEY in df.columns else out.drop(KEY)


def _combine(agg: str, a: Column, b: Column) -> Column:
    if agg == "sum":
        return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
            F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        )
    # greatest and least skip NULLs.
    return F.greatest(a, b) if agg == "max" else F.least(a, b)


def running(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    value: Column,
    agg: str,
    name: str,
    include_current: bool = False,
    range_order: Column | None = None,
    hot=_FIND,
) -> DataFrame:
    """Add ``name``: ``agg`` (max, min or sum) of ``value`` over the key's earlier rows.

    Earlier means before the row in ``order`` (``include_current`` adds the row itself).
    With ``range_order`` (one numeric column) "earlier" is by value, so rows tied with
    the current one are not included. ``hot`` takes keys found by ``hot_keys``.
    """
    return running_many(df, keys, bucket, order, {name: (value, agg)}, include_current, range_order, hot)


def running_many(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    aggs: dict[str, tuple[Column, str]],
    include_current: bool = False,
    range_order: Column | None = None,
    hot=_FIND,
) -> DataFrame:
    """Several running aggregates over the same order at once (see ``running``)."""
    end = 0 if include_current else -1

    def plain(part: DataFrame) -> DataFrame:
        had = KEY in part.columns
        tagged = with_key(part, keys)
        if range_order is not None:
            tagged = tagged.withColumn("_range", range_order)
            w = Window.partitionBy(KEY).orderBy("_range").rangeBetween(Window.unboundedPreceding, end)
        else:
            w = Window.partitionBy(KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        out = tagged.withColumns({n: _AGGS[agg](v).over(w) for n, (v, agg) in aggs.items()})
        out = out.drop("_range") if range_order is not None else out
        return out if had else out.drop(KEY)

    def bucketed(part: DataFrame) -> DataFrame:
        return _bucketed_running(part, keys, bucket, order, aggs, include_current, range_order)

    return _split(df, keys, plain, bucketed, hot)


def _bucketed_running(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    aggs: dict[str, tuple[Column, str]],
    include_current: bool,
    range_order: Column | None,
) -> DataFrame:
    had_key = KEY in df.columns
    names = list(aggs)
    tagged = with_key(df, keys).withColumns(
        {"_bucket": bucket, **{f"_v_{i}": aggs[n][0] for i, n in enumerate(names)}}
    )
    end = 0 if include_current else -1
    if range_order is not None:
        tagged = tagged.withColumn("_range", range_order)
        inner = Window.partitionBy(KEY, "_bucket").orderBy("_range").rangeBetween(Window.unboundedPreceding, end)
    else:
        inner = Window.partitionBy(KEY, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = tagged.withColumns(
        {f"_l_{i}": _AGGS[aggs[n][1]](f"_v_{i}").over(inner) for i, n in enumerate(names)}
    )
    totals = tagged.groupBy(KEY, "_bucket").agg(
        *[_AGGS[aggs[n][1]](f"_v_{i}").alias(f"_t_{i}") for i, n in enumerate(names)]
    )
    before = Window.partitionBy(KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        KEY, "_bucket", *[_AGGS[aggs[n][1]](f"_t_{i}").over(before).alias(f"_c_{i}") for i, n in enumerate(names)]
    )
    joined = local.join(carry, [KEY, "_bucket"], "left")
    out = joined.withColumns(
        {n: _combine(aggs[n][1], F.col(f"_l_{i}"), F.col(f"_c_{i}")) for i, n in enumerate(names)}
    )
    drop = ["_bucket"] + [f"_{p}_{i}" for i in range(len(names)) for p in ("v", "l", "c")]
    drop += [] if had_key else [KEY]
    if range_order is not None:
        drop.append("_range")
    return out.drop(*drop)


def neighbour(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    value: Column,
    name: str,
    direction: str = "prev",
    hot=_FIND,
) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous (or next) row in ``order``.

    Equal to ``lag``/``lead`` over a window partitioned by the key alone. For heavy keys
    the row next to a bucket's first (or last) row comes from the nearest non-empty
    earlier (or later) bucket: its last (or first) row, found as the greatest (or least)
    ``(order, value)`` struct of that bucket.
    """

    def plain(part: DataFrame) -> DataFrame:
        had = KEY in part.columns
        w = Window.partitionBy(KEY).orderBy(*order)
        step = F.lag if direction == "prev" else F.lead
        out = with_key(part, keys).withColumn(name, step(value).over(w))
        return out if had else out.drop(KEY)

    def bucketed(part: DataFrame) -> DataFrame:
        return _bucketed_neighbour(part, keys, bucket, order, value, name, direction)

    return _split(df, keys, plain, bucketed, hot)


def _bucketed_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    value: Column,
    name: str,
    direction: str,
) -> DataFrame:
    had_key = KEY in df.columns
    tagged = with_key(df, keys).withColumns({"_bucket": bucket, "_value": value})
    inner = Window.partitionBy(KEY, "_bucket").orderBy(*order)
    step = F.lag if direction == "prev" else F.lead
    local = tagged.withColumns(
        {"_local": step("_value").over(inner), "_edge": step(F.lit(1)).over(inner).isNull()}
    )
    edge = F.struct(*[F.col(c) for c in order], F.col("_value").alias("_v"))
    if direction == "prev":
        ends = tagged.groupBy(KEY, "_bucket").agg(F.max(edge).alias("_end"))
        frame = Window.partitionBy(KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        carried = F.max("_end").over(frame)
    else:
        ends = tagged.groupBy(KEY, "_bucket").agg(F.min(edge).alias("_end"))
        frame = Window.partitionBy(KEY).orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
        carried = F.min("_end").over(frame)
    carry = ends.select(KEY, "_bucket", carried.getField("_v").alias("_carry"))
    joined = local.join(carry, [KEY, "_bucket"], "left")
    out = joined.withColumn(name, F.when(F.col("_edge"), F.col("_carry")).otherwise(F.col("_local")))
    return out.drop("_bucket", "_value", "_local", "_edge", "_carry", *([] if had_key else [KEY]))
