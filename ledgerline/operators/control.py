"""Control tables: load specs, jobs, gold control rows, and decisions made from specs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import text
from ledgerline.functions.keys import bounded_broadcast, ts
from ledgerline.operators.columns import conform_to_schema, rewrite_env_prefix
from ledgerline.operators.incremental import successful_loads

# Columns of a spec that name an environment and are rewritten when specs move.
ENV_COLUMNS = ("source_catalog", "target_catalog", "transformation_code")
# Source types the loader knows, after trimming and lower-casing.
KNOWN_SOURCE_TYPES = ("mdm", "blob", "dbx", "databricks", "hana", "file")
TABLE_SOURCE_TYPES = ("hana", "dbx", "databricks")


def is_active() -> Column:
    """True for specs whose ``active_flag`` is true; NULL counts as inactive."""
    return F.coalesce(F.col("active_flag"), F.lit(False))


def sequence_ids(df: DataFrame, name: str = "id", start: int = 1) -> DataFrame:
    """Number the rows ``start .. start + N - 1`` without moving them to one task.

    Each partition is counted, offsets are the running totals of those counts (one row
    per partition), and every row adds its position inside its partition. Rows keep
    their partitions; only the per-partition counts are gathered. The tagged rows are
    checkpointed first, so the counts and the numbering see the same positions even if
    a task is recomputed.
    """
    from ledgerline.session import cut_lineage

    tagged = cut_lineage(
        df.withColumns({"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, (F.col("_offset") + (F.col("_mono") - F.col("_first")) + F.lit(start)).cast("bigint")
    ).drop("_part", "_mono", "_first", "_offset")


def load_table_metadata(sheet: DataFrame, env: str, user: Column | str) -> DataFrame:
    """The load-spec table rebuilt from a raw sheet for one environment.

    Environment prefixes are rewritten in catalogs and stored SQL, the sheet's ids are
    replaced by 1..N, and a NULL ``created_by`` becomes ``user``. Columns follow the
    declared order and types; absent optional columns are NULL.
    """
    who = F.lit(user) if isinstance(user, str) else user
    present = {c.lower(): c for c in sheet.columns}
    filled = sheet.select(
        *[
            F.col(present[f.name.lower()]).alias(f.name)
            if f.name.lower() in present
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schemas.TABLE_MTDT.fields
        ]
    )
    filled = rewrite_env_prefix(filled, ENV_COLUMNS, env)
    filled = filled.withColumn("created_by", F.coalesce(F.col("created_by"), who))
    numbered = sequence_ids(filled.drop("id"), "id")
    return conform_to_schema(numbered, schemas.TABLE_MTDT)


def load_job_metadata(sheet: DataFrame) -> DataFrame:
    """The job table from a raw job sheet, without the reader's rescue column."""
    return conform_to_schema(sheet.drop("_rescued_data"), schemas.JOB_MTDT)


def seed_gold_control(specs: DataFrame) -> DataFrame:
    """One never-published control row per distinct upper-cased gold target of the specs."""
    gold = specs.where((F.col("target_schema") == "gold") & F.col("target_table").isNotNull())
    return gold.select(
        F.upper("target_table").alias("table_name"),
        F.lit(None).cast("timestamp").alias("load_date"),
        F.lit(True).alias("is_history"),
    ).distinct()


def select_active_objects(specs: DataFrame, jobs: DataFrame, object_log: DataFrame) -> DataFrame:
    """Every job's active specs with the job's name and each target's watermark.

    A job listed under two names gives one row per name; specs of unknown jobs are
    left out. The log is reduced per ``(job_id, target_object)`` before it is joined.
    """
    active = specs.where(is_active())
    named = active.join(
        bounded_broadcast(jobs.select("job_id", "job_name").distinct()), "job_id", "inner"
    )
    newest = (
        successful_loads(object_log)
        .groupBy("job_id", F.col("target_object").alias("target_table"))
        .agg(F.max("load_timestamp").alias("watermark"))
    )
    return named.join(newest, ["job_id", "target_table"], "left").select(
        F.col("job_id").cast("int").alias("job_id"),
        "job_name",
        "id",
        "target_table",
        "source_type",
        "load_type",
        F.coalesce("watermark", ts(schemas.NEVER_LOADED)).alias("watermark"),
    )


def resolve_sources(specs: DataFrame) -> DataFrame:
    """Which reader each spec needs and the name of what it reads."""
    kind = F.lower(text.strip_space(F.col("source_type")))
    file_kind = F.lower(text.strip_space(F.col("source_file_type")))
    reader = (
        F.when(kind.isin(*TABLE_SOURCE_TYPES) & text.is_null_word(F.col("transformation_code")), "table")
        .when(kind.isin(*TABLE_SOURCE_TYPES), "sql")
        .when(kind == "mdm", "jdbc")
        .when(kind == "blob", "files")
        .when((kind == "file") & (file_kind == "csv.zip"), "csv_zip")
        .when(kind == "file", "csv")
        .otherwise("unknown")
    )
    path = F.concat(F.col("source_file_path"), F.col("source_table"))
    name = (
        F.when(F.col("_reader") == "table",
               F.concat_ws(".", "source_catalog", "source_schema", "source_table"))
        .when(F.col("_reader") == "jdbc", F.concat_ws(".", "source_schema", "source_table"))
        .when(F.col("_reader") == "files", path)
        .when(F.col("_reader") == "csv", F.concat(path, F.lit(".csv")))
        .when(F.col("_reader") == "csv_zip", F.concat(path, F.lit(".csv.zip")))
    )
    return specs.withColumn("_reader", reader).select(
        "id", "target_table", F.col("_reader").alias("reader"), name.alias("source_name")
    )


def spec_violations(specs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every rule each spec row breaks: one row per spec row and broken rule."""
    id_counts = specs.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    known_jobs = jobs.where(F.col("job_id").isNotNull()).select("job_id").distinct().withColumn("_known", F.lit(True))
    j = specs.join(id_counts, "id", "left").join(bounded_broadcast(known_jobs), "job_id", "left")
    kind = F.lower(text.strip_space(F.col("source_type")))
    rules = [
        ("missing_id", F.col("id").isNull()),
        ("duplicate_id", F.coalesce(F.col("_n"), F.lit(0)) > 1),
        ("unknown_source_type", ~F.coalesce(kind.isin(*KNOWN_SOURCE_TYPES), F.lit(False))),
        ("bad_primary_key", ~text.is_key_list(F.col("primary_key"))),
        ("unknown_job", F.col("_known").isNull()),
        ("no_target", text.is_blank(F.col("target_table"))),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    return j.select("id", "target_table", F.explode(broken).alias("rule"))


def parse_primary_keys(specs: DataFrame) -> DataFrame:
    """Each spec's primary-key text as an array of names (NULL when malformed)."""
    keys = text.key_list(F.col("primary_key"))
    return specs.select(
        "id", "target_table", keys.alias("keys"), F.size(keys).cast("int").alias("_size")
    ).select(
        "id", "target_table", "keys",
        F.when(F.col("keys").isNull(), F.lit(None).cast("int")).otherwise(F.col("_size")).alias("key_count"),
    )


def lineage_closure(specs: DataFrame, gold_schema: str = "gold") -> DataFrame:
    """For every gold target, each object reachable backwards through active specs.

    Breadth-first: each round joins the newest frontier with the edges and keeps only
    pairs not seen before, so the first time an object is reached is its least depth.
    The loop ends when a round adds nothing; cycles end because seen pairs are dropped.
    """
    active = specs.where(
        is_active()
        & F.col("source_table").isNotNull()
        & F.col("target_table").isNotNull()
    )
    edges = active.select(
        F.col("target_table").alias("node"), F.col("source_table").alias("up")
    ).distinct()
    edges = bounded_broadcast(edges)
    roots = active.where(F.col("target_schema") == gold_schema).select(
        F.col("target_table")
    ).distinct()
    from ledgerline.session import cut_lineage

    frontier = roots.select("target_table", F.col("target_table").alias("node"), F.lit(0).alias("depth"))
    seen = frontier.select("target_table", F.col("node").alias("upstream"), "depth")
    while True:
        step = (
            frontier.join(edges, "node")
            .select("target_table", F.col("up").alias("upstream"), (F.col("depth") + 1).alias("depth"))
            .distinct()
        )
        fresh = step.join(seen.select("target_table", "upstream"), ["target_table", "upstream"], "left_anti")
        fresh = cut_lineage(fresh)
        if fresh.isEmpty():
            break
        seen = cut_lineage(seen.unionByName(fresh))
        frontier = fresh.select("target_table", F.col("upstream").alias("node"), "depth")
    return seen.where(F.col("depth") > 0).select(
        "target_table", "upstream", F.col("depth").cast("int").alias("depth")
    )


def reachable(edges: DataFrame) -> DataFrame:
    """Every pair ``(a, b)`` where ``b`` can be reached from ``a`` along edges ``(a, b)``.

    Each round joins the known pairs with themselves, so paths double in length and a chain
    of n links takes about log2(n) rounds. Cycles end when a round adds no pair.
    """
    from ledgerline.session import cut_lineage

    pairs = cut_lineage(edges.select("a", "b").distinct())
    known = 0
    while (n := pairs.count()) > known:
        known = n
        longer = pairs.select("a", F.col("b").alias("via")).join(pairs.select(F.col("a").alias("via"), "b"), "via").select("a", "b")
        pairs = cut_lineage(pairs.union(longer).distinct())
    return pairs


def rerun_plan(specs: DataFrame, object_log: DataFrame) -> DataFrame:
    """Per day with failed loads, every target to rerun and the targets it must wait for.

    A target failed on a day when its last load of that day failed (one failure among equally
    late loads is enough). It is rerun with everything that depends on it through active
    specs. What depends on what is worked out once for all days.
    """
    links = bounded_broadcast(
        specs.where(is_active() & F.col("source_table").isNotNull() & F.col("target_table").isNotNull())
        .select(F.col("source_table").alias("a"), F.col("target_table").alias("b"))
        .distinct()
    )
    last = F.max(F.struct("load_timestamp", (F.lower("status") == "failed").alias("failed")))
    failed = (
        object_log.groupBy(F.to_date("load_timestamp").alias("load_date"), F.col("target_object").alias("a"))
        .agg(last.alias("last"))
        .where("last.failed")
        .join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
    )
    dependents = failed.join(bounded_broadcast(reachable(links)), "a").select("load_date", F.col("b").alias("target_table"), F.lit(False).alias("failed"))
    plan = failed.select("load_date", F.col("a").alias("target_table"), F.lit(True).alias("failed")).union(dependents)
    plan = plan.groupBy("load_date", "target_table").agg(F.max("failed").alias("failed"))
    waits = (
        plan.select("load_date", F.col("target_table").alias("a")).join(links, "a").where("a != b")
        .groupBy("load_date", F.col("b").alias("target_table"))
        .agg(F.sort_array(F.collect_set("a")).alias("run_after"))
    )
    return plan.join(waits, ["load_date", "target_table"], "left").select(
        "load_date", "target_table", "failed", F.coalesce("run_after", F.array().cast("array<string>")).alias("run_after")
    )
