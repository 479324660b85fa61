"""The smallest complete load: did every order reach bronze?

Reads ``orders``, stamps it for bronze with key ``o_orderkey``, appends it under its run
id with the rows written observed on the write, reconciles rows read against rows
written and returns the object-log row of the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import columns, sinks
from ledgerline.plans.audit_log import AuditLog, RunContext
from ledgerline.session import scratch_path, use_utc
from ledgerline.sources.tables import read_table

UTC = dt.timezone.utc


def orders_to_bronze(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    run_id: str = "bz_orders_20260701",
    run_at: dt.datetime = dt.datetime(2026, 7, 1, 2, tzinfo=UTC),
) -> DataFrame:
    """One audited bronze run of the order table; returns its object-log row."""
    use_utc(spark)
    out = out or scratch_path(spark, "orders_bronze")
    log = AuditLog(spark, f"{out}/logs")
    ctx = log.start(RunContext(1, schemas.BRONZE, run_id, run_at))
    orders = read_table(spark, root, "orders")
    read_obs = Observation("orders_read")
    batch = orders.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    stamped = columns.stamp_bronze(batch, "['o_orderkey']", run_id, run_at.strftime("%Y-%m-%d %H:%M:%S"))
    written = sinks.write_append(stamped, f"{out}/bz_orders")
    read = int(read_obs.get.get("rows", 0))
    log.object(ctx, None, "orders", "bz_orders", "SNAPSHOT", read, written, "success")
    log.close(ctx, "SUCCESS", dt.datetime.now(UTC))
    return log.read("object_run_stats").where(F.col("audit_id") == ctx.audit_id)
