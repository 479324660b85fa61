"""The job, object and error logs a running job appends to."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.storage import exists
from ledgerline.operators import audit


@dataclass(frozen=True)
class RunContext:
    """Values a run stamps on everything it writes."""

    job_id: int
    layer: str
    run_id: str
    at: dt.datetime
    user: str = "loader"
    env: str = "prd"
    triggered_by: str = "system"
    audit_id: str = ""

    def with_audit(self) -> "RunContext":
        return RunContext(
            self.job_id, self.layer, self.run_id, self.at, self.user, self.env, self.triggered_by,
            str(uuid.uuid4()),
        )


@dataclass(frozen=True)
class ObjectLoad:
    """The outcome of one object load, as the caller reports it."""

    mtdt_id: int | None
    source: str
    target: str
    load_type: str
    read: int | None
    written: int | None
    status: str
    layer: str | None = None
    live_rows: int | None = None


class AuditLog:
    """Append-only job, object and error logs stored as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Runs of this job with a failed object load; the closing row fails them.
        self._failed: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _append(self, name: str, df: DataFrame) -> None:
        df.coalesce(1).write.mode("append").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        schema = {
            "job_run_stats": schemas.JOB_RUN_STATS,
            "object_run_stats": schemas.OBJECT_RUN_STATS,
            "error_log": schemas.ERROR_LOG,
        }[name]
        if not exists(self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def start(self, ctx: RunContext) -> RunContext:
        """Append the run's ``STARTED`` row and return the context with its audit id."""
        return self.start_all([ctx])[0]

    def start_all(self, runs: Sequence[RunContext]) -> list[RunContext]:
        """Append the ``STARTED`` rows of several runs in one write; returns their contexts with audit ids."""
        runs = [ctx.with_audit() for ctx in runs]
        self._append_runs([(ctx, "STARTED", None) for ctx in runs])
        return runs

    def _append_runs(self, states: Sequence[tuple[RunContext, str, dt.datetime | None]]) -> None:
        rows = [
            (ctx.audit_id, str(ctx.job_id), ctx.layer, ctx.run_id, status, ctx.at, end, ctx.triggered_by, ctx.env)
            for ctx, status, end in states
        ]
        self._append("job_run_stats", self.spark.createDataFrame(rows, schemas.JOB_RUN_STATS))

    def object(
        self,
        ctx: RunContext,
        mtdt_id: int | None,
        source: str,
        target: str,
        load_type: str,
        read: int | None,
        written: int | None,
        status: str,
        live_rows: int | None = None,
    ) -> str:
        """Append one object-log row, deciding the stored status; returns that status."""
        load = ObjectLoad(mtdt_id, source, target, load_type, read, written, status, live_rows=live_rows)
        return self.objects([(ctx, load)])[0]

    def objects(self, loads: Sequence[tuple[RunContext, ObjectLoad]]) -> list[str]:
        """Append the object-log rows of several loads in one write; returns their stored statuses.

        A load may name its own layer (a run may pass several); silver loads are judged by
        ``live_rows``, the live rows of their target.
        """
        rows = [
            (ctx.audit_id, ctx.job_id, x.mtdt_id, x.layer or ctx.layer, ctx.run_id, x.source, x.target, x.load_type, x.read,
             x.written, ctx.at, x.status, x.live_rows)
            for ctx, x in loads
        ]
        calls = self.spark.createDataFrame(rows, schemas.ddl_schema(schemas.OBJECT_RUN_STATS_DDL + ", live_rows BIGINT"))
        decided = audit.object_audit(calls, F.coalesce("live_rows", "records_written"))
        stored = [r.status for r in decided.select("status").collect()]
        self._append("object_run_stats", decided)
        self._failed.update(ctx.audit_id for (ctx, _), status in zip(loads, stored) if (status or "").lower() == "failed")
        return stored

    def error(self, ctx: RunContext, job_name: str | None, message: str, level: str = "ERROR") -> None:
        """Append one conformed error-log row."""
        row = [("err_" + str(uuid.uuid4()), ctx.job_id, ctx.run_id, job_name, message, level, ctx.layer, ctx.at)]
        self._append("error_log", self.spark.createDataFrame(row, schemas.ERROR_LOG))

    def close(self, ctx: RunContext, status: str, end: dt.datetime) -> str:
        """Append the run's closing row: ``FAILED`` if any of its objects failed."""
        return self.close_all([ctx], status, end)[0]

    def close_all(self, runs: Sequence[RunContext], status: str, end: dt.datetime) -> list[str]:
        """Append the closing rows of several runs in one write; returns their final statuses."""
        final = ["FAILED" if ctx.audit_id in self._failed else status for ctx in runs]
        self._append_runs([(ctx, state, end) for ctx, state in zip(runs, final)])
        return final

    @contextmanager
    def run(self, ctx: RunContext, mtdt_id: int | None, source: str, target: str, load_type: str) -> Iterator[RunContext]:
        """An audited run that loads one object, closed whatever happens inside.

        An error is logged, marks the object and the run failed, and is raised again.
        """
        ctx = self.start(ctx)
        try:
            yield ctx
        except Exception as exc:
            self.error(ctx, None, f"{type(exc).__name__}: {exc}")
            self.object(ctx, mtdt_id, source, target, load_type, None, 0, "failed")
            self.close(ctx, "FAILED", dt.datetime.now(dt.timezone.utc))
            raise
        self.close(ctx, "SUCCESS", dt.datetime.now(dt.timezone.utc))
