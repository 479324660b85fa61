"""Field-operations records in silver against a replay with Python's csv and zipfile."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import os
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerline import schemas
from ledgerline.plans import fieldops
from ledgerline.session import scratch_path


def typed(rec):
    """The values of a record, or None if it does not fit."""
    if len(rec) != 8:
        return None
    rec = [v or None for v in rec]
    try:
        rec[0] = None if rec[0] is None else int(rec[0])
        rec[4] = None if rec[4] in (None, "N/A") else decimal.Decimal(rec[4]).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
        rec[7] = None if rec[7] is None else dt.datetime.fromisoformat(rec[7]).replace(tzinfo=None)
    except (ValueError, decimal.InvalidOperation):
        return None
    return tuple(rec)


def csv_files(path, content):
    """Bytes of the CSV files a landed file holds, or None if it is rejected."""
    if path.endswith(".csv"):
        return [content]
    if not path.endswith(".csv.zip"):
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            names = archive.namelist()
            return [archive.read(n) for n in names] if names and all(n.endswith(".csv") for n in names) else None
    except Exception:
        return None


def replay(files):
    folders = defaultdict(list)
    for path, table, content in files:
        if content is not None:
            folders[path.rsplit("/", 1)[0]].append((path, table, content))
    newest = defaultdict(lambda: (None, set()))
    for arrived in folders.values():
        if len(arrived) != 1 or not arrived[0][2]:
            continue
        path, table, content = arrived[0]
        for data in csv_files(path, content) or []:
            records = csv.reader(io.StringIO(data.decode("utf-8"), newline=""), delimiter=schemas.LANDING_DELIMITERS[table])
            if next(records, None) != list(schemas.LANDING_COLUMNS):
                continue
            for rec in filter(None, map(typed, filter(None, records))):
                key, at = (table, rec[0], rec[1]), rec[7] or dt.datetime.min
                if newest[key][0] is None or at > newest[key][0]:
                    newest[key] = (at, {rec})
                elif at == newest[key][0]:
                    newest[key][1].add(rec)
    return [(table, *next(iter(rows))) for (table, _, _), (_, rows) in newest.items() if len(rows) == 1]


@pytest.fixture
def deliveries(spark, tmp_path):
    # Invented deliveries, some of them damaged on purpose.
    header = ",".join(schemas.LANDING_COLUMNS)

    def archive(**members):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            for name, text in members.items():
                z.writestr(name.replace("_", "."), text)
        return out.getvalue()

    rows = {
        "a/1.csv": f'{header}\r\n1,S1,"Name, ""x""\nline",GOLD,1.50,open,,2026-01-02 00:00:00\r\n2,,b,,N/A,open,,\r\n',
        "b/1.csv": f"{header}\n1,S1,old,GOLD,1.50,open,,2026-01-01 00:00:00\n3,S3,c,,oops,open,,2026-01-01 00:00:00\n4,S4,d\n",
        "c/1.csv.zip": archive(x_csv=f"{header}\n5,S5,e,,1,open,,2026-01-01 00:00:00\n", y_csv=f"{header}\n5,S5,f,,1,open,,2026-01-01 00:00:00\n"),
        "d/1.csv.zip": archive(x_csv=f"{header}\n6,S6,e,,1,open,,2026-01-01 00:00:00\n", readme_txt="no"),
        "e/1.csv.zip": archive(x_csv=f"{header}\n7,S7,e,,1,open,,2026-01-01 00:00:00\n")[:-30],
        "f/1.csv": "ACCT_ID,site\n8,S8\n",
        "g/1.csv": f"{header}\n9,S9,e,,1,open,,\n",
        "g/2.csv": f"{header}\n9,S9,e,,1,open,,\n",
        "h/1.txt": "text",
    }
    table = [(i, "fieldops", "shipment", p, dt.datetime(2026, 1, 3), None, c.encode() if isinstance(c, str) else c) for i, (p, c) in enumerate(rows.items())]
    ddl = "file_id bigint, source_system string, source_table string, file_path string, landed_at timestamp, declared_size bigint, content binary"
    spark.createDataFrame(table, ddl).write.parquet(str(tmp_path / "landing_files.parquet"))
    return str(tmp_path)


def test_quarantine_and_repeated_run(spark, deliveries):
    out = scratch_path(spark, "fieldops-test")
    for _ in range(2):
        got = fieldops.fieldops_silver_job(spark, deliveries, out)
        assert sorted((r.acct_id, r.site_cd, r.acct_name) for r in got.collect()) == [(1, "S1", 'Name, "x"\nline'), (2, None, "b")]
        assert spark.read.parquet(f"{out}/bz_fieldops").count() == 5
        kept = sorted((r.file_path, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect())
        assert kept == [
            ("b/1.csv", "unreadable balance"), ("b/1.csv", "wrong number of fields"), ("c/1.csv.zip", "different newest records"),
            ("c/1.csv.zip", "different newest records"), ("d/1.csv.zip", "other_members"), ("e/1.csv.zip", "corrupt"), ("f/1.csv", "bad_header"),
            ("g/1.csv", "invalid delivery folder"), ("g/2.csv", "invalid delivery folder"), ("h/1.txt", "unsupported_file_type"),
        ]
