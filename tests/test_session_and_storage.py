"""Long lineages, storage addresses, scratch space on clusters and row identities."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from ledgerline import session
from ledgerline.functions import keys, storage
from ledgerline.operators import control


def test_long_lineage_is_complete(spark):
    chain = [(f"t{i}", f"t{i + 1}", "gold" if i == 69 else "silver", True) for i in range(70)]
    specs = spark.createDataFrame(chain, "source_table string, target_table string, target_schema string, active_flag boolean")
    found = control.lineage_closure(specs).collect()
    assert sorted(r.depth for r in found) == list(range(1, 71))


def test_s3a_addresses(monkeypatch):
    from pyarrow import fs

    monkeypatch.setattr(fs, "FileSystem", SimpleNamespace(from_uri=lambda uri: uri))
    assert storage.filesystem_for("s3a://bucket/x") == "s3://bucket/x"


def test_cluster_needs_shared_scratch_space():
    conf = SimpleNamespace(get=lambda *_: None)
    context = SimpleNamespace(getCheckpointDir=lambda: None, getConf=lambda: conf, master="spark://host:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(SimpleNamespace(sparkContext=context, conf=conf))


def test_rows_differing_in_microseconds_are_told_apart(spark):
    base = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([(base,), (base + dt.timedelta(microseconds=1),)], "at timestamp")
    assert rows.select(keys.row_identity(["at"])).distinct().count() == 2
