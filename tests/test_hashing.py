"""Key and row hashes: exact values, NULL rules, key-list parsing and column order."""

from __future__ import annotations

import xxhash
import pytest
from pyspark.sql import functions as F

from ledgerline.functions import hashing
from ledgerline.operators import columns
from ledgerline.plans import accounts


def chained(values) -> str:
    """Reference hash: seed 42, each non-NULL value's UTF-8 bytes hashed with the last result."""
    h = 42
    for v in values:
        if v is None:
            continue
        h = xxhash.xxh64_intdigest(str(v).encode("utf-8"), seed=h)
    return str(h - (1 << 64) if h >= (1 << 63) else h)


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame([(1, "alice", 10.5)], "id bigint, name string, amount double")


def test_known_values(spark, sample):
    one = columns.add_hashes(sample, "['id']").first()
    assert one["composite_hash"] == "-928762887014768240"
    assert one["row_hash"] == "8165069095667639453"
    none = columns.add_hashes(sample, "[]").first()
    assert none["composite_hash"] == "NA"
    assert none["row_hash"] == "1726368779853343429"
    every = columns.add_hashes(sample, "['id', 'name', 'amount']").first()
    assert every["row_hash"] == "-7444071767201028348"


def test_null_rules(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), (None, None)], "x string, y string")
    got = [r[0] for r in df.select(hashing.hash_text(["x", "y"])).collect()]
    assert got[0] == got[1] == "-8582455328737087284"
    assert got[2] == "42"
    parts = spark.createDataFrame([("ab", "c"), ("a", "bc")], "x string, y string")
    got = [r[0] for r in parts.select(hashing.hash_text(["x", "y"])).collect()]
    assert got == ["-1301481789560085859", "714843003905237701"]


def test_matches_python_reference_on_the_change_feed(spark, sf01):
    rows = accounts.key_hash(spark, sf01).where(F.col("key_list") != "[]")
    feed = spark.read.parquet(f"{sf01}/account_changes.parquet").select("change_id", "acct_id", "site_cd")
    joined = rows.join(feed, "change_id").limit(2000).collect()
    for r in joined:
        assert r["composite_hash"] == chained([r["acct_id"], r["site_cd"]])


def test_no_keys_gives_marker(spark, sf01):
    rows = accounts.key_hash(spark, sf01).where(F.col("key_list") == "[]")
    assert {r[0] for r in rows.select("composite_hash").distinct().collect()} == {"NA"}


def test_row_hash_ignores_column_order(spark):
    df = spark.createDataFrame([(1, "S1", "n", 2.5)], "acct_id bigint, site_cd string, name string, v double")
    a = columns.add_hashes(df, "['acct_id', 'site_cd']").first()
    b = columns.add_hashes(df.select("v", "name", "site_cd", "acct_id"), "['site_cd', 'acct_id']").first()
    assert a["row_hash"] == b["row_hash"] == chained(["n", "2.5"])
    assert a["composite_hash"] == b["composite_hash"] == chained([1, "S1"])


def test_key_names_are_checked(spark, sample):
    with pytest.raises(ValueError):
        columns.add_hashes(sample, "['missing']")
    assert columns.add_hashes(sample, "['ID']").first()["composite_hash"] == "-928762887014768240"


@pytest.mark.parametrize(
    "text,keys",
    [
        (None, []),
        ("", []),
        ("   ", []),
        ("[]", []),
        ("[ ]", []),
        ("['a', 'b']", ["a", "b"]),
        ('["a"]', ["a"]),
        ("  [ 'A' ,\"b c\" ]  ", ["A", "b c"]),
    ],
)
def test_parse_key_list(text, keys):
    assert hashing.parse_key_list(text) == keys


def test_parse_key_list_rejects_other_text():
    with pytest.raises(ValueError):
        hashing.parse_key_list("('a', 'b')")
