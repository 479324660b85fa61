"""Environment prefixes, key-list text, signatures and integer text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import text


@pytest.mark.parametrize(
    "value,expected",
    [
        ("dev_ops.t", "qa_ops.t"),
        ("x.stg_a join prd_b", "x.qa_a join qa_b"),
        ("a-dev_x", "a-qa_x"),
        ("select dev_id from dev_c.s.t", "select qa_id from qa_c.s.t"),
        ("prod_ops", "prod_ops"),
        ("my_dev_x", "my_dev_x"),
        ("DEV_x", "DEV_x"),
        ("line one\n  dev_x\tstg_y", "line one\n  qa_x\tqa_y"),
        (None, None),
    ],
)
def test_env_prefix(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(text.rewrite_env_prefix(F.col("v"), "qa")).first()[0] == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        (None, []),
        ("", []),
        ("  ", []),
        ("[]", []),
        ("['a', 'b']", ["a", "b"]),
        ('["a"]', ["a"]),
        ("['A','b']", ["A", "b"]),
        ("  [ ' a ' ]  ", [" a "]),
        ("('a', 'b')", None),
        ("a, b", None),
    ],
)
def test_key_list(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(text.key_list(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "message,signature",
    [
        ("Timeout after 30s on node 12\nstack line 1", "Timeout after #s on node #"),
        ("  row 1 of 2 failed  ", "row # of # failed"),
        ("Сбой загрузки 5", "Сбой загрузки #"),
        ("first\r\nsecond", "first"),
        (None, None),
    ],
)
def test_error_signature(spark, message, signature):
    df = spark.createDataFrame([(message,)], "m string")
    assert df.select(text.error_signature(F.col("m"))).first()[0] == signature


@pytest.mark.parametrize("value,expected", [(" 5", 5), ("05", 5), ("5", 5), ("5 ", 5), (None, None)])
def test_int_text(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(text.int_text(F.col("v"))).first()[0] == expected
