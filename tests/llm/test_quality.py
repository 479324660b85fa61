"""Quality scores: held-out accuracy, shrinkage of small sites, odd rows."""

from __future__ import annotations

import os

import pandas as pd

from ledgerline.llm import quality, texts

from ..conftest import data_dir


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    training = quality.labelled_documents(spark, root).where("doc_id % 2 = 0")
    rows = quality.judge(texts.documents(spark, root), training).select("row.doc_id", "score").toPandas()
    labels = pd.read_parquet(os.path.join(root, "labels.parquet"))
    held = rows[rows.doc_id % 2 == 1].merge(labels, on="doc_id")
    kept = held.score >= quality.ACCEPTED
    assert len(rows) == texts.documents(spark, root).count()
    assert kept[held.quality == 1].mean() > 0.995
    assert kept[held.quality == 0].mean() < 0.15


def test_small_sites_stay_near_the_level_above(spark):
    judged = spark.createDataFrame(
        [("big", "a", 0.1)] * 900 + [("big", "b", 0.9)] + [("small", "a", 0.1)] + [("fine", "a", 0.9)] * 900, "source string, lang string, likely double"
    )
    rates = {(r.site.source, r.site.lang): r for r in quality.site_posteriors(judged, 0.8, "source", ["lang"]).collect()}
    assert rates["big", "a"].path_rate < 0.15 and rates["fine", "a"].path_rate > 0.85
    assert rates["small", "a"].path_rate > rates["big", "a"].path_rate + 0.1
    assert rates["big", "b"].host_rate < rates["big", "b"].path_rate < 0.9


def test_odd_rows(spark):
    data = [(1, None, None, None, 1), (2, "", "s", "en", 2), (2, "", "s", "en", 2), (None, "some words here", "s", None, 3)]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, source string, lang string, score int")
    labelled = spark.createDataFrame([("some words here", 1), ("x! x! x! x!", 0), (None, None), ("y", None)], "text string, quality int")
    assert quality.judge(docs, labelled).count() == 4
    kept = quality.accepted(docs, labelled.limit(0))
    assert kept.columns == docs.columns and kept.count() == 4
    assert quality.judge(docs.limit(0), labelled).collect() == []
