"""Toxicity scores: held-out accuracy, folding and exceptions."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from ledgerline.llm import toxicity

from ..conftest import data_dir


def measures(spark, root):
    got = toxicity.document_toxicity(spark, root).toPandas()
    docs = pd.read_parquet(os.path.join(root, "documents.parquet"), columns=["doc_id"])
    assert sorted(got.doc_id) == sorted(docs.doc_id)
    assert got.score.between(0, 1).all() and (got.predicted == (got.score >= 0.3)).all()
    labels = pd.read_parquet(os.path.join(root, "labels.parquet")).dropna()
    held = got[got.held_out].merge(labels, on="doc_id")
    caught = held[held.toxic == 1].predicted.mean()
    wrong = held[held.toxic == 0].predicted.mean()
    return caught, wrong


@pytest.mark.parametrize("size, least, most", [("sf0.01", 0.6, 0.1), ("odd", 0.6, 0.1), ("sf0.1", 0.85, 0.02)])
def test_held_out_accuracy(spark, size, least, most):
    caught, wrong = measures(spark, data_dir(size))
    assert caught >= least and wrong <= most, (caught, wrong)


def test_folding_and_exceptions():
    # Invented insults and disguises for this test.
    lexicon, folding = {"idiot": 3.0, "clown": 3.0}, toxicity.Folding()
    automaton = toxicity._automaton(lexicon, ["clown fish"])

    def weight(text):
        return toxicity._features(text, folding, automaton)[0]

    assert weight("You 1D10T!") == weight("you іdіоt") == weight("IDIOT") > 0
    assert weight("idiot clown idiot") > weight("idiot clown") > weight("clown")
    assert weight("a clown fish, idiotic") == weight("") == weight(" \n") == 0
    assert weight("clown fish clown") == weight("clown")


def test_odd_rows(spark):
    data = [(1, None), (2, ""), (2, ""), (None, "plain words"), (3, "vile " * 50_000)]
    docs = spark.createDataFrame([(*d, 7.0) for d in data], "doc_id bigint, text string, score double").drop("score")
    labelled = spark.createDataFrame(
        [(i, "vile words" if i % 2 else "plain words", i % 2) for i in range(60)] + [(99, None, None), (98, None, 0)],
        "doc_id bigint, text string, toxic int",
    )
    rows = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labelled).collect()}
    assert len(rows) == 4 and rows[3] > 0.5 > rows[1] and rows[1] == rows[2] == rows[None]
    clashing = toxicity.score_toxicity(docs.selectExpr("*", "'own' as evidence", "7 as score", "1 as row"), labelled)
    assert clashing.columns == ["doc_id", "evidence", "row", "score"]
    assert {(r.doc_id, r.evidence, r.score) for r in clashing.collect()} == {(i, "own", s) for i, s in rows.items()}
    empty = toxicity.score_toxicity(docs, labelled.limit(0)).collect()
    assert len(empty) == 5 and {r.score for r in empty} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), labelled).collect() == []
