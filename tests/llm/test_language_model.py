"""Pseudo-likelihood scores: probabilities, a plain recomputation, and what they prefer."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import language_model as lm
from ledgerline.llm import texts

from ..conftest import data_dir


@pytest.fixture(scope="module")
def model(spark):
    docs = texts.documents(spark, data_dir("sf0.01"), "doc_id", "text").where("doc_id % 5 != 0")
    vocabulary = lm.learn_vocabulary(docs)
    return vocabulary, lm.learn_network(docs, vocabulary)


def test_probabilities_sum_to_one(model):
    logs = model[1].log_probabilities(np.array([0, 300, 65_535]))
    assert np.allclose(np.exp(logs).sum(1), 1, atol=1e-4)


def test_held_out_words_are_predicted_from_both_sides(spark, model):
    vocabulary, network = model
    held = [r.text for r in texts.documents(spark, data_dir("sf0.01"), "doc_id", "text").where("doc_id % 5 = 0").collect()]
    context, word, _ = vocabulary.windows(*texts.utf8(pa.array(held)))
    logs = network.log_probabilities(context)[np.arange(word.size), word]
    share = (np.bincount(word, minlength=lm.CLASSES) + 0.5) / (word.size + lm.CLASSES / 2)
    assert logs.mean() > np.log(share)[word].mean() + 0.1


def test_order_matters(spark, model):
    rng = random.Random(4)
    held = texts.documents(spark, data_dir("sf0.01"), "doc_id", "text").where("doc_id % 5 = 0 and length(text) > 500").collect()
    shuffled = [(r.doc_id + 10_000, " ".join(rng.sample(r.text.split(), len(r.text.split())))) for r in held]
    docs = spark.createDataFrame([(r.doc_id, r.text) for r in held] + shuffled, "doc_id bigint, text string")
    score = {r.doc_id: r.log_likelihood for r in lm.score_texts(docs, *model).collect()}
    assert np.mean([score[r.doc_id] > score[r.doc_id + 10_000] for r in held]) > 0.75


def test_odd_rows_and_plain_sum(spark, model):
    data = [(1, None), (2, ""), (2, ""), (None, "the"), (3, "The of and"), (4, "word " * 100_000), (5, " \n")]
    docs = spark.createDataFrame([(*d, 1) for d in data], "doc_id bigint, text string, n_words int")
    rows = {r.doc_id: r for r in lm.score_texts(docs, *model).collect()}
    assert [rows[i].n_words for i in (1, 2, None, 3, 4, 5)] == [0, 0, 1, 3, 100_000, 0]
    assert rows[1].log_likelihood == rows[2].log_likelihood == rows[5].log_likelihood == 0
    vocabulary, network = model
    _, word, _ = vocabulary.windows(*texts.utf8(pa.array(["the of and"])))
    a, b, c = word.tolist()
    plain = sum(
        network.log_probabilities(np.array([left * lm.CLASSES + right]))[0, at] - vocabulary.spread[at]
        for left, at, right in ((0, a, b), (a, b, c), (b, c, 0))
    )
    assert rows[3].log_likelihood == pytest.approx(plain, rel=1e-4)


def test_rare_words_count_by_what_the_corpus_shows(spark):
    # Made-up words of one length and ending; 300 others keep them out of the frequent ones.
    common = " ".join(f"w{i}" for i in range(300))
    corpus = [(i, common) for i in range(20)] + [(20 + i, "w1 zebra w2") for i in range(9)] + [(30 + i, "w3 otter w4") for i in range(9)] + [(40, "w1 gecko w2")]
    docs = spark.createDataFrame(corpus, "doc_id bigint, text string")
    vocabulary = lm.learn_vocabulary(docs)
    network = lm.learn_network(docs, vocabulary)
    asked = ["w1 zebra w2", "w1 otter w2", "w1 gecko w2", "w1 moose w2", "w3 otter w4", "w3 zebra w4"]
    scores = lm.score_texts(spark.createDataFrame(list(enumerate(asked)), docs.schema), vocabulary, network).collect()
    zebra, otter, gecko, moose, otter_at_home, zebra_away = (r.log_likelihood for r in sorted(scores))
    assert zebra > otter + 0.5 > gecko + 0.5 and otter_at_home > zebra_away + 0.5
    assert gecko == pytest.approx(moose)


def test_word_shares_against_a_plain_count(spark, model):
    vocabulary, network = model
    learned = [r.text for r in texts.documents(spark, data_dir("sf0.01"), "doc_id", "text").where("doc_id % 5 != 0").collect()]
    held = texts.documents(spark, data_dir("sf0.01"), "doc_id", "text").where("doc_id % 5 = 0")
    hashes, context, word, _ = vocabulary.word_windows(*texts.utf8(pa.array(learned)))
    count = {}
    for h, c, w in zip(hashes.tolist(), context.tolist(), word.tolist()):
        if w <= lm.SHAPES:
            for beside in (("left", c // lm.CLASSES), ("right", c % lm.CLASSES), "any"):
                words = count.setdefault((w, beside), {})
                words[h] = words.get(h, 0) + 1
    total = {k: sum(v.values()) for k, v in count.items()}

    def share(h, w, beside, below):
        words = count.get((w, beside))
        return below if not words else (max(words.get(h, 0) - 1, 0) + len(words) * below) / total[w, beside]

    rows = {r.doc_id: r for r in lm.score_texts(held, vocabulary, network).collect()}
    for r in held.collect()[:100]:
        hashes, context, word, _ = vocabulary.word_windows(*texts.utf8(pa.array([r.text], pa.string())))
        plain = network.log_probabilities(context)[np.arange(word.size), word].sum(dtype=float)
        for h, c, w in zip(hashes.tolist(), context.tolist(), word.tolist()):
            if w <= lm.SHAPES:
                anywhere = share(h, w, "any", 1 / (len(count.get((w, "any"), ())) + 1))
                plain += np.log((share(h, w, ("left", c // lm.CLASSES), anywhere) + share(h, w, ("right", c % lm.CLASSES), anywhere)) / 2)
        assert rows[r.doc_id].n_words == word.size and rows[r.doc_id].log_likelihood == pytest.approx(plain, rel=1e-4, abs=1e-6)


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    vocabulary = lm.learn_vocabulary(docs)
    assert lm.score_texts(docs, vocabulary, lm.learn_network(docs, vocabulary)).collect() == []
