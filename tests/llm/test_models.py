"""Language and toxicity models: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylvan.llm import language, toxicity
from sylvan.llm.tables import in_training_part


def test_languages_of_held_out_documents(spark, sf01):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").collect()}
    got = [r for r in language.document_languages(spark, sf01).collect() if r.held_out]
    assert len(got) > 200 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in got]) > 0.97


def test_codewords_differ_in_many_bits():
    for n in (2, 3, 5, 6, 30):
        code = language.codewords(n)
        apart = min(int((a != b).sum()) for a, b in itertools.combinations(code, 2))
        assert apart >= (code.shape[1] // 2 if n <= 5 else 0.25 * code.shape[1])


def test_odd_texts_have_no_language(spark, sf001, odd_documents, no_documents):
    model = language.learn_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    got = {r.doc_id: r for r in language.predict_languages(odd_documents, model).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and got[i].ambiguous for i in (2, 3, 4))
    assert got[1].lang_pred in model.languages and got[5].lang_pred in model.languages
    nothing = language.learn_languages(odd_documents)
    assert {r.lang_pred for r in language.predict_languages(odd_documents, nothing).collect()} == {"und"}
    one = language.learn_languages(odd_documents.selectExpr("doc_id", "text", "'xx' lang"))
    assert {r.lang_pred for r in language.predict_languages(odd_documents, one).collect()} == {"und", "xx"}
    assert language.predict_languages(no_documents, model).count() == 0


def test_toxicity_of_held_out_documents(spark, sf01):
    folder = os.path.join(os.path.dirname(sf01), "sf0.1")
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = toxicity.toxic_documents(spark, folder).collect()
    got = [(truth[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in truth]
    assert np.mean([p for t, p in got if t]) > 0.9
    assert np.mean([p for t, p in got if not t]) < 0.01
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    found = {texts[r.doc_id][s.start:s.end].strip(".,!|#*$%& ").lower() for r in rows for s in r.spans}
    assert {"idiot", "stupid", "moron", "loser", "scum", "clown", "worthless", "trash", "pathetic", "disgusting"} <= found


def test_labels_of_held_out_documents_change_nothing(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    turned = labels.withColumn("toxic", F.when(in_training_part(), F.col("toxic")).otherwise(1 - F.col("toxic")))
    first, second = toxicity.learn_toxicity(docs, labels), toxicity.learn_toxicity(docs, turned)
    assert np.array_equal(first.weights, second.weights) and np.array_equal(first.scale, second.scale)


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(2)
    odds, moves = np.exp(draw.normal(size=(1, 6))), np.exp(draw.normal(size=(2, 2)))
    total, each = 0.0, np.zeros(6)
    for labels in itertools.product((0, 1), repeat=6):
        weight = np.prod([odds[0, t] if y else 1 for t, y in enumerate(labels)]) * moves[0, labels[0]]
        weight *= np.prod([moves[a, b] for a, b in zip(labels, labels[1:])])
        total, each = total + weight, each + weight * np.array(labels)
    assert toxicity.marginals(odds, moves)[0][0] == pytest.approx(each / total)


def test_odd_texts_are_scored(spark, sf01, odd_documents, no_documents):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    model = toxicity.learn_toxicity(spark.read.parquet(f"{sf01}/documents.parquet"), labels)
    got = toxicity.score_toxicity(odd_documents, model).collect()
    assert len(got) == odd_documents.count() and all(0 <= r.score < 0.3 and not r.spans for r in got)
    assert toxicity.score_toxicity(no_documents, model).count() == 0
    plain = toxicity.learn_toxicity(no_documents, labels)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd_documents, plain).collect())
    left = toxicity.without_toxic_texts(odd_documents, labels)
    assert left.columns == odd_documents.columns and left.count() == odd_documents.count()
