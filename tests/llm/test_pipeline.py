"""The corpus pipeline end to end."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from sylvan.llm import mixing, near_dedup, toxicity


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] > counts[3] > 0


def test_run_packs_all_documents(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001).collect()
    assert pieces and all(len(p.ids) == 4 * p.length for p in pieces)


@pytest.mark.parametrize("shared_id", [None, 5])
def test_rows_are_judged_one_by_one(spark, sf01, shared_id):
    """Made up for the test: different texts without an id, or under one repeated id."""
    schema = "doc_id long, text string, source string"
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    unique = [text("one"), text("two"), text("three")]
    near = [(1, text("same"), "a"), (shared_id, text("same") + " end", "a"), *((shared_id, t, "a") for t in unique),
            (shared_id, unique[0] + " end", "a")]
    left = [(r.doc_id, r.text.removesuffix(" end")) for r in near_dedup.without_near_copies(spark.createDataFrame(near, schema)).collect()]
    assert Counter(left) == Counter([(1, text("same")), *((shared_id, t) for t in unique)])

    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "source")
    insult = "you stupid idiot you worthless moron you pathetic loser " * 4
    added = spark.createDataFrame([(shared_id, t, "added") for t in [insult, *unique]], schema)
    left = toxicity.without_toxic_texts(docs.where("doc_id > 5").union(added), labels).where("source = 'added'").collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter((shared_id, t) for t in unique)

    rows = [(shared_id, " ".join(f"w{i}x{k}" for k in range(10 + i % 7)), f"s{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, schema)
    taken, mixed = Counter(), mixing.mix_documents(docs).collect()
    for r in mixing.repeated_by_mix(docs).collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[r.source] - r.target) <= 16 for r in mixed)
