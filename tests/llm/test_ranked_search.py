"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from sylvan.llm import ranked_search
from sylvan.llm.ranked_search import PostingLists, index_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected_rows(docs, queries, k=10):
    found = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n = sum(1 for _, c in found if c)
    total = sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for doc_id, held in found:
            m = 25 + 75 * held.total() * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * held[t] // (1000 * held[t] + 8 * m)) for t in terms(text) if held[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item, i + 1, None if none else doc_id, -score) for i, (score, none, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("block,leaf", [(4096, 2048), (50, 8)])
def test_benchmark_items(spark, sf001, monkeypatch, block, leaf):
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 15)
    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    index = index_documents(docs, block_documents=block)
    got = search(index, items, leaf_postings=leaf).collect()
    assert sorted(map(tuple, got)) == expected_rows([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])


def test_odd_documents_and_queries(spark, odd_documents, no_documents):
    queries = [(1, "Plain plain words"), (2, None), (3, "!?"), (4, "LONG, İstanbul 12 x"), (None, "words"), (5, "nothing-like-this"), (6, "row id 한 <|endoftext|>")]
    table = spark.createDataFrame(queries, "item_id long, text string")
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    got = [tuple(r) for r in search(index_documents(odd_documents), table).collect()]
    assert sorted(got, key=str) == sorted(expected_rows(docs, [q for q in queries if q[0] is not None]), key=str)
    assert search(index_documents(no_documents), table).count() == 0


def test_many_equal_scores(spark):
    docs = [(1000 - i, "the same text" if i % 3 else "the other text") for i in range(900)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    items = [(1, "same"), (2, "the text"), (3, "other same other")]
    got = search(index_documents(table, block_documents=100), spark.createDataFrame(items, "item_id long, text string"), leaf_postings=4).collect()
    assert sorted(map(tuple, got)) == expected_rows(docs, items)


def test_bounds_spare_most_postings():
    draw = np.random.default_rng(4)
    places = [np.flatnonzero(draw.random(4096) < share) for share in (0.9, 0.7, 0.5, 0.01)]
    impacts = [(scale * draw.random(len(p)) ** 8).astype(np.int64) + 1 for p, scale in zip(places, (100, 200, 400, 90_000))]
    lists = PostingLists(places, impacts)
    scores = np.zeros(4096, np.int64)
    for p, i in zip(places, impacts):
        scores[p] += i
    best, looked = lists.best(np.arange(4), np.ones(4, np.int64), 10, 32)
    assert [-p for _, p in best] == np.lexsort((np.arange(4096), -scores))[:10].tolist()
    assert looked < sum(map(len, places)) / 4
