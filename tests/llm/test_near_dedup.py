"""Near-copy groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from sylvan.llm import near_dedup


def brute_force(rows, percent=75):
    """Smallest linked doc_id of each document, from full sets of five-word runs."""
    sets = {}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders = defaultdict(list)
    for doc, s in sets.items():
        for x in s:
            holders[x].append(doc)
    common = defaultdict(int)
    for docs in holders.values():
        for i, a in enumerate(docs):
            for b in docs[:i]:
                common[min(a, b), max(a, b)] += 1
    parent = {d: d for d in sets}

    def top(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((top(a), top(b)))
            parent[b] = a
    return {d: (len(s), top(d)) for d, s in sets.items()}


@pytest.mark.parametrize("which", ["table", "chain"])
def test_groups_equal_all_pairs(spark, sf01, which):
    if which == "table":
        docs = spark.read.parquet(f"{sf01}/documents.parquet")
    else:
        # Made up for the test: copies drift, so the ends of a chain aren't similar themselves.
        draw, words, texts = random.Random(4), [f"w{i}" for i in range(120)], []
        for i in range(120):
            words = list(words)
            words[draw.randrange(120)] = f"new{i}"
            texts.append(" ".join(words))
        draw.shuffle(texts)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = brute_force(docs.select("doc_id", "text").collect())
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_copy_groups(docs).collect()}
    assert got == expected
    assert len({c for _, c in expected.values()}) < len(expected)


def test_odd_rows(odd_documents, no_documents):
    rows = near_dedup.near_copy_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.kept and r.component_id == r.doc_id for r in rows if r.doc_id in (1, 2, 3, 4, 5, 6, 8, 9))
    assert [(r.component_id, r.kept) for r in rows if r.doc_id == 7] == [(1, False)]
    assert all(r.kept for r in rows if r.doc_id is None)
    left = near_dedup.without_near_copies(odd_documents)
    assert left.columns == odd_documents.columns and left.count() == odd_documents.count() - 1
    assert near_dedup.near_copy_groups(no_documents).count() == 0


def test_sketch_estimates_high_similarity():
    shingles = np.unique(near_dedup.mixed(np.arange(3000, dtype=np.uint64)))
    for part in (0.95, 0.8):
        n = int(2000 * part)
        pair = np.array([near_dedup.minima(np.sort(x)) for x in (shingles[:2000], shingles[2000 - n:4000 - n])])
        a, b = near_dedup.odd_sketches(pair)
        ones = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
        estimate = 1 + near_dedup.SKETCH_BITS / (4 * near_dedup.SAMPLES) * np.log(1 - 2 * ones / near_dedup.SKETCH_BITS)
        assert estimate == pytest.approx(n / (4000 - n), abs=0.12)
