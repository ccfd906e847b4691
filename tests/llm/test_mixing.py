"""Mixes against a plain computation of targets and the laws of the mix."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from sylvan.llm import mixing


def expected_targets(sizes, cap=3):
    """Share the words out by weight, fixing the sources above their cap until none is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(cap * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        targets = {s: cap * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in full and targets[s] >= cap * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("which", ["table", "odd"])
def test_mix_meets_targets(spark, sf01, odd_documents, which):
    docs = odd_documents if which == "odd" else spark.read.parquet(f"{sf01}/documents.parquet")
    rows = mixing.mix_documents(docs).collect()
    texts = docs.select("doc_id", "source", "text").collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter(
        (t.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", t.text or ""))) for t in texts)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
    targets = expected_targets(dict(sizes))
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= (max(0.01 * targets[s], 3) if which == "table" else largest[s])


def test_rates_are_tilted_exponentially(spark, sf01):
    """Within a source, the log odds of the rates grow in proportion to the size."""
    import math
    rows = [r for r in mixing.mix_documents(spark.read.parquet(f"{sf01}/documents.parquet")).collect() if r.source == "src3" and r.size]
    slopes = [math.log(2 * r.rate / (3 - r.rate)) / r.size for r in rows]
    assert max(slopes) == pytest.approx(min(slopes), rel=1e-6)
    assert sum(r.rate * r.size for r in rows) == pytest.approx(rows[0].target, rel=1e-5)


def test_reruns_and_partitions_agree(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    one, two = (mixing.mix_documents(d).select("doc_id", "copies").collect() for d in (docs, docs.repartition(7)))
    assert sorted(one) == sorted(two)


def test_repeated_rows_follow_copies(odd_documents, no_documents):
    copies = {r.doc_id: r.copies for r in mixing.mix_documents(odd_documents).collect()}
    mixed = mixing.repeated_by_mix(odd_documents)
    assert mixed.columns == odd_documents.columns
    got = Counter(r.doc_id for r in mixed.collect())
    assert got[7] == copies[7] and got[1] == 2 * copies[1] and got[8] == copies[8]
    assert mixing.repeated_by_mix(no_documents).count() == 0
