"""Copy groups against a plain grouping of texts without white space."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sylvan.llm import exact_dedup
from sylvan.llm.exact_dedup import BASES, MODULI, combine, fingerprint


def expected_groups(rows):
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), -1 if r.doc_id is None else r.doc_id, i))
    out = Counter()
    for text, members in groups.items():
        first = min(members)
        for m in members:
            out[rows[m[2]].doc_id, rows[first[2]].doc_id, len(members), m == first, hashlib.sha256(text.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("which", ["table", "odd"])
def test_groups(spark, sf001, odd_documents, which):
    docs = odd_documents if which == "odd" else spark.read.parquet(f"{sf001}/documents.parquet")
    got = exact_dedup.copy_groups(docs).drop("n_chars").collect()
    assert Counter(map(tuple, got)) == expected_groups(docs.select("doc_id", "text").collect())
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.select("doc_id").collect()) == Counter(r.doc_id for r in got if r.kept)


def test_fingerprint_does_not_depend_on_the_cut():
    data = bytes(range(256)) * 70
    for cut in (0, 1, 4096, 9000, len(data)):
        assert combine(fingerprint(data[:cut]), fingerprint(data[cut:]), len(data) - cut) == fingerprint(data)
    plain = tuple(sum(b * pow(base, len(data) - 1 - i, m) for i, b in enumerate(data)) % m for base, m in zip(BASES, MODULI))
    assert fingerprint(data) == plain


def test_equal_fingerprints_of_other_texts_are_told_apart(spark, odd_documents):
    """The comparison finds texts that differ in a late part although their fingerprints agree."""
    docs = spark.createDataFrame([(1, "a" * 40 + "b"), (2, "a" * 40 + "c"), (3, "same"), (4, "s ame")], "doc_id long, text string")
    alike = exact_dedup.fingerprints(docs).withColumn("high", F.lit(5).cast("long")).withColumn("low", F.lit(6).cast("long"))
    assert [r.n_bytes for r in exact_dedup.differing(docs, alike, part_chars=7).collect()] == [41]


def test_empty_table(no_documents):
    assert exact_dedup.copy_groups(no_documents).count() == 0
    assert exact_dedup.without_copies(no_documents).count() == 0
