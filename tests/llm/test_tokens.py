"""Token ids, counts, packing and files against the tokenizers library on whole texts."""

from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sylvan.llm import packing, token_counts, token_files
from sylvan.llm.token_bytes import WORD_VOCABULARY, WordTokenizer, vocabulary_path
from sylvan.llm.words import in_slices
from sylvan.session import scratch_dir


def library_ids(name, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_every_letter_before_signs():
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    texts = [" ".join(f"a{c}, {c}!" for c in letters[k:k + 200]) for k in range(0, len(letters), 200)]
    tokenizer = WordTokenizer(vocabulary_path(WORD_VOCABULARY))
    assert tokenizer.encode([t.encode() for t in texts]) == list(map(as_bytes, library_ids(WORD_VOCABULARY, texts)))


@pytest.fixture(scope="module", params=["table", "odd"])
def docs(request, spark, sf001, odd_documents):
    return odd_documents if request.param == "odd" else spark.read.parquet(f"{sf001}/documents.parquet")


def test_counts_equal_the_library(docs):
    rows = docs.select("doc_id", "text").collect()
    ids = library_ids(token_counts.BYTE_VOCABULARY, [r.text for r in rows])
    expected = Counter((r.doc_id, len((r.text or "").encode()), len(x), len(x) > 1024) for r, x in zip(rows, ids))
    got = token_counts.count_tokens(docs, vocabulary_path(token_counts.BYTE_VOCABULARY)).collect()
    assert Counter(map(tuple, got)) == expected


def test_packed_pieces_hold_each_id_once(docs):
    rows = docs.select("doc_id", "text").collect()
    expected = Counter((r.doc_id, as_bytes([*x, 1])) for r, x in zip(rows, library_ids(WORD_VOCABULARY, [r.text for r in rows])))
    pieces = packing.pack_documents(docs.coalesce(1), vocabulary_path(WORD_VOCABULARY)).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_document[p.doc_id, p.doc_tokens].append(p)
        by_sequence[p.sequence_id].append(p)
    found = Counter()
    for (doc_id, n), own in by_document.items():
        # Rows that repeat a document give each of its pieces again.
        ends = defaultdict(list)
        for p in sorted(own, key=lambda p: (p.start, p.length)):
            head = ends[p.start].pop() if p.start else b""
            ends[p.start + p.length].append(head + bytes(p.ids))
        assert set(k for k, v in ends.items() if v) == {n}
        found.update((doc_id, whole) for whole in ends[n])
    assert found == expected
    padding = total = 0
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= own[0].context
        total, padding = total + at, padding + own[0].context - at
    assert padding < 2048


def test_step_groups_hold_equal_tokens_and_like_cost(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").coalesce(1)
    pieces = packing.pack_documents(docs, vocabulary_path(WORD_VOCABULARY), step_tokens=8192).collect()
    tokens, cost, context = Counter(), Counter(), {}
    for p in pieces:
        tokens[p.step_group] += p.length
        cost[p.step_group] += p.length ** 2
        context[p.step_group] = p.context
    longest = [g for g in tokens if context[g] == 2048 and tokens[g] == 8192]
    assert len(longest) > 3 and sum(1 for g in tokens if tokens[g] != 8192) <= len(packing.CONTEXTS)
    assert max(cost[g] for g in longest) < 1.5 * min(cost[g] for g in longest)


def test_files_hold_the_token_stream(spark, docs):
    path = scratch_dir(spark, "test-token-files")
    token_files.write_token_files(docs.repartition(3), path, vocabulary_path(WORD_VOCABULARY))
    got = sorted(token_files.with_checksum(token_files.read_token_files(spark, path)).collect(), key=lambda r: r.start)
    rows = docs.select("doc_id", "text").collect()
    ids = [[*x, 2] for x in library_ids(WORD_VOCABULARY, [r.text for r in rows])]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter(
        (r.doc_id, len(x), zlib.crc32(as_bytes(x))) for r, x in zip(rows, ids))
    at = 0
    for r in got:
        assert r.start == at
        at += r.n_tokens
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)


def test_empty_table(spark, no_documents):
    assert packing.pack_documents(no_documents, vocabulary_path(WORD_VOCABULARY)).count() == 0
    assert token_counts.count_tokens(no_documents, vocabulary_path(token_counts.BYTE_VOCABULARY)).count() == 0
    path = scratch_dir(spark, "test-token-files")
    token_files.write_token_files(no_documents, path, vocabulary_path(WORD_VOCABULARY))
    assert token_files.read_token_files(spark, path).count() == 0


def test_large_batches_are_worked_on_in_slices():
    batch = pa.record_batch({"doc_id": pa.array(range(2500))})
    parts = list(in_slices(iter([batch, batch.slice(0, 0), batch.slice(0, 1)])))
    assert [p.num_rows for p in parts] == [1000, 1000, 500, 1]
    assert pa.Table.from_batches(parts)["doc_id"].to_pylist() == [*range(2500), 0]


def test_letters_before_signs_are_encoded_once():
    encoder = WordTokenizer(vocabulary_path(WORD_VOCABULARY))
    # Words made up for the test: letters that come apart, upper case beside a special string, digits.
    texts = ["plain é été İx ΣΣ <|x Upper ÉTE a1. ...", "plain, PLAIN! é; été?! upper... éte,"]
    first, encoded = encoder.encode([texts[0].encode()]), []
    letters = encoder._letters
    encoder._letters = lambda stems, *rest: encoded.extend(stems) or letters(stems, *rest)
    found = first + encoder.encode([texts[1].encode()])
    assert found == list(map(as_bytes, library_ids(WORD_VOCABULARY, texts)))
    assert b"plain" not in encoded and "é".encode() not in encoded
