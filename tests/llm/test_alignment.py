"""Token alignment against whole texts encoded by the libraries and aligned pair by pair."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from sylvan.llm import alignment
from sylvan.llm.alignment import PIECE_VOCABULARY
from sylvan.llm.token_bytes import vocabulary_path
from sylvan.llm.token_counts import BYTE_VOCABULARY, byte_symbols

PATHS = vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_VOCABULARY)


def expected_rows(rows):
    """Groups of every text by walking through the tokens of both libraries side by side."""
    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    value = {s: i for i, s in enumerate(byte_symbols())}
    texts = []
    for doc_id, text in rows:
        groups = []
        if text:
            left = [(i, bytes(value[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
            if b"".join(x for _, x in left) == b"".join(x for _, x in right) == (" " + text).encode():
                ends, at = [set(), set()], [0, 0]
                for k, side in enumerate((left, right)):
                    for _, x in side:
                        at[k] += len(x)
                        ends[k].add(at[k])
                groups = {e: ([], []) for e in sorted(ends[0] & ends[1])}
                for k, side in enumerate((left, right)):
                    end, open_groups = 0, iter(groups)
                    group = next(open_groups)
                    for i, x in side:
                        end += len(x)
                        if end > group:
                            group = next(open_groups)
                        groups[group][k].append(i)
                groups = list(groups.values())
        texts.append((doc_id, groups))
    held = Counter(p for _, groups in texts for p in {(x, y) for g in groups for x in g[0] for y in g[1]})
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    out = []
    for doc_id, groups in texts:
        pairs = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        text = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        out.append((doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(pairs.values()),
                    sum(n for p, n in pairs.items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in pairs.items()),
                    hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return Counter(out)


TRICKY = ["a", " ", "  ", "\n", "a ", " a", "a  b   c ", "a\n\nb \n c\n", "tab\tand\r\nreturn\r", "non breaking 　wide", "a▁b", "\x00nul \x1c sep",
          "<|endoftext|> <s> <0x41> ▁", "한국어 텍스트 中文没有空格的文本", "ﬁ ½ Å é 👩‍👩‍👧", "naïve café don't I'll 12.5%!!!"]


@pytest.mark.parametrize("range_chars", [7, 50, 100_000])
def test_tricky_texts_in_short_and_long_ranges(spark, range_chars):
    rows = list(enumerate([*TRICKY, None, "", " ".join(TRICKY[:10]), "x" * 90 + "é" * 40, "The same words. " * 30]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, alignment.align_tokens(docs, *PATHS, range_chars).collect())) == expected_rows(rows)


@pytest.mark.parametrize("table", ["table", "odd"])
def test_whole_tables(spark, sf001, odd_documents, table):
    docs = odd_documents if table == "odd" else spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert Counter(map(tuple, alignment.align_tokens(docs, *PATHS, 3_000).collect())) == expected_rows(rows)


def test_no_documents(spark, no_documents):
    assert alignment.align_tokens(no_documents, *PATHS).count() == 0


def test_fragments_join_in_any_bracketing():
    tool = alignment.Aligner(*PATHS)
    text = "Unbelievably internationalisation, naïveté: " + "zwölfeinhalb" * 6
    parts = [tool.fragment(*r)[0] for r in alignment.ranges(text, 5)]

    def left(fragments):
        whole, closed = fragments[0], []
        for x in fragments[1:]:
            whole, between = whole.joined(x)
            closed += [between.text] if between else []
        return whole, closed

    one, groups = left(parts)
    for cut in range(1, len(parts)):
        (x, first), (y, second) = left(parts[:cut]), left(parts[cut:])
        whole, between = x.joined(y)
        assert first + ([between.text] if between else []) + second == groups
        assert [t.tolist() for t in (*whole.head, *whole.tail)] == [t.tolist() for t in (*one.head, *one.tail)]
