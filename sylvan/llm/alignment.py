"""Links between the tokens that two vocabularies cut a text into.

Places where tokens of both vocabularies end cut a text into groups; tokens of one group are
linked. Both vocabularies treat the text from one space to the next alone, so each different
word is aligned once per Python worker.

Very long texts are cut into byte ranges that many tasks align at the same time. A range
knows its own groups, and at both ends tokens whose group goes on in the next range: an open
head and an open tail. Neighbouring ranges join by closing the group between them, in any
bracketing, so a tree of small joins puts a text together.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sylvan.llm.tables import read_table, written
from sylvan.llm.token_bytes import vocabulary_path
from sylvan.llm.token_counts import BYTE_VOCABULARY, byte_symbols
from sylvan.llm.words import in_blocks, indexes, remembered

PIECE_VOCABULARY = "piece_bpe_32k.model"
#: A word with the white space before it. New ones start at a space or newline after other signs.
UNITS = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
#: Words whose alignment a worker remembers before it starts anew (about 400 bytes each).
REMEMBERED_WORDS = 300_000
WORDS_AT_ONCE = 32
#: Characters from which on a text is aligned in ranges of this size.
RANGE_CHARS = 100_000
#: Neighbouring ranges that one task joins.
FAN_IN = 16
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
NONE, ONE = np.empty(0, np.int64), np.zeros(1, np.int64)


@dataclass
class Links:
    """Groups of tokens and what they link: pairs hold an id of A in the upper and one of B in the lower half."""

    text: str = ""  # a1,a2|b1;a3|b2,b3;
    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    pairs: np.ndarray = field(default_factory=lambda: NONE)
    links: np.ndarray = field(default_factory=lambda: NONE)


class LinkTable:
    """The links of many owners, such as words, in arrays behind each other."""

    def __init__(self, texts: list[str], counts: np.ndarray, sizes: np.ndarray, pairs: np.ndarray, links: np.ndarray):
        self.texts, self.counts, self.sizes, self.pairs, self.links = texts, counts, sizes, pairs, links
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def empty(cls) -> LinkTable:
        return cls([], np.empty((0, 4), np.int64), NONE, NONE, NONE)

    def with_more(self, more: LinkTable) -> LinkTable:
        return LinkTable(self.texts + more.texts, *(np.concatenate([getattr(t, k) for t in (self, more)]) for k in ("counts", "sizes", "pairs", "links")))

    def together(self, owners: np.ndarray) -> Links:
        """The links of a text made of these owners, one after another."""
        owner, times = np.unique(owners, return_counts=True)
        sizes = self.sizes[owner]
        own = indexes(self.starts[owner], sizes)
        pairs, links = self.pairs[own], self.links[own] * np.repeat(times, sizes)
        order = np.argsort(pairs)
        pairs, links = pairs[order], links[order]
        first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][:len(pairs)])
        return Links("".join(map(self.texts.__getitem__, owners.tolist())), times @ self.counts[owner],
                     pairs[first], np.add.reduceat(links, first) if len(first) else links)


def linked(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, owner: np.ndarray, owners: int) -> LinkTable:
    """The links of each owner's groups. Every group holds tokens of both; ``owner`` ascends over groups."""
    side = np.concatenate([2 * a_group, 2 * b_group + 1])
    order = np.argsort(side, kind="stable")
    side, ids = side[order], np.concatenate([a, b])[order]
    sign = np.where(np.r_[side[1:] != side[:-1], np.ones(min(len(side), 1), bool)], 1 + side % 2, 0)
    parts = list(map(signed_ids(int(ids.max(initial=0)).bit_length()).__getitem__, (3 * ids + sign).tolist()))
    cuts = np.searchsorted(owner[side // 2], np.arange(owners + 1)).tolist()
    texts = ["".join(parts[i:j]) for i, j in zip(cuts, cuts[1:])]

    a_keys, a_times = np.unique(a_group << 32 | a, return_counts=True)
    b_keys, b_times = np.unique(b_group << 32 | b, return_counts=True)
    per_group = np.bincount(b_keys >> 32, minlength=len(owner))
    width = per_group[a_keys >> 32]
    left = np.repeat(np.arange(len(a_keys)), width)
    right = indexes((np.cumsum(per_group) - per_group)[a_keys >> 32], width)
    low = (1 << 32) - 1
    pairs, links = (a_keys[left] & low) << 32 | b_keys[right] & low, a_times[left] * b_times[right]
    cuts = np.searchsorted(owner[a_keys[left] >> 32], np.arange(owners + 1))
    counts = np.column_stack([np.bincount(owner[a_group], minlength=owners), np.bincount(owner[b_group], minlength=owners), np.bincount(owner, minlength=owners),
                              np.diff(np.r_[0, np.cumsum(links)][cuts])]).astype(np.int64)
    return LinkTable(texts, counts, np.diff(cuts), pairs, links)


@functools.cache
def signed_ids(bits: int) -> list[str]:
    """Each id of up to so many bits with a comma, a bar and a semicolon behind it."""
    return [f"{i}{sign}" for i in range(1 << bits) for sign in ",|;"]


@dataclass
class Fragment:
    """A byte range of a text: open head, links of closed groups, open tail.

    Without a place where tokens of both vocabularies end, all its tokens are in the head.
    """

    head: tuple[np.ndarray, np.ndarray]
    closed: bool
    tail: tuple[np.ndarray, np.ndarray]

    def joined(self, following: Fragment) -> tuple[Fragment, Links | None]:
        """This range and the next one as one range, and the group that closes between them."""
        def both(x, y):
            return np.concatenate([x[0], y[0]]), np.concatenate([x[1], y[1]])

        if not self.closed:
            return Fragment(both(self.head, following.head), following.closed, following.tail), None
        if not following.closed:
            return Fragment(self.head, True, both(self.tail, following.head)), None
        a, b = both(self.tail, following.head)
        between = linked(a, 0 * a, b, 0 * b, ONE, 1).together(ONE) if len(a) else None
        return Fragment(self.head, True, following.tail), between


class Aligner:
    """Aligns texts under a byte-level vocabulary (A) and one of pieces that adds a space (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True  # their strings inside texts are plain text
        value = {s: i for i, s in enumerate(byte_symbols())}
        with open(byte_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(value[c] for c in token)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        if any(re.search(r"\S[ \n]| \n", p.decode("utf-8", "replace")) for p in self.b_bytes):
            raise ValueError(f"{piece_path} has pieces that go on after a space, so words can't be aligned alone")
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        self.known: dict[str, int] = {}  # each word's place in the table, -1 if its bytes change
        self.table = LinkTable.empty()

    def tokens(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Ids and byte ends of both vocabularies for neighbouring words; None if bytes change."""
        # Both are fastest on texts of some length. The letter in front makes each go on from a word, as words do.
        texts = [" a" + "".join(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        out = []
        for lists, tokens, sizes in (([self.a.encode_batch_fast([t], add_special_tokens=False)[0].ids for t in texts], self.a_bytes, self.a_sizes),
                                     (self.b.encode([t[1:] for t in texts], num_threads=1), self.b_bytes, self.b_sizes)):
            if b"".join(map(tokens.__getitem__, itertools.chain.from_iterable(lists))) != "".join(texts).encode():
                return None
            ids = np.fromiter(itertools.chain.from_iterable(x[1:] for x in lists), np.int64)
            out.append((ids, np.cumsum(sizes[ids])))
        return out

    def learn(self, words: list[str]) -> None:
        """Align words that aren't known yet, as one text. White space at their end must not meet the next word."""
        if len(words) > 1 and (ending := [w for w in words if w[-1].isspace()]):
            for w in ending:
                self.learn([w])
            words = [w for w in words if not w[-1].isspace()]
        if not words:
            return
        if not (both := self.tokens(words)):
            if len(words) == 1:
                self.known[words[0]] = -1
            else:  # look for the words that change in ever smaller parts
                self.learn(words[:len(words) // 2])
                self.learn(words[len(words) // 2:])
            return
        (a, a_ends), (b, b_ends) = both
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        owner = np.searchsorted(np.cumsum(np.fromiter(map(len, map(str.encode, words)), np.int64, len(words))), ends)
        self.known.update(zip(words, range(len(self.table.texts), len(self.table.texts) + len(words))))
        self.table = self.table.with_more(linked(a, np.searchsorted(ends, a_ends), b, np.searchsorted(ends, b_ends), owner, len(words)))

    def align(self, texts: list[str | None]) -> Iterator[Links | None]:
        """The links of each whole text; None without text or if a vocabulary changes its bytes."""
        for block in in_blocks(texts, 1 << 20):
            split = [UNITS.findall(f" {texts[i]}") if texts[i] else [] for i in block]
            if len(self.known) > REMEMBERED_WORDS:
                self.known, self.table = {}, LinkTable.empty()
            if fresh := list(set().union(*split).difference(self.known)):
                self.learn(fresh)
            for units in split:
                places = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
                yield self.table.together(places) if len(places) and places.min() >= 0 else None

    def fragment(self, window: str, start: int, end: int) -> tuple[Fragment, Links] | None:
        """Align the tokens that end in bytes (start, end] of a window of whole words.

        A window that is to be closed on its left has start 0. None if a vocabulary changes its bytes.
        """
        both = self.tokens(UNITS.findall(window))
        if both is None:
            return None
        ids, ends = zip(*((i[own], e[own]) for i, e in both for own in [(e > start) & (e <= end)]))
        common = np.intersect1d(*ends, assume_unique=True)
        if start == 0:
            common = np.r_[0, common]
        if not len(common):
            return Fragment(tuple(ids), False, (NONE, NONE)), Links()
        head = tuple(i[e <= common[0]] for i, e in zip(ids, ends))
        tail = tuple(i[e > common[-1]] for i, e in zip(ids, ends))
        inner = [(e > common[0]) & (e <= common[-1]) for e in ends]
        (a, b), (a_group, b_group) = (i[k] for i, k in zip(ids, inner)), (np.searchsorted(common[1:], e[k]) for e, k in zip(ends, inner))
        groups = len(common) - 1
        return Fragment(head, True, tail), linked(a, a_group, b, b_group, np.zeros(groups, np.int64), 1).together(ONE) if groups else Links()


def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The worker's aligner; it keeps its words from task to task."""
    return remembered(f"aligner {byte_path} {piece_path}", lambda: Aligner(byte_path, piece_path))


def starts_word(text: str, at: int) -> bool:
    """True if a new word with its white space starts at ``at``, or the text starts or ends there."""
    return at in (0, len(text)) or text[at] in " \n" and not text[at - 1].isspace()


def ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Windows of whole words, each with the byte range in it that is its own."""
    text = f" {text}"
    ends = [*range(size, len(text), size), len(text)]
    for start, end in zip([0, *ends], ends):
        left, right = start, end
        while not starts_word(text, left):
            left -= 1
        while not starts_word(text, right):
            right += 1
        yield text[left:right], len(text[left:start].encode()), len(text[left:end].encode())


PARTS = "row long, n_a long, n_b long, n_groups long, n_links long, pairs array<long>, links array<long>"
ENDS = "head_a array<long>, head_b array<long>, closed boolean, tail_a array<long>, tail_b array<long>"


EMPTY = Fragment((NONE, NONE), True, (NONE, NONE))


def part_row(row: int, place: int, order: int, found: Links | None, ends: Fragment = EMPTY) -> dict:
    """Groups of a text in ascending ``place`` and ``order``; None if a vocabulary changes their bytes."""
    known = found or Links()
    return {"row": row, **dict(zip(COUNTS, known.counts.tolist())), "pairs": known.pairs, "links": known.links,
            "place": place, "order": order, "groups": found and found.text,
            "head_a": ends.head[0], "head_b": ends.head[1], "closed": ends.closed, "tail_a": ends.tail[0], "tail_b": ends.tail[1]}


def short_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_path, piece_path)
        lists = pa.list_(pa.int64())
        for batch in batches:
            found = [(x or Links(), x is not None) for x in tool.align(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("doc_id"), *(pa.array([int(x.counts[k]) for x, _ in found], pa.int64()) for k in range(4)),
                pa.array([x.pairs for x, _ in found], lists), pa.array([x.links for x, _ in found], lists),
                pa.array([hashlib.sha256(x.text[:-1].encode()).hexdigest() if whole else "" for x, whole in found], pa.string()),
            ], names=["row", "doc_id", *COUNTS, "pairs", "links", "groups_sha256"])

    return docs.mapInArrow(align, PARTS.replace("row long", "row long, doc_id long") + ", groups_sha256 string")


def long_texts(docs: DataFrame, byte_path: str, piece_path: str, size: int) -> tuple[DataFrame, DataFrame]:
    """Align texts range by range: their parts, and the digest of each text's groups."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, text in zip(frame.row, frame.text):
                for k, (window, start, end) in enumerate(ranges(text, size)):
                    yield pd.DataFrame({"row": [row], "place": [k], "window": [window], "start": [start], "end": [end]})

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = aligner(byte_path, piece_path)
        for frame in frames:
            for r in frame.itertuples():
                ends, found = tool.fragment(r.window, r.start, r.end) or (EMPTY, None)
                yield pd.DataFrame([part_row(r.row, r.place, 1, found, ends)])

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        """Neighbouring ranges of one text as one range, and the groups that close between them."""
        out, whole = [], None
        for r in frame.sort_values("place").itertuples():
            here = Fragment((r.head_a, r.head_b), r.closed, (r.tail_a, r.tail_b))
            whole, between = whole.joined(here) if whole else (here, None)
            if between:
                out.append(part_row(r.row, r.place, 0, between))
        return pd.DataFrame([*out, part_row(r.row, frame.place.min(), -1, Links(), whole)])

    schema = f"{PARTS}, place long, order int, groups string, {ENDS}"
    windows = docs.select("row", "text").mapInPandas(cut, "row long, place long, window string, start long, end long")
    fragments = written(windows.repartition("row", "place").mapInPandas(align, schema), "text-ranges")
    closed, open_ends = [fragments], fragments
    left, span = fragments.agg(F.max("place")).first()[0] or 0, 1
    while left:  # each round leaves one range of up to FAN_IN
        left, span = left // FAN_IN, span * FAN_IN
        joined = written(open_ends.groupBy("row", F.floor(F.col("place") / span).alias("_next")).applyInPandas(join, schema), "joined-ranges")
        closed.append(joined.where("order = 0"))
        open_ends = joined.where("order = -1")
    parts = closed[0]
    for more in closed[1:]:
        parts = parts.unionByName(more)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash the groups of each text as they pass by; the last sign of a text doesn't count."""
        row, state, held, whole = None, hashlib.sha256(), b"", True

        def result() -> pa.RecordBatch:
            state.update(held[:-1])
            return pa.RecordBatch.from_arrays([pa.array([row], pa.int64()), pa.array([state.hexdigest() if whole else ""])], names=["row", "groups_sha256"])

        for batch in batches:
            for r, groups in zip(batch.column("row").to_pylist(), batch.column("groups")):
                if r != row:
                    if row is not None:
                        yield result()
                    row, state, held, whole = r, hashlib.sha256(), b"", True
                if not groups.is_valid:
                    whole = False
                elif len(text := groups.as_py().encode()):
                    state.update(held)
                    held = text
        if row is not None:
            yield result()

    digests = (parts.select("row", "place", "order", "groups").repartition("row").sortWithinPartitions("row", "place", "order")
               .mapInArrow(digest, "row long, groups_sha256 string"))
    return parts, digests


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """Count tokens, groups and links of every whole text, and how common its links are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every row gives one row,
    repeated ones and null ids too, and counts as a document of its own. A pair of ids counts as
    often as documents hold it linked. ``n_best`` is the number of links whose pair is the most
    common one of its A id, ``count_sum`` the sum of the counts of all links. Null and empty
    texts, and texts whose bytes a vocabulary changes, have zeros and an empty ``groups_sha256``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", (2 * F.monotonically_increasing_id()).alias("row"))
    is_long = F.coalesce(F.char_length("text") > range_chars, F.lit(False))
    short = written(short_texts(docs.where(~is_long), byte_path, piece_path), "aligned-texts")
    pairs = short.select("row", F.inline(F.arrays_zip("pairs", "links")))
    texts = short.drop("pairs", "links")

    # Numbers that the scan gives are kept with the long texts, so that all their ranges agree.
    long = written(docs.where(is_long).withColumn("row", F.col("row") + 1), "long-texts")
    if not long.isEmpty():
        parts, digests = long_texts(long, byte_path, piece_path, range_chars)
        digests = digests.withColumn("whole", F.col("groups_sha256") != "")
        sums = parts.groupBy("row").agg(*(F.sum(c).alias(c) for c in COUNTS))
        whole = written(long.select("row", "doc_id").join(sums, "row").join(digests, "row"), "long-counts")
        texts = texts.unionByName(whole.select("row", "doc_id", *(F.when(F.col("whole"), F.col(c)).otherwise(0).alias(c) for c in COUNTS), "groups_sha256"))
        found = (parts.join(whole.where("whole").select("row"), "row", "left_semi").select("row", F.inline(F.arrays_zip("pairs", "links")))
                 .groupBy("row", "pairs").agg(F.sum("links").alias("links")))
        pairs = pairs.unionByName(found)

    counts = written(pairs.groupBy("pairs").agg(F.count("*").alias("held")), "pair-counts").withColumn("a", F.shiftright("pairs", 32))
    highest = counts.groupBy("a").agg(F.max("held").alias("highest"))
    counts = counts.join(highest, "a").select("pairs", "held", (F.col("held") == F.col("highest")).alias("best"))
    per_text = (pairs.join(counts.hint("shuffle_hash"), "pairs").groupBy("row")
                .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("held")).alias("count_sum")))
    return (texts.join(per_text, "row", "left")
            .select("doc_id", *COUNTS, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between the byte-level tokens and the pieces of every text in ``documents``."""
    return align_tokens(read_table(spark, data_dir, "documents"), vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_VOCABULARY))
