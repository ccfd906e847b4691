"""Token counts of whole texts under a byte-level vocabulary of pair merges.

Texts are split into pre-tokens by the vocabulary's pattern. The distinct pre-tokens of a
block are held as one ragged array of symbols. In every round, each sequence merges all
places of its own lowest-ranked pair, all sequences at once; what survives when no pair is
left are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.tables import read_table
from sylvan.llm.token_bytes import vocabulary_path
from sylvan.llm.words import in_blocks, remembered

BYTE_VOCABULARY = "byte_bpe_50k.json"
#: The vocabulary's own way to cut texts into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose count a worker remembers before it starts anew.
REMEMBERED_WORDS = 500_000
NO_PAIR = np.int32(2 ** 31 - 1)


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = (chr(256 + k) for k in range(256))
    return [chr(b) if b in printable else next(other) for b in range(256)]


class PairMerger:
    """Counts the symbols that are left of byte strings after all merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary = stored["model"]["vocab"]
        self.of_byte = np.array([vocabulary[s] for s in byte_symbols()], np.int64)
        pairs = np.array([(vocabulary[a] << 32 | vocabulary[b], vocabulary[a + b]) for a, b in stored["model"]["merges"]], np.int64)
        order = np.argsort(pairs[:, 0])
        self.pairs, self.merged, self.rank = pairs[order, 0], pairs[:, 1], order.astype(np.int32)
        special = sorted((t["content"] for t in stored["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pattern = regex.compile(PRE_TOKENS)
        self.known: dict[str, int] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.rank[at], NO_PAIR)

    def surviving(self, texts: list[bytes]) -> np.ndarray:
        """Number of symbols left of each non-empty byte string."""
        counts = np.array([len(t) for t in texts], np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(texts), np.uint8)]
        owner = np.repeat(np.arange(len(texts)), counts)
        ranks = np.full(len(symbols), NO_PAIR)
        ranks[:-1] = np.where(owner[:-1] == owner[1:], self._ranks(symbols[:-1], symbols[1:]), NO_PAIR)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(owner)])
            lowest = np.minimum.reduceat(ranks, starts)
            going = np.repeat(lowest != NO_PAIR, lengths)
            if not going.all():
                counts[owner[starts]] = lengths
                lowest, lengths = lowest[lowest != NO_PAIR], lengths[lowest != NO_PAIR]
                symbols, owner, ranks = symbols[going], owner[going], ranks[going]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # In a run of one repeated symbol, pairs overlap: merge every other place from the left.
            run_start = np.r_[True, np.diff(hits) != 1]
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(run_start, place, 0))) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            stays = np.ones(len(symbols), bool)
            stays[hits + 1] = False
            moved = hits - np.arange(len(hits))
            symbols, owner, ranks = symbols[stays], owner[stays], ranks[stays]
            # Only pairs that hold a merged symbol have a new rank.
            changed = np.unique(np.concatenate([moved, moved[moved > 0] - 1]))
            after = np.minimum(changed + 1, len(symbols) - 1)
            ranks[changed] = np.where((owner[after] == owner[changed]) & (after > changed),
                                      self._ranks(symbols[changed], symbols[after]), NO_PAIR)
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string inside a text is one token."""
        special = [0] * len(texts)
        parts: list[list[str]] = []
        for i, text in enumerate(texts):
            pieces = [text]
            if self.special and self.special.search(text):
                pieces = self.special.split(text)
                special[i] = len(pieces) - 1
            parts.append([t for piece in pieces for t in self.pattern.findall(piece)])
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        fresh = list(set().union(*parts).difference(self.known))
        if fresh:
            self.known.update(zip(fresh, self.surviving([t.encode() for t in fresh]).tolist()))
        return [sum(map(self.known.__getitem__, found), extra) for found, extra in zip(parts, special)]


def pair_merger(path: str) -> PairMerger:
    """The worker's merger for a vocabulary; it keeps its pre-tokens from task to task."""
    return remembered(f"pair merger {path}", lambda: PairMerger(path))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as
    empty and has no tokens. Every row gives one row, repeated ones and null ids too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = pair_merger(vocabulary)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = []
            for block in in_blocks(texts, 2 << 20):
                counts += merger.count([texts[i] or "" for i in block])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every text in ``documents``."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path(BYTE_VOCABULARY))
