"""Pack tokenised documents into training sequences of several context sizes.

Each document is routed by its length: whole windows of the longest context are cut off
first, and what is left goes to the smallest context that holds it. Windows are then filled
from the longest context down. The gap that a document leaves in its window takes shorter
documents, largest first, and a cut of one more where none fits exactly. Full windows need
no padding. Sequences of one context are dealt into step groups with equal numbers of
tokens and about equal attention cost.

Packing happens where the texts are read: a task packs the documents of its own partition
with no shuffle and holds only one block of documents at a time.
"""

from __future__ import annotations

import bisect
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.tables import read_table
from sylvan.llm.token_bytes import WORD_VOCABULARY, packed, vocabulary_path, word_tokenizer
from sylvan.llm.words import column_bytes, hand_back_memory, in_blocks, in_slices

CONTEXTS = (2048, 1024, 512, 256)
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long, context int, step_group long")


class Packer:
    """Fills windows from documents handed over block by block.

    A piece is (document, start, length), a document is (doc_id, packed ids).
    """

    def __init__(self, contexts: tuple[int, ...], step_tokens: int, first_number: int):
        self.contexts = sorted(contexts, reverse=True)
        self.step_tokens = step_tokens
        self.pool: list[tuple[int, int]] = []  # (length, piece number), sorted
        self.pieces: dict[int, tuple] = {}
        self.ready: dict[int, list[list[tuple]]] = defaultdict(list)
        self.sequence = self.group = first_number
        self.made = 0

    def _put(self, doc: tuple, start: int, length: int) -> None:
        self.made += 1
        self.pieces[self.made] = (doc, start, length)
        bisect.insort(self.pool, (length, self.made))

    def _take(self, at: int) -> tuple:
        return self.pieces.pop(self.pool.pop(at)[1])

    def add(self, doc_id: int | None, ids: bytes) -> None:
        doc, n, longest = (doc_id, ids), len(ids) // 4, self.contexts[0]
        whole = n - n % longest
        self.ready[longest] += [[(doc, at, longest)] for at in range(0, whole, longest)]
        if n > whole:
            self._put(doc, whole, n - whole)

    def fill(self) -> None:
        """Build full windows until the pooled documents can't fill another one."""
        for context, shorter in zip(self.contexts, [*self.contexts[1:], 0]):
            while self.pool and self.pool[-1][0] > shorter:
                window = [self._take(-1)]
                gap = context - window[0][2]
                while gap and self.pool:
                    fits = bisect.bisect_right(self.pool, (gap, self.made)) - 1
                    if fits >= 0:
                        window.append(self._take(fits))
                    else:
                        doc, start, length = self._take(0)
                        window.append((doc, start, gap))
                        self._put(doc, start + gap, length - gap)
                    gap -= window[-1][2]
                if gap:
                    for piece in window:
                        self._put(*piece)
                    return
                self.ready[context].append(window)

    def finish(self) -> None:
        """Cut what is left into windows of falling size; at most one sequence stays short."""
        self.fill()
        rest = deque(self._take(-1) for _ in range(len(self.pool)))
        left = sum(p[2] for p in rest)
        while left:
            size = next((c for c in self.contexts if c <= left), left)
            window, gap = [], size
            while gap:
                doc, start, length = rest.popleft()
                window.append((doc, start, min(length, gap)))
                if length > gap:
                    rest.appendleft((doc, start + gap, length - gap))
                gap -= window[-1][2]
            self.ready[size if size in self.contexts else self.contexts[0]].append(window)
            left -= size

    def rows(self, last: bool) -> Iterator[tuple]:
        """Rows of the windows whose step groups are complete; of all windows if ``last``.

        Windows sorted by attention cost are dealt to the groups forth and back, so that each
        group gets costly and cheap ones alike.
        """
        for context, windows in self.ready.items():
            each = max(1, self.step_tokens // context)
            groups, left = divmod(len(windows), each)
            whole, rest = windows[left:], windows[:left]
            self.ready[context] = [] if last else rest
            whole.sort(key=lambda w: -sum(p[2] ** 2 for p in w))
            dealt = [(i % groups if i // groups % 2 else groups - 1 - i % groups, w) for i, w in enumerate(whole)]
            if last and rest:
                dealt += [(groups, w) for w in rest]
                groups += 1
            for group, window in dealt:
                offset = 0
                for (doc_id, ids), start, length in window:
                    yield (doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                           self.sequence, offset, context, self.group + group)
                    offset += length
                self.sequence += 1
            self.group += groups


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, contexts: tuple[int, ...] = CONTEXTS,
                   step_tokens: int = 32_768, block_bytes: int = 16 << 20) -> DataFrame:
    """Pieces of packed sequences: which ids of which document stand where.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each text is encoded
    whole, followed by ``end_id``. A null or empty text is the end id alone. Repeated rows and
    rows without a doc_id are packed like any other. An empty table gives no pieces.

    ``ids`` holds the piece's ids as unsigned little-endian 32-bit integers. ``context`` is
    the window size of the sequence; only the last sequence of a partition can be shorter.
    ``step_group`` numbers the groups of ``step_tokens`` tokens that are trained in one step.
    """
    schema = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_group"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    end = packed([end_id])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(vocabulary)
        packer = Packer(contexts, step_tokens, TaskContext.get().partitionId() << 40)

        def out(last: bool) -> Iterator[pa.RecordBatch]:
            columns = list(zip(*packer.rows(last)))
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema)

        held = 0
        for batch in in_slices(batches):
            doc_ids, texts = batch.column("doc_id").to_pylist(), column_bytes(batch, "text")
            for block in in_blocks(texts):
                for i, ids in zip(block, encoder.encode([texts[i] for i in block])):
                    packer.add(doc_ids[i], ids + end)
                    held += len(ids)
                if held >= block_bytes:
                    packer.fill()
                    yield from out(False)
                    hand_back_memory()
                    held = 0
        packer.finish()
        yield from out(True)
        hand_back_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed ``documents`` table with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path(WORD_VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_group")
