"""The best documents for many queries, by bounds over ranges of documents.

An index keeps, for blocks of documents, each term's posting list. To answer a query in a
block, the block's documents are halved again and again: no document of a range can score
more than the sum of the highest impact that each term has in it. Sparse tables over the posting
lists give these maxima in two look-ups. The most promising range is taken first and split at
its document of maximum impact; ranges that can't reach the best documents so far are never
looked into.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.llm.tables import read_table, written
from sylvan.llm.words import column_bytes, indexes

#: Terms are runs of ASCII letters and digits and of all other signs from U+0080 on.
LETTERS = "0123456789abcdefghijklmnopqrstuvwxyz"
SEPARATED = bytes(b if b >= 128 or chr(b) in LETTERS else ord(chr(b).lower()) if chr(b).lower() in LETTERS else 32 for b in range(256))
#: A block of the index ends at so many documents or bytes of text.
BLOCK_DOCUMENTS, BLOCK_BYTES = 4096, 16 << 20
#: Queries that one task answers together.
QUERY_BLOCK = 256
#: A range with so few postings is scored whole.
LEAF_POSTINGS = 2048
INDEX = "block long, term string, held int, places array<int>, times array<int>, doc_ids array<long>, sizes array<int>"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(SEPARATED).split()


def index_documents(docs: DataFrame, block_documents: int = BLOCK_DOCUMENTS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Posting lists of all documents, written as a table.

    Each block has one row per term with the places of the documents that hold it and how often,
    and one row without a term with the ``doc_ids`` and term counts at these places. Documents
    without an id come last and are left out of ``doc_ids``. ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored, null texts have no terms.
    """
    def postings(ids: list[int | None], texts: list[bytes | None], block: int) -> Iterator[pa.RecordBatch]:
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
        numbers: dict[bytes, int] = {}
        found, sizes = [], []
        for i in order:
            terms = terms_of(texts[i])
            sizes.append(len(terms))
            found.append(np.fromiter((numbers.setdefault(t, len(numbers)) for t in terms), np.int64, len(terms)))
        keys, times = np.unique(np.concatenate(found) * len(ids) + np.repeat(np.arange(len(ids)), sizes), return_counts=True)
        terms, places = keys // len(ids), keys % len(ids)
        held = np.bincount(terms, minlength=len(numbers))
        ends, names = np.cumsum(held), list(numbers)
        nothing = pa.array([None], pa.list_(pa.int64())), pa.array([None], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([None], pa.string()), pa.array([0], pa.int32()), nothing[1], nothing[1],
                                          pa.array([[ids[i] for i in order if ids[i] is not None]], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int32()))], names=columns)
        for a in range(0, len(names), 10_000):
            n = len(names[a:a + 10_000])
            first, last = ends[a] - held[a], ends[a + n - 1]
            cuts = pa.array(np.r_[first, ends[a:a + n]] - first, pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x[first:last], pa.int32())) for x in (places, times)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), pa.array(names[a:a + n]).cast(pa.string()), pa.array(held[a:a + n], pa.int32()),
                                              *lists, pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int32()))], names=columns)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, block = [], [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), column_bytes(batch, "text")):
                ids.append(doc_id)
                texts.append(text)
                size += len(text or b"")
                if len(ids) >= block_documents or size >= block_bytes:
                    yield from postings(ids, texts, block)
                    ids, texts, size, block = [], [], 0, block + 1
        if ids:
            yield from postings(ids, texts, block)

    columns = [c.split()[0] for c in INDEX.split(", ")]
    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, INDEX), "posting-lists")


class PostingLists:
    """Posting lists of one block with sparse tables of their highest impacts."""

    def __init__(self, places: list[np.ndarray], impacts: list[np.ndarray]):
        self.ends = np.cumsum([len(p) for p in places])
        self.starts = self.ends - [len(p) for p in places]
        self.places, self.impacts = np.concatenate(places), np.concatenate(impacts)
        self.size = int(self.places.max()) + 1
        # Lists lie behind each other, so one search finds a place in many of them.
        self.keys = np.repeat(np.arange(len(places)), self.ends - self.starts) * self.size + self.places
        # Level k holds where the highest of 2^k neighbouring impacts is, the first of equal ones.
        self.tables = [np.arange(len(self.places), dtype=np.int32)]
        while 2 << len(self.tables) - 1 <= int((self.ends - self.starts).max()):
            last, half = self.tables[-1], 1 << len(self.tables) - 1
            self.tables.append(self._higher(last[:-half], last[half:]))

    def _higher(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(self.impacts[left] >= self.impacts[right], left, right)

    def highest(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the highest impact of each range of postings is; ranges must not be empty."""
        level = np.frexp((ends - starts).astype(float))[1] - 1
        out = np.empty(len(starts), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = self._higher(self.tables[k][starts[at]], self.tables[k][ends[at] - (1 << k)])
        return out

    def best(self, lists: np.ndarray, weights: np.ndarray, k: int, leaf: int = LEAF_POSTINGS) -> tuple[list[tuple[int, int]], int]:
        """The ``k`` highest (score, -place) above 0 of one query, and how many postings were scored.

        ``lists`` are the query's different terms and ``weights`` how often it has each. Of equal
        scores, lower places win. Ranges with at most ``leaf`` postings are scored whole.
        """
        top: list[tuple[int, int]] = []
        looked = 0

        def offer(score: int, place: int) -> None:
            if score > 0:
                (heapq.heappushpop if len(top) >= k else heapq.heappush)(top, (score, -place))

        def push(first: int, last: int, starts: np.ndarray, ends: np.ndarray) -> None:
            """Put aside places [first, last) with their postings, the bound and the place to split at."""
            some = starts < ends
            if some.any():
                at = self.highest(starts[some], ends[some])
                most = self.impacts[at] * weights[some]
                bound = int(most.sum())
                if len(top) < k or (bound, -first) > top[0]:
                    heapq.heappush(ranges, (-bound, first, last, int(self.places[at[most.argmax()]]), starts, ends))

        ranges: list[tuple] = []
        push(0, self.size, self.starts[lists], self.ends[lists])
        while ranges:
            bound, first, last, middle, starts, ends = heapq.heappop(ranges)
            if len(top) >= k and (-bound, -first) <= top[0]:
                break  # nor can those that follow
            if int((ends - starts).sum()) <= leaf:
                own = indexes(starts, ends - starts)
                looked += len(own)
                scores = np.zeros(last - first, np.int64)
                np.add.at(scores, self.places[own] - first, self.impacts[own] * np.repeat(weights, ends - starts))
                hits = np.flatnonzero(scores >= (top[0][0] if len(top) >= k else 1))
                for place in hits[np.argsort(-scores[hits], kind="stable")[:k]]:
                    offer(int(scores[place]), first + int(place))
                continue
            left, right = (np.searchsorted(self.keys, lists * self.size + place) for place in (middle, middle + 1))
            left, right = np.clip(left, starts, ends), np.clip(right, starts, ends)
            here = left < right
            looked += int(here.sum())
            offer(int((self.impacts[left[here]] * weights[here]).sum()), middle)
            push(first, middle, starts, left)
            push(middle + 1, last, right, ends)
        return sorted(top, reverse=True), looked


def search(index: DataFrame, queries: DataFrame, k: int = 10, leaf_postings: int = LEAF_POSTINGS) -> DataFrame:
    """The ``k`` best documents of every query: item_id, rank, doc_id and score.

    ``queries`` needs ``item_id`` and ``text``; rows of one id count as one query, rows without one
    are left out. ``index`` comes
    from ``index_documents``. With N documents that have terms and L terms in all, a term in df
    documents weighs w = floor(1000 ln((2N + 2) / (2df + 1))). A document with n terms, tf of them
    the query's, gets w * (10^9 tf div (1000 tf + 8m)) for each term of the query, repeats included,
    where m = 25 + 75nN div L. Only scores above 0 count; equal scores go by ascending doc_id, null
    ids last. Queries without a match give no rows.
    """
    queries = queries.where("item_id is not null")
    wanted = (queries.select("item_id", F.explode(F.regexp_extract_all(
                  F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"))).alias("term"))
              .groupBy("item_id", "term").agg(F.count("*").alias("repeats")))
    totals = (index.where("term is null").select(F.explode("sizes").alias("size"))
              .agg(F.count(F.when(F.col("size") > 0, 1)).alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("l")).first())
    n, total = int(totals["n"]), int(totals["l"])
    terms = wanted.select("term").distinct()
    weights = (index.select("term", "held").join(terms, "term").groupBy("term").agg(F.sum("held").alias("df"))
               .select("term", F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("df") + 1))).cast("long").alias("weight")))
    # Queries are answered in blocks; a block gets the posting lists of its terms only.
    parts = max(1, -(-queries.count() // QUERY_BLOCK))
    asked = written(wanted.join(weights, "term").groupBy(F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part"), "term", "weight")
                    .agg(F.collect_list(F.struct("item_id", "repeats")).alias("asked")), "query-terms")
    lists = index.join(asked, "term").select("block", "part", "places", "times", "weight", "asked.item_id", "asked.repeats", "doc_ids", "sizes")
    heads = (index.where("term is null").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
             .selectExpr("block", "part", "places", "times", "cast(null as long) weight", "cast(null as array<long>) item_id", "cast(null as array<long>) repeats", "doc_ids", "sizes"))

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        head, own = frame[frame.weight.isna()].iloc[0], frame[frame.weight.notna()]
        out = []
        if len(own):
            length = 25 + np.asarray(head["sizes"], np.int64) * (75 * n) // total
            impacts = [int(w) * (1_000_000_000 * t // (1000 * t + 8 * length[p])) for w, t, p in
                       zip(own.weight, (np.asarray(t, np.int64) for t in own.times), own.places)]
            postings = PostingLists([np.asarray(p, np.int64) for p in own.places], impacts)
            sizes = own.item_id.map(len).to_numpy()
            asked = pd.DataFrame({"item_id": np.concatenate(own.item_id.to_list()), "list": np.repeat(np.arange(len(own)), sizes),
                                  "repeats": np.concatenate(own.repeats.to_list())})
            for item, query in asked.groupby("item_id"):
                best, _ = postings.best(query["list"].to_numpy(), query.repeats.to_numpy(np.int64), k, leaf_postings)
                ids = head["doc_ids"]
                out += [(item, ids[-place] if -place < len(ids) else None, score) for score, place in best]
        return pd.DataFrame(out, columns=["item_id", "doc_id", "score"]).astype({"doc_id": "Int64"})

    found = lists.unionByName(heads).groupBy("block", "part").applyInPandas(answer, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best ``documents`` for every ``benchmark`` item."""
    return search(index_documents(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
