"""Token ids in ORC files, ordered by document.

ORC stores the ids as run-length and bit-packed integers in stripes that readers take in
parallel. Row indexes and Bloom filters on ``doc_id`` let a search for some documents skip
whole stripes. Files are ordered by ``doc_id`` across and within files, so a document's
place in the whole token stream follows from its place in its file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.llm.tables import read_table, small_batches, written
from sylvan.llm.token_bytes import WORD_VOCABULARY, packed, vocabulary_path, word_tokenizer
from sylvan.llm.words import column_bytes, in_blocks
from sylvan.session import scratch_dir

FILE_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens int, ids array<int>"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2,
                      stripe_bytes: int = 64 << 20, index_rows: int = 1_000) -> None:
    """Encode each whole text, append ``end_id`` and write the ids to ORC files at ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Rows go in ascending
    ``doc_id`` order, null ids first and equal ids by text. A null or empty text is the end
    id alone. An empty table gives files without rows. ``path`` must not exist yet.
    """
    end = packed([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = word_tokenizer(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = column_bytes(batch, "text")
            for block in in_blocks(texts):
                ids = [x + end for x in encoder.encode([texts[i] for i in block])]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(n)])
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.start, len(block)),
                    pa.array(np.full(len(n), shard, np.int32)), pa.array(start + offsets[:-1]), pa.array(n.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values),
                ], names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])
                start += int(offsets[-1])

    # Texts are dealt out before they are encoded: finding the ranges reads the input twice.
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    with small_batches(docs.sparkSession):
        (ordered.mapInArrow(encode, FILE_SCHEMA).write
         .option("orc.compress", "LZ4").option("orc.stripe.size", str(stripe_bytes))
         .option("orc.row.index.stride", str(index_rows))
         .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
         .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids and the number of ids of all documents before it.

    Columns: doc_id, start, n_tokens, ids. Filters on ``doc_id`` reach the files.
    """
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier")))
    # Written first, the small table's size is known and the ids are joined without a shuffle.
    shards = written(shards, "token-shards")
    return (files.join(shards, "shard")
            .select("doc_id", (F.col("earlier") + F.col("shard_start")).alias("start"),
                    F.size("ids").cast("long").alias("n_tokens"), "ids"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            cuts = ids.offsets.to_numpy().astype(np.int64)
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of ``documents`` to ORC files, then report each document as read back."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary_path(WORD_VOCABULARY))
    return with_checksum(read_token_files(spark, path))
