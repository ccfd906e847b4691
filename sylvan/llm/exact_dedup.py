"""Exact copies by polynomial fingerprints that combine from parts.

A text without its white space is read as a polynomial in its bytes. Parts of a long text are
hashed side by side and joined by ``H(ab) = H(a) * BASE ** len(b) + H(b)``, so the value never
depends on how the text was cut. Texts with equal fingerprints and lengths are then compared
part by part; where a comparison fails, the texts' SHA-256 separates them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.tables import read_table, rows_with_ids, sent_if_small, written
from sylvan.llm.words import each_bytes

PART = 4096
MODULI = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 1_000_033)
#: Byte values times powers, summed over a part, stay below 2**53 and so are exact as doubles.
POWERS = np.array([[pow(b, PART - 1 - i, m) for b, m in zip(BASES, MODULI)] for i in range(PART)], np.float64)
SPACES = " \t\n\x0b\x0c\r"


def combine(left: tuple[int, int], right: tuple[int, int], right_bytes: int) -> tuple[int, int]:
    """Fingerprint of two neighbouring parts from their own."""
    return tuple((a * pow(b, right_bytes, m) + c) % m for a, c, b, m in zip(left, right, BASES, MODULI))


def fingerprint(data: bytes) -> tuple[int, int]:
    """Fingerprint of ``data``; zeros put before it leave the value as it is."""
    padded = np.frombuffer(data.rjust(-(-len(data) // PART) * PART, b"\0"), np.uint8)
    found = (0, 0)
    for rows in range(0, len(padded) // PART, 1024):
        block = padded[rows * PART:(rows + 1024) * PART].reshape(-1, PART).astype(np.float64)
        for part in (block @ POWERS).astype(np.int64).tolist():
            found = combine(found, part, PART)
    return found


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_chars, n_bytes, high, low, text_sha256, row.

    ``n_chars`` counts the whole text's code points, ``n_bytes`` the UTF-8 bytes without white
    space. ``row`` numbers the rows.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in each_bytes(batch, "text"):
                data = (text or b"").translate(None, SPACES.encode())
                rows.append((len(data), *fingerprint(data), hashlib.sha256(data).hexdigest()))
            made = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_chars"), *made],
                                             names=["doc_id", "n_chars", "n_bytes", "high", "low", "text_sha256"])

    return (docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
            .mapInArrow(hashed, "doc_id long, n_chars long, n_bytes long, high long, low long, text_sha256 string")
            .withColumn("row", F.monotonically_increasing_id()))


def differing(docs: DataFrame, prints: DataFrame, part_chars: int = 65_536) -> DataFrame:
    """Fingerprints whose texts are not all equal, found by comparing the texts part by part.

    Only texts that share a fingerprint are read again. All parts at one place are equal when
    the smallest equals the largest, so however many copies there are, tasks combine them
    before anything is shuffled.
    """
    key = ["high", "low", "n_bytes"]
    shared = prints.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1 and n_bytes > 0").drop("rows")
    members = prints.join(shared, key).select(F.col("doc_id").alias("_id"), *key)
    text = F.translate("text", SPACES, "")
    places = F.sequence(F.lit(0), (F.length("_text") / part_chars).cast("int"))
    texts = (docs.select(F.col("doc_id").cast("long").alias("_doc"), "text")
             .join(sent_if_small(members), F.col("_doc").eqNullSafe(F.col("_id")))
             .select(*key, text.alias("_text")))
    parts = texts.select(*key, F.posexplode(
        F.transform(places, lambda i: F.substring(F.col("_text"), i * part_chars + 1, F.lit(part_chars)))).alias("place", "part"))
    return (parts.groupBy(*key, "place").agg((F.min("part") != F.max("part")).alias("differs"))
            .where("differs").select(*key).distinct())


def copy_groups(docs: DataFrame) -> DataFrame:
    """Groups of rows whose texts are equal but for white space, and which row of each stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as
    empty, and all texts without a visible character are one group. The longest original text
    stays, then the smallest doc_id (null is smallest), then the first of repeated rows.

    Columns: doc_id, keep_id, group_size, kept, text_sha256, n_chars.
    """
    prints = written(fingerprints(docs), "fingerprints")
    key = ["high", "low", "n_bytes", "apart"]
    unequal = differing(docs, prints).withColumn("unequal", F.lit(True))
    rows = prints.join(unequal, key[:3], "left").withColumn(
        "apart", F.when(F.col("unequal"), F.col("text_sha256")).otherwise("")).drop("unequal")
    rows = written(rows, "text-groups")
    groups = rows.groupBy(key).agg(
        F.min(F.struct((-F.col("n_chars")).alias("n"), "doc_id", "row")).alias("first"), F.count("*").alias("group_size"))
    return rows.join(groups, key).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", "n_chars")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    groups = written(copy_groups(docs), "copy-groups")
    kept = groups.where("kept")
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    # Fewer ids are dropped than kept.
    once = rows_with_ids(docs, groups.where("not kept"), "left_anti")
    if repeated.isEmpty():
        return once
    # An id that stands in several rows doesn't tell which of them stays; its text does.
    again = rows_with_ids(kept, repeated).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"),
                                                 F.col("n_chars").alias("_n"))
    text = F.coalesce("text", F.lit(""))
    several = rows_with_ids(docs, repeated).withColumns(
        {"_text_sha": F.sha2(F.translate(text, SPACES, ""), 256), "_text_n": F.length(text)})
    several = (several.join(again, several["doc_id"].eqNullSafe(again["_id"]) & (F.col("_text_sha") == F.col("_sha"))
                            & (F.col("_text_n") == F.col("_n")), "left_semi")
               .dropDuplicates(["doc_id", "_text_sha"]).select(docs.columns))
    return rows_with_ids(once, repeated, "left_anti").unionByName(several)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy group of every row of ``documents``."""
    return copy_groups(read_table(spark, data_dir, "documents"))
