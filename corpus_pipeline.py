"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and returns a table; all but the
last return the columns of ``documents``. Stages are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylvan.llm.exact_dedup import without_copies
from sylvan.llm.mixing import repeated_by_mix
from sylvan.llm.near_dedup import without_near_copies
from sylvan.llm.packing import pack_documents
from sylvan.llm.tables import read_table, written
from sylvan.llm.token_bytes import WORD_VOCABULARY, vocabulary_path
from sylvan.llm.toxicity import without_toxic_texts


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts that the toxicity model rejects go."""
    return without_toxic_texts(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row stays of texts that are equal but for white space."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document stays of each group of near copies."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are repeated or left out until each source has its share of the words."""
    return repeated_by_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences."""
    return pack_documents(docs, vocabulary_path(WORD_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
