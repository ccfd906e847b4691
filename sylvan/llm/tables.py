"""Reading corpus tables, cutting lineage and filtering documents by a decision table."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.session import scratch_dir

#: The characters that separate words: space, tab, newline, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Rows handed to Python at once. Texts can be long, and each batch is held several times.
BATCH_CONF, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that start inside hand texts to Python in small batches; the setting is put back after."""
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(BATCH_CONF, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The steps that follow start from files that every executor reaches, so a lost
    executor costs no earlier step, and nothing is computed twice.
    """
    path = scratch_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Ids that are sent to every executor (at most 64 MB); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def sent_if_small(ids: DataFrame) -> DataFrame:
    """The different rows of ``ids``, marked for broadcast if they are few enough.

    Texts that are filtered by them then stay where they are.
    """
    ids = written(ids.distinct(), "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def rows_with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` occurs in ``ids``; a null id matches a null id.

    With ``how="left_anti"``, the other rows.
    """
    listed = sent_if_small(ids.select(F.col("doc_id").alias("_listed_id")))
    return docs.join(listed, docs["doc_id"].eqNullSafe(listed["_listed_id"]), how)


def in_training_part(doc_id: str = "doc_id", folds: int = 4, held_out: int = 2):
    """False for the quarter of documents that models never learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds != held_out
