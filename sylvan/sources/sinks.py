"""Table writers. Jobs write whole tables and replace them on rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table.

    Reading the result back also cuts the lineage for the steps that follow.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> DataFrame:
    """One output folder per value of ``by`` (for example one per parameter value)."""
    return write_table(df, path, partition_by=by)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
