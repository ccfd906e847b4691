"""Quantile normalisation: every column of a long table gets the same distribution of values.

A column (such as one sample's array of measurements) is sorted in one task, as its length
is bounded by the rows of the matrix. Columns are spread over all tasks; each task adds up
the curves of its own columns, so only one curve per task is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.session import scratch_dir


def positions(n: int) -> np.ndarray:
    """Where ``n`` sorted values stand between 0 and 1."""
    return (np.arange(1, n + 1) - 0.5) / n


def average_ranks(ordered: np.ndarray) -> np.ndarray:
    """Ranks from 1 of sorted values; equal ones share their average rank."""
    _, which, counts = np.unique(ordered, return_inverse=True, return_counts=True)
    last = np.cumsum(counts)
    return (last - (counts - 1) / 2)[which]


def quantile_normalise(long: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """``long`` with ``normalised``: the mean curve of all columns at each value's rank.

    ``long`` has one entry per (``row``, ``column``). Columns with fewer values than others
    are stretched to the same length by straight lines between their sorted values. Nulls
    stay null, and a column of nulls adds no curve.
    """
    spark = long.sparkSession
    rows = long.select(row).distinct().count()
    path = scratch_dir(spark, "sorted-columns")
    (long.where(F.col(value).isNotNull()).groupBy(column)
     .agg(F.sort_array(F.collect_list(F.struct(F.col(value).cast("double").alias("value"), F.col(row).alias("row")))).alias("entries"))
     .select(column, F.col("entries.value").alias("ordered"), F.col("entries.row").alias("rows")).write.parquet(path))
    columns = spark.read.parquet(path)

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros(rows), 0
        for frame in frames:
            for ordered in frame["ordered"]:
                total += np.interp(positions(rows), positions(len(ordered)), ordered)
                count += 1
        if count:
            yield pd.DataFrame({"at": np.arange(rows), "total": total, "columns": count})

    sums = columns.select("ordered").mapInPandas(add_up, "at long, total double, columns long")
    # One value per row of the matrix, however many columns there are.
    curve = np.array([r["mean"] for r in sums.groupBy("at").agg((F.sum("total") / F.sum("columns")).alias("mean"))
                      .orderBy("at").select("mean").toLocalIterator()])

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, ordered, ids in zip(frame[column], frame["ordered"], frame["rows"]):
                at = (average_ranks(ordered) - 0.5) / len(ordered)
                yield pd.DataFrame({row: ids, column: name, value: ordered,
                                    "normalised": np.interp(at, positions(rows), curve)})

    kinds = {c: long.schema[c].dataType.simpleString() for c in (row, column)}
    known = columns.mapInPandas(look_up, f"`{row}` {kinds[row]}, `{column}` {kinds[column]}, `{value}` double, normalised double")
    unknown = long.where(F.col(value).isNull()).select(
        row, column, F.lit(None).cast("double").alias(value), F.lit(None).cast("double").alias("normalised"))
    return known.unionByName(unknown)
