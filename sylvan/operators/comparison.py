"""Comparing two groups for many measures at once: Welch's test and false discovery rates."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Steps per halving of p; ranks are counted within such bands.
BANDS_PER_HALVING = 16
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def _beta_fraction(a: np.ndarray, b: float | np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularised incomplete beta function for ``x`` below its mean, by its continued fraction."""
    front = np.exp(_log_gamma(a + b) - _log_gamma(a) - _log_gamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    # The fraction is worked out from its end, which keeps every step free of division by zero.
    tail = np.ones_like(x)
    for k in range(400, 0, -1):
        m = k // 2
        term = (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) if k % 2 == 0
                else -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)))
        tail = 1 + term / tail
    return front / tail


def student_p(t: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Two-sided p of Student's t; NaN where either value is."""
    t, freedom = np.asarray(t, float), np.asarray(freedom, float)
    out = np.full(t.shape, np.nan)
    known = ~(np.isnan(t) | np.isnan(freedom))
    a, square = freedom[known] / 2, t[known] ** 2
    x = freedom[known] / (freedom[known] + square)
    rest = square / (freedom[known] + square)
    p = np.ones(x.shape)
    near = x < (a + 1) / (a + 2.5)
    p[near] = np.where(x[near] > 0, _beta_fraction(a[near], 0.5, np.maximum(x[near], 1e-300)), 0.0)
    far = ~near & (rest > 0)
    p[far] = 1 - _beta_fraction(np.full(far.sum(), 0.5), a[far], rest[far])
    out[known] = np.clip(p, 0, 1)
    return out


@pandas_udf(DoubleType())
def _p_of(t: pd.Series, freedom: pd.Series) -> pd.Series:
    return pd.Series(student_p(t.to_numpy(float), freedom.to_numpy(float)))


def welch(n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column) -> tuple[Column, Column]:
    """Welch's t of b against a, and its degrees of freedom.

    Null if a group has fewer than two values or neither varies.
    """
    part_a, part_b = var_a / n_a, var_b / n_b
    usable = (n_a >= 2) & (n_b >= 2) & (part_a + part_b > 0)
    # Shares of the error, not squares of it: those of tiny variances would vanish.
    share_a, share_b = part_a / (part_a + part_b), part_b / (part_a + part_b)
    freedom = 1 / (share_a * share_a / (n_a - 1) + share_b * share_b / (n_b - 1))
    return F.when(usable, (mean_b - mean_a) / F.sqrt(part_a + part_b)), F.when(usable, freedom)


def with_p_value(df: DataFrame, t: str, freedom: str) -> DataFrame:
    """``df`` with ``p_value``, two-sided; null where ``t`` is."""
    return df.withColumn("p_value", _p_of(F.col(t), F.col(freedom)))


def with_q_value(df: DataFrame) -> DataFrame:
    """``df`` with ``q_value``: Benjamini-Hochberg adjusted ``p_value``, null where that is.

    Ranks come from counts of narrow bands of p and the order within each band, so no task
    sorts all rows. There are at most some 17,000 bands. ``df`` is read three times.
    """
    band = F.when(F.col("p_value") > 0, F.floor(-BANDS_PER_HALVING * F.log2("p_value"))).otherwise(1 << 20)
    tested = df.where(F.col("p_value").isNotNull()).withColumn("_band", band)
    smaller = Window.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    larger = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    counts = tested.groupBy("_band").agg(F.count(F.lit(1)).alias("_n")).select(
        "_band", F.coalesce(F.sum("_n").over(smaller), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_all"))
    within = Window.partitionBy("_band")
    rank = F.col("_before") + F.row_number().over(within.orderBy("p_value"))
    raised = tested.join(F.broadcast(counts), "_band").withColumn("_raised", F.col("p_value") * F.col("_all") / rank)
    # The least raised value among this and all larger p.
    least = raised.groupBy("_band").agg(F.min("_raised").alias("_least")).select(
        "_band", F.min("_least").over(larger).alias("_later"))
    own = F.min("_raised").over(within.orderBy(F.desc("p_value")))
    adjusted = raised.withColumn("_own", own).join(F.broadcast(least), "_band").withColumn(
        "q_value", F.greatest("p_value", F.least(F.lit(1.0), "_own", "_later")))
    untested = df.where(F.col("p_value").isNull()).withColumn("q_value", F.lit(None).cast("double"))
    return adjusted.select(*df.columns, "q_value").unionByName(untested)
