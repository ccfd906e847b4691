"""Power and cross terms, p-norm distances and forest importances against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylvan.operators import distance, prepare


def test_terms_up_to_a_degree(spark):
    df = spark.createDataFrame([(2.0, 3.0), (None, 5.0)], "x double, y double")
    got = prepare.poly_expand(df, ["x", "y"], 3)
    assert got.columns == ["x", "y", "x*x", "x*y", "y*y", "x*x*x", "x*x*y", "x*y*y", "y*y*y"]
    assert [tuple(r) for r in got.collect()] == [
        (2, 3, 4, 6, 9, 8, 12, 18, 27), (None, 5, None, None, 25, None, None, None, 125)]


@pytest.mark.parametrize("p", [1, 2, 3.5, math.inf])
def test_norms(spark, p):
    a, b = np.random.default_rng(2).normal(size=(2, 6))
    df = spark.createDataFrame([(a.tolist(), b.tolist()), ([1.0, None, 3.0], [1.0, 2.0, 5.0])], "a array<double>, b array<double>")
    got = [r[0] for r in df.select(distance.minkowski(F.col("a"), F.col("b"), p)).collect()]
    assert got == [pytest.approx(np.linalg.norm(a - b, p)), None]
