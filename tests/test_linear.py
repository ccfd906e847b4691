"""Linear models against a dense least-squares fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylvan.operators.linear import fit_linear
from sylvan.operators.profile import correlation_matrix
from sylvan.plans import plots


def expected(columns, y):
    """Estimate, standard error and t value of each column; None for those that depend on earlier ones."""
    kept = []
    for i, c in enumerate(columns):
        if np.linalg.matrix_rank(np.column_stack([columns[k] for k in kept] + [c])) > len(kept):
            kept.append(i)
    x = np.column_stack([columns[k] for k in kept])
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    left = len(y) - len(kept)
    error = np.sqrt(((y - x @ b) ** 2).sum() / left * np.diag(np.linalg.inv(x.T @ x))) if left else [None] * len(kept)
    fit = {k: (v, e, v / e if e else None) for k, v, e in zip(kept, b, error)}
    return [fit.get(i, (None, None, None)) for i in range(len(columns))]


def test_dependent_terms_are_left_out(spark):
    draw = np.random.default_rng(3)
    a, b = draw.normal(1e4, 3, 80), draw.normal(size=80)
    level, other = draw.integers(1, 4, 80), draw.integers(0, 2, 80)
    y = 2 * a - b + level + draw.normal(size=80)
    rows = [tuple(map(float, r)) + (int(f), int(g)) for *r, f, g in zip(a, b, a - 2 * b, np.full(80, 0.1), y, level, other)]
    df = spark.createDataFrame(rows, "a double, b double, both double, constant double, y double, level int, other int").withColumn("same", F.col("other"))
    got = fit_linear(df, "y", ["a", "b", "both", "constant"], ["level", "other", "same"]).collect()
    assert [(r.term, r.level) for r in got] == [("(intercept)", None), ("a", None), ("b", None), ("both", None), ("constant", None), ("level", 2), ("level", 3), ("other", 1), ("same", 1)]
    want = expected([np.ones(80), a, b, a - 2 * b, np.full(80, 0.1), level == 2, level == 3, other == 1, other == 1], y)
    for r, w in zip(got, want):
        assert (r.estimate, r.std_error, r.t_value) == (w if w[0] is None else pytest.approx(w, rel=1e-6))


def test_few_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1), (2.0, 5.0, 1)], "x double, y double, f int")
    assert [tuple(r) for r in fit_linear(df, "y", ["x"], ["f"]).collect()] == [("(intercept)", None, pytest.approx(-1.0), None, None), ("x", None, pytest.approx(3.0), None, None)]
    assert fit_linear(df.limit(0), "y", ["x"], ["f"]).count() == 0


def test_model_of_the_plots(spark, sf01):
    got = plots.elevation_linear_model(spark, sf01).toPandas()
    data = plots.recode(plots.clean_plots(plots.read_plots(spark, sf01))).dropna().toPandas()
    columns = [np.ones(len(data))] + [data[m].to_numpy() for m in plots.MEASURES if m != "elevation"]
    for f in ("wilderness_area", "soil_type", "cover_type"):
        columns += [(data[f] == v).to_numpy(float) for v in sorted(data[f].unique())[1:]]
    want = expected(columns, data["elevation"].to_numpy())
    assert len(got) == len(want) > 40
    for r, w in zip(got.itertuples(), want):
        assert [None if v is None or np.isnan(v) else v for v in (r.estimate, r.std_error, r.t_value)] == pytest.approx(list(w), rel=1e-6)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4])
def test_correlations_of_a_few_rows(spark, n):
    rows = [(1.0, 5.0, 0.1), (2.0, 7.0, 0.1), (3.0, 8.0, 0.1), (4.0, 6.0, 0.1)][:n]
    got = {(r.feature_a, r.feature_b): r for r in correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    if n:
        r = got["a", "b"]
        assert r.n == n and got["a", "c"].r is None
        assert r.r == (pytest.approx(np.corrcoef(*np.array(rows).T[:2])[0, 1]) if n > 1 else None)
        assert (r.lower is None) == (r.upper is None) == (n in (1, 3))
