"""Normalised expression and differences between cell types against plain versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from sylvan.operators.comparison import student_p, with_q_value
from sylvan.operators.normalise import quantile_normalise


def p_by_sums(t, freedom):
    """Area under both tails of Student's density, by the rule of midpoints on an angle."""
    steps = 400_000
    angle = math.atan(abs(t) / math.sqrt(freedom))
    at = angle + (np.arange(steps) + 0.5) * (math.pi / 2 - angle) / steps
    area = float((np.cos(at) ** (freedom - 1)).sum()) * (math.pi / 2 - angle) / steps
    return 2 * area * math.exp(math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2)) / math.sqrt(math.pi)


def test_p_of_students_t():
    cases = [(t, f) for t in (0.0, 1e-6, 0.3, -1.5, 4.0, 25.0) for f in (1.0, 1.7, 9.3, 80.0, 3000.0)]
    got = student_p(*map(np.array, zip(*cases)))
    for (t, freedom), p in zip(cases, got):
        assert p == pytest.approx(p_by_sums(t, freedom), rel=1e-6, abs=1e-300), (t, freedom)
    assert np.isnan(student_p(np.array([np.nan]), np.array([3.0]))).all()


def adjusted(ps):
    """Benjamini-Hochberg by its definition."""
    ps = np.array(ps)
    raised = np.array([len(ps) * p / (ps <= p).sum() for p in ps])
    return [min(1.0, raised[ps >= p].min()) for p in ps]


def test_q_values(spark):
    ps = [0.0, 1e-300, 1e-9, 0.01, 0.01, 0.011, 0.04, 0.5, 0.5, 0.93, 0.97, 1.0]
    rows = [(i, p) for i, p in enumerate([*ps, None])]
    got = {r["id"]: r["q_value"] for r in with_q_value(spark.createDataFrame(rows, "id int, p_value double")).collect()}
    assert [got[i] for i in range(len(ps))] == pytest.approx(adjusted(ps)) and got[len(ps)] is None


def test_samples_with_all_probes_end_with_the_same_values(spark):
    # Sample 'short' lacks a value, 'tied' has equal ones and 'none' has no value at all.
    samples = {"a": [5.0, 2.0, 3.0, 4.0], "b": [4.0, 1.0, 4.5, 2.0], "short": [3.0, None, 6.0, 8.0],
               "tied": [1.0, 1.0, 2.0, 3.0], "none": [None] * 4}
    rows = [(i, s, v) for s, values in samples.items() for i, v in enumerate(values)]
    long = spark.createDataFrame(rows, "probe_id long, sample_id string, value double")
    got = {(r["sample_id"], r["probe_id"]): r["normalised"]
           for r in quantile_normalise(long, "probe_id", "sample_id", "value").collect()}
    at = (np.arange(4) + 0.5) / 4
    curves = [np.interp(at, (np.arange(len(k)) + 0.5) / len(k), k)
              for v in samples.values() if (k := sorted(x for x in v if x is not None))]
    common = np.mean(curves, axis=0)
    assert len(got) == len(rows)
    assert [got["a", i] for i in (1, 2, 3, 0)] == pytest.approx(common)
    assert [got["b", i] for i in (1, 3, 0, 2)] == pytest.approx(common)
    assert got["tied", 0] == got["tied", 1] == pytest.approx((common[0] + common[1]) / 2)
    assert got["short", 2] == pytest.approx(np.interp(0.5, at, common))
    assert got["short", 1] is None and got["none", 0] is None
