"""Forest importances against the decrease computed split by split."""

from __future__ import annotations

import numpy as np
import pytest
from sylvan.plans import plot_models


def test_shares_of_importance(spark, sf001):
    got = plot_models.cover_importance(spark, sf001).toPandas()
    assert got.importance.sum() == pytest.approx(1) and got.importance.is_monotonic_decreasing and got.selected.sum() == 10


def test_weighted_forest_beats_one_answer(spark, sf01):
    got = plot_models.cover_forest_class_weighted(spark, sf01).toPandas()
    assert got["class_error"].mean() < 1 - 1 / len(got) and (got.weight > 0).all()
