"""Jobs that choose a model: what is fixed in their reports, and that choices beat chance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sylvan.operators.prepare import poly_expand, product_terms
from sylvan.plans import climate, voice


def test_product_terms_equal_named_ones(spark):
    df = spark.createDataFrame([(2.0, 3.0, 5.0)], "x double, y double, z double")
    for degree in (1, 2, 3):
        named = list(poly_expand(df, ["x", "y", "z"], degree).first())
        assert sorted(df.select(product_terms(F.array("x", "y", "z"), degree)).first()[0]) == sorted(named)


def test_voice_classifiers(spark, sf01):
    lifted = {(r.degree, r.part): r for r in voice.voice_quadratic_svm(spark, sf01).collect()}
    split = {r.part: r["count"] for r in voice.voice_split(spark, sf01).groupBy("part").count().collect()}
    assert {k: (r.n_features, r.n) for k, r in lifted.items()} == {(d, p): (f, split[p]) for d, f in ((1, 22), (2, 275)) for p in split}
    assert all(lifted[d, "test"].auc > 0.7 for d in (1, 2))

    costs = voice.voice_svm_cost_cv(spark, sf01, costs=(0.01, 1.0), folds=2).toPandas()
    statuses = voice.voice_split(spark, sf01).where("part = 'train'").toPandas().status
    assert costs.cost.tolist() == [0.01, 1.0] and (costs.n == split["train"]).all()
    assert costs[costs.chosen].error.tolist() == [costs.error.min()] and costs.error.min() <= min(statuses.mean(), 1 - statuses.mean())

    people = voice.voice_subject_screening(spark, sf01).toPandas()
    rows = voice.complete_rows(spark, sf01).select("recording", "status").toPandas()
    rows["subject"] = rows.recording.str.rsplit("_", n=1).str[0]
    known = rows.groupby("subject").status.agg(["size", "max"])
    assert len(people) == len(known) - int(0.6 * len(known) + 0.5)
    assert all(tuple(known.loc[p.subject]) == (p.n_recordings, p.actual) for p in people.itertuples())


def test_climate_variables(spark, sf01):
    got = climate.suitability_variable_choice(spark, sf01, layers=("bio1", "bio12")).toPandas()
    assert sorted(got.variables) == ["bio1", "bio1+bio12", "bio12"]
    assert got["rank"].tolist() == [1, 2, 3] and got.auc.is_monotonic_decreasing and got.auc.max() > 0.5
    assert got.n_fit.nunique() == 1 and got.n_fit[0] == (got.n_fit[0] + got.n_held_out[0]) * 7 // 10
