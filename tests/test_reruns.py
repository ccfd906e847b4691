"""Jobs run again after their table changed, and tables with constant or absent values."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from sylvan.operators.profile import correlation_matrix
from sylvan.plans import plots, voice


def test_results_follow_the_table_and_earlier_ones_stay(spark, sf001):
    folder = tempfile.mkdtemp(prefix="voice-", dir="/tmp")
    rows = spark.read.parquet(f"{sf001}/voice_recordings.parquet")
    rows.write.parquet(f"{folder}/voice_recordings.parquet")
    before = voice.voice_support_vectors(spark, folder).count()
    rows.withColumn("recording", F.concat(F.lit("again_"), "recording")).write.mode("append").parquet(f"{folder}/voice_recordings.parquet")
    assert voice.voice_support_vectors(spark, folder).count() > 1.5 * before
    first = plots.cover_clean(spark, sf001)
    n = first.count()
    plots.cover_clean(spark, os.path.join(os.path.dirname(sf001), "sf0.01"))
    assert first.count() == n


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, 5.0) for i in range(9)], "a double, b double, c double")
    r = {(x.feature_a, x.feature_b): x.r for x in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert abs(r["a", "b"] - 1) < 1e-12 and r["a", "c"] is None and r["c", "b"] is None
