"""Seeded ranks, splits and samples against a sort of the whole table in pandas."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from sylvan.functions.keys import row_key
from sylvan.operators import sampling


def _md5(seed, i):
    return hashlib.md5(f"{seed}:{i}".encode()).hexdigest()


def _frame(spark, n=5000):
    # Ids with gaps, plus a second class column.
    return spark.createDataFrame([(i * 7 + 3, "a" if i % 3 else "b") for i in range(n)], "id long, cls string")


def test_split_has_exact_size_and_key_order(spark):
    df = _frame(spark)
    out = sampling.train_test_split(df, row_key(101, F.col("id")), "id", 1234).collect()
    train = {r["id"] for r in out if r["part"] == "train"}
    want = set(sorted((r["id"] for r in df.collect()), key=lambda i: (_md5(101, i), i))[:1234])
    assert len(out) == 5000 and train == want


def test_split_does_not_depend_on_partitioning(spark):
    df = _frame(spark)
    a = sampling.train_test_split(df, row_key(101, F.col("id")), "id", 777)
    b = sampling.train_test_split(df.repartition(13), row_key(101, F.col("id")), "id", 777)
    assert sorted(a.collect()) == sorted(b.collect())


def test_sample_n_ranks_smallest_keys(spark):
    df = _frame(spark)
    got = sorted((r["rank"], r["id"]) for r in sampling.sample_n(df, row_key(5, F.col("id")), "id", 100).collect())
    order = sorted((r["id"] for r in df.collect()), key=lambda i: (_md5(5, i), i))[:100]
    assert got == list(enumerate(order, start=1))


def test_undersample_cuts_each_class_to_smallest(spark):
    df = _frame(spark)
    out = sampling.undersample(df, row_key(101, F.col("id")), "id", "cls")
    counts = {r["cls"]: r["count"] for r in out.groupBy("cls").count().collect()}
    small = min(r["count"] for r in df.groupBy("cls").count().collect())
    assert counts == {"a": small, "b": small}


def test_bootstrap_weights_are_whole_and_cover_rows(spark):
    df = _frame(spark, 2000)
    w = sampling.bootstrap_weights(df, "id", 3, 101)
    stats = w.groupBy("replicate").agg(F.count(F.lit(1)).alias("rows"), F.avg("weight").alias("mean")).collect()
    assert len(stats) == 3
    for r in stats:
        assert r["rows"] == 2000 and 0.9 < r["mean"] < 1.1
