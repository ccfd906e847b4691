"""Seeded samples, splits, class balancing and bootstrap weights.

All of them order rows by a seeded MD5 row key (``sylvan.functions.keys``), so results
do not depend on partitioning. Exact positions in that order come from a two-level
rank: rows are bucketed by the first hex digits of the key, the per-bucket counts
(at most 16^digits rows) give each bucket's offset, and a window runs only inside
the buckets where a cut point falls. No step moves all rows into one partition.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.functions.keys import key_prefix, poisson_draw, row_key, uniform_draw

_BUCKET = "_bucket"


def _group_tuple(row, by):
    return tuple(row[c] for c in by)


def rank_parts(df: DataFrame, key: Column, id_col: str, cuts, by: list[str] | None = None,
               rank_all: bool = False, limit=None, digits: int = 4,
               part_col: str = "part_index", rank_col: str = "rank") -> DataFrame:
    """Assign each row the index of its part in key order, and exact ranks where needed.

    ``cuts`` is a sorted list of rank boundaries, a dict from the ``by`` group tuple
    to such a list, or a function of ``(group, group_rows)`` returning one: rows ranked ``1..cuts[0]`` get part 0, the next up to ``cuts[1]``
    part 1, and so on. Ranks are 1-based within each ``by`` group, ordered by
    ``(key, id_col)``. ``rank_col`` is filled for every row when ``rank_all``; otherwise
    only rows whose bucket holds a cut. ``limit`` (an int or a dict like ``cuts``)
    keeps only rows ranked at or below it, each with its exact rank.
    """
    by = list(by or [])
    spark = df.sparkSession
    keyed = df.withColumn("_key", key).withColumn(_BUCKET, key_prefix(F.col("_key"), digits))
    counts = keyed.groupBy(*by, _BUCKET).count().collect()  # at most groups x 16^digits rows

    per_group = defaultdict(list)
    for r in counts:
        per_group[_group_tuple(r, by)].append((r[_BUCKET], r["count"]))

    def resolve(spec, g, total, default):
        if callable(spec):
            return spec(g, total)
        if isinstance(spec, dict):
            return spec.get(g, default)
        return spec

    rows, limits = [], {}
    for g, buckets in per_group.items():
        total = sum(n for _, n in buckets)
        cs = sorted(int(x) for x in resolve(cuts, g, total, []))
        lim = None if limit is None else int(resolve(limit, g, total, 0))
        limits[g] = lim
        offset = 0
        for b, n in sorted(buckets):
            lo, hi = offset, offset + n
            inside = any(lo < c < hi for c in cs)
            if lim is not None:
                if lo >= lim:
                    keep, ranked = False, False
                else:
                    keep, ranked = True, True
            else:
                keep, ranked = True, (rank_all or inside)
            fixed = None if ranked else sum(1 for c in cs if c <= lo)
            if keep:
                rows.append((*g, b, lo, fixed, cs))
            offset = hi

    schema_by = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in by)
    schema = (schema_by + ", " if by else "") + \
        f"{_BUCKET} long, _offset long, _fixed int, _cuts array<long>"
    info = spark.createDataFrame(rows, schema=schema)
    joined = keyed.join(F.broadcast(info), by + [_BUCKET], "inner")

    fixed = (joined.filter(F.col("_fixed").isNotNull())
             .withColumn(part_col, F.col("_fixed"))
             .withColumn(rank_col, F.lit(None).cast("long")))
    w = Window.partitionBy(*by, _BUCKET).orderBy("_key", id_col)
    rank = F.col("_offset") + F.row_number().over(w)
    moving = (joined.filter(F.col("_fixed").isNull())
              .withColumn(rank_col, rank.cast("long"))
              .withColumn(part_col, F.size(F.filter("_cuts", lambda c: F.col(rank_col) > c))
                          .cast("int")))
    if limit is not None:
        if by:
            lim_rows = [(*g, v) for g, v in limits.items()]
            lim_df = spark.createDataFrame(
                lim_rows, schema=(schema_by + ", " if by else "") + "_limit long")
            moving = moving.join(F.broadcast(lim_df), by, "inner") \
                .filter(F.col(rank_col) <= F.col("_limit")).drop("_limit")
        else:
            moving = moving.filter(F.col(rank_col) <= F.lit(limits.get((), 0)))
    out = fixed.unionByName(moving)
    return out.drop("_key", _BUCKET, "_offset", "_fixed", "_cuts")


def split_by_key(df: DataFrame, key: Column, id_col: str, sizes: list[int],
                 labels: list[str], part: str = "part") -> DataFrame:
    """Label the first ``sizes[0]`` rows in key order ``labels[0]``, the next
    ``sizes[1]`` ``labels[1]``, ..., the rest ``labels[-1]``."""
    cuts, total = [], 0
    for s in sizes:
        total += int(s)
        cuts.append(total)
    ranked = rank_parts(df, key, id_col, cuts)
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("part_index") + 1)
    return ranked.withColumn(part, label).drop("part_index", "rank")


def train_test_split(df: DataFrame, key: Column, id_col: str, n_train: int,
                     part: str = "part") -> DataFrame:
    """Exactly ``n_train`` rows labelled 'train' (smallest keys), the rest 'test'."""
    return split_by_key(df, key, id_col, [n_train], ["train", "test"], part)


def round_half_up(x: float) -> int:
    """floor(x + 0.5), the rounding used for split sizes."""
    import math
    return int(math.floor(x + 0.5))


def sample_n(df: DataFrame, key: Column, id_col: str, n: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows with the smallest keys, with their 1-based rank."""
    return rank_parts(df, key, id_col, cuts=[], limit=n).drop("part_index")


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def undersample(df: DataFrame, key: Column, id_col: str, label: str) -> DataFrame:
    """Cut every class down to the size of the smallest, keeping the smallest keys."""
    counts = class_counts(df, label)
    m = min(counts.values())
    return rank_parts(df, key, id_col, cuts=[], by=[label],
                      limit={(c,): m for c in counts}).drop("part_index", "rank")


def oversample(df: DataFrame, key: Column, id_col: str, label: str,
               copy_col: str = "copy") -> DataFrame:
    """Repeat rows of smaller classes up to the size of the largest.

    A class of n rows gets ``q = M // n`` copies of every row, and its ``M - q n`` rows
    with the smallest keys one more. The copy count per class comes from a broadcast
    of the class counts; rows are multiplied by ``explode(sequence(...))``.
    """
    counts = class_counts(df, label)
    big = max(counts.values())
    cuts = {(c,): [big - (big // n) * n] for c, n in counts.items()}
    ranked = rank_parts(df, key, id_col, cuts=cuts, by=[label])
    spark = df.sparkSession
    q_df = spark.createDataFrame([(c, big // n) for c, n in counts.items()],
                                 schema=f"{label} {df.schema[label].dataType.simpleString()}, _q int")
    copies = F.col("_q") + F.when(F.col("part_index") == 0, 1).otherwise(0)
    return (ranked.join(F.broadcast(q_df), label)
            .withColumn(copy_col, F.explode(F.sequence(F.lit(1), copies)))
            .drop("_q", "part_index", "rank"))


def class_weights(df: DataFrame, label: str, priors: dict | None = None) -> DataFrame:
    """``weight = prior * N / n_class``; equal priors by default."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    total = F.sum("n").over(w)
    if priors is None:
        prior = F.lit(1.0) / F.count(F.lit(1)).over(w)
    else:
        expr = F.lit(None).cast("double")
        for k, v in priors.items():
            expr = F.when(F.col(label) == F.lit(k), F.lit(float(v))).otherwise(expr)
        prior = expr
    return (counts.withColumn("prior", prior.cast("double"))
            .withColumn("weight", F.col("prior") * total / F.col("n")))


def bootstrap_weights(df: DataFrame, id_col: str, replicates: int, seed: int = 101,
                      mean: float = 1.0) -> DataFrame:
    """How often each row is drawn in each replicate: Poisson(1) from the row key.

    Returns ``replicate, <id_col>, weight``; weight 0 means out of bag.
    """
    rep = df.select(id_col).withColumn(
        "replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    u = uniform_draw(row_key(seed, F.col("replicate"), F.col(id_col)))
    return rep.select(F.col("replicate").cast("int"), id_col,
                      poisson_draw(u, mean).alias("weight"))


def fold_of_rank(rank: Column, folds: int) -> Column:
    """Deal rows in rank order into folds 0..folds-1 by position."""
    return ((rank - 1) % folds).cast("int")


def rank_by_value(df: DataFrame, col: str, by: list[str] | None = None, rank_col: str = "rank",
                  rows_per_range: int = 1_000_000) -> DataFrame:
    """1-based rank of every row by a numeric column within each ``by`` group.

    Rows are split into value ranges by approximate quantiles, range offsets come from
    per-range counts (a small table), and the window runs inside each range, so no
    group is ranked in a single task. Equal values are ranked in an arbitrary but
    fixed order only when ``col`` is unique, as it is for ids.
    """
    import math as _m
    by = list(by or [])
    n = df.count()
    groups = max(1, df.select(*by).distinct().count()) if by else 1
    ranges = max(1, _m.ceil(n / groups / rows_per_range))
    x = F.col(col)
    if ranges == 1:
        return df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(x)).cast("long"))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.groupBy(*by).agg(F.percentile_approx(col, probs, 10 * ranges).alias("_b"))
    tagged = (df.join(F.broadcast(bounds), by) if by else df.crossJoin(F.broadcast(bounds))) \
        .withColumn("_r", F.size(F.filter("_b", lambda b: b < x))).drop("_b")
    cnt = tagged.groupBy(*by, "_r").agg(F.count(F.lit(1)).alias("_c"))
    wo = Window.partitionBy(*by).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offs = cnt.select(*by, "_r", F.coalesce(F.sum("_c").over(wo), F.lit(0)).alias("_o"))
    w = Window.partitionBy(*by, "_r").orderBy(x)
    return (tagged.join(F.broadcast(offs), by + ["_r"])
            .withColumn(rank_col, (F.col("_o") + F.row_number().over(w)).cast("long"))
            .drop("_r", "_o"))
