"""Column profiles, histograms, quantiles, correlations and feature screening.

Every report is one partial-then-final aggregation over the input, followed by an
``inline`` of one struct per column, so a wide table is still scanned once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _inline(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*structs)))


def column_stats(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """``feature, n, n_missing, mean, sd, min, max`` per column (and per ``by`` group).

    ``sd`` is the sample standard deviation (divisor n - 1), null below two values.
    """
    by = list(by or [])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"a{i}"),
                 F.max(x).alias(f"b{i}")]
    agg = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n"),
                        (F.col("_rows") - F.col(f"n{i}")).alias("n_missing"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("sd"),
                        F.col(f"a{i}").alias("min"), F.col(f"b{i}").alias("max"))
               for i, c in enumerate(cols)]
    return agg.select(*by, F.inline(F.array(*structs)))


def long_form(df: DataFrame, ids: list[str], cols: list[str], feature: str = "feature",
              value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into ``(ids..., feature, value)`` as doubles."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot(ids, cols, feature, value)


def sturges_bins(n: int) -> int:
    return int(math.ceil(math.log2(n))) + 1 if n > 0 else 1


def histogram(values: DataFrame, col: str = "value", bins: int | None = None) -> DataFrame:
    """Equal-width bins from min to max, right-closed ``(lo, hi]``; the first holds min.

    ``bins`` defaults to ``ceil(log2 N) + 1``. Returns ``bin, lo, hi, n, density`` with
    ``density = n / (N (hi - lo))``; empty bins are kept with n = 0.
    """
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.count("v").alias("N"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, lo, hi = stats["N"], stats["lo"], stats["hi"]
    spark = values.sparkSession
    if not n:
        return spark.createDataFrame([], "bin int, lo double, hi double, n long, density double")
    nb = bins or sturges_bins(n)
    width = (hi - lo) / nb if hi > lo else 0.0
    if width > 0:
        raw = F.ceil((F.col("v") - F.lit(lo)) / F.lit(width)) - 1
        b = F.greatest(F.lit(0), F.least(F.lit(nb - 1), raw)).cast("int")
    else:
        b = F.lit(0)
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(nb).select(F.col("id").cast("int").alias("bin"))
    lo_e = F.lit(lo) + F.col("bin") * F.lit(width)
    hi_e = F.when(F.col("bin") == nb - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width))
    out = (edges.join(counts, "bin", "left")
           .select("bin", lo_e.alias("lo"), hi_e.alias("hi"),
                   F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
    dens = F.try_divide(F.col("n"), F.lit(float(n)) * (F.col("hi") - F.col("lo")))
    return out.withColumn("density", dens.cast("double"))


def boxplot_stats(long_df: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Quartiles (linear interpolation), whiskers and outlier count per group.

    ``percentile`` keeps a value-to-count map per group, so its state grows with the
    number of distinct values, not the number of rows.
    """
    q = (long_df.where(F.col(value).isNotNull()).groupBy(*by)
         .agg(F.count(value).alias("n"),
              F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q")))
    q = q.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    fences = q.select(*by, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_uf"))
    x = F.col(value)
    inside = (x >= F.col("_lf")) & (x <= F.col("_uf"))
    w = (long_df.where(x.isNotNull()).join(F.broadcast(fences), by)
         .groupBy(*by).agg(F.min(F.when(inside, x)).alias("lower_whisker"),
                           F.max(F.when(inside, x)).alias("upper_whisker")))
    out = q.join(w, by)
    lw, uw = F.col("lower_whisker"), F.col("upper_whisker")
    cnt = (long_df.where(x.isNotNull()).join(F.broadcast(w), by)
           .groupBy(*by).agg(F.sum(F.when((x < lw) | (x > uw), 1).otherwise(0))
                             .cast("long").alias("n_outliers")))
    return out.join(cnt, by)


PRODUCTS = ["n", "sum_a", "sum_b", "square_a", "square_b", "product"]


def cross_products(df: DataFrame, cols: list[str]) -> DataFrame:
    """Counts, sums, squares and products of every pair of columns, in one pass over the rows.

    One row per ordered pair of column positions ``pos_a, pos_b`` (from 0), over the rows where both
    are known. Values are taken less the column's smallest one, which keeps sums precise and makes
    those of a constant column exactly zero. Tasks multiply whole batches; only their sums are shuffled.
    """
    lows = df.agg(*[F.min(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([0.0 if v is None else v for v in lows])

    def run(batches):
        total = np.zeros((len(PRODUCTS), len(cols), len(cols)))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float) - shift
            known = ~np.isnan(x)
            x, known = np.where(known, x, 0.0), known.astype(float)
            half = [known.T @ known, x.T @ known, (x * x).T @ known]
            total += np.stack([half[0], half[1], half[1].T, half[2], half[2].T, x.T @ x])
        a, b = np.indices(total.shape[1:])
        yield pd.DataFrame({"pos_a": a.ravel(), "pos_b": b.ravel(), **{k: v.ravel() for k, v in zip(PRODUCTS, total)}})

    schema = "pos_a int, pos_b int, " + ", ".join(f"{c} double" for c in PRODUCTS)
    return (df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).mapInPandas(run, schema)
            .groupBy("pos_a", "pos_b").agg(*[F.sum(c).alias(c) for c in PRODUCTS]))


def pairwise_correlation(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every unordered pair of columns, from one pass of cross products.

    Returns ``feature_a, feature_b, pos_a, pos_b, n, r`` with ``pos_a < pos_b`` (the column
    positions, from 1) and ``n`` the rows used. ``r`` is null if one column is constant or no row
    has both.
    """
    n, names = F.col("n"), F.array(*[F.lit(c) for c in cols])
    spread_a, spread_b = (n * F.col(f"square_{x}") - F.col(f"sum_{x}") ** 2 for x in "ab")
    r = F.try_divide(n * F.col("product") - F.col("sum_a") * F.col("sum_b"), F.sqrt(spread_a) * F.sqrt(spread_b))
    return cross_products(df, cols).where("pos_a < pos_b").select(
        names[F.col("pos_a")].alias("feature_a"), names[F.col("pos_b")].alias("feature_b"),
        (F.col("pos_a") + 1).alias("pos_a"), (F.col("pos_b") + 1).alias("pos_b"), n.cast("long").alias("n"),
        F.when((spread_a > 0) & (spread_b > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))


def correlation_matrix(df: DataFrame, cols: list[str], z: float = 1.959964) -> DataFrame:
    """Both orders of every pair: ``feature_a, feature_b, n, r, lower, upper``.

    The interval is Fisher's: ``tanh(atanh(r) -/+ z / sqrt(n - 3))``, null with up to three rows.
    """
    pairs = pairwise_correlation(df, cols)
    both = pairs.select("feature_a", "feature_b", "n", "r").unionByName(
        pairs.select(F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b"),
                     "n", "r"))
    half = F.when(F.col("n") > 3, F.try_divide(F.lit(z), F.sqrt(F.col("n") - 3)))
    fz = F.atanh(F.col("r"))
    exact = F.when(F.abs("r") == 1, F.col("r"))
    return both.select("feature_a", "feature_b", F.col("n").cast("long"), "r",
                       F.coalesce(exact, F.tanh(fz - half)).alias("lower"), F.coalesce(exact, F.tanh(fz + half)).alias("upper"))


def drop_correlated(df: DataFrame, cols: list[str], cutoff: float = 0.9) -> DataFrame:
    """A column is dropped when ``|r|`` with any earlier column exceeds ``cutoff``.

    Returns ``feature, position, max_abs_r, keep``; the first column has null
    ``max_abs_r``. The rule looks only at the predictors, never at a label.
    """
    pairs = pairwise_correlation(df, cols)
    worst = pairs.groupBy("feature_b").agg(F.max(F.abs("r")).alias("max_abs_r"))
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i + 1) for i, c in enumerate(cols)],
                                  "feature string, position int")
    out = names.join(worst.withColumnRenamed("feature_b", "feature"), "feature", "left")
    keep = F.coalesce(F.col("max_abs_r") <= F.lit(cutoff), F.lit(True))
    return out.select("feature", "position", "max_abs_r", keep.alias("keep"))


def variance_screen(df: DataFrame, cols: list[str], cutoff: float) -> DataFrame:
    """Sample variance of each column and ``keep = variance > cutoff``."""
    row = df.agg(*[F.var_samp(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"v{i}").alias("variance"))
               for i, c in enumerate(cols)]
    out = row.select(F.inline(F.array(*structs)))
    return out.withColumn("keep", F.coalesce(F.col("variance") > F.lit(cutoff), F.lit(False)))


def flag_outside(df: DataFrame, bounds: dict[str, tuple[float, float]], id_col: str) -> DataFrame:
    """Count the columns outside their ``[min, max]`` range (bounds are inside)."""
    n = F.lit(0)
    for c, (lo, hi) in bounds.items():
        x = F.col(c)
        n = n + F.when((x < F.lit(lo)) | (x > F.lit(hi)), 1).otherwise(0)
    return df.select(id_col, n.cast("int").alias("n_outside")) \
        .withColumn("outside", F.col("n_outside") > 0)


def range_bounds(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[F.min(c).alias(f"a{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"b{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"a{i}"], row[f"b{i}"]) for i, c in enumerate(cols)}


def order_statistics(df: DataFrame, by: list[str], value: str, positions,
                     max_rows: int = 1_000_000, buckets: int = 64) -> DataFrame:
    """Exact k-th smallest values per group, without holding a whole group in one task.

    ``positions(n)`` gives the 1-based positions wanted in a group of ``n`` non-null
    values. Each round narrows every position to a value range ``(lo, hi]`` using
    approximate quantiles of the rows still in range (a bounded sketch), until the range
    holds at most ``max_rows`` rows or a single value; a window then ranks only the
    rows in the final ranges. Returns ``by..., position, value``.
    """
    spark = df.sparkSession
    x = F.col(value)
    base = df.select(*by, x.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    sizes = base.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).collect()
    # state: group -> list of [position, lo, hi, below, done_value]
    state = []
    for r in sizes:
        g = tuple(r[c] for c in by)
        for p in sorted(set(int(p) for p in positions(r["_n"]))):
            if 1 <= p <= r["_n"]:
                state.append([g, p, None, None, 0, None, r["_n"]])
    by_schema = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in by)
    head = (by_schema + ", ") if by else ""

    def state_df(items):
        rows = [(*s[0], i, s[2], s[3]) for i, s in items]
        return spark.createDataFrame(rows, head + "_t int, _lo double, _hi double")

    def in_range(frame):
        lo_ok = F.col("_lo").isNull() | (F.col("_v") > F.col("_lo"))
        hi_ok = F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi"))
        return frame.where(lo_ok & hi_ok)

    probs = [i / buckets for i in range(1, buckets)]
    for _ in range(8):
        active = [(i, s) for i, s in enumerate(state) if s[5] is None and s[6] > max_rows]
        if not active:
            break
        st = state_df(active)
        cand = in_range(base.join(F.broadcast(st), by) if by else base.crossJoin(F.broadcast(st)))
        agg = cand.groupBy("_t").agg(F.min("_v").alias("_a"), F.max("_v").alias("_b"),
                                     F.percentile_approx("_v", probs, 10 * buckets).alias("_q"))
        bounds = {}
        for r in agg.collect():
            s = state[r["_t"]]
            if r["_a"] == r["_b"]:
                s[5] = r["_a"]
            else:
                bounds[r["_t"]] = sorted(set(r["_q"]))
        if not bounds:
            continue
        bt = spark.createDataFrame([(t, b) for t, b in bounds.items()], "_t int, _bounds array<double>")
        counted = (cand.join(F.broadcast(bt), "_t")
                   .withColumn("_k", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))))
                   .groupBy("_t", "_k").agg(F.count(F.lit(1)).alias("_c")).collect())
        per_t = {}
        for r in counted:
            per_t.setdefault(r["_t"], {})[r["_k"]] = r["_c"]
        for t, cnts in per_t.items():
            s, b = state[t], bounds[t]
            need = s[1] - s[4]
            run = 0
            for k in range(len(b) + 1):
                c = cnts.get(k, 0)
                if run + c >= need:
                    new_lo = s[2] if k == 0 else b[k - 1]
                    new_hi = s[3] if k == len(b) else b[k]
                    s[2], s[3], s[4], s[6] = new_lo, new_hi, s[4] + run, c
                    break
                run += c
    todo = [(i, s) for i, s in enumerate(state) if s[5] is None]
    out_rows = [(*s[0], s[1], s[5]) for s in state if s[5] is not None]
    result = spark.createDataFrame(out_rows, head + "position long, value double")
    if todo:
        st = state_df(todo)
        cand = in_range(base.join(F.broadcast(st), by) if by else base.crossJoin(F.broadcast(st)))
        local = spark.createDataFrame([(i, s[1] - s[4], s[1]) for i, s in todo],
                                      "_t int, _local long, position long")
        w = Window.partitionBy("_t").orderBy("_v")
        picked = (cand.withColumn("_r", F.row_number().over(w))
                  .join(F.broadcast(local), "_t")
                  .where(F.col("_r") == F.col("_local"))
                  .select(*by, "position", F.col("_v").alias("value")))
        result = result.unionByName(picked)
    return result


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: list[float]) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (position (n-1)p from 0).

    Returns ``by..., n, q_<i>`` for each probability, computed with ``order_statistics``.
    """
    import math as _m

    def positions(n):
        out = []
        for p in probs:
            h = (n - 1) * p
            out += [int(_m.floor(h)) + 1, int(_m.ceil(h)) + 1]
        return out

    stats = order_statistics(df, by, value, positions)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    pieces = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(p)
        lo_pos, hi_pos = F.floor(h) + 1, F.ceil(h) + 1
        pieces.append((i, h, lo_pos, hi_pos))
    wide = stats.groupBy(*by).agg(F.map_from_entries(F.collect_list(
        F.struct("position", "value"))).alias("_m"))  # a few positions per group
    out = counts.join(wide, by, "left") if by else counts.crossJoin(wide)
    cols = []
    for i, h, lo_pos, hi_pos in pieces:
        a = F.element_at("_m", lo_pos.cast("long"))
        b = F.element_at("_m", hi_pos.cast("long"))
        cols.append((a + (h - F.floor(h)) * (b - a)).alias(f"q_{i}"))
    return out.select(*by, "n", *cols)
