"""Distances, nearest neighbours and all-pairs work.

* ``blocked_pairs`` splits rows into blocks of bounded size, pairs the blocks, and runs
  a NumPy function on each block pair (``cogroup`` + ``applyInPandas``). The function
  can emit pair rows (when the pairs are the result) or partial aggregates (when only
  totals are wanted), so no task holds more than two blocks.
* ``k_nearest`` scores query rows in Arrow batches (``mapInPandas``) against a
  reference set that is broadcast only after its size is checked.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BROADCAST_ROWS = 200_000


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance between two equal-length array columns."""
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)
    return F.sqrt(sq)


def minkowski(a: Column, b: Column, p: float) -> Column:
    """p-norm distance between two equal-length array columns; ``p=math.inf`` is the largest gap."""
    gaps = F.zip_with(a, b, lambda x, y: F.abs(x - y))
    if p == math.inf:
        return F.aggregate(gaps, F.lit(0.0), lambda s, v: F.when(s.isNotNull() & v.isNotNull(), F.greatest(s, v)))
    return F.pow(F.aggregate(gaps, F.lit(0.0), lambda s, v: s + F.pow(v, F.lit(float(p)))), F.lit(1.0 / p))


def squared_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """``|x_i - c_j|^2`` computed feature by feature (no Gram-matrix cancellation)."""
    out = np.zeros((x.shape[0], c.shape[0]))
    for f in range(x.shape[1]):
        d = x[:, f][:, None] - c[:, f][None, :]
        out += d * d
    return out


def _stack(series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=float) for v in series])


def blocked_pairs(df: DataFrame, id_col: str, cols: list[str], fn: Callable, schema: str,
                  block_rows: int = 2000, same_block_only_upper: bool = True) -> DataFrame:
    """Run ``fn(left_pdf, right_pdf, same_block)`` over every unordered pair of blocks.

    Rows are hashed into ``ceil(n / block_rows)`` blocks. Block ``a`` is sent to every
    pair ``(a, b)`` and ``(b, a)`` with ``a <= b``; each pair is one task holding two
    blocks. ``fn`` gets pandas frames with ``id_col`` and ``cols`` and returns a frame
    of ``schema``.
    """
    n = df.count()
    blocks = max(1, math.ceil(n / block_rows))
    base = df.select(id_col, *cols).withColumn(
        "_blk", F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int"))
    left = base.withColumn("_b", F.explode(F.sequence("_blk", F.lit(blocks - 1)))).withColumnRenamed("_blk", "_a")
    # Both sides come from one table; new aliases keep their columns apart.
    right = base.select(*[F.col(c).alias(c) for c in (id_col, *cols)], F.col("_blk").alias("_b"),
                        F.explode(F.sequence(F.lit(0), "_blk")).alias("_a"))

    def run(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or rpdf.empty:
            return pd.DataFrame({f.name: [] for f in T._parse_datatype_string(schema).fields})
        same = int(lpdf["_a"].iloc[0]) == int(lpdf["_b"].iloc[0])
        return fn(lpdf.drop(columns=["_a", "_b"]), rpdf.drop(columns=["_a", "_b"]), same)

    return left.groupBy("_a", "_b").cogroup(right.groupBy("_a", "_b")).applyInPandas(run, schema)


def k_nearest(query: DataFrame, reference: DataFrame, id_col: str, features: str, k: int,
              query_id: str = "test_id", ref_id: str = "train_id",
              extra_ref: list[str] | None = None, exclude_same_fold: str | None = None,
              max_reference_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The exactly-k nearest reference rows (Euclidean, ties by smaller id) of each query.

    Returns ``test_id, train_id, rank, distance`` plus ``extra_ref`` columns of the
    neighbour. With ``exclude_same_fold``, a query row only looks at reference rows in
    other folds (both frames carry that column). The reference set is broadcast, so its
    size is checked first; query rows are processed in Arrow batches.
    """
    extra_ref = list(extra_ref or [])
    spark = query.sparkSession
    n_ref = reference.count()
    if n_ref > max_reference_rows:
        raise ValueError(f"reference set has {n_ref} rows, more than {max_reference_rows}; "
                         "block it before searching")
    ref_cols = [id_col, features] + extra_ref + ([exclude_same_fold] if exclude_same_fold else [])
    ref_pdf = reference.select(*ref_cols).toPandas()
    ref_ids = ref_pdf[id_col].to_numpy()
    order = np.argsort(ref_ids, kind="stable")
    ref_pdf = ref_pdf.iloc[order].reset_index(drop=True)
    bc = spark.sparkContext.broadcast(ref_pdf)

    fields = [T.StructField(query_id, query.schema[id_col].dataType),
              T.StructField(ref_id, reference.schema[id_col].dataType),
              T.StructField("rank", T.IntegerType()), T.StructField("distance", T.DoubleType())]
    fields += [T.StructField(c, reference.schema[c].dataType) for c in extra_ref]
    schema = T.StructType(fields)
    q_cols = [id_col, features] + ([exclude_same_fold] if exclude_same_fold else [])

    def run(batches):
        ref = bc.value
        r_x = _stack(ref[features])
        r_squares = np.sum(r_x * r_x, axis=1)
        r_id = ref[id_col].to_numpy()
        r_fold = ref[exclude_same_fold].to_numpy() if exclude_same_fold else None
        extras = {c: ref[c].to_numpy() for c in extra_ref}
        for pdf in batches:
            for start in range(0, len(pdf), 256):
                part = pdf.iloc[start:start + 256]
                q_x = _stack(part[features])
                # Squared distances less the query's own square, from one matrix product.
                near = q_x @ (-2 * r_x.T) + r_squares if len(r_x) else np.zeros((len(q_x), 0))
                room = 1e-12 * (np.sum(q_x * q_x, axis=1) + r_squares.max(initial=0))
                if r_fold is not None:
                    qf = part[exclude_same_fold].to_numpy()
                    near[qf[:, None] == r_fold[None, :]] = np.inf
                out = {query_id: [], ref_id: [], "rank": [], "distance": []}
                for c in extra_ref:
                    out[c] = []
                kk = min(k, near.shape[1])
                cuts = np.partition(near, kk - 1, axis=1)[:, kk - 1] + room if 0 < kk < near.shape[1] else np.full(len(near), np.inf)
                for i, qid in enumerate(part[id_col].to_numpy()):
                    cand = np.flatnonzero((near[i] <= cuts[i]) & np.isfinite(near[i]))
                    # Rounding must not decide: the few candidates are measured exactly.
                    d2 = squared_distances(q_x[i:i + 1], r_x[cand])[0]
                    order = np.lexsort((r_id[cand], d2))[:kk]
                    sel, d2 = cand[order], d2[order]
                    out[query_id] += [qid] * len(sel)
                    out[ref_id] += r_id[sel].tolist()
                    out["rank"] += list(range(1, len(sel) + 1))
                    out["distance"] += np.sqrt(d2).tolist()
                    for c in extra_ref:
                        out[c] += extras[c][sel].tolist()
                yield pd.DataFrame(out)

    return query.select(*q_cols).mapInPandas(run, schema)


def vote(neighbours: DataFrame, query_id: str, label: str, ks: list[int] | None = None) -> DataFrame:
    """Majority label among the first k neighbours, ties to the smaller label.

    Returns ``query_id, k, predicted``; one top-k list serves every ``k`` in ``ks``.
    """
    if ks is None:
        g = neighbours.groupBy(query_id, label).agg(F.count(F.lit(1)).alias("_c"))
        best = g.groupBy(query_id).agg(F.min_by(label, F.struct(-F.col("_c"), F.col(label))).alias("predicted"))
        return best
    spark = neighbours.sparkSession
    kdf = spark.createDataFrame([(k,) for k in ks], "k int")
    g = (neighbours.crossJoin(F.broadcast(kdf)).where(F.col("rank") <= F.col("k"))
         .groupBy(query_id, "k", label).agg(F.count(F.lit(1)).alias("_c")))
    return g.groupBy(query_id, "k").agg(
        F.min_by(label, F.struct(-F.col("_c"), F.col(label))).alias("predicted"))


def nearest_centre(features: str, centres: list[list[float]], labels: list | None = None) -> Column:
    """Index (or label) of the closest centre, ties to the first; unrolled expressions."""
    labels = labels if labels is not None else list(range(len(centres)))
    structs = []
    for lab, c in zip(labels, centres):
        d = F.lit(0.0)
        for j, v in enumerate(c):
            diff = F.col(features)[j] - F.lit(float(v))
            d = d + diff * diff
        structs.append(F.struct(d.alias("d"), F.lit(lab).alias("label")))
    return F.least(*structs) if len(structs) > 1 else structs[0]
