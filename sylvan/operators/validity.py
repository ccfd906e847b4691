"""Cluster validity: silhouette widths from cluster moments, twelve indices and the vote.

Silhouette on squared distance needs no pairs: the mean squared distance from x to the
rows of cluster C is ``|x - mu_C|^2 + W_C / n_C`` (``W_C`` is C's within sum of squares),
and for x's own cluster ``(n_C |x - mu_C|^2 + W_C) / (n_C - 1)``. The indices follow
from per-cluster counts, sums and cross-products, one pass for all k.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators import kmeans

HIGHER = "max"


def silhouette(df: DataFrame, id_col: str, cluster_col: str, cols: list[str]) -> DataFrame:
    """``id, cluster, neighbour, width`` for a given clustering; a singleton scores 0."""
    mom = df.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("n"),
                                      *[F.avg(c).alias(c) for c in cols],
                                      *[F.var_pop(c).alias(f"v_{c}") for c in cols]).collect()
    clusters = sorted(mom, key=lambda r: r[cluster_col])
    own = F.col(cluster_col)
    a_expr = F.lit(None).cast("double")
    b_best = None
    for r in clusters:
        c, n = r[cluster_col], r["n"]
        w = sum((r[f"v_{x}"] or 0.0) for x in cols) * n
        dist = F.lit(0.0)
        for x in cols:
            diff = F.col(x) - F.lit(float(r[x]))
            dist = dist + diff * diff
        a_c = (F.lit(float(n)) * dist + F.lit(w)) / F.lit(float(n - 1)) if n > 1 else F.lit(None).cast("double")
        a_expr = F.when(own == F.lit(c), a_c).otherwise(a_expr)
        b_c = F.struct((dist + F.lit(w / n)).alias("b"), F.lit(c).alias("c"))
        cand = F.when(own != F.lit(c), b_c)
        b_best = cand if b_best is None else F.least(b_best, cand)
    out = df.select(id_col, own.alias("cluster"), a_expr.alias("_a"), b_best.alias("_b"))
    a, b = F.col("_a"), F.col("_b.b")
    width = F.when(a.isNull() | b.isNull(), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return out.select(id_col, "cluster", F.col("_b.c").alias("neighbour"), width.alias("width"))


def _mean_silhouette(df: DataFrame, cols: list[str], cands: list[kmeans.Candidate], mom: dict) -> dict:
    """Mean squared-distance silhouette of every candidate's final assignment."""
    params = []
    for c in cands:
        m = mom[c.cid]
        n = m["n"]
        mu = np.where(n[:, None] > 0, m["sum"] / np.maximum(n, 1)[:, None], 0.0)
        w = m["sq"] - np.sum(m["sum"] ** 2, axis=1) / np.maximum(n, 1)
        params.append((c.cid, c.centres, mu, w, n))
    bc = df.sparkSession.sparkContext.broadcast(params)

    def run(batches):
        acc = {}
        for pdf in batches:
            x = pdf[cols].to_numpy(float)
            for cid, centres, mu, w, n in bc.value:
                k = len(n)
                if k < 2 or x.shape[0] == 0:
                    continue
                lab = np.argmin(kmeans.squared_distances(x, centres), axis=1)
                d = kmeans.squared_distances(x, mu)
                with np.errstate(divide="ignore", invalid="ignore"):
                    b_all = d + w / np.where(n > 0, n, np.nan)
                    own_n = n[lab]
                    a = (own_n * d[np.arange(len(lab)), lab] + w[lab]) / (own_n - 1)
                b_all[np.arange(len(lab)), lab] = np.inf
                b_all[:, n == 0] = np.inf
                b = b_all.min(axis=1)
                s = np.where(own_n > 1, (b - a) / np.maximum(a, b), 0.0)
                acc[cid] = acc.get(cid, 0.0) + float(np.nansum(s))
        yield pd.DataFrame(list(acc.items()), columns=["cid", "s"])

    rows = df.select(*cols).mapInPandas(run, "cid int, s double").groupBy("cid").agg(F.sum("s").alias("s")).collect()
    return {r["cid"]: r["s"] for r in rows}


INDEX_RULES = {
    "calinski_harabasz": "max", "davies_bouldin": "min", "silhouette": "max",
    "krzanowski_lai": "max", "ratkowsky_lance": "max", "hartigan": "drop", "ball_hall": "drop",
    "scott": "rise", "friedman": "rise", "marriot": "bend_max", "trace_w": "bend_max",
    "rubin": "bend_min",
}


def indices(df: DataFrame, cols: list[str], cands: list[kmeans.Candidate]) -> dict:
    """``{(k, index_name): value}`` for every fitted k (one candidate per k)."""
    mom = kmeans.final_moments(df, cols, cands, cross=True)
    sil = _mean_silhouette(df, cols, cands, mom)
    d = len(cols)
    by_k = {c.k: c for c in cands}
    any_m = mom[cands[0].cid]
    n = float(any_m["n"].sum())
    s_all = any_m["sum"].sum(axis=0)
    t = any_m["xx"].sum(axis=0) - np.outer(s_all, s_all) / n

    def det(m):
        sign, logd = np.linalg.slogdet(m)
        return math.exp(logd) if sign > 0 else float("nan")

    info = {}
    for k, c in by_k.items():
        m = mom[c.cid]
        nk = m["n"]
        mask = nk > 0
        mu = m["sum"][mask] / nk[mask][:, None]
        w = sum(m["xx"][j] - np.outer(m["sum"][j], m["sum"][j]) / nk[j] for j in np.nonzero(mask)[0])
        info[k] = (w, mu, nk[mask], m["sq"][mask] - np.sum(m["sum"][mask] ** 2, axis=1) / nk[mask], c.cid)

    out = {}
    det_t = det(t)
    for k, (w, mu, nk, wss, cid) in info.items():
        wk = float(np.trace(w))
        b = t - w
        if k >= 2:
            out[(k, "calinski_harabasz")] = (np.trace(b) / (k - 1)) / (wk / (n - k)) if wk > 0 else float("nan")
            s = np.sqrt(wss / nk)
            db = []
            for i in range(len(nk)):
                db.append(max((s[i] + s[j]) / np.linalg.norm(mu[i] - mu[j])
                               for j in range(len(nk)) if j != i))
            out[(k, "davies_bouldin")] = float(np.mean(db))
            out[(k, "silhouette")] = sil.get(cid, float("nan")) / n
        if k - 1 in info and k + 1 in info:
            def dk(q):
                return (q - 1) ** (2 / d) * np.trace(info[q - 1][0]) - q ** (2 / d) * np.trace(info[q][0])
            den = dk(k + 1)
            out[(k, "krzanowski_lai")] = abs(dk(k) / den) if den != 0 else float("nan")
        diag_t = np.diag(t)
        with np.errstate(divide="ignore", invalid="ignore"):
            out[(k, "ratkowsky_lance")] = float(np.mean(np.sqrt(np.diag(b) / diag_t))) / math.sqrt(k)
        if k + 1 in info:
            out[(k, "hartigan")] = (wk / np.trace(info[k + 1][0]) - 1) * (n - k - 1)
        out[(k, "ball_hall")] = wk / k
        det_w = det(w)
        ok = det_w == det_w and det_w > 0 and det_t == det_t
        out[(k, "scott")] = n * math.log(det_t / det_w) if ok else float("nan")
        try:
            out[(k, "friedman")] = float(np.trace(np.linalg.solve(w, b))) if ok else float("nan")
        except np.linalg.LinAlgError:
            out[(k, "friedman")] = float("nan")
        out[(k, "marriot")] = k * k * det_w if ok else float("nan")
        out[(k, "trace_w")] = wk
        out[(k, "rubin")] = det_t / det_w if ok else float("nan")
    return out


def votes(table: dict, ks: list[int]) -> list[tuple]:
    """Each index's choice of k, then ``(k, votes, indices, chosen)`` for every k."""
    def val(k, name):
        v = table.get((k, name))
        return v if v is not None and v == v and math.isfinite(v) else None

    choice = {}
    for name, rule in INDEX_RULES.items():
        scores = {}
        for k in ks:
            if rule in ("max", "min"):
                v = val(k, name)
                s = None if v is None else (v if rule == "max" else -v)
            elif rule in ("drop", "rise"):
                a, b = val(k - 1, name), val(k, name)
                s = None if a is None or b is None else (a - b if rule == "drop" else b - a)
            else:
                a, b, c = val(k - 1, name), val(k, name), val(k + 1, name)
                s = None if None in (a, b, c) else (a - 2 * b + c) * (1 if rule == "bend_max" else -1)
            if s is not None:
                scores[k] = s
        if scores:
            choice[name] = max(sorted(scores), key=lambda k: scores[k])
    counts = {k: [n for n, c in choice.items() if c == k] for k in ks}
    top = max(len(v) for v in counts.values()) if counts else 0
    winner = min(k for k in ks if len(counts[k]) == top)
    return [(k, len(counts[k]), ",".join(sorted(counts[k])), k == winner) for k in ks]
