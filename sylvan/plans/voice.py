"""Voice recordings: split, scaling, correlations, ROC, SVMs, logit model and PCA.

Complete rows are recordings with all 22 predictors and the status present; the
recording label is the row key. Training rows are the ``floor(0.6 N + 0.5)`` with the
smallest MD5 of ``'101:<recording>'``; predictors are scaled to [-1, 1] with training
minima and maxima only, so test rows never leak into the scaling.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.functions.keys import row_key
from sylvan.operators import metrics, profile, sampling, svm
from sylvan.operators.distance import blocked_pairs
from sylvan.operators.prepare import all_present, fit_minmax, fit_standardizer, local_frame, product_terms
from sylvan.session import output_dir
from sylvan.sources import read_delimited, read_table, schema_of, write_table
from sylvan.sources.schemas import VOICE_FEATURES

log = logging.getLogger(__name__)

SEED = 101
FEATURES = VOICE_FEATURES


def read_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "voice_recordings")


def import_recordings(spark: SparkSession, path: str) -> DataFrame:
    """Recordings from comma-separated text with a header line, typed like the stored table."""
    return read_delimited(spark, path, schema=schema_of("voice_recordings"))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_voice(spark, data_dir).where(all_present(FEATURES + ["status"]))


def with_split(rows: DataFrame) -> DataFrame:
    ranked = sampling.rank_parts(rows, row_key(SEED, F.col("recording")), "recording",
                                 cuts=lambda g, n: [sampling.round_half_up(0.6 * n)])
    return ranked.withColumn("part", F.when(F.col("part_index") == 0, "train").otherwise("test")) \
        .drop("part_index", "rank")


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(complete_rows(spark, data_dir)).persist()


def scaled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows with every predictor min-max scaled on training rows."""
    rows = split_rows(spark, data_dir)
    sc = fit_minmax(rows.where(F.col("part") == "train"), FEATURES)
    return sc.transform(rows, FEATURES).persist()


def linear_svm(spark: SparkSession, data_dir: str):
    """The linear SVM (cost 1) on scaled training rows, and the scaled rows."""
    data = scaled_split(spark, data_dir)
    return data, svm.fit_linear_svm(data.where(F.col("part") == "train"), FEATURES, "status", 1.0)


# ---------------------------------------------------------------- jobs


def voice_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or test part of each complete recording; logs the incomplete rows dropped."""
    raw = read_voice(spark, data_dir)
    out = with_split(raw.where(all_present(FEATURES + ["status"]))).select("recording", "status", "part")
    log.info("voice_split: %d incomplete rows dropped",
             raw.where(~all_present(FEATURES + ["status"])).count())
    return out


def voice_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of every complete recording's scaled predictors."""
    data = scaled_split(spark, data_dir)
    return profile.long_form(data, ["recording"], FEATURES, "feature", "scaled")


def voice_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r and 95% interval of every ordered pair of predictors."""
    return profile.correlation_matrix(complete_rows(spark, data_dir), FEATURES)


def voice_drop_correlated(spark: SparkSession, data_dir: str, cutoff: float = 0.9) -> DataFrame:
    """Predictors kept or dropped by correlation with an earlier one (training rows)."""
    train = split_rows(spark, data_dir).where(F.col("part") == "train")
    return profile.drop_correlated(train, FEATURES, cutoff)


def voice_threshold_metrics(spark: SparkSession, data_dir: str, score: str = "ppe",
                            cut: float = 0.2) -> DataFrame:
    """Confusion counts, sensitivity and specificity of ``score >= cut``."""
    return metrics.threshold_metrics(complete_rows(spark, data_dir), score, "status", cut, 1)


def voice_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve and AUC of every raw predictor used as a score of status."""
    long = profile.long_form(complete_rows(spark, data_dir), ["status"], FEATURES, "feature", "score")
    return metrics.roc_curve(long, "score", "status", 1, by=["feature"], with_auc=True) \
        .select("feature", "threshold", "fpr", "tpr", "auc")


def voice_pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance of every pair of recordings on scaled predictors, in blocks."""
    data = scaled_split(spark, data_dir).select("recording", *FEATURES)

    def pairs(left: pd.DataFrame, right: pd.DataFrame, same: bool) -> pd.DataFrame:
        a = left[FEATURES].to_numpy(dtype=float)
        b = right[FEATURES].to_numpy(dtype=float)
        d2 = np.zeros((a.shape[0], b.shape[0]))
        for f in range(a.shape[1]):
            diff = a[:, f][:, None] - b[:, f][None, :]
            d2 += diff * diff
        ia = left["recording"].to_numpy()
        ib = right["recording"].to_numpy()
        li, ri = np.meshgrid(np.arange(len(ia)), np.arange(len(ib)), indexing="ij")
        li, ri = li.ravel(), ri.ravel()
        x, y = ia[li], ib[ri]
        keep = x < y if same else x != y
        lo = np.where(x < y, x, y)[keep]
        hi = np.where(x < y, y, x)[keep]
        subj = lambda s: pd.Series(s).str.rsplit("_", n=1).str[0].to_numpy()
        return pd.DataFrame({"i": lo, "j": hi, "distance": np.sqrt(d2.ravel()[keep]),
                             "same_subject": subj(lo) == subj(hi)})

    return blocked_pairs(data, "recording", FEATURES, pairs,
                         "i string, j string, distance double, same_subject boolean", block_rows=1500)


def voice_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance explained by the principal components of the standardised predictors.

    The 22 x 22 correlation matrix is one aggregation; only it reaches the driver,
    where its eigen-decomposition is model-sized work.
    """
    rows = complete_rows(spark, data_dir)
    pairs = profile.pairwise_correlation(rows, FEATURES).collect()
    p = len(FEATURES)
    corr = np.eye(p)
    for r in pairs:
        corr[r["pos_a"] - 1, r["pos_b"] - 1] = corr[r["pos_b"] - 1, r["pos_a"] - 1] = r["r"] or 0.0
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(-vals, kind="stable")
    out, cum = [], 0.0
    for comp, idx in enumerate(order, start=1):
        share = float(vals[idx]) / p
        cum += share
        load = np.abs(vecs[:, idx])
        top = max(range(p), key=lambda j: (round(load[j], 12), [-ord(ch) for ch in FEATURES[j]]))
        best = sorted((n for j, n in enumerate(FEATURES) if round(load[j], 12) == round(load[top], 12)))[0]
        out.append((comp, float(vals[idx]), share, cum, best))
    return local_frame(spark, out, "component int, variance double, share double, "
                                      "cumulative double, top_feature string")


def voice_quadratic_svm(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """Errors and AUC of the linear SVM on products of up to ``degree`` scaled predictors, for each degree."""
    data = scaled_split(spark, data_dir).select("part", "status", F.array(*FEATURES).alias("_x")).persist()
    out = None
    for d in range(1, degree + 1):
        rows = data.select("part", "status", product_terms(F.col("_x"), d).alias("features")).persist()
        model = svm.fit_linear_svm_array(rows.where("part = 'train'"), "features", "status")
        scored = rows.select("part", "status", F.size("features").alias("n_features"), model.margin().alias("margin"))
        wrong = F.sum(((F.col("margin") > 0).cast("int") != F.col("status")).cast("long"))
        report = scored.groupBy("part").agg(F.first("n_features").alias("n_features"), F.count("*").alias("n"), wrong.alias("errors")) \
            .join(metrics.auc(scored, "margin", "status", by=["part"]).select("part", "auc"), "part", "left") \
            .select(F.lit(d).alias("degree"), "part", "n_features", "n", "errors", "auc")
        out = report if out is None else out.unionByName(report)
    return out


def voice_svm_cost_cv(spark: SparkSession, data_dir: str, costs: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0, 100.0),
                      folds: int = 5) -> DataFrame:
    """Errors of the linear SVM on held-out training recordings for each cost; the smallest is chosen.

    Predictors are scaled anew for each fold, on the other folds only. All fits share their passes.
    """
    train = with_split(complete_rows(spark, data_dir)).where("part = 'train'").drop("part")
    ranked = sampling.rank_parts(train, row_key(SEED, F.col("recording")), "recording", cuts=[], rank_all=True)
    rows = ranked.select("status", *FEATURES, sampling.fold_of_rank(F.col("rank"), folds).alias("fold")).persist()
    n = rows.count()
    ranges = rows.groupBy("fold").agg(F.array(*[F.min(c) for c in FEATURES]).alias("low"), F.array(*[F.max(c) for c in FEATURES]).alias("high")).collect()
    fits, held = [], []
    for fold in [r["fold"] for r in ranges]:
        others = [r for r in ranges if r["fold"] != fold]
        if not others:
            continue
        low, high = np.min([r["low"] for r in others], axis=0), np.max([r["high"] for r in others], axis=0)
        scale = np.divide(2.0, high - low, out=np.zeros(len(low)), where=high > low)
        shift = np.where(high > low, -1 - low * scale, 0.0)
        for cost in costs:
            fits.append(svm.Fit([r["fold"] for r in others], 1, cost, scale, shift))
            held.append((fold, cost))
    found = dict.fromkeys(costs, 0)
    if fits:
        models = local_frame(spark, [(fold, cost, m.weights, m.intercept) for (fold, cost), m in zip(held, svm.fit_together(rows, FEATURES, "status", "fold", fits))],
                             "fold int, cost double, weights array<double>, intercept double")
        margin = F.aggregate(F.zip_with(F.array(*FEATURES), "weights", lambda x, w: x * w), F.col("intercept"), lambda total, v: total + v)
        wrong = rows.join(F.broadcast(models), "fold").where((margin > 0).cast("int") != F.col("status"))
        found |= {r["cost"]: r["count"] for r in wrong.groupBy("cost").count().collect()}
    best = min(costs, key=lambda c: (found[c], c))
    return local_frame(spark, [(c, n, found[c], found[c] / n if n else None, c == best) for c in costs],
                       "cost double, n long, errors long, error double, chosen boolean")


def voice_subject_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """One diagnosis per person who took no part in training, from the mean decision value of their recordings."""
    rows = complete_rows(spark, data_dir).withColumn("subject", F.regexp_replace("recording", "_[^_]*$", ""))
    people = rows.groupBy("subject").agg(F.count("*").alias("n_recordings"), F.max("status").alias("actual"))
    people = sampling.rank_parts(people, row_key(SEED, F.col("subject")), "subject", cuts=lambda g, n: [sampling.round_half_up(0.6 * n)]) \
        .select("subject", "n_recordings", "actual", (F.col("part_index") == 0).alias("trains"))
    data = rows.join(people, "subject").persist()
    train = data.where("trains")
    data = fit_minmax(train, FEATURES).transform(data, FEATURES).persist()
    model = svm.fit_linear_svm(data.where("trains"), FEATURES, "status")
    return (data.where("not trains").groupBy("subject", "n_recordings", "actual").agg(F.avg(model.margin()).alias("score"))
            .select("subject", "n_recordings", "actual", "score", (F.col("score") > 0).cast("int").alias("predicted")))


def voice_svm_linear(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Test confusion matrix of the linear SVM; saves the model and test predictions."""
    data, model = linear_svm(spark, data_dir)
    test = data.where(F.col("part") == "test").select(
        "recording", F.col("status").alias("actual"),
        (model.margin() > 0).cast("int").alias("predicted"))
    if write:
        path = output_dir(spark, "voice_svm_linear")
        local_frame(spark, [(FEATURES[j], float(w)) for j, w in enumerate(model.weights)]
                              + [("(intercept)", model.intercept)], "term string, weight double") \
            .write.mode("overwrite").parquet(path + "/model")
        test = write_table(test, path + "/predictions")
    return metrics.confusion_matrix(test, "actual", "predicted", levels=[0, 1])


def voice_support_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed distance of each training row to the hyperplane and whether it is on the margin."""
    data, model = linear_svm(spark, data_dir)
    f = model.margin()
    y = F.when(F.col("status") == 1, 1.0).otherwise(-1.0)
    return data.where(F.col("part") == "train").select(
        "recording", "status", (f / F.lit(model.norm)).alias("distance"),
        (y * f <= 1.0).alias("on_margin"))


def _linear_scores(spark, data_dir):
    data, model = linear_svm(spark, data_dir)
    scored = data.withColumn("margin", model.margin())
    platt = svm.fit_platt(scored.where(F.col("part") == "train"), "margin", "status")
    return scored.withColumn("score", platt.probability(F.col("margin")))


def voice_svm_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the calibrated linear SVM probabilities on test rows."""
    test = _linear_scores(spark, data_dir).where(F.col("part") == "test")
    return metrics.roc_curve(test, "score", "status", 1)


def rbf_scores(spark: SparkSession, data_dir: str, gamma: float | None = None,
               cost: float = 1.0, max_landmarks: int = 2000) -> DataFrame:
    """Margins of the Gaussian-kernel SVM for every split row.

    Landmarks are the training rows with the smallest keys, at most ``max_landmarks``
    (all of them at the sizes tested, which makes the kernel solution exact).
    """
    gamma = gamma or 1.0 / len(FEATURES)
    data = scaled_split(spark, data_dir)
    train = data.where(F.col("part") == "train")
    lm_rows = (train.withColumn("_k", row_key(SEED, "landmark", F.col("recording")))
               .orderBy("_k", "recording").limit(max_landmarks).select(*FEATURES).toPandas())
    nys = svm.fit_nystroem(lm_rows.to_numpy(dtype=float), gamma)
    phi = nys.transform(data, FEATURES, ["recording", "status", "part"]).persist()
    model = svm.fit_linear_svm_array(phi.where(F.col("part") == "train"), "phi", "status", cost)
    return phi.withColumn("margin", model.margin()).drop("phi")


def voice_svm_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-kernel SVM predictions and margins on test rows."""
    s = rbf_scores(spark, data_dir).where(F.col("part") == "test")
    return s.select("recording", F.col("status").alias("actual"),
                    (F.col("margin") > 0).cast("int").alias("predicted"), "margin")


def voice_svm_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of the linear and Gaussian-kernel SVMs."""
    lin = _linear_scores(spark, data_dir).where(F.col("part") == "test") \
        .select(F.lit("linear").alias("model"), "status", F.col("margin").alias("score"))
    rbf = rbf_scores(spark, data_dir).where(F.col("part") == "test") \
        .select(F.lit("rbf").alias("model"), "status", F.col("margin").alias("score"))
    return metrics.auc(lin.unionByName(rbf), "score", "status", 1, by=["model"])


def voice_logistic_regression(spark: SparkSession, data_dir: str, reg: float = 0.01) -> DataFrame:
    """Logit model of status on scaled predictors, scored on test rows."""
    data = scaled_split(spark, data_dir)
    model = svm.fit_logistic(data.where(F.col("part") == "train"), FEATURES, "status", reg)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-model.margin()))
    return data.where(F.col("part") == "test").select(
        "recording", F.col("status").alias("actual"), p.alias("probability"),
        (p >= 0.5).cast("int").alias("predicted"))


def gmm_univariate(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Two-component 1-D Gaussian mixture of mean pitch, components by ascending mean."""
    from sylvan.operators import mixture
    rows = read_voice(spark, data_dir).select("recording", F.col("fo_hz").alias("x")) \
        .where(F.col("x").isNotNull())
    fit = mixture.fit_univariate(rows, "x", k)
    return mixture.univariate_report(rows, "x", fit)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES + ["status"])
COMPLETE_SQL = f"(SELECT * FROM voice_recordings WHERE {_COMPLETE})"
SPLIT_SQL = f"""(SELECT c.*, CASE WHEN row_number() OVER (ORDER BY md5('101:' || recording), recording)
  <= floor(0.6 * count(*) OVER () + 0.5) THEN 'train' ELSE 'test' END AS part FROM {COMPLETE_SQL} c)"""

VOICE_SPLIT_SQL = f"SELECT recording, status, part FROM {SPLIT_SQL} s"

_SCALE_EXPR = lambda c: (f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE "
                         f"2 * ({c} - lo_{c}) / (hi_{c} - lo_{c}) - 1 END")
SCALED_SQL = f"""(SELECT recording, status, part, {', '.join(f'{_SCALE_EXPR(c)} AS {c}' for c in FEATURES)}
  FROM {SPLIT_SQL} s CROSS JOIN (SELECT {', '.join(f'min({c}) AS lo_{c}, max({c}) AS hi_{c}' for c in FEATURES)}
  FROM {SPLIT_SQL} t WHERE part = 'train') b)"""

VOICE_MINMAX_SCALE_SQL = f"""UNPIVOT (SELECT recording, {', '.join(FEATURES)} FROM {SCALED_SQL} x)
ON {', '.join(FEATURES)} INTO NAME feature VALUE scaled"""

VOICE_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n, corr({a}, {b}) AS r,
  tanh(atanh(corr({a}, {b})) - 1.959964 / sqrt(count(*) - 3)) AS lower,
  tanh(atanh(corr({a}, {b})) + 1.959964 / sqrt(count(*) - 3)) AS upper FROM {COMPLETE_SQL} c"""
    for a in FEATURES for b in FEATURES if a != b)

VOICE_THRESHOLD_METRICS_SQL = f"""SELECT count(*) FILTER (WHERE ppe >= 0.2 AND status = 1) AS tp,
  count(*) FILTER (WHERE ppe >= 0.2 AND status <> 1) AS fp,
  count(*) FILTER (WHERE ppe < 0.2 AND status <> 1) AS tn,
  count(*) FILTER (WHERE ppe < 0.2 AND status = 1) AS fn,
  count(*) FILTER (WHERE ppe >= 0.2 AND status = 1) / nullif(count(*) FILTER (WHERE status = 1), 0) AS sensitivity,
  count(*) FILTER (WHERE ppe < 0.2 AND status <> 1) / nullif(count(*) FILTER (WHERE status <> 1), 0) AS specificity
FROM {COMPLETE_SQL} c"""

VOICE_DROP_CORRELATED_SQL = f"""WITH t AS (SELECT * FROM {SPLIT_SQL} s WHERE part = 'train'),
p AS ({' UNION ALL '.join(f"SELECT '{FEATURES[j]}' AS feature, {j + 1} AS position, " + (
    'greatest(' + ', '.join(f'abs(corr({FEATURES[i]}, {FEATURES[j]}))' for i in range(j)) + ')'
    if j > 1 else (f'abs(corr({FEATURES[0]}, {FEATURES[1]}))' if j == 1 else 'max(CAST(NULL AS DOUBLE))')) + " AS max_abs_r FROM t"
    for j in range(len(FEATURES)))})
SELECT feature, CAST(position AS INTEGER) AS position, CAST(max_abs_r AS DOUBLE) AS max_abs_r,
  coalesce(max_abs_r <= 0.9, true) AS keep FROM p"""

VOICE_SCORE_ROC_SQL = f"""WITH l AS (UNPIVOT (SELECT status, {', '.join(FEATURES)} FROM {COMPLETE_SQL} c)
  ON {', '.join(FEATURES)} INTO NAME feature VALUE score),
g AS (SELECT feature, score, count(*) FILTER (WHERE status = 1) AS pos,
  count(*) FILTER (WHERE status <> 1) AS neg FROM l GROUP BY ALL),
c AS (SELECT feature, score, pos, neg,
  sum(pos) OVER (PARTITION BY feature ORDER BY score DESC) AS cp,
  sum(neg) OVER (PARTITION BY feature ORDER BY score DESC) AS cn,
  sum(pos) OVER (PARTITION BY feature) AS P, sum(neg) OVER (PARTITION BY feature) AS N FROM g),
a AS (SELECT feature, sum(neg * (cp - pos + 0.5 * pos)) / (max(P) * max(N)) AS auc FROM c GROUP BY feature)
SELECT c.feature, c.score AS threshold, cn / N AS fpr, cp / P AS tpr, a.auc FROM c JOIN a USING (feature)
UNION ALL SELECT feature, NULL, 0.0, 0.0, auc FROM a"""

VOICE_PAIRWISE_DISTANCE_SQL = f"""SELECT a.recording AS i, b.recording AS j,
  sqrt({' + '.join(f'(a.{c} - b.{c}) * (a.{c} - b.{c})' for c in FEATURES)}) AS distance,
  regexp_replace(a.recording, '_[^_]*$', '') = regexp_replace(b.recording, '_[^_]*$', '') AS same_subject
FROM {SCALED_SQL} a JOIN {SCALED_SQL} b ON a.recording < b.recording"""
