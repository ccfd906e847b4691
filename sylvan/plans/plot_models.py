"""Classifiers of forest cover type: trees, forests, nearest neighbours, naive Bayes,
one-against-one SVMs, plus chi-square tests, association rules and split search.

The training part has at most 12,000 plots (see ``sylvan.plans.plots``), so model
fits, neighbour searches and broadcast training features have a fixed upper size
while the test part and scoring grow with the data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.functions.keys import row_key
from sylvan.operators import metrics, sampling, svm, trees
from sylvan.operators.distance import k_nearest, vote
from sylvan.operators.prepare import fit_standardizer, local_frame
from sylvan.plans import plots
from sylvan.session import output_dir
from sylvan.sources import write_table
from sylvan.sources.schemas import MEASURES

PREDICTORS = plots.PREDICTORS
SEED = 101


def coded(split: DataFrame):
    """Split plots with ``code`` = 0-based index of cover type among training classes."""
    classes = sorted(r[0] for r in split.where(F.col("part") == "train").select("cover_type").distinct().collect())
    code = F.lit(None).cast("int")
    for i, c in enumerate(classes):
        code = F.when(F.col("cover_type") == c, F.lit(i)).otherwise(code)
    return split.withColumn("code", code), classes


def decode(col, classes):
    return F.element_at(F.array(*[F.lit(c) for c in classes]), col + 1)


def scaled_split(spark, data_dir):
    """Split plots with the measures z-scored by training mean and sample sd."""
    split = plots.split_plots(spark, data_dir)
    sc = fit_standardizer(split.where(F.col("part") == "train"), MEASURES)
    return sc.transform(split, MEASURES).withColumn("features", F.array(*MEASURES)).persist()


# ---------------------------------------------------------------- trees

def gini_tree(spark, data_dir, cols=None, pruned=True):
    """The Gini tree: leaves of 7, nodes under 20 not split, then pruned at cp 0.01."""
    cols = cols or PREDICTORS
    split, classes = coded(plots.split_plots(spark, data_dir))
    train = split.where(F.col("part") == "train")
    tree, _ = trees.fit_tree(train, cols, "code", "gini", min_leaf=7)
    n = tree.counts.sum(axis=1)
    tree = trees.collapse(tree, lambda i: n[i] >= 20)
    if pruned:
        tree = trees.prune(tree, 0.01)
    return split, classes, tree


def cover_tree_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training confusion matrix of the pruned Gini tree."""
    split, classes, tree = gini_tree(spark, data_dir)
    train = split.where(F.col("part") == "train")
    pred = trees.predict_codes(train, PREDICTORS, [tree], ["plot_id", "cover_type"])
    pred = pred.withColumn("predicted", decode(F.col("predicted_code"), classes))
    return metrics.confusion_matrix(pred, "cover_type", "predicted", levels=classes)


def cover_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition path, majority class, size and purity of every node of the pruned tree."""
    _, classes, tree = gini_tree(spark, data_dir)
    rows = trees.node_table(tree, PREDICTORS, classes, float(tree.counts[0].sum()))
    return local_frame(spark, rows, "node long, depth int, rule string, predicted int, n long, share double")


def cover_prune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakest-link pruning path: cp, leaves and training error at every stage."""
    _, _, tree = gini_tree(spark, data_dir, pruned=False)
    n_train = float(tree.counts[0].sum())
    rows = []
    for stage, (cp, t) in enumerate(trees.pruning_path(tree)):
        leaves = t.leaves()
        err = float(np.sum(t.counts[leaves].sum(axis=1) - t.counts[leaves].max(axis=1)))
        rows.append((stage, cp, len(leaves), err / n_train))
    return local_frame(spark, rows, "stage int, cp double, n_leaves long, train_error double")


def cover_entropy_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class test error of the information-gain tree (leaves of 5, nodes of 10,
    splits kept only when they lower deviance by 1% of the root's)."""
    split, classes = coded(plots.split_plots(spark, data_dir))
    train = split.where(F.col("part") == "train")
    tree, _ = trees.fit_tree(train, PREDICTORS, "code", "entropy", min_leaf=5)
    c = tree.counts
    n = c.sum(axis=1)

    def deviance(i):
        p = c[i][c[i] > 0] / n[i]
        return -2 * n[i] * float(np.sum(p * np.log(p)))

    root = deviance(0)

    def keep(i):
        if n[i] < 10:
            return False
        drop = deviance(i) - deviance(tree.left[i]) - deviance(tree.right[i])
        return drop >= 0.01 * root

    tree = trees.collapse(tree, keep)
    test = split.where(F.col("part") == "test")
    pred = trees.predict_codes(test, PREDICTORS, [tree], ["plot_id", "cover_type"])
    pred = pred.withColumn("predicted", decode(F.col("predicted_code"), classes))
    return metrics.class_error(pred, "cover_type", "predicted")


def cover_decision_surface(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    """Predicted cover type over a 101 x 101 grid of elevation and distance to roads."""
    cols = ["elevation", "h_dist_roadways"]
    split, classes, tree = gini_tree(spark, data_dir, cols=cols)
    b = split.where(F.col("part") == "train").agg(
        *[F.min(c).alias(f"a_{c}") for c in cols], *[F.max(c).alias(f"b_{c}") for c in cols]).first()
    lo = {c: b[f"a_{c}"] - 0.05 * (b[f"b_{c}"] - b[f"a_{c}"]) for c in cols}
    hi = {c: b[f"b_{c}"] + 0.05 * (b[f"b_{c}"] - b[f"a_{c}"]) for c in cols}
    m = steps + 1
    grid = spark.range(m * m).select((F.col("id") / m).cast("int").alias("i"),
                                     (F.col("id") % m).cast("int").alias("j"))
    grid = grid.select("i", "j",
                       (F.lit(lo[cols[0]]) + F.col("i") * F.lit((hi[cols[0]] - lo[cols[0]]) / steps)).alias(cols[0]),
                       (F.lit(lo[cols[1]]) + F.col("j") * F.lit((hi[cols[1]] - lo[cols[1]]) / steps)).alias(cols[1]))
    pred = trees.predict_codes(grid, cols, [tree], ["i", "j", *cols])
    return pred.select("i", "j", *cols, decode(F.col("predicted_code"), classes).cast("int").alias("predicted"))


def cover_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best single threshold of every predictor by Gini decrease and information gain."""
    train = plots.split_plots(spark, data_dir).where(F.col("part") == "train")
    classes = sorted(r[0] for r in train.select("cover_type").distinct().collect())
    return trees.best_splits(train, "cover_type", PREDICTORS, classes)


# ---------------------------------------------------------------- forest

def forest(spark, data_dir, n_trees: int = 200, weights: dict[int, float] | None = None):
    """The split plots, their classes and the forest fitted to the training part.

    ``weights`` says how much plots of each cover type count.
    """
    split, classes = coded(plots.split_plots(spark, data_dir))
    train = split.where(F.col("part") == "train")
    by_code = {i: weights[c] for i, c in enumerate(classes)} if weights else None
    return split, classes, trees.fit_forest(train, PREDICTORS, "code", "plot_id", n_trees=n_trees, seed=SEED, class_weights=by_code)


def _test_predictions(split, classes, f):
    test = split.where(F.col("part") == "test")
    pred = trees.predict_codes(test, PREDICTORS, f.trees, ["plot_id", "cover_type"])
    return pred.withColumn("predicted", decode(F.col("predicted_code"), classes))


def cover_forest_holdout(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Per-class test error of the 200-tree forest; saves the forest and test predictions."""
    split, classes, f = forest(spark, data_dir)
    pred = _test_predictions(split, classes, f)
    if write:
        path = output_dir(spark, "cover_forest")
        trees.save_trees(spark, f.trees, path + "/model")
        pred = write_table(pred.select("plot_id", "cover_type", "predicted"), path + "/test_predictions")
    return metrics.class_error(pred, "cover_type", "predicted")


def cover_forest_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class test error of a forest in which every cover type has an equal say."""
    weights = plots.cover_class_weights(spark, data_dir).select("cover_type", "weight").persist()
    split, classes, f = forest(spark, data_dir, weights={r["cover_type"]: r["weight"] for r in weights.collect()})
    errors = metrics.class_error(_test_predictions(split, classes, f), "cover_type", "predicted")
    return errors.join(weights.withColumnRenamed("cover_type", "actual"), "actual").select("actual", "weight", "n", "errors", "class_error")


def cover_forest_oob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag class error: each training plot voted on by the trees that did not see it."""
    split, classes, f = forest(spark, data_dir)
    train = split.where(F.col("part") == "train").select("plot_id", "cover_type", *PREDICTORS)
    n_trees = len(f.trees)
    out_of_bag = (train.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
                  .where(trees.bootstrap_weight(F.col("tree"), "plot_id", f.replicate_seed) == 0))
    bc = spark.sparkContext.broadcast(f.trees)

    def run(batches):
        ts = bc.value
        for pdf in batches:
            x = pdf[PREDICTORS].to_numpy(dtype=float)
            tid = pdf["tree"].to_numpy()
            code = np.zeros(len(pdf), dtype=np.int32)
            for t in np.unique(tid):
                m = tid == t
                leaf = ts[t].descend(x[m])
                code[m] = np.argmax(ts[t].counts[leaf], axis=1)
            yield pd.DataFrame({"plot_id": pdf["plot_id"], "cover_type": pdf["cover_type"], "code": code})

    votes = out_of_bag.mapInPandas(run, "plot_id long, cover_type int, code int") \
        .groupBy("plot_id", "cover_type", "code").agg(F.count(F.lit(1)).alias("v"))
    best = votes.groupBy("plot_id", "cover_type").agg(
        F.min_by("code", F.struct(-F.col("v"), F.col("code"))).alias("code"))
    pred = best.withColumn("predicted", decode(F.col("code"), classes))
    return metrics.class_error(pred, "cover_type", "predicted")


def cover_importance(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Predictors ranked by their share of the forest's mean Gini decrease; the top ten are selected."""
    _, _, f = forest(spark, data_dir)
    total = f.importance.sum() or 1.0
    order = sorted(range(len(PREDICTORS)), key=lambda j: (-f.importance[j], PREDICTORS[j]))
    rows = [(PREDICTORS[j], float(f.importance[j] / total), r + 1, r < top) for r, j in enumerate(order)]
    return local_frame(spark, rows, "feature string, importance double, rank int, selected boolean")


def cover_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy lost when one measure is permuted across test plots."""
    split, classes, f = forest(spark, data_dir)
    test = split.where(F.col("part") == "test").select("plot_id", "cover_type", *PREDICTORS).persist()
    by_id = sampling.rank_by_value(test.select("plot_id"), "plot_id", rank_col="pos")
    long = test.select("plot_id", *MEASURES).unpivot(["plot_id"], MEASURES, "feature", "value")
    keyed = sampling.rank_parts(long, row_key(SEED, F.col("feature"), F.col("plot_id")), "plot_id",
                                cuts=[], by=["feature"], rank_all=True).select(
        "feature", F.col("rank").alias("pos"), F.col("value").alias("permuted"))
    moved = by_id.join(keyed, "pos").select("plot_id", "feature", "permuted")
    copies = test.join(moved, "plot_id")
    for m in MEASURES:
        copies = copies.withColumn(m, F.when(F.col("feature") == m, F.col("permuted")).otherwise(F.col(m)))
    pred = trees.predict_codes(copies, PREDICTORS, f.trees, ["plot_id", "cover_type", "feature"])
    pred = pred.withColumn("ok", (decode(F.col("predicted_code"), classes) == F.col("cover_type")).cast("int"))
    perm = pred.groupBy("feature").agg(F.avg("ok").alias("permuted_accuracy"))
    base = _test_predictions(split, classes, f).agg(
        F.avg((F.col("predicted") == F.col("cover_type")).cast("int")).alias("b")).first()["b"]
    out = perm.select("feature", F.lit(base).alias("base_accuracy"), "permuted_accuracy",
                      (F.lit(base) - F.col("permuted_accuracy")).alias("drop"))
    return out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("drop"), F.asc("feature"))).cast("int"))


def cover_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and R squared of a 100-tree regression forest predicting elevation."""
    split = plots.split_plots(spark, data_dir)
    cols = [c for c in PREDICTORS if c != "elevation"]
    forest = trees.fit_regression_forest(split.where(F.col("part") == "train"), cols, "elevation", "plot_id")
    test = trees.predict_means(split.where(F.col("part") == "test"), cols, forest, ["elevation"])
    res = F.col("elevation") - F.col("prediction")
    return test.agg(F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(res * res)).alias("rmse"),
                    (F.lit(1.0) - F.sum(res * res) / (F.var_pop("elevation") * F.count(F.lit(1)))).alias("r2"))


# ---------------------------------------------------------------- distance-based classifiers


def cover_k_nearest(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five nearest training plots of every test plot (z-scored measures)."""
    data = scaled_split(spark, data_dir)
    return k_nearest(data.where(F.col("part") == "test"), data.where(F.col("part") == "train"),
                     "plot_id", "features", k).select("test_id", "train_id", "rank", "distance")


def cover_knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Confusion matrix of majority vote among the five nearest training plots."""
    data = scaled_split(spark, data_dir)
    nb = k_nearest(data.where(F.col("part") == "test"), data.where(F.col("part") == "train"),
                   "plot_id", "features", k, extra_ref=["cover_type"])
    pred = vote(nb, "test_id", "cover_type").withColumnRenamed("test_id", "plot_id")
    test = data.where(F.col("part") == "test").select("plot_id", "cover_type").join(pred, "plot_id")
    levels = sorted(r[0] for r in data.select("cover_type").distinct().collect())
    return metrics.confusion_matrix(test, "cover_type", "predicted", levels=levels)


def cover_knn_cross_validate(spark: SparkSession, data_dir: str, ks=(1, 5, 15, 30), folds: int = 5) -> DataFrame:
    """Five-fold cross-validated error of k-nearest-neighbour voting for each k."""
    data = scaled_split(spark, data_dir)
    train = sampling.rank_parts(data.where(F.col("part") == "train"), plots.plot_key(), "plot_id",
                                cuts=[], rank_all=True).withColumn("fold", sampling.fold_of_rank(F.col("rank"), folds))
    nb = k_nearest(train, train, "plot_id", "features", max(ks), extra_ref=["cover_type"],
                   exclude_same_fold="fold")
    pred = vote(nb, "test_id", "cover_type", list(ks))
    truth = train.select(F.col("plot_id").alias("test_id"), F.col("cover_type").alias("actual"))
    err = pred.join(truth, "test_id").groupBy("k").agg(
        F.avg((F.col("predicted") != F.col("actual")).cast("double")).alias("error"))
    w = Window.orderBy("error", "k")
    return err.withColumn("chosen", F.row_number().over(w) == 1).select(F.col("k").cast("int"), "error", "chosen")


def cover_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of the nearest training class centre for every test plot."""
    data = scaled_split(spark, data_dir)
    cent = data.where(F.col("part") == "train").groupBy("cover_type").agg(
        *[F.avg(m).alias(m) for m in MEASURES]).collect()
    cent = sorted(cent, key=lambda r: r["cover_type"])
    structs = []
    for r in cent:
        d = sum((F.col(m) - F.lit(float(r[m]))) ** 2 for m in MEASURES)
        structs.append(F.struct(d.alias("d"), F.lit(r["cover_type"]).alias("c")))
    best = F.least(*structs) if len(structs) > 1 else structs[0]
    return data.where(F.col("part") == "test").select(
        "plot_id", F.col("cover_type").alias("actual"), best["c"].alias("predicted"),
        F.sqrt(best["d"]).alias("distance"))


def cover_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on z-scored measures: predicted type and its log score."""
    data = scaled_split(spark, data_dir)
    train = data.where(F.col("part") == "train")
    n = train.count()
    stats = train.groupBy("cover_type").agg(F.count(F.lit(1)).alias("n"),
                                            *[F.avg(m).alias(f"m_{m}") for m in MEASURES],
                                            *[F.var_pop(m).alias(f"v_{m}") for m in MEASURES]).collect()
    best = None
    for r in sorted(stats, key=lambda r: r["cover_type"]):
        score = F.lit(math.log(r["n"] / n))
        for m in MEASURES:
            v = max(r[f"v_{m}"] or 0.0, 0.0)
            v = v if v > 0 else 1e-9
            score = score - F.lit(0.5 * math.log(2 * math.pi * v)) - (F.col(m) - F.lit(r[f"m_{m}"])) ** 2 / F.lit(2 * v)
        s = F.struct(score.alias("s"), F.lit(-r["cover_type"]).alias("neg"))
        best = s if best is None else F.greatest(best, s)
    return data.where(F.col("part") == "test").select(
        "plot_id", F.col("cover_type").alias("actual"), (-best["neg"]).alias("predicted"),
        best["s"].alias("score"))


def cover_svm_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test confusion matrix of one-against-one linear SVMs (cost 1) over cover types."""
    data = scaled_split(spark, data_dir)
    models = svm.fit_one_vs_one(data.where(F.col("part") == "train"), MEASURES, "cover_type", 1.0)
    test = data.where(F.col("part") == "test").withColumn("predicted", svm.one_vs_one_predict(models))
    levels = sorted(r[0] for r in data.select("cover_type").distinct().collect())
    return metrics.confusion_matrix(test, "cover_type", "predicted", levels=levels)


# ---------------------------------------------------------------- categorical tests and rules


def cover_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of cover type against wilderness area and soil type."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import ChiSquareTest
    rec = plots.recode(plots.clean_plots(plots.read_plots(spark, data_dir)))
    rows = []
    for col in ["wilderness_area", "soil_type"]:
        sub = rec.where(F.col(col).isNotNull()).select(
            array_to_vector(F.array(F.col(col).cast("double"))).alias("f"),
            F.col("cover_type").cast("double").alias("y")).persist()
        n = sub.count()
        if n == 0:
            rows.append((col, 0, None, None, None))
            continue
        r = ChiSquareTest.test(sub, "f", "y", flatten=True).first()
        rows.append((col, n, float(r["statistic"]), int(r["degreesOfFreedom"]), float(r["pValue"])))
        sub.unpersist()
    return local_frame(spark, rows, "feature string, n long, statistic double, df long, p_value double")


def cover_association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                            min_confidence: float = 0.5) -> DataFrame:
    """Rules ``soil=<n>`` or ``wilderness=<n>`` to ``cover=<t>`` with support, confidence, lift."""
    rec = plots.recode(plots.clean_plots(plots.read_plots(spark, data_dir))) \
        .where(F.col("soil_type").isNotNull() & F.col("wilderness_area").isNotNull())
    items = rec.select("cover_type", F.explode(F.array(
        F.concat(F.lit("soil="), F.col("soil_type").cast("string")),
        F.concat(F.lit("wilderness="), F.col("wilderness_area").cast("string")))).alias("antecedent"))
    both = items.groupBy("antecedent", "cover_type").agg(F.count(F.lit(1)).alias("nb"))
    w_item = Window.partitionBy("antecedent")
    n = rec.count()
    share = rec.groupBy("cover_type").agg((F.count(F.lit(1)) / F.lit(n)).alias("share"))
    out = (both.withColumn("ni", F.sum("nb").over(w_item)).join(F.broadcast(share), "cover_type")
           .select("antecedent", F.concat(F.lit("cover="), F.col("cover_type").cast("string")).alias("consequent"),
                   (F.col("nb") / F.lit(n)).alias("support"), (F.col("nb") / F.col("ni")).alias("confidence"),
                   "share"))
    return out.where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)) \
        .select("antecedent", "consequent", "support", "confidence",
                (F.col("confidence") / F.col("share")).alias("lift"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ZS = f"""(SELECT s.plot_id, s.cover_type, s.part, {', '.join(
    f'(s.{m} - t.m_{m}) / t.s_{m} AS {m}' for m in MEASURES)}
  FROM {plots.SPLIT_PLOTS_SQL} s CROSS JOIN (SELECT {', '.join(
    f'avg({m}) AS m_{m}, stddev_samp({m}) AS s_{m}' for m in MEASURES)}
  FROM {plots.SPLIT_PLOTS_SQL} q WHERE part = 'train') t)"""

_D2 = " + ".join(f"(a.{m} - b.{m}) * (a.{m} - b.{m})" for m in MEASURES)

COVER_K_NEAREST_SQL = f"""WITH z AS {_ZS},
p AS (SELECT a.plot_id AS test_id, b.plot_id AS train_id, sqrt({_D2}) AS distance,
  row_number() OVER (PARTITION BY a.plot_id ORDER BY {_D2}, b.plot_id) AS rank
  FROM z a JOIN z b ON a.part = 'test' AND b.part = 'train')
SELECT test_id, train_id, CAST(rank AS INTEGER) AS rank, distance FROM p WHERE rank <= 5"""

COVER_KNN_CLASSIFY_SQL = f"""WITH z AS {_ZS},
p AS (SELECT a.plot_id AS test_id, a.cover_type AS actual, b.cover_type AS label,
  row_number() OVER (PARTITION BY a.plot_id ORDER BY {_D2}, b.plot_id) AS rank
  FROM z a JOIN z b ON a.part = 'test' AND b.part = 'train'),
v AS (SELECT test_id, actual, label, count(*) AS c FROM p WHERE rank <= 5 GROUP BY ALL),
pr AS (SELECT test_id, actual, arg_min(label, (-c, label)) AS predicted FROM v GROUP BY test_id, actual),
lv AS (SELECT DISTINCT cover_type AS l FROM z)
SELECT a.l AS actual, b.l AS predicted, count(pr.test_id) AS n
FROM lv a CROSS JOIN lv b LEFT JOIN pr ON pr.actual = a.l AND pr.predicted = b.l GROUP BY a.l, b.l"""

COVER_NEAREST_CENTROID_SQL = f"""WITH z AS {_ZS},
c AS (SELECT cover_type, {', '.join(f'avg({m}) AS {m}' for m in MEASURES)} FROM z WHERE part = 'train' GROUP BY cover_type),
p AS (SELECT a.plot_id, a.cover_type AS actual, b.cover_type AS ct, {_D2} AS d2 FROM z a CROSS JOIN c b WHERE a.part = 'test')
SELECT plot_id, actual, arg_min(ct, (d2, ct)) AS predicted, sqrt(min(d2)) AS distance FROM p GROUP BY plot_id, actual"""

COVER_NAIVE_BAYES_SQL = f"""WITH z AS {_ZS},
n AS (SELECT count(*) AS n FROM z WHERE part = 'train'),
c AS (SELECT cover_type, count(*) AS nc, {', '.join(
    f'avg({m}) AS m_{m}, CASE WHEN var_pop({m}) > 0 THEN var_pop({m}) ELSE 1e-9 END AS v_{m}' for m in MEASURES)}
  FROM z WHERE part = 'train' GROUP BY cover_type),
s AS (SELECT a.plot_id, a.cover_type AS actual, c.cover_type AS ct, ln(c.nc / n.n) {''.join(
    f" - 0.5 * ln(2 * pi() * v_{m}) - (a.{m} - m_{m}) * (a.{m} - m_{m}) / (2 * v_{m})" for m in MEASURES)} AS score
  FROM z a CROSS JOIN c CROSS JOIN n WHERE a.part = 'test')
SELECT plot_id, actual, arg_max(ct, (score, -ct)) AS predicted, max(score) AS score FROM s GROUP BY plot_id, actual"""

_BS_LONG = f"""(UNPIVOT (SELECT cover_type, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in PREDICTORS)}
  FROM {plots.SPLIT_PLOTS_SQL} s WHERE part = 'train') ON {', '.join(PREDICTORS)} INTO NAME feature VALUE value)"""

COVER_ASSOCIATION_RULES_SQL = f"""WITH r AS (SELECT * FROM ({plots.COVER_CLEAN_SQL}) c
  WHERE soil_type IS NOT NULL AND wilderness_area IS NOT NULL),
i AS (SELECT cover_type, 'soil=' || soil_type AS item FROM r UNION ALL
      SELECT cover_type, 'wilderness=' || wilderness_area FROM r),
n AS (SELECT count(*) AS n FROM r),
b AS (SELECT item, cover_type, count(*) AS nb FROM i GROUP BY ALL),
it AS (SELECT item, count(*) AS ni FROM i GROUP BY item),
sh AS (SELECT cover_type, count(*) / (SELECT n FROM n) AS share FROM r GROUP BY cover_type)
SELECT b.item AS antecedent, 'cover=' || b.cover_type AS consequent, nb / n AS support,
  nb / ni AS confidence, (nb / ni) / share AS lift
FROM b JOIN it USING (item) JOIN sh USING (cover_type) CROSS JOIN n
WHERE nb / n >= 0.01 AND nb / ni >= 0.5"""
