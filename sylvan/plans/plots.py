"""Forest plots: cleaning, reproducible splits, class balance and profiles.

Clean plots are one row per ``plot_id`` (repeats are exact copies) with no null in the
measures, indicators and cover type. The split ranks clean plots by the MD5 of
``'101:<plot_id>'`` and puts the first ``min(12000, floor(N / 2))`` in training. The
training part therefore has a fixed upper size, which is what lets model jobs
broadcast training features.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.keys import row_key
from sylvan.operators import linear, profile, sampling
from sylvan.operators.prepare import all_present, collapse_one_hot, dedupe
from sylvan.session import output_dir
from sylvan.sources import read_table, write_table
from sylvan.sources.schemas import MEASURES, SOILS, WILDERNESS

log = logging.getLogger(__name__)

SEED = 101
MAX_TRAIN = 12000
PREDICTORS = MEASURES + WILDERNESS + SOILS
REQUIRED = PREDICTORS + ["cover_type"]


def plot_key(seed: int = SEED):
    return row_key(seed, F.col("plot_id"))


def read_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cover_plots")


def clean_plots(raw: DataFrame) -> DataFrame:
    """Deduplicated plots with every predictor and the label present."""
    return dedupe(raw, "plot_id").where(all_present(REQUIRED))


def recode(clean: DataFrame) -> DataFrame:
    """Measures plus one category column for each indicator block."""
    return clean.select("plot_id", *MEASURES,
                        collapse_one_hot(WILDERNESS).alias("wilderness_area"),
                        collapse_one_hot(SOILS).alias("soil_type"), "cover_type")


def n_train_of(n: int) -> int:
    return min(MAX_TRAIN, n // 2)


def with_split(clean: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``part`` ('train' / 'test') to clean plots, with exactly n_train training rows."""
    ranked = sampling.rank_parts(clean, plot_key(seed), "plot_id",
                                 cuts=lambda g, total: [n_train_of(total)])
    return ranked.withColumn("part", F.when(F.col("part_index") == 0, "train")
                             .otherwise("test")).drop("part_index", "rank")


def split_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean plots with their part, persisted because most model jobs read it twice."""
    return with_split(clean_plots(read_plots(spark, data_dir))).persist()


# ---------------------------------------------------------------- jobs


def cover_clean(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Clean plots with the wilderness and soil blocks recoded as categories.

    Logs how many rows were repeats and how many were incomplete, and writes the clean
    table (replacing it on rerun) under the session's output folder.
    """
    raw = read_plots(spark, data_dir)
    counts = raw.agg(F.count(F.lit(1)).alias("rows"),
                     F.countDistinct("plot_id").alias("plots")).first()
    distinct = dedupe(raw, "plot_id")
    out = recode(distinct.where(all_present(REQUIRED)))
    if not write:
        return out
    written = write_table(out, output_dir(spark, "cover_clean"))
    kept = written.count()
    log.info("cover_clean: read %d, repeated %d, incomplete %d, kept %d", counts["rows"],
             counts["rows"] - counts["plots"], counts["plots"] - kept, kept)
    return written


def cover_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or test part of every clean plot."""
    return with_split(clean_plots(read_plots(spark, data_dir))).select("plot_id", "part")


def cover_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, validation and test parts in shares 0.6, 0.2, 0.2 by key order."""
    clean = clean_plots(read_plots(spark, data_dir))

    def cuts(_, n):
        return [sampling.round_half_up(0.6 * n), sampling.round_half_up(0.8 * n)]

    ranked = sampling.rank_parts(clean, plot_key(), "plot_id", cuts=cuts)
    labels = F.array(F.lit("train"), F.lit("validation"), F.lit("test"))
    return ranked.select("plot_id", F.element_at(labels, F.col("part_index") + 1).alias("part"))


def cover_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each cover type among clean plots."""
    clean = clean_plots(read_plots(spark, data_dir))
    counts = clean.groupBy("cover_type").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    return counts.select("cover_type", "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def cover_class_weights(spark: SparkSession, data_dir: str, priors: dict | None = None) -> DataFrame:
    """Weights ``prior * N / n`` that bring every cover type to its prior share."""
    clean = clean_plots(read_plots(spark, data_dir))
    return sampling.class_weights(clean, "cover_type", priors) \
        .select("cover_type", F.col("n").cast("long"), "prior", "weight")


def elevation_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each other measure and category of a plot goes with its elevation, with standard errors."""
    factors = ["wilderness_area", "soil_type", "cover_type"]
    rows = recode(clean_plots(read_plots(spark, data_dir))).where(all_present(factors))
    return linear.fit_linear(rows, "elevation", [m for m in MEASURES if m != "elevation"], factors)


def cover_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cover type cut to the size of the rarest, keeping the smallest keys."""
    clean = clean_plots(read_plots(spark, data_dir)).select("plot_id", "cover_type")
    return sampling.undersample(clean, plot_key(), "plot_id", "cover_type") \
        .select("plot_id", "cover_type")


def cover_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cover type repeated up to the size of the largest."""
    clean = clean_plots(read_plots(spark, data_dir)).select("plot_id", "cover_type")
    return sampling.oversample(clean, plot_key(), "plot_id", "cover_type") \
        .select("plot_id", "cover_type", F.col("copy").cast("int"))


def cover_bootstrap_weights(spark: SparkSession, data_dir: str, replicates: int = 10) -> DataFrame:
    """Poisson(1) draw counts of each training plot in each of ten replicates."""
    train = split_plots(spark, data_dir).where(F.col("part") == "train")
    return sampling.bootstrap_weights(train, "plot_id", replicates, SEED)


def cover_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, missing, mean, sd, min and max of every column of deduplicated plots."""
    distinct = dedupe(read_plots(spark, data_dir), "plot_id")
    stats = profile.column_stats(distinct, REQUIRED)
    return stats.select("feature", F.col("n").cast("long"), F.col("n_missing").cast("long"),
                        "mean", "sd", "min", "max")


def cover_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of each measure per cover type."""
    clean = clean_plots(read_plots(spark, data_dir))
    long = profile.long_form(clean, ["cover_type"], MEASURES)
    out = profile.boxplot_stats(long, ["cover_type", "feature"])
    return out.select("cover_type", "feature", F.col("n").cast("long"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "n_outliers")


def cover_drop_low_variance(spark: SparkSession, data_dir: str, cutoff: float = 0.001) -> DataFrame:
    """Training variance of each of the 54 predictors and whether it stays."""
    train = split_plots(spark, data_dir).where(F.col("part") == "train")
    return profile.variance_screen(train, PREDICTORS, cutoff)


def cover_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean for each missing measure of a deduplicated plot."""
    distinct = dedupe(read_plots(spark, data_dir), "plot_id")
    train = with_split(distinct.where(all_present(REQUIRED))).where(F.col("part") == "train")
    means = train.agg(*[F.avg(m).alias(m) for m in MEASURES]).first()
    gaps = profile.long_form(distinct.where(~all_present(MEASURES)), ["plot_id"], MEASURES)
    fill = spark.createDataFrame([(m, float(means[m]) if means[m] is not None else None)
                                  for m in MEASURES], "feature string, filled double")
    return gaps.where(F.col("value").isNull()).join(F.broadcast(fill), "feature") \
        .select("plot_id", "feature", "filled")


def cover_flag_extrapolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test plots with measures outside the training range."""
    plots = split_plots(spark, data_dir)
    bounds = profile.range_bounds(plots.where(F.col("part") == "train"), MEASURES)
    return profile.flag_outside(plots.where(F.col("part") == "test"), bounds, "plot_id")


def cover_group_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each raw measure per cover type over training plots."""
    train = split_plots(spark, data_dir).where(F.col("part") == "train")
    agg = train.groupBy("cover_type").agg(F.count(F.lit(1)).alias("size"),
                                          *[F.avg(m).alias(m) for m in MEASURES])
    structs = [F.struct(F.lit(m).alias("feature"), F.col(m).alias("centre")) for m in MEASURES]
    return agg.select("cover_type", F.inline(F.array(*structs)), F.col("size").cast("long"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED)

CLEAN_PLOTS_SQL = f"(SELECT DISTINCT * FROM cover_plots WHERE {_NOT_NULL})"

SPLIT_PLOTS_SQL = f"""(SELECT c.*, CASE WHEN row_number() OVER (ORDER BY md5('101:' || plot_id), plot_id)
      <= least(12000, (count(*) OVER ()) // 2) THEN 'train' ELSE 'test' END AS part
   FROM {CLEAN_PLOTS_SQL} c)"""


def _position(cols):
    terms = " + ".join(f"coalesce({c}, 0)" for c in cols)
    cases = " ".join(f"WHEN {c} = 1 THEN {i + 1}" for i, c in enumerate(cols))
    return f"CASE WHEN {terms} = 1 THEN CASE {cases} END END"


COVER_CLEAN_SQL = f"""SELECT plot_id, {', '.join(MEASURES)},
  CAST({_position(WILDERNESS)} AS INTEGER) AS wilderness_area,
  CAST({_position(SOILS)} AS INTEGER) AS soil_type, cover_type
FROM {CLEAN_PLOTS_SQL} t"""

COVER_SPLIT_SQL = f"SELECT plot_id, part FROM {SPLIT_PLOTS_SQL} s"

COVER_THREE_WAY_SPLIT_SQL = f"""SELECT plot_id,
  CASE WHEN rk <= floor(0.6 * n + 0.5) THEN 'train'
       WHEN rk <= floor(0.8 * n + 0.5) THEN 'validation' ELSE 'test' END AS part
FROM (SELECT plot_id, row_number() OVER (ORDER BY md5('101:' || plot_id), plot_id) AS rk,
             count(*) OVER () AS n FROM {CLEAN_PLOTS_SQL} c) r"""

COVER_CLASS_BALANCE_SQL = f"""SELECT cover_type, count(*) AS n,
  count(*) / sum(count(*)) OVER () AS share FROM {CLEAN_PLOTS_SQL} c GROUP BY cover_type"""

COVER_CLASS_WEIGHTS_SQL = f"""SELECT cover_type, n, 1.0 / count(*) OVER () AS prior,
  (1.0 / count(*) OVER ()) * sum(n) OVER () / n AS weight
FROM (SELECT cover_type, count(*) AS n FROM {CLEAN_PLOTS_SQL} c GROUP BY cover_type) t"""

COVER_UNDERSAMPLE_SQL = f"""WITH c AS (SELECT plot_id, cover_type FROM {CLEAN_PLOTS_SQL} c0),
m AS (SELECT min(n) AS m FROM (SELECT count(*) AS n FROM c GROUP BY cover_type) z)
SELECT plot_id, cover_type FROM (
  SELECT plot_id, cover_type,
    row_number() OVER (PARTITION BY cover_type ORDER BY md5('101:' || plot_id), plot_id) AS rk
  FROM c) t WHERE rk <= (SELECT m FROM m)"""

COVER_OVERSAMPLE_SQL = f"""WITH c AS (SELECT plot_id, cover_type FROM {CLEAN_PLOTS_SQL} c0),
cnt AS (SELECT cover_type, count(*) AS n FROM c GROUP BY cover_type),
big AS (SELECT max(n) AS m FROM cnt),
r AS (SELECT c.plot_id, c.cover_type,
        row_number() OVER (PARTITION BY c.cover_type ORDER BY md5('101:' || c.plot_id), c.plot_id) AS rk,
        cnt.n, big.m FROM c JOIN cnt USING (cover_type) CROSS JOIN big)
SELECT plot_id, cover_type, CAST(g.copy AS INTEGER) AS copy
FROM r, LATERAL (SELECT unnest(range(1, CAST(m // n + CASE WHEN rk <= m - (m // n) * n THEN 1 ELSE 0 END AS BIGINT) + 1)) AS copy) g"""

COVER_BOOTSTRAP_WEIGHTS_SQL = f"""WITH t AS (SELECT plot_id FROM {SPLIT_PLOTS_SQL} s WHERE part = 'train'),
rep AS (SELECT CAST(r AS INTEGER) AS replicate, plot_id,
  CAST(('0x' || substr(md5('101:' || r || ':' || plot_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS u
  FROM t CROSS JOIN range(0, 10) AS g(r))
SELECT replicate, plot_id, CAST(CASE {{poisson_cases}} END AS INTEGER) AS weight FROM rep"""


def _poisson_cases():
    from sylvan.functions.keys import poisson_cdf_table
    cdf = poisson_cdf_table(1.0)
    return " ".join(f"WHEN u < {v!r} THEN {c}" for c, v in enumerate(cdf)) + f" ELSE {len(cdf)}"


COVER_BOOTSTRAP_WEIGHTS_SQL = COVER_BOOTSTRAP_WEIGHTS_SQL.replace("{poisson_cases}", _poisson_cases())

_DISTINCT_PLOTS_SQL = "(SELECT DISTINCT * FROM cover_plots)"

COVER_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, count({c}) AS n, count(*) - count({c}) AS n_missing,
  avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS sd, min({c})::DOUBLE AS min,
  max({c})::DOUBLE AS max FROM {_DISTINCT_PLOTS_SQL} d""" for c in REQUIRED)

COVER_BOXPLOT_STATS_SQL = f"""WITH l AS (
  UNPIVOT (SELECT cover_type, {', '.join(MEASURES)} FROM {CLEAN_PLOTS_SQL} c)
  ON {', '.join(MEASURES)} INTO NAME feature VALUE value),
q AS (SELECT cover_type, feature, count(*) AS n,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3 FROM l GROUP BY ALL),
w AS (SELECT q.cover_type, q.feature,
        min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM l JOIN q USING (cover_type, feature) GROUP BY ALL)
SELECT q.cover_type, q.feature, q.n, q1, median, q3, lower_whisker, upper_whisker,
  (SELECT count(*) FROM l WHERE l.cover_type = q.cover_type AND l.feature = q.feature
     AND (l.value < w.lower_whisker OR l.value > w.upper_whisker)) AS n_outliers
FROM q JOIN w USING (cover_type, feature)"""

COVER_DROP_LOW_VARIANCE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, var_samp({c}::DOUBLE) AS variance,
  coalesce(var_samp({c}::DOUBLE) > 0.001, false) AS keep FROM {SPLIT_PLOTS_SQL} s WHERE part = 'train'"""
    for c in PREDICTORS)

COVER_IMPUTE_SQL = f"""WITH d AS {_DISTINCT_PLOTS_SQL},
t AS (SELECT * FROM {SPLIT_PLOTS_SQL} s WHERE part = 'train'),
m AS (UNPIVOT (SELECT {', '.join(f'avg({c}) AS {c}' for c in MEASURES)} FROM t)
      ON {', '.join(MEASURES)} INTO NAME feature VALUE filled),
g AS ({' UNION ALL '.join(f"SELECT plot_id, '{c}' AS feature FROM d WHERE {c} IS NULL" for c in MEASURES)})
SELECT g.plot_id, g.feature, m.filled FROM g JOIN m USING (feature)"""

COVER_FLAG_EXTRAPOLATION_SQL = f"""WITH s AS {SPLIT_PLOTS_SQL},
b AS (SELECT {', '.join(f'min({c}) AS lo_{c}, max({c}) AS hi_{c}' for c in MEASURES)}
      FROM s WHERE part = 'train')
SELECT plot_id, CAST({' + '.join(f'CASE WHEN {c} < lo_{c} OR {c} > hi_{c} THEN 1 ELSE 0 END' for c in MEASURES)} AS INTEGER) AS n_outside,
  ({' + '.join(f'CASE WHEN {c} < lo_{c} OR {c} > hi_{c} THEN 1 ELSE 0 END' for c in MEASURES)}) > 0 AS outside
FROM s CROSS JOIN b WHERE part = 'test'"""

COVER_GROUP_CENTROIDS_SQL = f"""UNPIVOT (SELECT cover_type, count(*) AS size,
  {', '.join(f'avg({c}) AS {c}' for c in MEASURES)}
  FROM {SPLIT_PLOTS_SQL} s WHERE part = 'train' GROUP BY cover_type)
ON {', '.join(MEASURES)} INTO NAME feature VALUE centre"""
