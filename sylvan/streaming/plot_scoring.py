"""Forest plots get a cover type as they arrive, from a tree that was fitted and saved before.

Two streams run one after the other. The first gives each new plot its type and appends it to a
table of predictions; state keeps the ids of plots that have theirs, and the file sink commits
each micro-batch once, so a plot that arrives again, or a restart, changes nothing. The
second keeps running counts of right and wrong answers over that table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import trees
from sylvan.operators.prepare import all_present
from sylvan.plans import plot_models, plots
from sylvan.session import scratch_dir
from sylvan.streaming.sighting_totals import KeyedTable, start, table_stream

PREDICTIONS = "plot_id long, actual int, predicted int"
ANSWER = ["actual", "predicted"]


def save_tree(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the pruned Gini tree on the training plots of ``data_dir`` and save all that scoring needs."""
    split, classes, tree = plot_models.gini_tree(spark, data_dir)
    split.where("part = 'train'").select("plot_id").write.mode("overwrite").parquet(f"{path}/training")
    spark.createDataFrame(list(enumerate(classes)), "code int, cover_type int").write.mode("overwrite").parquet(f"{path}/classes")
    # Written last, so a folder with a tree is complete. Without one, nothing has been scored yet.
    trees.save_trees(spark, [tree], f"{path}/tree")


def has_tree(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.schema(trees.TREE_NODES).parquet(f"{path}/tree").isEmpty()
    except AnalysisException:
        return False


def scored(stream: DataFrame, path: str) -> DataFrame:
    """Each complete plot outside the saved training part once, with the saved tree's type."""
    spark = stream.sparkSession
    classes = [r["cover_type"] for r in spark.read.parquet(f"{path}/classes").orderBy("code").collect()]
    training = spark.read.parquet(f"{path}/training")
    fresh = stream.where(all_present(plots.REQUIRED)).join(training, "plot_id", "left_anti").dropDuplicates(["plot_id"])
    found = trees.predict_codes(fresh, plots.PREDICTORS, trees.load_trees(spark, f"{path}/tree"), ["plot_id", "cover_type"])
    return found.select("plot_id", F.col("cover_type").cast("int").alias("actual"),
                        plot_models.decode(F.col("predicted_code"), classes).cast("int").alias("predicted"))


def running_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Number of plots per true and predicted cover type so far."""
    return KeyedTable(f"{checkpoint}/counts", ANSWER, [*ANSWER, "n"]).read(spark)


def stream_plot_scoring(spark: SparkSession, data_dir: str, checkpoint: str | None = None, glob: str | None = None,
                        max_files_per_trigger: int | None = None, training_dir: str | None = None) -> DataFrame:
    """Stream ``cover_plots`` and return the type of every plot outside the training part.

    With a stable ``checkpoint`` a later call goes on where the last one stopped, with the tree
    saved there, and only reads new files. ``training_dir`` is where the tree learns, if not from the
    same folder.
    """
    root = checkpoint or scratch_dir(spark, "plot-scoring")
    if not has_tree(spark, root):
        save_tree(spark, training_dir or data_dir, root)
    plots_in = table_stream(spark, data_dir, "cover_plots", glob, max_files_per_trigger)
    (scored(plots_in, root).writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/scoring")
     .trigger(availableNow=True).start(f"{root}/predictions").awaitTermination())
    answers = spark.readStream.schema(PREDICTIONS).parquet(f"{root}/predictions").groupBy(*ANSWER).agg(F.count("*").alias("n"))
    start(answers, KeyedTable(f"{root}/counts", ANSWER, answers.columns), f"{root}/counting").awaitTermination()
    return spark.read.schema(PREDICTIONS).parquet(f"{root}/predictions")
