"""Mix sources to target weights by entropy balancing.

Each document gets a rate, how often it is taken, as close to 1 as the sources' token targets
allow. Closeness is the relative entropy of rates between 0 and a cap, so the best rates are
logistic: their odds are tilted exponentially by the document's size times one multiplier per
source. The multipliers solve a convex dual problem, found by Newton steps that only sum over
sizes. Rates are then rounded into whole copies.

Everything runs in DataFrame operations. Documents are summed up by source and size first, so
a step's cost doesn't grow with the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.llm.tables import WORD, read_table, written

#: Steps of the rounding scale: a source's words are met to one part in as many, or one document.
ROUNDING_STEPS = 65_536


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, a number that stands for the text, and size in words; a null text has none."""
    return docs.select("doc_id", "source", F.xxhash64("text").alias("text_no"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, cap: float, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words to take from each source: all words together, shared out by weight.

    Sources in code point order, null last, weigh ``weights`` over and over. No target exceeds
    ``cap`` times its source's size; what is cut off goes to the others by weight.

    Sources are ordered by how soon they reach the cap. One reaches it if it can't hold its
    share of what the ones before it leave.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = total.withColumn("source_no", F.row_number().over(named) - 1)
    numbered = numbered.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int")))
    everything = Window.partitionBy()
    soonest = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    most = cap * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    shared = numbered.withColumns({"left": left, "waiting": waiting}).withColumn("full", most * F.col("waiting") <= F.col("weight") * F.col("left"))
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), most).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return shared.withColumn("target", F.when(F.col("full"), most).otherwise(rest * F.col("weight") / open_weight)).select(
        "source", "source_no", "source_size", "target", "full")


def rate(tilt: Column, cap: float) -> Column:
    """Rate between 0 and ``cap``; without tilt it is 1."""
    return cap / (1 + (cap - 1) * F.exp(-tilt))


def solve_tilts(sizes: DataFrame, targets: DataFrame, cap: float, tolerance: float = 1e-6) -> DataFrame:
    """The multiplier of each source that meets its target, by Newton steps on the dual.

    A step that leaves the interval known to hold the solution is replaced by its middle, so
    the steps end for every source. Columns: source_no, tilt, unit.
    """
    bins = written(sizes.groupBy("source_no", "size").agg(F.count("*").alias("docs")).where("size > 0"), "size-bins")
    unit = bins.groupBy("source_no").agg((F.sum(F.col("docs") * F.col("size") * F.col("size")) / F.sum(F.col("docs") * F.col("size"))).alias("unit"))
    state = written(targets.where("not full and target > 0").select("source_no", "target").join(unit, "source_no").withColumns(
        {"tilt": F.lit(0.0), "low": F.lit(float("-inf")), "high": F.lit(float("inf")), "error": F.lit(1.0)}), "tilts")
    while not state.where(F.col("error") > tolerance).isEmpty():
        relative = F.col("size") / F.col("unit")
        one = rate(F.col("tilt") * relative, cap)
        sums = bins.join(state, "source_no").groupBy("source_no").agg(
            F.sum(F.col("docs") * F.col("size") * one).alias("taken"),
            F.sum(F.col("docs") * F.col("size") * relative * one * (1 - one / cap)).alias("slope"))
        over = F.col("taken") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - (F.col("taken") - F.col("target")) / F.col("slope")
        # An end that isn't known yet is moved outwards by doubling.
        middle = (F.when(F.col("high") == float("inf"), F.greatest(2 * F.col("low"), F.lit(1.0)))
                  .when(F.col("low") == float("-inf"), F.least(2 * F.col("high"), F.lit(-1.0)))
                  .otherwise((F.col("low") + F.col("high")) / 2))
        error = F.abs(F.col("taken") / F.col("target") - 1)
        near = (step > F.col("low")) & (step < F.col("high")) & (F.abs(step) <= F.greatest(4 * F.abs(F.col("tilt")), F.lit(4.0)))
        state = written(state.join(sums, "source_no").withColumns({"low": low, "high": high}).withColumn(
            "next", F.when(error <= tolerance, F.col("tilt")).when(near, step).otherwise(middle)).select(
            "source_no", "target", "unit", F.col("next").alias("tilt"), "low", "high",
            F.when(F.col("high") - F.col("low") <= 1e-12 * F.abs(F.col("high")), 0.0).otherwise(error).alias("error")), "tilts")
    return state.select("source_no", "tilt", "unit")


def round_rates(rated: DataFrame) -> DataFrame:
    """Whole copies whose words add up to each source's target.

    Every document gets the whole part of its rate. The rest of the target goes, one copy each,
    to the documents whose number drawn from doc_id and text is smallest next to the fraction of
    their rate, up to the place where the words meet the target best.
    """
    whole = F.floor("rate")
    part = F.col("rate") - whole
    draw = (F.xxhash64("doc_id", "text_no") % 1_000_003 + 1_000_003) % 1_000_003 / 1_000_003.0
    queue = F.when((part > 0) & (F.col("size") > 0), F.floor(ROUNDING_STEPS * draw / (draw + part)).cast("int"))
    queued = rated.withColumns({"whole": whole, "place": queue})
    held = queued.groupBy("source_no").agg(F.sum(F.col("whole") * F.col("size")).alias("held"))
    steps = queued.where("place is not null").groupBy("source_no", "target", "place").agg(F.sum("size").alias("words"))
    up_to = F.sum("words").over(Window.partitionBy("source_no").orderBy("place"))
    ends = (steps.withColumn("up_to", up_to).join(held, "source_no")
            .where(F.col("held") + F.col("up_to") - F.col("words") / 2 <= F.col("target"))
            .groupBy("source_no").agg(F.max("place").alias("end")))
    return queued.join(ends, "source_no", "left").withColumn(
        "copies", F.col("whole") + F.when(F.col("place") <= F.col("end"), 1).otherwise(0)).drop("whole", "place", "end")


def close_gaps(mixed: DataFrame, cap: float) -> DataFrame:
    """Add or drop one copy of one document per source if that brings its words nearer the target."""
    gaps = mixed.groupBy("source_no", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).select(
        "source_no", (F.col("target") - F.col("taken")).alias("gap"))
    change = F.when(F.col("gap") > 0, 1).otherwise(-1)
    possible = (F.col("size") > 0) & F.when(F.col("gap") > 0, F.col("copies") + 1 <= cap).otherwise(F.col("copies") >= 1)
    best = (mixed.join(gaps, "source_no").withColumn("missed", F.abs(F.abs("gap") - F.col("size")))
            .where(possible & (F.col("missed") < F.abs("gap")))
            .groupBy("source_no").agg(F.min(F.struct("missed", "doc_id", "text_no", change.alias("change"))).alias("best"))
            .select("source_no", F.col("best.doc_id").alias("changed_id"), F.col("best.text_no").alias("changed_text"), F.col("best.change").alias("change")))
    changed = F.col("doc_id").eqNullSafe(F.col("changed_id")) & (F.col("text_no") == F.col("changed_text"))
    return mixed.join(best, "source_no", "left").withColumn(
        "copies", F.col("copies") + F.when(changed, F.col("change")).otherwise(0)).drop("changed_id", "changed_text", "change")


def mixed_texts(docs: DataFrame, cap: int, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The columns of ``mix_documents`` up to ``copies``, and ``text_no``."""
    sizes = written(document_sizes(docs), "document-sizes")
    targets = written(source_targets(sizes, float(cap), weights), "source-targets")
    sizes = sizes.join(targets.withColumnRenamed("source", "_source"), sizes["source"].eqNullSafe(F.col("_source"))).drop("_source")
    tilts = solve_tilts(sizes, targets, float(cap))
    rates = (F.when(F.col("size") == 0, 1.0).when(F.col("full"), float(cap))
             .otherwise(rate(F.col("tilt") * F.col("size") / F.col("unit"), float(cap))))
    rated = sizes.join(tilts, "source_no", "left").withColumn("rate", F.coalesce(rates, F.lit(0.0))).drop("tilt", "unit", "full")
    return close_gaps(written(round_rates(rated), "rounded-rates"), float(cap))


def mix_documents(docs: DataFrame, cap: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How many copies of each document bring every source to its share of the words.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored. Texts without
    words are taken once and count nothing. Rows that repeat a doc_id and its text are treated alike. No
    document is taken more than ``cap`` times. Results depend on the rows alone, not on their
    order or partitions. An empty table gives no rows.

    Columns: doc_id, source, size, source_size, target, rate, copies, taken.
    """
    mixed = mixed_texts(docs, cap, weights)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "rate", F.col("copies").cast("int").alias("copies"),
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def repeated_by_mix(docs: DataFrame, cap: int = 3) -> DataFrame:
    """``docs`` with each row as many times as the mix takes it, all columns as they were."""
    # Rows that agree in all three are taken equally often.
    copies = (mixed_texts(docs, cap).groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_no").alias("_text_no"))
              .agg(F.min("copies").cast("int").alias("_copies")).where("_copies > 0"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]) & docs["source"].eqNullSafe(copies["_source"])
                      & (F.xxhash64(docs["text"]) == copies["_text_no"]))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies"))))
            .select([docs[c] for c in docs.columns]))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents`` by source."""
    return mix_documents(read_table(spark, data_dir, "documents"))
