"""Near copies by MinHash bands, odd sketches and full shingle sets.

A document is the set of its runs of five words. Documents with equal sets are one node.
MinHash samples are cut into bands, and nodes that agree in a band are candidates. The same
samples are folded into a parity bitmap: each sample flips one bit, so samples that two
documents share cancel out, and the number of ones in the XOR of their bitmaps tells how
similar they are. Candidates that may reach the limit are confirmed on their full sets.

Large groups never turn into all their pairs. First each node is compared with the most
central node of its bands, which links most of a group. After that only nodes that are still
apart are compared: block by block inside large clusters, pair by pair elsewhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.tables import read_table, rows_with_ids, sent_if_small, written
from sylvan.llm.words import WordNumbers, each_bytes, mixed, remembered, window_numbers

WIDTH = 5
#: Documents at 75 % similarity agree in one of 40 bands of 5 but for 2 in 100,000 cases.
BANDS, ROWS = 40, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: A share of shared shingles that the sketch must reach before full sets are read. Five
#: standard errors of the estimate lie between it and the limit of 75 %.
SKETCH_LIMIT = 0.55
FACTORS = (np.random.default_rng(11).integers(0, 2 ** 31, (SAMPLES, 1)) * 2 + 1).astype(np.uint32)
SHIFTS = np.random.default_rng(12).integers(0, 2 ** 32, (SAMPLES, 1)).astype(np.uint32)
#: Nodes around one hub from which on they are compared in blocks, and nodes in a block.
LARGE_CLUSTER, BLOCK = 50, 500


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted numbers of the distinct runs of five words; a shorter text is one run."""
    numbers = remembered("word numbers", WordNumbers).of((text or b"").lower().split())
    return np.unique(window_numbers(numbers, min(WIDTH, len(numbers)))) if len(numbers) else numbers


def minima(shingles: np.ndarray, block: int = 2048) -> np.ndarray:
    """The smallest value of the shingles under each of the sampling functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    found = np.full(SAMPLES, 2 ** 32 - 1, np.uint32)
    for at in range(0, len(short), block):
        np.minimum(found, (short[None, at:at + block] * FACTORS + SHIFTS).min(axis=1), out=found)
    return found


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One number per document and band, equal for equal samples of the same band."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(samples), BANDS)).copy()
    for column in range(ROWS):
        keys = mixed(keys ^ (samples.reshape(-1, BANDS, ROWS)[:, :, column].astype(np.uint64) << np.uint64(16)))
    return keys.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples as eight 64-bit numbers per document."""
    places = mixed(samples.astype(np.uint64) | np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)) % np.uint64(SKETCH_BITS)
    flat = places.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(flat.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(samples), -1)


def sketch_differs_at_most() -> int:
    """Ones in the XOR of two sketches at ``SKETCH_LIMIT``: n/2 (1 - exp(-4k(1 - J)/n))."""
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - SKETCH_LIMIT) / SKETCH_BITS)))


def may_be_similar(left: str, right: str, percent: int) -> Column:
    """True where sizes and sketches of two documents leave room for the limit."""
    ones = sum((F.bit_count(F.col(f"{left}.sketch")[i].bitwiseXOR(F.col(f"{right}.sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    a, b = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (ones <= sketch_differs_at_most())


def shingle_marks(docs: DataFrame) -> DataFrame:
    """Per row: size of the shingle set, two numbers that identify it, band keys and sketch."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, samples = [], [], []
            for text in each_bytes(batch, "text"):
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                keys.append((int(shingles.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mixed(shingles), initial=np.uint64(0)))))
                samples.append(minima(shingles))
            samples = np.array(samples, np.uint32).reshape(-1, SAMPLES)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                     for x in (band_keys(samples), odd_sketches(samples))]
            identity = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(identity[:, 0]), pa.array(identity[:, 1]), *lists],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        mark, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>")


def with_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the ``text`` of the document ``node``; other texts are left out first."""
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    return texts.join(sent_if_small(wanted.select("node")), "node", "left_semi").join(wanted, "node")


def confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (hub, node) whose full shingle sets share ``percent`` of their union."""
    if pairs.isEmpty():
        return pairs
    wanted = written(pairs.select("hub", "node").union(pairs.select("hub", "hub")).distinct(), "wanted-texts")
    texts = written(with_texts(docs, wanted), "candidate-texts")
    first = texts.where("hub = node").select("hub", F.col("text").alias("hub_text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, shingle_set(None)
        for batch in batches:
            similar = []
            for hub_text, text in zip(each_bytes(batch, "hub_text"), each_bytes(batch, "text")):
                if hub_text != last:
                    last, own = hub_text, shingle_set(hub_text)
                other = shingle_set(text)
                common = len(np.intersect1d(own, other, assume_unique=True))
                similar.append(100 * common >= percent * (len(own) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column("hub"), batch.column("node")], names=["hub", "node"]).filter(pa.array(similar, pa.bool_()))

    both = texts.where("hub != node").join(first, "hub").select("hub", "hub_text", "node", "text")
    return both.mapInArrow(compare, "hub long, node long").distinct()


def links_between(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join the groups of ``rows``: no more than it takes to hold them together.

    Rows are (node, label, open, text); open rows are compared with the others, on full sets.
    """
    others, opened = rows[~rows.open], rows[rows.open]
    sets = [shingle_set(t.encode()) for t in others.text]
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.argsort(flat := np.concatenate([np.empty(0, np.uint64), *sets]), kind="stable")
    flat, owner = flat[order], np.repeat(np.arange(len(sets)), sizes)[order]
    labels, nodes, top, found = others.label.to_numpy(), others.node.to_numpy(), {}, []

    def group(label: int) -> int:
        while label in top:
            label = top[label]
        return label

    for node, label, text in zip(opened.node, opened.label, opened.text):
        own = shingle_set(text.encode())
        first, last = np.searchsorted(flat, own), np.searchsorted(flat, own, "right")
        held = last - first
        places = np.repeat(first - np.r_[0, np.cumsum(held)[:-1]], held) + np.arange(held.sum())
        common = np.bincount(owner[places], minlength=len(sets))
        for i in np.flatnonzero(100 * common >= percent * (len(own) + sizes - common)):
            a, b = group(label), group(labels[i])
            if a != b:
                top[a] = b
                found.append((node, nodes[i]))
    return pd.DataFrame(found, columns=["hub", "node"], dtype="int64")


def links_in_clusters(docs: DataFrame, clustered: DataFrame, percent: int) -> DataFrame:
    """Links between groups of a large cluster, from rows (cluster, size, node, label).

    Nodes outside a cluster's largest group are compared with all of its nodes. Both sides are
    cut into blocks, so a task holds two blocks of texts however large the cluster is.
    """
    groups = clustered.where(F.col("size") >= LARGE_CLUSTER).groupBy("cluster", "label").count().groupBy("cluster").agg(
        F.sum("count").alias("nodes"), F.max(F.struct("count", "label")).alias("main"))
    groups = written(groups.where(F.col("main.count") < F.col("nodes")).select(
        "cluster", F.col("main.label").alias("main"), F.ceil(F.col("nodes") / BLOCK).alias("blocks"),
        F.ceil((F.col("nodes") - F.col("main.count")) / BLOCK).alias("open_blocks")), "open-clusters")
    if groups.isEmpty():
        return docs.sparkSession.createDataFrame([], "hub long, node long")
    texts = written(with_texts(docs, clustered.join(groups, "cluster")), "cluster-texts")

    def dealt(rows: DataFrame, is_open: bool, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        own_block = F.pmod(F.xxhash64("node"), F.col(own)).alias(names[0])
        return rows.select("cluster", "node", "label", F.lit(is_open).alias("open"), "text", own_block,
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(names[1]))

    sides = dealt(texts.where("label != main"), True, "open_blocks", "blocks", ("i", "j")).unionByName(
        dealt(texts, False, "blocks", "open_blocks", ("j", "i")))
    return sides.groupBy("cluster", "i", "j").applyInPandas(lambda rows: links_between(rows, percent), "hub long, node long")


def are_stars(links: DataFrame) -> bool:
    """True if every node is either the ``low`` end of its links or the ``high`` end of one."""
    ends = links.select(F.explode(F.array(F.struct(F.col("low").alias("node"), F.lit(0).alias("above")),
                                          F.struct(F.col("high").alias("node"), F.lit(1).alias("above")))).alias("end"))
    roles = ends.groupBy("end.node").agg(F.sum("end.above").alias("above"), F.count("*").alias("links"))
    return roles.where((F.col("above") > 0) & (F.col("links") > 1)).isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node, label.

    Links are drawn to ever smaller nodes until every group is a star around its smallest.
    """
    links = written(links.select(F.least("hub", "node").alias("low"), F.greatest("hub", "node").alias("high")).distinct(), "links")
    while not are_stars(links):
        both = links.union(links.select("high", "low"))
        least = both.groupBy("low").agg(F.min("high").alias("m")).select("low", F.least("low", "m").alias("m"))
        larger = written(both.where("high > low").join(least, "low").select(F.col("m").alias("top"), "low", "high"), "larger")
        least = larger.groupBy("high").agg(F.min("top").alias("m"))
        drawn = larger.join(least, "high").select("m", F.explode(F.array("top", "high")).alias("high"))
        links = written(drawn.where("m < high").select(F.col("m").alias("low"), "high").distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("label"))


def hub_labels(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """``clusters`` with ``label``: the last hub that each node reaches by way of its hubs.

    A node has one hub at most, and hubs never form a ring. So every step can double the
    distance: the label of a node's label becomes its own.
    """
    found = written(clusters.join(links, "node", "left").withColumn("label", F.coalesce("hub", "node")).drop("hub"), "labels")
    moved = True
    while moved:
        above = found.where("label != node").select(F.col("node").alias("label"), F.col("label").alias("above")).distinct()
        found = written(found.join(above, "label", "left").select(
            "node", "cluster", "size", F.coalesce("above", "label").alias("label"), F.col("above").isNotNull().alias("moved")), "labels")
        moved = not found.where("moved").isEmpty()
        found = found.drop("moved")
    return found


def merged(labelled: DataFrame, links: DataFrame) -> DataFrame:
    """``labelled`` with one label for all groups that ``links`` join; only labels are linked anew."""
    if links.isEmpty():
        return labelled
    labels = labelled.select("node", "label").distinct()
    ends = links.join(labels.withColumnRenamed("label", "a"), "node").select("hub", "a").join(
        labels.select(F.col("node").alias("hub"), F.col("label").alias("b")), "hub")
    joined = connected(ends.where("a != b").select(F.col("a").alias("hub"), F.col("b").alias("node")))
    joined = joined.select(F.col("node").alias("label"), F.col("label").alias("joined"))
    return written(labelled.join(joined, "label", "left").withColumn("label", F.coalesce("joined", "label")).drop("joined"), "labels")


def near_copy_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by near copies: doc_id, n_shingles, component_id, kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are compared with
    A-Z in lower case. Texts without words are linked with nothing. ``component_id`` is the
    smallest doc_id of the group, whose document is kept. Rows that repeat a doc_id count as
    one document. Rows without a doc_id can join a group but not lead one; alone, they stay.
    An empty table gives no rows.
    """
    marks = written(shingle_marks(docs), "shingle-marks")
    sets = marks.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    sets = written(sets, "shingle-sets")
    nodes = marks.join(sets, (marks["doc_id"] == sets["node"]) & (marks["set_a"] == sets["set_a"]) & (marks["set_b"] == sets["set_b"]))
    nodes = written(nodes.select("node", "n_shingles", "sketch", "bands"), "shingle-nodes")
    facts = nodes.select("node", "n_shingles", "sketch")

    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("last"), F.count("*").alias("size"))
    members = written(members.join(shared.where("low < last").select("band", "size"), "band"), "band-members")

    # The original of many copies agrees with them in more places than they do with each other.
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = members.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("hub"))
    other = F.when(F.col("hub.node") != F.col("node"), F.struct("count", "hub"))
    around = written(members.join(hubs, "band").groupBy("node", "hub").count().groupBy("node").agg(
        F.max(other).alias("best"), F.max("hub").alias("top")).select(
        "node", F.col("best.hub.node").alias("hub"), F.col("top.node").alias("cluster")), "hubs-around")
    pairs = (around.where("hub is not null").join(facts.alias("h"), "node").select("hub", F.struct("node", "n_shingles", "sketch").alias("h"))
             .join(facts.select(F.col("node").alias("hub"), F.struct("n_shingles", "sketch").alias("l")), "hub")
             .where(may_be_similar("l", "h", percent)).select("hub", F.col("h.node").alias("node")))
    links = confirmed(docs, written(pairs, "hub-pairs"), percent)

    sizes = around.groupBy("cluster").agg(F.count("*").alias("size"))
    labelled = hub_labels(around.select("node", "cluster").join(sizes, "cluster"), links)
    labelled = merged(labelled, written(links_in_clusters(docs, labelled, percent), "cluster-links"))

    grouped = members.select("band", "node").join(labelled, "node")
    split = grouped.groupBy("band").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b").select("band")
    apart = written(grouped.join(split, "band").join(facts, "node"), "members-apart")
    same_cluster = (F.col("l.size") >= LARGE_CLUSTER) & (F.col("l.cluster") == F.col("h.cluster"))
    cross = (apart.alias("l").join(apart.alias("h"), (F.col("l.band") == F.col("h.band")) & (F.col("l.node") < F.col("h.node"))
                                   & (F.col("l.label") != F.col("h.label")) & ~same_cluster & may_be_similar("l", "h", percent))
             .select(F.col("l.node").alias("hub"), F.col("h.node").alias("node")).distinct())
    labelled = merged(labelled, written(confirmed(docs, written(cross, "cross-pairs"), percent), "cross-links"))

    smallest = labelled.groupBy("label").agg(F.min("node").alias("smallest"))
    groups = labelled.join(smallest, "label").select("node", "smallest").distinct()
    labels = sets.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("smallest", "node").alias("label"))
    return marks.join(labels, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` that tells its documents apart, and the given one as ``_given_id``.

    Rows are one document if both their ids and their texts are equal. The new ids follow the
    order of the given ones, with null last.
    """
    marked = docs.withColumns({"_given_id": F.col("doc_id"), "_sha": F.sha2(F.coalesce("text", F.lit("")), 256)})
    numbers = marked.select(F.col("_given_id").alias("_id"), F.col("_sha").alias("_text")).distinct()
    numbers = written(numbers.orderBy(F.col("_id").asc_nulls_last(), "_text").withColumn("_number", F.monotonically_increasing_id()), "document-numbers")
    numbered = marked.join(numbers, F.col("_given_id").eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("_text")))
    return written(numbered.withColumn("doc_id", F.col("_number")).drop("_id", "_text", "_sha", "_number"), "numbered-documents")


def without_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns as they were.

    Different texts are different documents, also where they share a doc_id or have none.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    own = docs if shared.isEmpty() else with_own_ids(docs)
    groups = written(near_copy_groups(own, percent), "near-copy-groups")
    left = rows_with_ids(own, groups.where("not kept"), "left_anti")
    return left if own is docs else left.withColumn("doc_id", F.col("_given_id")).select(docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every row of ``documents``."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
