"""Incremental sighting totals with Structured Streaming.

Raw sighting files are read as a stream (each new file in the landing folder is new
input). Every micro-batch cleans names, drops invalid records and removes repeated
``record_id`` values with streaming ``dropDuplicates``: the state store remembers every
valid record id, so a record arriving twice, in two batches or on both sides of a
restart, counts once. No watermark is used, so no row is ever dropped for being late;
the price is that the id state grows with the number of distinct records. On a
cluster, run it with the RocksDB state store provider so that this state lives on
local disk and in the checkpoint rather than in executor memory.

Totals are a streaming aggregation in update mode: each micro-batch emits only the
keys it changed, carrying their full running totals. ``foreachBatch`` merges those rows
into a keyed table stored as one folder per batch (``batch=<id>``); reading the table
keeps, for every key, the row of the latest batch. A batch that is replayed after a
failure rewrites its own folder with the same rows, so the merge is idempotent, and
the checkpoint (offsets, state) lets a stopped query resume without double counting.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sylvan.functions.grid import SIGHTING_GRID as GRID
from sylvan.functions.text import canonical_name
from sylvan.plans.sightings import VALID_SQL
from sylvan.session import scratch_dir
from sylvan.sources.schemas import SCHEMAS

LATE_SECONDS = 30 * 24 * 3600
BATCH_COL = "batch"
CELL_KEYS = ["species", "row", "col"]
MONTH_KEYS = ["species", "month"]


def read_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None, table: str = "sightings") -> DataFrame:
    """Files of a table arriving in ``source_dir`` (names matching ``glob``) as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def valid_records(stream: DataFrame) -> DataFrame:
    """Valid sightings with canonical species, once per ``record_id`` across all batches."""
    named = stream.drop("remarks").withColumn("species", canonical_name(F.col("species")))
    valid = named.where(F.col("species").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
                        & GRID.inside(F.col("lon"), F.col("lat")))
    return valid.dropDuplicates(["record_id"])


def month_start(ts) -> F.Column:
    """First instant of the UTC calendar month of ``ts``, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    first = F.trunc(day, "month")
    return F.timestamp_seconds(F.unix_date(first).cast("long") * 86400)


def cell_totals(records: DataFrame) -> DataFrame:
    """Running totals per species and grid cell."""
    cells = records.withColumns({"row": GRID.row_of(F.col("lat")), "col": GRID.col_of(F.col("lon"))})
    return cells.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("individuals"), F.lit(0)).cast("long").alias("n_individuals"),
        F.min("observed_at").alias("first_observed"), F.max("observed_at").alias("last_observed"))


def monthly_totals(records: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Running counts per species and UTC month, with the records that arrived late."""
    delay = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("observed_at"))
    late = (delay > F.lit(late_seconds * 1_000_000)).cast("long")
    return records.withColumn("month", month_start(F.col("observed_at"))).groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(late).alias("n_late"))


class KeyedTable:
    """A table keyed by ``keys`` that micro-batches merge rows into.

    Each batch writes only the rows it changed into ``<path>/batch=<id>``; the current
    table keeps the newest row of every key. Writing a batch folder replaces it, so a
    replayed batch leaves the table as it was.
    """

    def __init__(self, path: str, keys: list[str], columns: list[str]):
        self.path = path
        self.keys = list(keys)
        self.columns = list(columns)

    def merge(self, changed: DataFrame, batch_id: int) -> None:
        changed.select(*self.columns).write.mode("overwrite").parquet(f"{self.path}/{BATCH_COL}={int(batch_id)}")

    def read(self, spark: SparkSession) -> DataFrame:
        try:
            stored = spark.read.parquet(self.path)
        except AnalysisException:
            return None  # no batch has written yet
        values = [c for c in self.columns if c not in self.keys]
        newest = stored.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_row"))
        return newest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def start(totals: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Run the totals stream, merging every micro-batch into ``table``."""
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: table.merge(df, batch_id)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def table_stream(spark: SparkSession, data_dir: str, table: str, glob: str | None, max_files: int | None) -> DataFrame:
    """A table as a stream, be it one file or a folder of part files; with ``glob``, the files of
    ``data_dir`` that match it."""
    name = f"{table}.parquet"
    if not glob:
        files = spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{name}").inputFiles()
        if len(files) != 1 or not files[0].endswith(f"/{name}"):
            return read_stream(spark, f"{data_dir}/{name}", "*", max_files, table)
    return read_stream(spark, data_dir, glob or name, max_files, table)


def _records(spark: SparkSession, data_dir: str, glob: str | None, max_files: int | None) -> DataFrame:
    return valid_records(table_stream(spark, data_dir, "sightings", glob, max_files))


def _run(spark: SparkSession, totals: DataFrame, name: str, keys: list[str], checkpoint: str | None,
         table_path: str | None) -> DataFrame:
    root = checkpoint or scratch_dir(spark, name)
    table = KeyedTable(table_path or f"{root}/table", keys, totals.columns)
    query = start(totals, table, f"{root}/checkpoint")
    query.awaitTermination()
    out = table.read(spark)
    if out is None:
        return spark.createDataFrame([], totals.schema)
    return out.select(*totals.columns)


def stream_cell_counts(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                       table_path: str | None = None, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the sighting files of ``data_dir`` and return the running totals per species and cell.

    With a stable ``checkpoint`` (and ``table_path``) a later call resumes where the last
    one stopped and only reads new files; without one every call starts afresh in a new
    folder under the session's checkpoint directory.
    """
    records = _records(spark, data_dir, glob, max_files_per_trigger)
    return _run(spark, cell_totals(records), "stream_cell_counts", CELL_KEYS, checkpoint, table_path)


def stream_monthly_counts(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                          table_path: str | None = None, glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the sighting files of ``data_dir`` and return the counts per species and month,
    with past months updated as late records arrive."""
    records = _records(spark, data_dir, glob, max_files_per_trigger)
    return _run(spark, monthly_totals(records), "stream_monthly_counts", MONTH_KEYS, checkpoint, table_path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_CELL_COUNTS_SQL = f"""SELECT species, "row", col, count(*) AS n_records,
  coalesce(sum(individuals), 0) AS n_individuals, min(observed_at) AS first_observed,
  max(observed_at) AS last_observed
FROM {VALID_SQL} v GROUP BY ALL"""

STREAM_MONTHLY_COUNTS_SQL = f"""SELECT species, date_trunc('month', observed_at) AS month, count(*) AS n_records,
  sum(CASE WHEN epoch_us(loaded_at) - epoch_us(observed_at) > {LATE_SECONDS * 1_000_000} THEN 1 ELSE 0 END) AS n_late
FROM {VALID_SQL} v GROUP BY ALL"""
