"""Species sightings: ingestion, quarantine, species profiles and point maps.

Valid sightings are one row per ``record_id`` (repeats are exact copies) with a
canonical species and coordinates on the 90 x 90 map grid. Grouping by species is
safe under skew (one species may hold a large share of rows): every per-species
report is a partial-then-final aggregation, so the hot species is combined on the
map side before the shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.functions.grid import SIGHTING_GRID as GRID
from sylvan.functions.keys import row_key
from sylvan.functions.text import canonical_name
from sylvan.operators import profile, sampling
from sylvan.operators.hull import hull_areas
from sylvan.operators.prepare import dedupe
from sylvan.operators.thinning import EARTH_KM, thin
from sylvan.session import output_dir
from sylvan.sources import read_table, write_table

log = logging.getLogger(__name__)

SEED = 101
CLEAN_COLUMNS = ["record_id", "species", "lon", "lat", "row", "col", "individuals",
                 "observed_at", "loaded_at", "observer", "source"]


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sightings")


def reject_reason(species, lon, lat):
    """First rule a record breaks, or null for a valid record."""
    return (F.when(species.isNull(), F.lit("missing_species"))
            .when(lon.isNull() | lat.isNull(), F.lit("missing_coordinates"))
            .when(~GRID.inside(lon, lat), F.lit("outside_grid")))


def classify(raw: DataFrame) -> DataFrame:
    """Distinct records with canonical species, grid cell and rejection reason."""
    distinct = dedupe(raw.drop("remarks"), "record_id")
    named = distinct.withColumn("raw_species", F.col("species")) \
        .withColumn("species", canonical_name(F.col("species")))
    return named.withColumns({
        "reason": reject_reason(F.col("species"), F.col("lon"), F.col("lat")),
        "row": GRID.row_of(F.col("lat")),
        "col": GRID.col_of(F.col("lon")),
    })


def valid_sightings(raw: DataFrame) -> DataFrame:
    """One row per valid record, with canonical species and cell."""
    return classify(raw).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_sightings(read_sightings(spark, data_dir))


def top_species(valid: DataFrame) -> str | None:
    """The species with most valid records; ties go to the smallest name."""
    row = (valid.groupBy("species").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("species")).first())
    return row["species"] if row else None


def resolve_species(spark: SparkSession, valid: DataFrame, species: str | None) -> str | None:
    """Canonical form of a requested species, or the top species when none is given."""
    if species is None:
        return top_species(valid)
    return spark.range(1).select(canonical_name(F.lit(species)).alias("s")).first()["s"]


# ---------------------------------------------------------------- jobs


def ingest_sightings(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Clean the raw records into the valid sightings table and a quarantine table.

    Both tables are replaced on rerun, so the job is idempotent. Logs the rows read,
    repeated, rejected and kept.
    """
    raw = read_sightings(spark, data_dir)
    records = classify(raw)
    clean = records.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    if not write:
        return clean
    quarantine = records.where(F.col("reason").isNotNull()).select(
        "record_id", "reason", F.col("raw_species").alias("species"), "lon", "lat")
    written = write_table(clean, output_dir(spark, "sightings_clean"))
    rejected = write_table(quarantine, output_dir(spark, "sightings_quarantine"))
    n_read = raw.count()
    n_kept, n_rej = written.count(), rejected.count()
    log.info("ingest_sightings: read %d, repeated %d, rejected %d, kept %d",
             n_read, n_read - n_kept - n_rej, n_rej, n_kept)
    return written


def sightings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct rejected record with the first rule it breaks."""
    records = classify(read_sightings(spark, data_dir))
    return records.where(F.col("reason").isNotNull()).select(
        "record_id", "reason", F.col("raw_species").alias("species"), "lon", "lat")


def sightings_sample_n(spark: SparkSession, data_dir: str, n: int = 1000,
                       seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, valid)`` records with the smallest seeded keys, with their rank."""
    valid = load_valid(spark, data_dir).select("record_id", "species")
    out = sampling.sample_n(valid, row_key(seed, F.col("record_id")), "record_id", n)
    return out.select("record_id", "species", F.col("rank").cast("long"))


def species_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, observers, cells and observation span of each species."""
    valid = load_valid(spark, data_dir)
    per = valid.groupBy("species").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("observer").alias("n_observers"),
        F.countDistinct("row", "col").alias("n_cells"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"))
    share = F.col("n_records") / F.sum("n_records").over(Window.partitionBy())
    return per.select("species", F.col("n_records").cast("long"),
                      F.col("n_observers").cast("long"), F.col("n_cells").cast("long"),
                      "first_observed", "last_observed", share.alias("share"))


def delay_days():
    micros = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("observed_at"))
    return micros.cast("double") / F.lit(86400e6)


def late_arrivals(spark: SparkSession, data_dir: str, late_days: float = 30.0) -> DataFrame:
    """How late records arrive, per source: share over 30 days, largest and median delay.

    The median is the lower median, selected exactly by ``order_statistics`` so a
    dominant source is never gathered into one task.
    """
    distinct = dedupe(read_sightings(spark, data_dir).select(
        "record_id", "source", "observed_at", "loaded_at"), "record_id")
    d = distinct.withColumn("delay", delay_days())
    per = d.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.when(F.col("delay") > late_days, 1).otherwise(0)).alias("n_late"),
        F.max("delay").alias("max_delay_days"))
    med = profile.order_statistics(d, ["source"], "delay", lambda n: [(n + 1) // 2])
    out = per.join(med.select("source", F.col("value").alias("median_delay_days")), "source", "left")
    return out.select("source", F.col("n_records").cast("long"), F.col("n_late").cast("long"),
                      (F.col("n_late") / F.col("n_records")).alias("late_share"),
                      "max_delay_days", "median_delay_days")


def point_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each species' sightings per grid cell."""
    valid = load_valid(spark, data_dir)
    per = valid.groupBy("species", "row", "col").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("species"))
    return per.select("species", "row", "col", GRID.centre_lon(F.col("col")).alias("lon"),
                      GRID.centre_lat(F.col("row")).alias("lat"), F.col("n").cast("long"),
                      share.alias("share"))


def species_range_size(spark: SparkSession, data_dir: str, square_km: float = 2.0) -> DataFrame:
    """Extent of occurrence and area of occupancy of each species, in square kilometres.

    Both are measured on an equal-area plane: the smallest convex polygon around all
    sightings, and the squares of ``square_km`` a side that hold at least one.
    """
    placed = load_valid(spark, data_dir).select(
        "species", (EARTH_KM * F.radians("lon")).alias("x"), (EARTH_KM * F.sin(F.radians("lat"))).alias("y"))
    squares = placed.groupBy("species", F.floor(F.col("x") / square_km).alias("i"),
                             F.floor(F.col("y") / square_km).alias("j")).agg(F.count(F.lit(1)).alias("n"))
    occupied = squares.groupBy("species").agg(F.sum("n").alias("n_records"),
                                              (F.count(F.lit(1)) * square_km ** 2).alias("occupancy_km2"))
    return occupied.join(hull_areas(placed, "species"), "species").select(
        "species", "n_records", F.col("area").alias("extent_km2"), "occupancy_km2")


def species_reporting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visits to a species' range find it, year by year.

    A visit is a cell and a day (UTC) with a sighting of any species; the range is every cell
    where the species was ever seen. Visits are counted per cell and year before they meet
    the ranges, so the join grows with cells, not with sightings.
    """
    day = F.floor(F.unix_micros("observed_at") / F.lit(86400e6)).cast("int")
    found = load_valid(spark, data_dir).select("species", "row", "col", day.alias("day")).distinct()
    year = F.year(F.date_from_unix_date("day")).alias("year")
    visits = found.select("row", "col", "day").distinct().groupBy("row", "col", year).agg(F.count(F.lit(1)).alias("n"))
    made = (found.select("species", "row", "col").distinct().join(visits, ["row", "col"])
            .groupBy("species", "year").agg(F.sum("n").alias("n_visits")))
    detected = found.groupBy("species", year).agg(F.count(F.lit(1)).alias("n_detected"))
    n_detected = F.coalesce("n_detected", F.lit(0)).cast("long")
    return made.join(detected, ["species", "year"], "left").select(
        "species", "year", "n_visits", n_detected.alias("n_detected"), (n_detected / F.col("n_visits")).alias("rate"))


def thin_sightings(spark: SparkSession, data_dir: str, distance_km: float = 10.0, seed: int = SEED) -> DataFrame:
    """Sightings of which no two of a species lie closer than ``distance_km``, chosen in seeded order."""
    keyed = load_valid(spark, data_dir).select(
        "record_id", "species", "lon", "lat", F.unhex(row_key(seed, F.col("record_id"))).alias("key"))
    kept = thin(keyed, "species", ["key", "record_id"], distance_km, max(abs(GRID.ymin), abs(GRID.ymax)))
    return kept.select("record_id", "species", "lon", "lat")


def rasterize_individuals(spark: SparkSession, data_dir: str, species: str | None = None) -> DataFrame:
    """Full grid of one species' record counts and mean group size; empty cells kept."""
    valid = load_valid(spark, data_dir)
    s = resolve_species(spark, valid, species)
    per = (valid.where(F.col("species") == F.lit(s)).groupBy("row", "col")
           .agg(F.count(F.lit(1)).alias("n_records"), F.avg("individuals").alias("mean_individuals")))
    cells = GRID.cells(spark)
    return cells.join(per, ["row", "col"], "left").select(
        "row", "col", "lon", "lat",
        F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"),
        "mean_individuals")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CANON = """CASE WHEN length(trim(regexp_replace(species, '[\\s\\xa0]+', ' ', 'g'))) > 0 THEN
  upper(substr(trim(regexp_replace(species, '[\\s\\xa0]+', ' ', 'g')), 1, 1)) ||
  lower(substr(trim(regexp_replace(species, '[\\s\\xa0]+', ' ', 'g')), 2)) END"""

RECORDS_SQL = f"""(SELECT record_id, species AS raw_species, {_CANON} AS species, lon, lat,
  individuals, observed_at, loaded_at, observer, source,
  CAST(least(89, floor((lon + 85) / 0.5)) AS INTEGER) AS col,
  CAST(least(89, floor((20 - lat) / 0.5)) AS INTEGER) AS "row"
  FROM (SELECT DISTINCT record_id, species, lon, lat, individuals, observed_at, loaded_at,
        observer, source FROM sightings) d)"""

VALID_SQL = f"""(SELECT * FROM {RECORDS_SQL} r WHERE species IS NOT NULL AND lon IS NOT NULL
  AND lat IS NOT NULL AND lon BETWEEN -85 AND -40 AND lat BETWEEN -25 AND 20)"""

INGEST_SIGHTINGS_SQL = f"""SELECT record_id, species, lon, lat, "row", col, individuals,
  observed_at, loaded_at, observer, source FROM {VALID_SQL} v"""

SIGHTINGS_QUARANTINE_SQL = f"""SELECT record_id,
  CASE WHEN species IS NULL THEN 'missing_species'
       WHEN lon IS NULL OR lat IS NULL THEN 'missing_coordinates'
       ELSE 'outside_grid' END AS reason, raw_species AS species, lon, lat
FROM {RECORDS_SQL} r WHERE NOT (species IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
  AND lon BETWEEN -85 AND -40 AND lat BETWEEN -25 AND 20)"""

SIGHTINGS_SAMPLE_N_SQL = f"""SELECT record_id, species, rk AS rank FROM (
  SELECT record_id, species, row_number() OVER (ORDER BY md5('101:' || record_id), record_id) AS rk
  FROM {VALID_SQL} v) t WHERE rk <= 1000"""

SPECIES_SUMMARY_SQL = f"""SELECT species, count(*) AS n_records, count(DISTINCT observer) AS n_observers,
  count(DISTINCT ("row", col)) AS n_cells, min(observed_at) AS first_observed,
  max(observed_at) AS last_observed, count(*) / sum(count(*)) OVER () AS share
FROM {VALID_SQL} v GROUP BY species"""

LATE_ARRIVALS_SQL = """WITH d AS (SELECT DISTINCT record_id, source,
  (epoch_us(loaded_at) - epoch_us(observed_at)) / 86400e6 AS delay FROM sightings),
r AS (SELECT source, delay, row_number() OVER (PARTITION BY source ORDER BY delay) AS rk,
  count(*) OVER (PARTITION BY source) AS n FROM d)
SELECT source, count(*) AS n_records, sum(CASE WHEN delay > 30 THEN 1 ELSE 0 END) AS n_late,
  sum(CASE WHEN delay > 30 THEN 1 ELSE 0 END) / count(*) AS late_share,
  max(delay) AS max_delay_days, min(delay) FILTER (WHERE rk = (n + 1) // 2) AS median_delay_days
FROM r GROUP BY source"""

POINT_DENSITY_MAP_SQL = f"""SELECT species, "row", col, -85 + 0.5 * col + 0.25 AS lon,
  20 - 0.5 * "row" - 0.25 AS lat, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY species) AS share
FROM {VALID_SQL} v GROUP BY species, "row", col"""

TOP_SPECIES_SQL = f"""(SELECT species FROM {VALID_SQL} v GROUP BY species
  ORDER BY count(*) DESC, species LIMIT 1)"""

SPECIES_REPORTING_TREND_SQL = f"""WITH f AS (SELECT DISTINCT species, "row", col,
  CAST(observed_at AS DATE) AS day FROM {VALID_SQL} v),
visits AS (SELECT DISTINCT "row", col, day FROM f),
ranges AS (SELECT DISTINCT species, "row", col FROM f)
SELECT r.species, CAST(year(x.day) AS INTEGER) AS year, count(*) AS n_visits,
  count(f.species) AS n_detected, count(f.species) / count(*) AS rate
FROM ranges r JOIN visits x USING ("row", col)
LEFT JOIN f ON f.species = r.species AND f."row" = x."row" AND f.col = x.col AND f.day = x.day
GROUP BY r.species, year(x.day)"""
RASTERIZE_INDIVIDUALS_SQL = f"""WITH cells AS (SELECT CAST(i // 90 AS INTEGER) AS "row",
  CAST(i % 90 AS INTEGER) AS col FROM range(0, 8100) t(i)),
s AS (SELECT "row", col, count(*) AS n, avg(individuals) AS m FROM {VALID_SQL} v
  WHERE species = {TOP_SPECIES_SQL} GROUP BY ALL)
SELECT c."row", c.col, -85 + 0.5 * c.col + 0.25 AS lon, 20 - 0.5 * c."row" - 0.25 AS lat,
  coalesce(s.n, 0) AS n_records, s.m AS mean_individuals
FROM cells c LEFT JOIN s USING ("row", col)"""
