"""Climate layers on the map grid and the environment at species sightings.

The nine layers are stored long, one row per (layer, row, col). Stacking pivots them
into one row per grid cell; the stacked grid has a fixed size (90 x 90 cells), so it
is the side that gets broadcast when sightings look up their cell.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.functions.grid import SIGHTING_GRID as GRID
from sylvan.functions.keys import row_key
from sylvan.operators import metrics, mixture, profile, sampling
from sylvan.operators.prepare import Scaler, all_present, fit_standardizer, local_frame
from sylvan.plans import sightings as sg
from sylvan.sources import read_table, stack_layers
from sylvan.sources.schemas import CLIMATE_LAYERS

ENV = ["bio1", "bio12"]
SUBSETS = "variables string, n_fit long, n_held_out long, n_cells long, auc double, rank int"


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "climate_cells")


def stacked(spark: SparkSession, data_dir: str, layers: list[str] | None = None) -> DataFrame:
    """One row per grid cell with the chosen layers as columns (null where absent)."""
    layers = layers or CLIMATE_LAYERS
    return stack_layers(spark, read_cells(spark, data_dir), layers, GRID.n_rows, GRID.n_cols)


def sighting_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sightings with bio1, bio12 and biome of their cell.

    The grid side holds at most ``GRID.n_cells`` rows, a bound fixed by the grid, so
    the lookup is a broadcast equi-join on (row, col) with no shuffle of sightings.
    """
    valid = sg.load_valid(spark, data_dir)
    env = stacked(spark, data_dir, ["bio1", "bio12", "biome"])
    return valid.join(F.broadcast(env), ["row", "col"], "left")


def training_rows(spark: SparkSession, data_dir: str, species: str | None = None):
    """Sightings of one species with both bio1 and bio12, and the species name.

    The cleaned sightings are kept, as finding the species and every use of its rows would clean them anew.
    """
    sc = sighting_climate(spark, data_dir).select("record_id", "species", *ENV).persist()
    s = sg.resolve_species(spark, sc, species)
    train = sc.where((F.col("species") == F.lit(s)) & F.col("bio1").isNotNull()
                     & F.col("bio12").isNotNull())
    return train, s


def env_scaler(train: DataFrame) -> Scaler:
    return fit_standardizer(train, ENV)


# ---------------------------------------------------------------- jobs


def stack_climate_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine layers side by side, one row per cell, with cell-centre coordinates."""
    st = stacked(spark, data_dir)
    return st.select("row", "col", GRID.centre_lon(F.col("col")).alias("lon"),
                     GRID.centre_lat(F.col("row")).alias("lat"),
                     F.col("bio1").isNotNull().alias("land"), *CLIMATE_LAYERS)


def climate_layer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing cells and summary statistics of each layer."""
    cells = read_cells(spark, data_dir)
    return cells.groupBy("layer").agg(
        F.count("value").alias("n"),
        (F.count(F.lit(1)) - F.count("value")).alias("n_missing"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def extract_sighting_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate of the cell under each valid sighting."""
    sc = sighting_climate(spark, data_dir)
    complete = F.col("bio1").isNotNull() & F.col("bio12").isNotNull() & F.col("biome").isNotNull()
    return sc.select("record_id", "species", "bio1", "bio12", "biome", complete.alias("complete"))


def sighting_climate_stats(spark: SparkSession, data_dir: str, species: str | None = None) -> DataFrame:
    """Mean and sd of bio1 and bio12 at one species' sightings (the scaling statistics)."""
    train, _ = training_rows(spark, data_dir, species)
    stats = profile.column_stats(train, ENV)
    return stats.select("feature", F.col("n").cast("long"), "mean", "sd", "min", "max")


def standardize_sighting_climate(spark: SparkSession, data_dir: str,
                                 species: str | None = None) -> DataFrame:
    """z-scores of bio1 and bio12 at each training sighting of one species."""
    train, _ = training_rows(spark, data_dir, species)
    train = train.persist()
    sc = env_scaler(train)
    return train.select("record_id", sc.column("bio1").alias("z_bio1"),
                        sc.column("bio12").alias("z_bio12"))


def scaled_cells(spark: SparkSession, data_dir: str, sc: Scaler) -> DataFrame:
    env = stacked(spark, data_dir, ENV)
    z1, z2 = sc.column("bio1"), sc.column("bio12")
    return env.select("row", "col", GRID.centre_lon(F.col("col")).alias("lon"),
                      GRID.centre_lat(F.col("row")).alias("lat"),
                      z1.alias("z_bio1"), z2.alias("z_bio12"))


def scale_cells_by_sightings(spark: SparkSession, data_dir: str,
                             species: str | None = None) -> DataFrame:
    """Every cell's environment scaled with the statistics of one species' sightings."""
    train, _ = training_rows(spark, data_dir, species)
    cells = scaled_cells(spark, data_dir, env_scaler(train))
    return cells.withColumn("complete", F.col("z_bio1").isNotNull() & F.col("z_bio12").isNotNull())


def species_env_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate niche of every species: n, missing, mean, sd and range of bio1 and bio12."""
    sc = sighting_climate(spark, data_dir)
    stats = profile.column_stats(sc, ENV, by=["species"])
    return stats.select("species", "feature", F.col("n").cast("long"),
                        F.col("n_missing").cast("long"), "mean", "sd", "min", "max")


def biome_sighting_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each species' sightings in each habitat class (null biome included)."""
    sc = sighting_climate(spark, data_dir)
    per = sc.groupBy("species", "biome").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("species"))
    return per.select("species", "biome", F.col("n").cast("long"), share.alias("share"))


def sightings_cell_climate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate, records and number of species of every grid cell, for a species-richness map.

    Sightings are counted per cell and species first, so a busy cell is one row per species.
    """
    seen = (sg.load_valid(spark, data_dir).groupBy("row", "col", "species").agg(F.count("*").alias("n"))
            .groupBy("row", "col").agg(F.sum("n").alias("n_records"), F.count("*").alias("n_species")))
    return stacked(spark, data_dir).join(seen, ["row", "col"], "left").select(
        "row", "col", GRID.centre_lon(F.col("col")).alias("lon"), GRID.centre_lat(F.col("row")).alias("lat"),
        *CLIMATE_LAYERS, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_records", "n_species")])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CELLS = """(SELECT CAST(i // 90 AS INTEGER) AS "row", CAST(i % 90 AS INTEGER) AS col
  FROM range(0, 8100) t(i))"""

STACK_SQL = f"""(SELECT c."row", c.col, {', '.join(
    f"max(CASE WHEN layer = '{x}' THEN value END) AS {x}" for x in CLIMATE_LAYERS)}
  FROM {_CELLS} c LEFT JOIN climate_cells k ON k."row" = c."row" AND k.col = c.col
  GROUP BY c."row", c.col)"""

STACK_CLIMATE_LAYERS_SQL = f"""SELECT "row", col, -85 + 0.5 * col + 0.25 AS lon,
  20 - 0.5 * "row" - 0.25 AS lat, bio1 IS NOT NULL AS land, {', '.join(CLIMATE_LAYERS)}
FROM {STACK_SQL} s"""

CLIMATE_LAYER_STATS_SQL = """SELECT layer, count(value) AS n, count(*) - count(value) AS n_missing,
  avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min, max(value) AS max
FROM climate_cells GROUP BY layer"""

SIGHTING_CLIMATE_SQL = f"""(SELECT v.*, s.bio1, s.bio12, s.biome FROM {sg.VALID_SQL} v
  LEFT JOIN {STACK_SQL} s ON s."row" = v."row" AND s.col = v.col)"""

EXTRACT_SIGHTING_CLIMATE_SQL = f"""SELECT record_id, species, bio1, bio12, biome,
  bio1 IS NOT NULL AND bio12 IS NOT NULL AND biome IS NOT NULL AS complete
FROM {SIGHTING_CLIMATE_SQL} x"""

_TOP = f"""(SELECT species FROM {sg.VALID_SQL} v GROUP BY species
  ORDER BY count(*) DESC, species LIMIT 1)"""

TRAIN_SQL = f"""(SELECT * FROM {SIGHTING_CLIMATE_SQL} x WHERE species = {_TOP}
  AND bio1 IS NOT NULL AND bio12 IS NOT NULL)"""

SIGHTING_CLIMATE_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS sd,
  min({c}) AS min, max({c}) AS max FROM {TRAIN_SQL} t""" for c in ENV)

STANDARDIZE_SIGHTING_CLIMATE_SQL = f"""WITH t AS {TRAIN_SQL},
s AS (SELECT avg(bio1) AS m1, stddev_samp(bio1) AS s1, avg(bio12) AS m2, stddev_samp(bio12) AS s2 FROM t)
SELECT record_id, CASE WHEN s1 = 0 THEN 0.0 ELSE (bio1 - m1) / s1 END AS z_bio1,
  CASE WHEN s2 = 0 THEN 0.0 ELSE (bio12 - m2) / s2 END AS z_bio12 FROM t CROSS JOIN s"""

SCALE_CELLS_BY_SIGHTINGS_SQL = f"""WITH t AS {TRAIN_SQL},
s AS (SELECT avg(bio1) AS m1, stddev_samp(bio1) AS s1, avg(bio12) AS m2, stddev_samp(bio12) AS s2 FROM t),
c AS (SELECT "row", col, -85 + 0.5 * col + 0.25 AS lon, 20 - 0.5 * "row" - 0.25 AS lat,
  CASE WHEN s1 = 0 THEN (CASE WHEN bio1 IS NOT NULL THEN 0.0 END) ELSE (bio1 - m1) / s1 END AS z_bio1,
  CASE WHEN s2 = 0 THEN (CASE WHEN bio12 IS NOT NULL THEN 0.0 END) ELSE (bio12 - m2) / s2 END AS z_bio12
  FROM {STACK_SQL} g CROSS JOIN s)
SELECT *, z_bio1 IS NOT NULL AND z_bio12 IS NOT NULL AS complete FROM c"""

SPECIES_ENV_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT species, '{c}' AS feature, count({c}) AS n, count(*) - count({c}) AS n_missing,
  avg({c}) AS mean, stddev_samp({c}) AS sd, min({c}) AS min, max({c}) AS max
FROM {SIGHTING_CLIMATE_SQL} x GROUP BY species""" for c in ENV)

BIOME_SIGHTING_SHARE_SQL = f"""SELECT species, biome, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY species) AS share
FROM {SIGHTING_CLIMATE_SQL} x GROUP BY species, biome"""


# ---------------------------------------------------------------- mixture models of the niche

def niche_mixtures(spark: SparkSession, data_dir: str, species: str | None = None,
                   ks: list[int] | None = None, families: list[str] | None = None):
    """Fit every (k, family) mixture to one species' scaled environment.

    Returns ``(training rows with z_bio1 / z_bio12, scaler, {cid: Mixture})``.
    """
    train, _ = training_rows(spark, data_dir, species)
    sc = env_scaler(train)
    z = train.select("record_id", sc.column("bio1").alias("z_bio1"),
                     sc.column("bio12").alias("z_bio12")).persist()
    return z, sc, mixture.fit_niche(z, "record_id", ["z_bio1", "z_bio12"], ks or list(range(1, 10)), families or mixture.FAMILIES)


def gmm_criteria_sightings(spark: SparkSession, data_dir: str, species: str | None = None) -> DataFrame:
    """Log-likelihood, parameter count, AIC and BIC of each converged (k, family) mixture."""
    _, _, fits = niche_mixtures(spark, data_dir, species)
    return local_frame(spark, mixture.criteria_rows(fits),
                                 "k int, family string, loglik double, n_params long, aic double, bic double")


def gmm_membership_sightings(spark: SparkSession, data_dir: str, species: str | None = None) -> DataFrame:
    """Most probable component and its posterior for each training sighting (best BIC)."""
    z, _, fits = niche_mixtures(spark, data_dir, species)
    best = mixture.best_by_bic(fits)
    m = best.membership(["z_bio1", "z_bio12"])
    return z.select("record_id", m["cluster"].cast("int").alias("cluster"),
                    m["probability"].alias("probability"))


def suitability_variable_choice(spark: SparkSession, data_dir: str, species: str | None = None,
                                layers: tuple[str, ...] = ("bio1", "bio12", "bio15")) -> DataFrame:
    """How well each set of climate layers tells held-out sightings of a species from the grid at large.

    For every non-empty subset of ``layers`` a mixture is fitted to seven tenths of the sightings.
    Its ``auc`` is the chance that the cell of another sighting has a higher density than a random
    cell, null without a fit. The subsets are fitted at the same time.
    """
    valid = sg.load_valid(spark, data_dir).select("record_id", "species", "row", "col").persist()
    own = valid.where(F.col("species") == sg.resolve_species(spark, valid, species))
    cells = stacked(spark, data_dir, list(layers)).where(all_present(list(layers))).persist()
    rows = own.select("record_id", "row", "col").join(F.broadcast(cells), ["row", "col"])
    rows = sampling.rank_parts(rows, row_key(101, F.col("record_id")), "record_id", cuts=lambda g, n: [n * 7 // 10]).persist()
    fitted, held = rows.where("part_index = 0"), rows.where("part_index > 0")
    counts = [fitted.count(), held.count(), cells.count()]
    subsets = [list(s) for n in range(1, len(layers) + 1) for s in combinations(layers, n)]
    if not counts[0]:
        return local_frame(spark, [], SUBSETS)
    scaler = fit_standardizer(fitted, list(layers))

    def judge(columns: list[str]) -> tuple:
        def scaled(df: DataFrame) -> DataFrame:
            return df.select([c for c in df.columns if c == "record_id"] + [scaler.column(c).alias(c) for c in columns])

        best = mixture.best_by_bic(mixture.fit_niche(scaled(fitted), "record_id", columns, list(range(1, 10))))
        if not best:
            return "+".join(columns), *counts, None
        density = best.density(columns).alias("density")
        both = scaled(held).select(density, F.lit(1).alias("seen")).unionByName(scaled(cells).select(density, F.lit(0).alias("seen")))
        return "+".join(columns), *counts, metrics.auc(both, "density", "seen").first()["auc"]

    with ThreadPoolExecutor(len(subsets)) as pool:
        found = sorted(pool.map(judge, subsets), key=lambda r: (-(r[-1] or 0.0), r[0]))
    return local_frame(spark, [(*r, i + 1) for i, r in enumerate(found)], SUBSETS)


def suitability_map(spark: SparkSession, data_dir: str, species: str | None = None,
                    write: bool = True) -> DataFrame:
    """Best-BIC mixture density of one species' niche evaluated at every grid cell.

    Sea and incomplete cells keep a null density. The map is written as a table.
    """
    from sylvan.session import output_dir
    from sylvan.sources import write_table
    _, sc, fits = niche_mixtures(spark, data_dir, species)
    best = mixture.best_by_bic(fits)
    cells = scaled_cells(spark, data_dir, sc)
    dens = F.when(F.col("z_bio1").isNotNull() & F.col("z_bio12").isNotNull(),
                  best.density(["z_bio1", "z_bio12"]))
    out = cells.select("row", "col", "lon", "lat", dens.alias("density"))
    if write:
        out = write_table(out, output_dir(spark, "suitability_map"))
    return out

SIGHTINGS_CELL_CLIMATE_PROFILE_SQL = f"""SELECT s."row", s.col, -85 + 0.5 * s.col + 0.25 AS lon,
  20 - 0.5 * s."row" - 0.25 AS lat, {', '.join(f's.{c}' for c in CLIMATE_LAYERS)},
  count(v.record_id) AS n_records, count(DISTINCT v.species) AS n_species
FROM {STACK_SQL} s LEFT JOIN {sg.VALID_SQL} v ON s."row" = v."row" AND s.col = v.col GROUP BY ALL"""
