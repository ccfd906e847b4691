"""Range sizes and thinning of sightings against plain versions."""

from __future__ import annotations

import os

import numpy as np
import pytest

from comparison import data_root
from sylvan.operators.hull import hull, hull_areas, polygon_area
from sylvan.operators.thinning import thin
from sylvan.plans import sightings


def km(a, b):
    (x, y), (u, v) = np.radians(a), np.radians(b)
    return 2 * 6371 * np.arcsin(np.sqrt(np.sin((v - y) / 2) ** 2 + np.cos(y) * np.cos(v) * np.sin((u - x) / 2) ** 2))


def kept_one_by_one(rows, distance):
    """``rows`` are (species, key, lon, lat); each stays unless one that stayed is too close."""
    stay = {}
    for species, key, lon, lat in sorted(rows):
        keys, places = stay.setdefault(species, ([], []))
        if not places or km(np.array(places).T, (lon, lat)).min() >= distance:
            keys.append(key)
            places.append((lon, lat))
    return {(species, key) for species, (keys, _) in stay.items() for key in keys}


@pytest.mark.parametrize("distance", [3.0, 40.0])
def test_thinning_equals_one_by_one(spark, distance):
    draw = np.random.default_rng(5)
    rows = [(s, int(i), float(x), float(y)) for s, n, wide in (("a", 150, 1.0), ("b", 60, 0.2), ("c", 1, 1.0))
            for i, x, y in zip(draw.permutation(n), draw.uniform(-wide, wide, n), 24 + draw.uniform(-wide, wide, n))]
    rows += [("d", i, 10.0, 0.0) for i in range(30)]
    points = spark.createDataFrame(rows, "species string, key long, lon double, lat double")
    got = thin(points, "species", ["key"], distance, 26)
    assert {(r["species"], r["key"]) for r in got.collect()} == kept_one_by_one(rows, distance)


def test_thinning_of_nothing(spark):
    assert thin(spark.createDataFrame([], "species string, key long, lon double, lat double"), "species", ["key"], 5, 20).count() == 0


def test_hull_areas(spark):
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (1.0, 1.0), (2.0, 0.0), (0.0, 0.0)]
    rows = [("square", *p) for p in square] + [("line", float(i), 2.0 * i) for i in range(5)] + [("point", 1.0, 1.0)] * 2
    got = {r["name"]: r["area"] for r in hull_areas(spark.createDataFrame(rows, "name string, x double, y double").repartition(3), "name").collect()}
    assert got == {"square": 16.0, "line": 0.0, "point": 0.0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_range_size_and_thinning_of_sightings(spark, scale):
    folder = os.path.join(data_root(), scale)
    valid = sightings.load_valid(spark, folder).toPandas()
    sizes = {r["species"]: r for r in sightings.species_range_size(spark, folder).collect()}
    thinned = sightings.thin_sightings(spark, folder).toPandas()
    keys = {r["record_id"]: r["key"] for r in sightings.load_valid(spark, folder).selectExpr(
        "record_id", "md5(concat('101:', record_id)) AS key").collect()}
    assert set(sizes) == set(valid["species"])
    for species, own in valid.groupby("species"):
        x, y = 6371 * np.radians(own["lon"]), 6371 * np.sin(np.radians(own["lat"]))
        assert sizes[species]["n_records"] == len(own)
        assert sizes[species]["extent_km2"] == pytest.approx(polygon_area(hull(np.column_stack([x, y]))), rel=1e-9)
        assert sizes[species]["occupancy_km2"] == 4 * len(set(zip(np.floor(x / 2), np.floor(y / 2))))
    rows = [(r.species, (keys[r.record_id], r.record_id), r.lon, r.lat) for r in valid.itertuples()]
    assert {(r.species, (keys[r.record_id], r.record_id)) for r in thinned.itertuples()} == kept_one_by_one(rows, 10)


def test_thinning_reads_points_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    points = spark.range(300).selectExpr("'a' AS species", "id AS key", "id / 100 AS lon", "10D AS lat", "id % 7 AS extra")
    got = thin(points.mapInPandas(count, points.schema), "species", ["key"], 5, 20)
    assert got.columns == points.columns and 0 < len(got.collect()) < 300
    assert read.value == 300
