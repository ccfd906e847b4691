"""Spatial thinning: keep points so that no two of a group lie closer than a distance.

Points are taken in a given order, and a point stays if no earlier one that stays is too
close. Cells are small enough that any two points of one cell are too close, so each round
only looks at the first open point of each cell. It stays if no earlier open point lies
near it; then it removes the points around it. Every point meets the few candidates of the
cells around its own, never all points near it, so a crowded place costs no more per point.
Points and candidates meet by blocks of cells, so a candidate is sent to a few blocks only.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.session import scratch_dir

EARTH_KM = 6371.0
#: Cells along each side of a block.
BLOCK_CELLS = 4


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance on a sphere between two points given in degrees."""
    lon_a, lat_a, lon_b, lat_b = (F.radians(c) for c in (lon_a, lat_a, lon_b, lat_b))
    half = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
            + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_dir(df.sparkSession, "thinning")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def thin(points: DataFrame, by: str, order: list[str], distance_km: float, max_latitude: float) -> DataFrame:
    """The rows of ``points`` that stay; ``order`` must name each row uniquely within its group.

    ``points`` needs ``lon`` and ``lat`` in degrees, without nulls, no further than
    ``max_latitude`` (below 90) from the equator; the area may not cross the 180th meridian.
    """
    if distance_km <= 0:
        return points
    angle = distance_km / EARTH_KM
    side = 0.999 * angle / math.sqrt(2)
    north = math.ceil(angle / side)
    east = math.ceil(2 * math.asin(min(1.0, math.sin(angle / 2) / math.cos(math.radians(max_latitude)))) / side)
    columns = [*order, *[c for c in points.columns if c not in (by, *order)]]
    cell, block = [by, "_lat_cell", "_lon_cell"], [by, "_lat_block", "_lon_block"]
    key, first_key = F.struct(*order), F.struct(*[F.col(f"_first.{c}").alias(c) for c in order])

    def block_of(of: Column) -> Column:
        return F.floor(of / BLOCK_CELLS)

    def reaching(candidates: DataFrame) -> DataFrame:
        """Each candidate once for every block it may reach."""
        for axis, far in (("lat", north), ("lon", east)):
            at = F.col(f"_{axis}_cell")
            candidates = candidates.withColumn(f"_{axis}_block", F.explode(F.sequence(block_of(at - far), block_of(at + far))))
        return candidates.select(*block, "_first")

    # The difference in latitude is quick to find and tells most pairs apart.
    close = ((F.abs(F.col("lat") - F.col("_first.lat")) < 1.001 * math.degrees(angle))
             & (great_circle_km(F.col("lon"), F.col("lat"), F.col("_first.lon"), F.col("_first.lat")) < distance_km))

    def meeting(candidates: DataFrame, condition: Column, how: str) -> DataFrame:
        """The open points joined with the candidates that may reach them."""
        found = reaching(candidates).withColumnsRenamed({c: f"{c}_of" for c in block})
        return rest.join(found, reduce(Column.__and__, [F.col(c) == F.col(f"{c}_of") for c in block]) & condition, how)

    rest = points.withColumns({"_lat_cell": F.floor(F.radians("lat") / side), "_lon_cell": F.floor(F.radians("lon") / side)})
    rest = _stored(rest.withColumns({"_lat_block": block_of(F.col("_lat_cell")), "_lon_block": block_of(F.col("_lon_cell"))}))
    kept = []
    while rest.take(1):
        first = rest.groupBy(*cell).agg(F.min(F.struct(*columns)).alias("_first"))
        rivals = meeting(first, close & (key < first_key), "inner").select(by, first_key.alias("_key")).distinct()
        stay = _stored(first.withColumn("_key", first_key).join(rivals, [by, "_key"], "left_anti").drop("_key"))
        kept.append(stay.select(by, "_first.*").select(points.columns))
        rest = _stored(meeting(stay, close, "left_anti"))
    return reduce(DataFrame.unionByName, kept) if kept else points.limit(0)
