"""Areas of convex hulls per group, from hulls of parts.

The hull of all points is the hull of the hulls of any parts, so every task first cuts its
own points down to their corners. A group that holds most rows reaches the last step as a
few corners per task, merged in slices first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 64


def hull(points: np.ndarray) -> np.ndarray:
    """Corners of the smallest convex polygon around ``points`` (rows of x, y), counter-clockwise."""
    points = np.unique(points, axis=0)
    if len(points) < 3:
        return points

    def chain(ordered: list[list[float]]) -> list[list[float]]:
        corners: list[list[float]] = []
        for x, y in ordered:
            while len(corners) > 1:
                (ax, ay), (bx, by) = corners[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                corners.pop()
            corners.append([x, y])
        return corners[:-1]

    ordered = points.tolist()
    return np.array(chain(ordered) + chain(ordered[::-1]))


def polygon_area(corners: np.ndarray) -> float:
    """Area of a polygon given by its corners in order; 0 for fewer than three."""
    if len(corners) < 3:
        return 0.0
    x, y = (corners - corners[0]).T
    return abs(float(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1)))) / 2


def hull_areas(points: DataFrame, by: str) -> DataFrame:
    """``by, area`` of the convex hull of each group's points ``x, y`` (no nulls)."""
    kind = points.schema[by].dataType.simpleString()
    corner_schema = f"`{by}` {kind}, x double, y double"

    def corners_of(group: pd.DataFrame) -> pd.DataFrame:
        corners = hull(group[["x", "y"]].to_numpy())
        return pd.DataFrame({by: group[by].iat[0], "x": corners[:, 0], "y": corners[:, 1]})

    def own_corners(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[object, np.ndarray] = {}
        for frame in frames:
            for name, group in frame.groupby(by, sort=False):
                mine = group[["x", "y"]].to_numpy()
                found[name] = hull(np.vstack([found[name], mine]) if name in found else mine)
        for name, corners in found.items():
            yield pd.DataFrame({by: name, "x": corners[:, 0], "y": corners[:, 1]})

    corners = points.select(by, "x", "y").mapInPandas(own_corners, corner_schema)
    merged = (corners.withColumn("slice", F.pmod(F.hash("x", "y"), F.lit(SLICES)))
              .groupBy(by, "slice").applyInPandas(corners_of, corner_schema))
    return merged.groupBy(by).applyInPandas(
        lambda group: pd.DataFrame({by: [group[by].iat[0]], "area": [polygon_area(hull(group[["x", "y"]].to_numpy()))]}),
        f"`{by}` {kind}, area double")
