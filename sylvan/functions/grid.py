"""Regular longitude/latitude grids: cell lookup and cell centres."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A grid of ``n_rows`` x ``n_cols`` square cells; row 0 is the north edge."""

    xmin: float
    ymax: float
    cell: float
    n_rows: int
    n_cols: int

    @property
    def xmax(self) -> float:
        return self.xmin + self.cell * self.n_cols

    @property
    def ymin(self) -> float:
        return self.ymax - self.cell * self.n_rows

    @property
    def n_cells(self) -> int:
        return self.n_rows * self.n_cols

    def inside(self, lon: Column, lat: Column) -> Column:
        """True when the point lies on the grid, edges included."""
        return (lon.between(self.xmin, self.xmax) & lat.between(self.ymin, self.ymax))

    def col_of(self, lon: Column) -> Column:
        """Column index of a longitude; the east edge belongs to the last column."""
        return F.least(F.lit(self.n_cols - 1),
                       F.floor((lon - F.lit(self.xmin)) / F.lit(self.cell))).cast("int")

    def row_of(self, lat: Column) -> Column:
        """Row index of a latitude; the south edge belongs to the last row."""
        return F.least(F.lit(self.n_rows - 1),
                       F.floor((F.lit(self.ymax) - lat) / F.lit(self.cell))).cast("int")

    def centre_lon(self, col: Column) -> Column:
        return F.lit(self.xmin) + F.lit(self.cell) * col + F.lit(self.cell / 2)

    def centre_lat(self, row: Column) -> Column:
        return F.lit(self.ymax) - F.lit(self.cell) * row - F.lit(self.cell / 2)

    def cells(self, spark: SparkSession) -> DataFrame:
        """Every cell once: ``row, col, lon, lat`` (the centre)."""
        idx = spark.range(self.n_cells)
        return idx.select(
            (F.col("id") / self.n_cols).cast("int").alias("row"),
            (F.col("id") % self.n_cols).cast("int").alias("col"),
        ).select("row", "col",
                 self.centre_lon(F.col("col")).alias("lon"),
                 self.centre_lat(F.col("row")).alias("lat"))


# The sightings map: 90 x 90 cells of 0.5 degree from lon -85 and lat 20.
SIGHTING_GRID = Grid(xmin=-85.0, ymax=20.0, cell=0.5, n_rows=90, n_cols=90)
