"""Scans of the input tables."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    NaN in a double column is read as null, so aggregates and fits treat both alike.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    doubles = [f.name for f in schema.fields if f.dataType.typeName() == "double"]
    if doubles:
        df = df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})
    return df


def _clean_name(name: str) -> str:
    return re.sub(r"[^0-9A-Za-z_]+", "_", name).strip("_").lower()


def read_delimited(spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None,
                   missing: str = "NA") -> DataFrame:
    """Read delimited text with a header line; names lose dots and brackets.

    The first column is the row key and stays text. Types come from ``schema`` by name, or
    else from the values: a column that holds only numbers and ``missing`` is a double.
    ``missing`` is null in number columns; in text columns it is text like any other, and
    nothing at all is the empty text. A quoted value may hold line breaks, so one task reads
    a whole file: divide large inputs into several files, each with the header.
    """
    text = (spark.read.option("header", True).option("sep", sep).option("multiLine", True)
            .option("escape", '"').csv(path))
    text = text.toDF(*[_clean_name(c) for c in text.columns])
    types = {f.name: f.dataType for f in schema.fields} if schema else _types_by_value(text, missing)

    def typed(name: str) -> Column:
        if types[name] == T.StringType():
            return F.coalesce(name, F.lit("")).alias(name)
        return F.when(F.col(name) != missing, F.col(name)).cast(types[name]).alias(name)

    return text.select(*[typed(c) for c in text.columns])


def _types_by_value(text: DataFrame, missing: str) -> dict[str, T.DataType]:
    key, *others = text.columns
    numbers = text.agg(F.lit(False).alias(key), *[
        F.coalesce(F.bool_and((F.col(c) == missing) | F.col(c).try_cast("double").isNotNull()), F.lit(True)).alias(c)
        for c in others]).first()
    return {c: T.DoubleType() if numbers[c] else T.StringType() for c in text.columns}


def stack_layers(spark: SparkSession, cells: DataFrame, layers: list[str], n_rows: int,
                 n_cols: int) -> DataFrame:
    """Align long-form layer cells ``(layer, row, col, value)`` into one row per cell.

    Every cell of the grid appears once; a layer missing at a cell is null. The
    pivot has a fixed list of layers, so Spark plans it as one aggregation without
    first collecting the distinct layer names.
    """
    wide = (cells.filter(F.col("layer").isin(layers))
            .groupBy("row", "col").pivot("layer", layers).agg(F.first("value")))
    grid = spark.range(n_rows * n_cols).select(
        (F.col("id") / n_cols).cast("int").alias("row"),
        (F.col("id") % n_cols).cast("int").alias("col"))
    return grid.join(wide, ["row", "col"], "left")
