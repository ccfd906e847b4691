"""Cleaning, recoding and scaling."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations_with_replacement
from operator import mul

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe(df: DataFrame, key: list[str] | str) -> DataFrame:
    """One row per key. Meant for repeats that are exact copies of each other."""
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def all_present(cols: list[str]) -> Column:
    """True when none of ``cols`` is null."""
    expr = F.lit(True)
    for c in cols:
        expr = expr & F.col(c).isNotNull()
    return expr


def complete_cases(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no null in ``cols`` (all columns by default)."""
    return df.na.drop(how="any", subset=cols or df.columns)


def collapse_one_hot(cols: list[str]) -> Column:
    """1-based position of the only indicator equal to 1; null unless exactly one is set."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return F.when(total == 1, F.array_position(F.array(*[F.col(c) for c in cols]), 1)
                  .cast("int"))


def factor_levels(df: DataFrame, col: str) -> list:
    """The distinct values of a category in ascending order, nulls left out."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


@dataclass
class Scaler:
    """Per-column affine scaling ``(x - shift) / scale`` with fitted constants.

    ``scale`` of 0 (a constant column) maps every value to 0.
    """

    shift: dict[str, float]
    scale: dict[str, float]
    offset: float = 0.0
    factor: float = 1.0
    counts: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.shift)

    def column(self, c: str, source: Column | None = None) -> Column:
        x = F.col(c) if source is None else source
        s = self.scale[c]
        if s is None or s == 0 or s != s:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(self.shift[c])) / F.lit(s) * F.lit(self.factor) + F.lit(self.offset)

    def transform(self, df: DataFrame, cols: list[str] | None = None,
                  prefix: str = "") -> DataFrame:
        cols = cols or self.columns
        return df.withColumns({f"{prefix}{c}": self.column(c) for c in cols})

    def inverse(self, c: str, z: Column) -> Column:
        """Back to original units."""
        return (z - F.lit(self.offset)) / F.lit(self.factor) * F.lit(self.scale[c] or 0.0) \
            + F.lit(self.shift[c])


def fit_standardizer(df: DataFrame, cols: list[str]) -> Scaler:
    """Mean and sample standard deviation (divisor n - 1) of each column, in one pass."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"),
                 F.count(c).alias(f"n_{c}")]
    row = df.agg(*aggs).first()
    return Scaler(shift={c: row[f"m_{c}"] for c in cols},
                  scale={c: row[f"s_{c}"] for c in cols},
                  counts={c: row[f"n_{c}"] for c in cols})


def fit_minmax(df: DataFrame, cols: list[str], lo: float = -1.0, hi: float = 1.0) -> Scaler:
    """``lo + (hi - lo) (x - min) / (max - min)``; a constant column maps to 0."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"a_{c}"), F.max(c).alias(f"b_{c}")]
    row = df.agg(*aggs).first()
    shift, scale = {}, {}
    for c in cols:
        a, b = row[f"a_{c}"], row[f"b_{c}"]
        shift[c] = a
        scale[c] = None if a is None else (b - a)
    return Scaler(shift=shift, scale=scale, offset=lo, factor=hi - lo)


def poly_expand(df: DataFrame, cols: list[str], degree: int = 2) -> DataFrame:
    """Add every power and cross term of ``cols`` up to ``degree``.

    A term is named by its factors: ``x*x``, ``x*y``. It is null where a factor is null.
    """
    terms = [t for d in range(2, degree + 1) for t in combinations_with_replacement(cols, d)]
    return df.withColumns({"*".join(t): reduce(mul, [F.col(c).cast("double") for c in t]) for t in terms})


def product_terms(x: Column, degree: int = 2) -> Column:
    """All powers and cross terms of an array's entries up to ``degree``, as one array.

    The same terms as ``poly_expand``, but the expression doesn't grow with their number.
    """
    last = F.transform(x, lambda v, i: F.struct(v.alias("v"), i.alias("i")))
    parts = [x]
    for _ in range(degree - 1):
        last = F.flatten(F.transform(last, lambda t: F.transform(
            F.slice(x, t["i"] + 1, F.size(x)), lambda u, j: F.struct((t["v"] * u).alias("v"), (t["i"] + j).alias("i")))))
        parts.append(F.transform(last, lambda t: t["v"]))
    return F.concat(*parts)


def features_array(cols: list[str], name: str = "features") -> Column:
    """Pack columns into one ``array<double>`` (after pruning, so scans stay narrow)."""
    return F.array(*[F.col(c).cast("double") for c in cols]).alias(name)


def _plain(v):
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, float) and v != v:
        return None
    return v


def local_frame(spark, rows, schema: str) -> DataFrame:
    """A DataFrame from model-sized driver rows (NumPy scalars become Python values;
    NaN becomes null)."""
    return spark.createDataFrame([tuple(_plain(v) for v in r) for r in rows], schema)
