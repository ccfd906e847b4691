"""Least squares on many columns from one pass of cross products, categories included."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators.prepare import factor_levels, local_frame
from sylvan.operators.profile import cross_products

#: A term whose part that earlier terms don't explain is below this share counts as dependent.
DEPENDENT = 1e-9


def swept(matrix: np.ndarray, terms: int) -> np.ndarray:
    """Sweep a cross-product matrix by its first ``terms`` rows in order, and say which were independent.

    Afterwards the matrix holds the inverse of the swept part, the estimates in its last column and the
    residual sum of squares in its last corner; rows that depend on earlier ones stay unswept.
    """
    start, used = np.diag(matrix).copy(), np.zeros(terms, bool)
    for k in range(terms):
        pivot = matrix[k, k]
        if pivot <= DEPENDENT * start[k]:
            continue
        used[k] = True
        row, column = matrix[k] / pivot, matrix[:, k].copy()
        matrix -= np.outer(column, row)
        matrix[k], matrix[:, k], matrix[k, k] = row, -column / pivot, 1 / pivot
    return used


def fit_linear(df: DataFrame, target: str, numbers: list[str], factors: list[str]) -> DataFrame:
    """Linear model of ``target`` with standard errors: ``term, level, estimate, std_error, t_value``.

    Each factor has a 0/1 term for every level but its smallest. A term that is a linear combination
    of earlier ones is left out of the fit and has nulls. Rows must be complete. Only one matrix of
    terms by terms reaches the driver, whatever the number of rows.
    """
    levels = [(f, v) for f in factors for v in factor_levels(df, f)[1:]]
    terms = [(c, None) for c in numbers] + levels
    columns = [F.col(c).cast("double") for c in [*numbers, target]]
    columns[-1:-1] = [(F.col(f) == F.lit(v)).cast("double") for f, v in levels]
    names = [f"t{i}" for i in range(len(columns))]
    design = df.select(*[c.alias(n) for c, n in zip(columns, names)])
    size = len(names)
    n, sums, products = 0.0, np.zeros(size), np.zeros((size, size))
    for r in cross_products(design, names).collect():
        n, sums[r["pos_a"]], products[r["pos_a"], r["pos_b"]] = r["n"], r["sum_a"], r["product"]
    schema = "term string, level int, estimate double, std_error double, t_value double"
    if not n:
        return local_frame(df.sparkSession, [], schema)

    # Terms are measured from their means, which leaves all but the intercept as they are.
    lows = np.array([v for v in design.agg(*[F.min(c) for c in names]).first()])
    means, centred = sums / n, products - np.outer(sums, sums) / n
    own = np.diag(centred)
    varies = own > DEPENDENT * np.diag(products)
    scale = np.sqrt(np.where(varies, own, 1.0))
    matrix = np.where(np.outer(varies, varies), centred, 0.0) / np.outer(scale, scale)
    used = swept(matrix, size - 1)
    slopes = np.where(used, matrix[:-1, -1], 0) * scale[-1] / scale[:-1]
    inverse = np.where(np.outer(used, used), matrix[:-1, :-1], 0) / np.outer(scale[:-1], scale[:-1])
    left = n - used.sum() - 1
    variance = max(matrix[-1, -1], 0.0) * scale[-1] ** 2 / left if left > 0 else None
    centre = (means + lows)[:-1]
    spreads = [1 / n + centre @ inverse @ centre, *np.diag(inverse)]
    rows = []
    for (term, level), estimate, spread, kept in zip([("(intercept)", None), *terms], [(means + lows)[-1] - slopes @ centre, *slopes], spreads, [True, *used]):
        error = float(np.sqrt(variance * spread)) if kept and variance is not None else None
        rows.append((term, level, float(estimate) if kept else None, error, float(estimate / error) if error else None))
    return local_frame(df.sparkSession, rows, schema)
