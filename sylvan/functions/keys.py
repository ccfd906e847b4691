"""Seeded row keys.

Every sample, split and permutation is driven by the lowercase hex MD5 of
``'<seed>:<part>:...:<id>'``. Unlike ``rand(seed)`` the key depends only on the row's
own values, so results do not change with partitioning or row order, and the same
draw can be written in SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def row_key(*parts) -> Column:
    """MD5 hex of the parts joined by ':'; strings and numbers become literals."""
    return F.md5(F.concat_ws(":", *[_as_col(p) for p in parts]))


def key_prefix(key: Column, digits: int) -> Column:
    """First ``digits`` hex digits of a key as a non-negative long."""
    return F.conv(F.substring(key, 1, digits), 16, 10).cast("long")


def uniform_draw(key: Column) -> Column:
    """Uniform number in [0, 1): the first 8 hex digits of the key over 2^32."""
    return key_prefix(key, 8).cast("double") / float(2 ** 32)


def poisson_cdf_table(mean: float = 1.0, tail: float = 2.0 ** -40) -> list[float]:
    """P(X <= c) for c = 0, 1, ... until the remaining tail is below ``tail``."""
    cdf, term, total, c = [], math.exp(-mean), 0.0, 0
    while True:
        total += term
        cdf.append(total)
        if 1.0 - total < tail:
            return cdf
        c += 1
        term *= mean / c


def poisson_draw(u: Column, mean: float = 1.0) -> Column:
    """Smallest c >= 0 with P(Poisson(mean) <= c) > u, as an int column."""
    cdf = poisson_cdf_table(mean)
    expr = F.lit(len(cdf))
    for c in range(len(cdf) - 1, -1, -1):
        expr = F.when(u < F.lit(cdf[c]), F.lit(c)).otherwise(expr)
    return expr.cast("int")
