"""The digamma function, as a Spark column and as a NumPy function.

Neither Spark SQL nor NumPy has digamma. Both forms use the same method: shift
the argument up by six with the recurrence psi(x) = psi(x + 1) - 1/x, then
apply the asymptotic series at y = x + 6. The error is below 1e-10 for x >= 0.5
and far smaller for large x, which is where topic weights live.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

_SHIFT = 6


def digamma_sql(x: str) -> str:
    """SQL text of digamma(x) for a column name or parenthesised expression
    ``x``: the shift sum and the series in Horner form of 1/y^2."""
    y = f"({x} + {float(_SHIFT)})"
    z = f"(1.0D / ({y} * {y}))"
    shift = " + ".join(f"1.0D / ({x} + {float(j)})" for j in range(_SHIFT))
    horner = f"{z} * (1.0D / 12 - {z} * (1.0D / 120 - {z} * (1.0D / 252 - {z} / 240)))"
    return f"(ln({y}) - 0.5D / {y} - {horner} - ({shift}))"


def with_digamma(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``out = digamma(in)`` for each ``out: in`` of ``columns``.

    Built as SQL text in one projection: one call into the JVM however many
    columns there are.
    """
    exprs = [f"{digamma_sql(f'`{i}`')} AS `{o}`" for o, i in columns.items()]
    return df.selectExpr("*", *exprs)


def digamma(x: np.ndarray) -> np.ndarray:
    """Digamma of an array of positive numbers."""
    x = np.asarray(x, dtype=np.float64)
    y = x + _SHIFT
    inv = 1.0 / y
    inv2 = inv * inv
    inv4 = inv2 * inv2
    series = np.log(y) - 0.5 * inv - inv2 / 12.0 + inv4 / 120.0 - inv4 * inv2 / 252.0 + inv4 * inv4 / 240.0
    shift = np.zeros_like(x)
    for j in range(_SHIFT):
        shift += 1.0 / (x + j)
    return series - shift
