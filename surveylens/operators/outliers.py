"""Global mean +/- k standard deviation bounds and the rows they select.

The bounds are one global aggregate (count, mean and sample deviation in a
single pass with map-side partial aggregation). Row filters use them as
scalar subqueries, so Spark computes the aggregate once, keeps it out of
the driver program and compares every row against two constants: no join,
no shuffle of the rows themselves.

A caller that filters one table several times can give the bounds, see
:func:`surveylens.operators.profiling.constants`.

Bounds are strict: a value equal to a bound is neither kept nor an outlier.
With fewer than two values, or with no spread, nothing is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigma_bounds(df: DataFrame, col: str, k: float = 3) -> DataFrame:
    """One row: n, mean, sample standard deviation, lower and upper bound of ``col``."""
    x = F.col(col)
    mean = F.avg(x)
    sd = F.stddev_samp(x)
    return df.agg(
        F.count(x).alias("n"),
        mean.alias("mean"),
        sd.alias("stddev"),
        (mean - F.lit(k) * sd).alias("lower"),
        (mean + F.lit(k) * sd).alias("upper"),
    )


def bound_values(df: DataFrame, col: str, k: float = 3) -> tuple[Column, Column]:
    """The lower and upper bound as scalar-subquery columns, for use in filters."""
    bounds = sigma_bounds(df, col, k)
    return bounds.select("lower").scalar(), bounds.select("upper").scalar()


def outliers(
    df: DataFrame, col: str, side: str, k: float = 3, bounds: tuple[Column, Column] | None = None
) -> DataFrame:
    """Rows strictly below the lower bound (``side='low'``) or above the upper one."""
    lower, upper = bounds or bound_values(df, col, k)
    x = F.col(col)
    if side == "low":
        return df.where(x < lower)
    if side == "high":
        return df.where(x > upper)
    raise ValueError("side must be 'low' or 'high'")


def trim_outliers(
    df: DataFrame, col: str, k: float = 3, bounds: tuple[Column, Column] | None = None
) -> DataFrame:
    """Rows strictly between the bounds; NULL measures are dropped."""
    lower, upper = bounds or bound_values(df, col, k)
    x = F.col(col)
    return df.where((x > lower) & (x < upper))
