"""Inequality within groups, from sorted counts instead of pairs of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gini(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Rows ``n``, ``mean`` and ``gini`` coefficient of a non-negative column per group.

    The coefficient is the mean absolute difference of all pairs, own pairs included, over twice
    the mean; NULL if the mean is 0. NULL values do not count, NULL keys are groups of their own.

    Rows are first counted per value. In ascending order each value then differs from all smaller
    ones by ``value * their count - their sum``, so a group needs one pass over its distinct values.
    """
    values = df.where(F.col(col).isNotNull()).groupBy(*by, F.col(col).cast("double").alias("__x"))
    counted = values.agg(F.count(F.lit(1)).alias("__n"))
    smaller = Window.partitionBy(*by).orderBy("__x").rowsBetween(Window.unboundedPreceding, -1)
    x, n = F.col("__x"), F.col("__n")
    below = F.coalesce(F.sum("__n").over(smaller), F.lit(0))
    below_sum = F.coalesce(F.sum(x * n).over(smaller), F.lit(0.0))
    total = F.sum(x * n)
    return (
        counted.withColumn("__apart", n * (x * below - below_sum))
        .groupBy(*by)
        .agg(
            F.sum("__n").alias("n"),
            (total / F.sum("__n")).alias("mean"),
            F.when(total != 0, F.sum("__apart") / (total * F.sum("__n"))).alias("gini"),
        )
    )
