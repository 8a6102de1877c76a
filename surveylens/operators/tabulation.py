"""Counting, ranking, shares and cross-tabulation.

Every operator aggregates the rows first; windows only ever run over the
aggregated counts (one row per group), never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylens.functions.labels import percent_label


def frequencies(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per value of ``col`` within each ``by`` group, NULL a value of its own.

    Output: ``*by, col, n, position`` where position is the 1-based place by
    ``n`` descending, ties broken by the value ascending with NULL first.
    The positions are numbered over the counts, one row per distinct value;
    without ``by`` that numbering runs in one task, so ``col`` should be a
    category, not an identifier.
    """
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*by).orderBy(F.desc("n"), F.asc_nulls_first(col))
    return counts.withColumn("position", F.row_number().over(order))


def top_frequent(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` commonest values of ``col``, NULL included, with their place."""
    ranked = (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first(col))
        .limit(k)
    )
    order = Window.orderBy(F.desc("n"), F.asc_nulls_first(col))
    return ranked.withColumn("position", F.row_number().over(order))


def group_mode(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Every value of ``col`` whose count equals its group's largest count; ties kept."""
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    top = Window.partitionBy(*by)
    return (
        counts.withColumn("__top", F.max("n").over(top))
        .where(F.col("n") == F.col("__top"))
        .drop("__top")
    )


def shares(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (``by``, ``col``) and their percentage of the ``by`` group's rows.

    The denominator counts every row of the group, whatever its ``col``.
    """
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / total)


def labelled_shares(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """:func:`shares` plus a ``label`` such as ``'3.13%'``, rounded half up."""
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / total).withColumn(
        "label", percent_label(F.col("n"), total)
    )


def count_segments(
    df: DataFrame, grid: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rows of ``df`` per combination listed in ``grid``, 0 for empty combinations.

    ``grid`` lists the wanted combinations of ``keys`` and must be small: the
    counts are aggregated first, then joined to it.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, on=list(keys), how="left").select(
        *keys, F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )


def crosstab(
    df: DataFrame,
    rows: Sequence[str],
    col: str,
    agg: str = "count",
    measure: str | None = None,
    values: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Cross-tabulate ``agg`` ('count', 'avg', 'max', 'min', 'sum') of ``measure``.

    One output row per ``rows`` group, one column per value of ``col``. A cell
    without rows is NULL, even for counts. With ``values`` given, each cell is
    a conditional aggregate and the table is built in a single aggregation;
    without them, Spark's pivot discovers the values first (an extra job).
    """
    if values is None:
        grouped = df.groupBy(*rows).pivot(col)
        if agg == "count":
            return grouped.count()
        return grouped.agg(getattr(F, agg)(measure))
    names = list(names) if names is not None else [str(v) for v in values]
    cells: list[Column] = []
    for value, name in zip(values, names):
        hit = F.col(col) == F.lit(value)
        if agg == "count":
            cell = F.sum(F.when(hit, F.lit(1)))
        else:
            cell = getattr(F, agg)(F.when(hit, F.col(measure)))
        cells.append(cell.alias(name))
    return df.groupBy(*rows).agg(*cells)


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column, value) over several text columns, NULL a value of its own.

    The columns are unpivoted inside the scan stage and counted with map-side
    partial aggregation, so one pass covers every column.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    )
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
