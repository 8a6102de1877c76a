"""Column profiles, moments, quantiles and histograms.

Each profile is a single aggregation pass (map-side partial aggregates, one
small row per partition crossing the shuffle). Per-column results are
unpivoted from that one row, never computed by one scan per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylens.functions.parsing import plain_decimal


def constants(spark: SparkSession, *subqueries: Column) -> list[Column]:
    """The values of scalar subqueries as constants, computed now.

    Subqueries over one table take one pass. Queries that use the constants need not compute
    them again, and filters with them skip the parts of Parquet files without matches.
    """
    table = spark.range(1).select(*[q.alias(f"c{i}") for i, q in enumerate(subqueries)])
    return [F.lit(v).cast(f.dataType) for v, f in zip(table.first(), table.schema.fields)]


def moments(x: Column) -> list[Column]:
    """Count, mean, sample standard deviation, min and max of ``x``."""
    return [
        F.count(x).alias("n"),
        F.avg(x).alias("mean_income"),
        F.stddev_samp(x).alias("stddev_income"),
        F.min(x).alias("min_income"),
        F.max(x).alias("max_income"),
    ]


def income_moments(df: DataFrame, col: str) -> DataFrame:
    """One row of :func:`moments` over the non-NULL values of ``col``."""
    return df.agg(*moments(F.col(col)))


def _unpivot_structs(row: DataFrame, structs: list[Column]) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: NULL values and total rows, in schema order (empty strings are values)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)]
    row = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c{i}").alias("nulls"),
            F.col("rows").alias("rows"),
        )
        for i, c in enumerate(df.columns)
    ]
    return _unpivot_structs(row, structs)


def describe_columns(df: DataFrame) -> DataFrame:
    """Per column: n, mean, sample stddev (numeric columns only), min and max as text.

    Numbers compare numerically and text by code point; extremes are written
    as plain digits for integers and ids and as the shortest round-tripping
    decimal for doubles. Numbers and text are aggregated apart, since extremes
    of text would keep all of them out of the faster hash aggregation.
    """
    is_number = [isinstance(f.dataType, T.NumericType) for f in df.schema.fields]
    parts = [[f for f, n in zip(df.schema.fields, is_number) if n == kind] for kind in (True, False)]
    return reduce(DataFrame.union, [_described(df, fields) for fields in parts if fields])


def _described(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    aggs: list[Column] = []
    structs: list[Column] = []
    for i, f in enumerate(fields):
        x = F.col(f.name)
        numeric = isinstance(f.dataType, T.NumericType)
        as_text = plain_decimal if isinstance(f.dataType, T.DoubleType) else lambda c: c.cast("string")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        if numeric:
            aggs += [F.avg(x.cast("double")).alias(f"m{i}"), F.stddev_samp(x.cast("double")).alias(f"s{i}")]
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").alias("n"),
                (F.col(f"m{i}") if numeric else F.lit(None).cast("double")).alias("mean"),
                (F.col(f"s{i}") if numeric else F.lit(None).cast("double")).alias("stddev"),
                as_text(F.col(f"lo{i}")).alias("min_value"),
                as_text(F.col(f"hi{i}")).alias("max_value"),
            )
        )
    return _unpivot_structs(df.agg(*aggs), structs)


def exact_quantile(col: str, q: float) -> Column:
    """The smallest value v with at least ``q * n`` values <= v (no interpolation).

    Spark returns it as DOUBLE; callers cast it back to the column's type.

    Spark's ``percentile_disc`` keeps a value-to-count map per group, so its
    memory grows with the distinct values of ``col``, not with the rows.
    """
    return F.expr(f"percentile_disc({float(q)}) WITHIN GROUP (ORDER BY `{col}`)")


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Rows with a value, and :func:`exact_quantile` of ``col`` for each q, per group."""
    return df.groupBy(*by).agg(
        F.count(F.col(col)).alias("n"),
        *[exact_quantile(col, q).alias(f"p{round(q * 100)}") for q in qs],
    )


def approx_quantiles(
    df: DataFrame, col: str, qs: Sequence[float], by: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles from a mergeable sketch; rank error at most n / accuracy."""
    x = F.col(col)
    return df.groupBy(*by).agg(
        F.count(x).alias("n"),
        F.percentile_approx(x, list(qs), accuracy).alias("quantiles"),
    )


def histogram(
    df: DataFrame,
    col: str,
    bins: int = 5,
    lo: Column | None = None,
    hi: Column | None = None,
    closed: bool = True,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Equal-width bin counts of ``col`` over [lo, hi], empty bins reported as 0.

    Edges are ``lo + i * (hi - lo) / bins`` with the last edge exactly ``hi``.
    Closed bins count a value on an inner edge in both neighbours; half-open
    bins hold ``lower <= x < upper`` except the last, which is closed. If
    ``lo == hi`` there is a single bin. ``lo``/``hi`` default to the data's
    min and max. With ``by``, bins are counted per group (NULL keys are a
    group); ``groups`` lists the groups to report (default: those present).

    Rows are counted per value first; each value is then placed by arithmetic
    (its bin and, at most, both neighbours).
    """
    x = F.col(col).cast("double")
    values = df.where(F.col(col).isNotNull())
    if lo is None or hi is None:
        stats = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
        lo = stats.select("lo").scalar() if lo is None else lo
        hi = stats.select("hi").scalar() if hi is None else hi
    # As columns, the ends of the range are looked up once and not in every expression.
    ends = [lo.cast("double").alias("__lo"), hi.cast("double").alias("__hi")]
    low, high = F.col("__lo"), F.col("__hi")
    nbins = F.when(low == high, F.lit(1)).otherwise(F.lit(bins))
    width = (high - low) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.when(i >= nbins, high).otherwise(low + i.cast("double") * width)

    v, b = F.col("__x"), F.col("__b")
    guess = F.least(F.greatest(F.floor(F.try_divide(v - low, width)), F.lit(0)), nbins - 1).cast("int")
    guess = F.coalesce(guess, F.lit(0))
    placed = (
        values.groupBy(*by, x.alias("__x"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .select("*", *ends)
        .select("*", F.explode(F.array(guess - 1, guess, guess + 1)).alias("__b"))
        .where((b >= 0) & (b < nbins))
    )
    upper_ok = (v <= edge(b + 1)) if closed else ((v < edge(b + 1)) | ((b == nbins - 1) & (v <= high)))
    keys = [f"__group_{i}" for i in range(len(by))]
    counts = (
        placed.where((v >= edge(b)) & upper_ok)
        .groupBy(*[F.col(k).alias(r) for k, r in zip(by, keys)], (b + 1).alias("__bin"))
        .agg(F.sum("__n").alias("n"))
    )
    if groups is None and by:
        groups = values.select(*by).distinct()
    elif groups is None:
        # One row when there is any value, none otherwise.
        groups = values.agg(F.count(F.lit(1)).alias("__n")).where("__n > 0").select()
    grid = groups.select(*by, *ends).select("*", F.explode(F.sequence(F.lit(1), nbins)).alias("bin"))
    grid = grid.select(
        *by,
        F.col("bin"),
        edge(F.col("bin") - 1).alias("lower"),
        edge(F.col("bin")).alias("upper"),
    )
    match = grid["bin"] == counts["__bin"]
    for k, r in zip(by, keys):
        match = match & grid[k].eqNullSafe(counts[r])
    return grid.join(counts, match, "left").select(
        *[grid[k] for k in by], "bin", "lower", "upper", F.coalesce(counts["n"], F.lit(0)).alias("n")
    )
