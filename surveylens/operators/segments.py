"""Selecting rows by statistics of their own group.

Each operator aggregates first (map-side partial aggregation shrinks every
input partition to one row per group) and then joins the small statistic
table back to the rows. Nothing windows over raw rows, which would push a
whole group, possibly a third of the data, through one task.

Join strategy: a statistic table of provably few rows (``small=True``, e.g.
the two cohorts) is broadcast. Otherwise the plan leaves the choice to
adaptive execution, which broadcasts the aggregated side only after
measuring it below ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and
otherwise keeps a sort-merge join with skew splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of a row that one array repeats at most.
REPEAT_BLOCK = 100_000


def top_categories(df: DataFrame, col: str, n: int = 2) -> DataFrame:
    """The ``n`` most frequent non-NULL values of ``col`` (count ties: smaller value first)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(col))
        .limit(n)
        .select(col)
    )


def keep_top_categories(df: DataFrame, col: str, n: int = 2) -> DataFrame:
    """Rows whose ``col`` is one of its ``n`` commonest non-NULL values.

    The top list holds at most ``n`` rows, so broadcasting it is safe at any scale.
    """
    kept = df.join(F.broadcast(top_categories(df, col, n)), on=col, how="left_semi")
    return kept.select(*df.columns)


def _renamed_keys(by: Sequence[str]) -> list[str]:
    return [f"__key_{i}" for i in range(len(by))]


def _join_condition(df: DataFrame, stats: DataFrame, by: Sequence[str]):
    keys = _renamed_keys(by)
    cond = None
    for k, r in zip(by, keys):
        c = df[k].eqNullSafe(stats[r])
        cond = c if cond is None else cond & c
    return cond


def group_statistic(
    df: DataFrame, by: Sequence[str], stat, name: str
) -> DataFrame:
    """``stat`` per group, with group keys renamed for a null-safe join back."""
    keys = _renamed_keys(by)
    return df.groupBy(*[F.col(k).alias(r) for k, r in zip(by, keys)]).agg(stat.alias(name))


def rows_at_group_max(
    df: DataFrame, col: str, by: Sequence[str], small: bool = False
) -> DataFrame:
    """Every row whose ``col`` equals its group's maximum; ties and copies all kept.

    NULL group keys form groups of their own. Equal rows are counted before
    anything is shuffled, and those at the maximum are repeated by their count
    afterwards. Select the columns you need first: all of them tell rows apart.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    tops = _at_group_max(counted, df, col, by, small)
    # Blocks bound the size of the arrays that repeat a row.
    blocks = F.explode(F.sequence(F.lit(0), F.floor((F.col("__copies") - 1) / REPEAT_BLOCK)))
    left = F.col("__copies") - F.col("__block") * REPEAT_BLOCK
    copies = F.explode(F.array_repeat(F.lit(1), F.least(left, F.lit(REPEAT_BLOCK)).cast("int")))
    return tops.withColumn("__block", blocks).withColumn("__copy", copies).select(*df.columns)


def _at_group_max(rows: DataFrame, df: DataFrame, col: str, by: Sequence[str], small: bool) -> DataFrame:
    """The ``rows`` whose ``col`` is the maximum of their group in ``df``."""
    stats = group_statistic(df, by, F.max(col), "__max")
    if small:
        stats = F.broadcast(stats)
    return rows.join(stats, _join_condition(rows, stats, by) & (rows[col] == stats["__max"]), "left_semi")


def distinct_at_group_max(
    df: DataFrame, col: str, by: Sequence[str], attribute: str, small: bool = False
) -> DataFrame:
    """The distinct ``attribute`` values among the rows at their group's maximum."""
    distinct = df.select(*by, attribute, col).distinct()
    return _at_group_max(distinct, df, col, by, small).select(*by, attribute).distinct()


def with_group_mean(
    df: DataFrame, col: str, by: Sequence[str], name: str = "group_mean", small: bool = False
) -> DataFrame:
    """The rows with their group's mean of ``col`` attached (NULL keys are groups too)."""
    stats = group_statistic(df, by, F.avg(col), name)
    if small:
        stats = F.broadcast(stats)
    joined = df.join(stats, _join_condition(df, stats, by), "inner")
    return joined.drop(*_renamed_keys(by))


def above_group_mean(
    df: DataFrame,
    col: str,
    by: Sequence[str],
    inclusive: bool = False,
    small: bool = False,
) -> DataFrame:
    """Rows above their own group's mean of ``col``, strictly unless ``inclusive``."""
    out = with_group_mean(df, col, by, "__mean", small)
    x = F.col(col)
    keep = x >= F.col("__mean") if inclusive else x > F.col("__mean")
    return out.where(keep).drop("__mean")
