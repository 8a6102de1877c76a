"""Data quality operators: copies, conflicting records and codebook checks.

Duplicate detection groups on whole rows. They are shuffled first and grouped
once, since nearly all rows of a table differ. Copies of one row meet in one
task, which only counts them.
Codebook checks probe the small codebook through hash joins that the
planner broadcasts, so every row is checked inside the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylens.functions.labels import normalize_label
from surveylens.operators.spreading import spread
from surveylens.operators.tabulation import value_counts
from surveylens.session import run_folder
from surveylens.sources.tables import write_table


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Every distinct row occurring at least twice (NULL equal to NULL), with its count."""
    return (
        spread(df, df.count(), *df.columns)
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= 2)
    )


def conflicting_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (all non-NULL) carrying at least two distinct rows, with that number."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return (
        present.distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def flag_invalid_columns(
    df: DataFrame, codes: DataFrame, columns: Sequence[str], name: str = "bad_columns"
) -> DataFrame:
    """Add ``name``: the coded columns (ascending) whose non-NULL value is not in the codebook.

    Each coded column is looked up with a left join against its slice of the
    codebook (one row per valid value). The planner sizes the codebook from
    its files and broadcasts it when small, so all lookups are hash probes in
    the scan stage; a large codebook falls back to a sort-merge join.
    """
    out = df
    checks = []
    for i, c in enumerate(sorted(columns)):
        hit = f"__known_{i}"
        book = (
            codes.where(F.col("variable") == F.lit(c))
            .select(F.col("value_text").alias(f"__value_{i}"))
            .distinct()
            .withColumn(hit, F.lit(True))
        )
        out = out.join(book, out[c] == book[f"__value_{i}"], "left").drop(f"__value_{i}")
        checks.append(F.when(F.col(c).isNotNull() & F.col(hit).isNull(), F.lit(c)))
    helpers = [f"__known_{i}" for i in range(len(columns))]
    return out.withColumn(name, F.array_compact(F.array(*checks))).drop(*helpers)


def label_variants(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values that are not codebook labels but normalise to exactly one label of their column.

    Normalisation (NFC, lower case, trimmed and collapsed white space) runs
    only on the distinct values of each column, after counting, never per row.
    """
    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    book = codes.select(F.col("variable"), F.col("value_text"))
    # Never NULL, or the join would look for NULLs first, and normalise the values of all rows for that.
    norm = F.coalesce(normalize_label(F.col("value")), F.lit(""))
    unknown = counts.join(
        book,
        (counts["column_name"] == book["variable"]) & (counts["value"] == book["value_text"]),
        "left_anti",
    ).withColumn("norm", norm)
    normalised = book.withColumn("book_norm", normalize_label(F.col("value_text")))
    matches = unknown.join(
        normalised,
        (unknown["column_name"] == normalised["variable"]) & (unknown["norm"] == normalised["book_norm"]),
    )
    return (
        matches.groupBy(F.col("column_name").alias("variable"), "value", "n")
        .agg(F.count(F.lit(1)).alias("matches"), F.min("value_text").alias("canonical"))
        .where(F.col("matches") == 1)
        .select("variable", "value", "canonical", "n")
    )


def canonicalize_labels(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with each misspelt coded value replaced by the one label it normalises to.

    The variant map (one row per distinct misspelling) is computed once and
    written, so the planner knows its size: while it is small, every column is
    repaired in the scan stage and no row of ``df`` is shuffled. Values that are
    valid, NULL or match no single label stay.
    """
    variants = write_table(
        label_variants(df, codes, columns).select("variable", "value", "canonical"),
        run_folder(df.sparkSession, "label_variants"),
    )
    out = df
    for i, c in enumerate(columns):
        fix = variants.where(F.col("variable") == F.lit(c)).select(
            F.col("value").alias(f"__from_{i}"), F.col("canonical").alias(f"__to_{i}")
        )
        out = (
            out.join(fix, out[c] == fix[f"__from_{i}"], "left")
            .withColumn(c, F.coalesce(F.col(f"__to_{i}"), F.col(c)))
            .drop(f"__from_{i}", f"__to_{i}")
        )
    return out.select(*df.columns)
