"""Readers for the survey tables stored as Parquet.

A table named ``name`` lives at ``<folder>/<name>.parquet``. Reads are lazy:
Spark prunes columns and pushes filters into the Parquet scan per query.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RESPONDENTS = "respondents"
SURVEY_LINES = "survey_lines"
CATEGORY_CODES = "category_codes"
HOUSEHOLD_MEMBERS = "household_members"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def respondents(spark: SparkSession, folder: str) -> DataFrame:
    """The typed survey table: one record per interviewed person and wave."""
    return read_table(spark, folder, RESPONDENTS)


def survey_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivery files, one row per text line as received."""
    return read_table(spark, folder, SURVEY_LINES)


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The codebook of the coded survey columns."""
    return read_table(spark, folder, CATEGORY_CODES)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there.

    A first write that stopped early leaves a folder without data files, which counts as
    nothing. Any other failure is raised: a table that cannot be read is not an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later steps start from
    the files, and a lost executor does not recompute the whole plan.
    Writing fails if ``path`` already exists, so no earlier output is replaced.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The known schema also reads back an empty result, which has no files to infer from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: dict[str, DataFrame], parallel: int = 4) -> dict[str, DataFrame]:
    """Write several independent tables at once, as concurrent Spark jobs.

    Each answer of a report is a small job over the same written population;
    submitting them together keeps the executors busy instead of paying each
    job's scheduling latency in turn. Returns the tables read back, by path.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {path: pool.submit(write_table, df, path) for path, df in tables.items()}
        return {path: f.result() for path, f in futures.items()}
