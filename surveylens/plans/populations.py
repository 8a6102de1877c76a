"""The five populations every analysis starts from.

* ``raw``: the survey table as loaded.
* ``raw_cohorts``: rows of the two commonest non-NULL ``etnia`` values of
  ``raw``; NULL incomes, extreme values and repeated rows stay.
* ``valid``: rows with a labour income (repeated rows count each time).
* ``clean``: ``valid`` rows strictly inside the global mean +/- 3 sample
  standard deviations of valid incomes.
* ``cohorts``: rows of the two commonest non-NULL ``etnia`` values of ``clean``.

All are lazy DataFrames. A caller running several analyses over one
population should persist or checkpoint it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylens.operators.outliers import trim_outliers
from surveylens.operators.segments import keep_top_categories
from surveylens.schema import ANALYSIS_COLUMNS, COHORT, INCOME, URBAN

SIGMAS = 3
COHORT_COUNT = 2


def valid(raw: DataFrame, columns: Sequence[str] | None = ANALYSIS_COLUMNS) -> DataFrame:
    """Rows with a labour income, projected to ``columns`` (all columns if None)."""
    out = raw.where(F.col(INCOME).isNotNull())
    return out.select(*columns) if columns is not None else out


def clean(raw: DataFrame, columns: Sequence[str] | None = ANALYSIS_COLUMNS, k: float = SIGMAS) -> DataFrame:
    """Valid rows strictly inside the global mean +/- k sample standard deviations."""
    return trim_outliers(valid(raw, columns), INCOME, k)


def cohorts(raw: DataFrame, columns: Sequence[str] | None = ANALYSIS_COLUMNS) -> DataFrame:
    """Clean rows of the two commonest ethnic groups of the clean population."""
    return keep_top_categories(clean(raw, columns), COHORT, COHORT_COUNT)


def raw_cohorts(raw: DataFrame) -> DataFrame:
    """Uncleaned rows of the two commonest ethnic groups of the raw table."""
    return keep_top_categories(raw, COHORT, COHORT_COUNT)


def urban(raw: DataFrame) -> DataFrame:
    """Urban rows of :func:`raw_cohorts`."""
    return raw_cohorts(raw).where(F.col("area") == F.lit(URBAN))
