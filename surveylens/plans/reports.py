"""End-to-end jobs: the cleaning job, the two cohort reports and SQL views.

Each job writes every answer as a Parquet table into one output folder (a
new run folder under the session's checkpoint directory by default) and
returns its main table. The population the answers share is written once
and read back, which cuts the lineage: every answer starts from those files
instead of re-reading and re-cleaning the raw survey, and a lost executor
recomputes at most one answer. The answers are independent, so they are
written as concurrent jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.operators.outliers import bound_values, trim_outliers
from surveylens.operators.profiling import constants
from surveylens.operators.segments import keep_top_categories
from surveylens.plans import cleaned, populations as pop, profile, uncleaned
from surveylens.plans.sql import CLEAN_POPULATIONS_SQL, RAW_POPULATIONS_SQL
from surveylens.schema import ANALYSIS_COLUMNS, AREA, COHORT, INCOME, URBAN
from surveylens.session import run_folder
from surveylens.sources.tables import respondents, write_table, write_tables


def clean_survey(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepare the clean table, writing every check of the preparation on the way.

    Writes row counts before and after dropping missing incomes, the four
    commonest income values, income summaries before and after trimming,
    the five-bin histogram, both outlier tails and their profiles, and the
    clean table (eight columns, copies kept), which it returns.
    """
    out = output or run_folder(spark, "clean_survey")
    raw = respondents(spark, folder)
    valid = pop.valid(raw)
    ends = valid.agg(F.min(INCOME).alias("lo"), F.max(INCOME).alias("hi"))
    lower, upper, lo, hi = constants(
        spark, *bound_values(valid, INCOME, pop.SIGMAS), ends.select("lo").scalar(), ends.select("hi").scalar()
    )
    bounds, low, high = (lower, upper), f"{out}/low_income_outliers", f"{out}/high_income_outliers"
    written = write_tables(
        {
            f"{out}/row_counts": uncleaned.row_counts(spark, folder),
            f"{out}/top_income_values": uncleaned.top_income_values(spark, folder),
            f"{out}/clean": trim_outliers(valid, INCOME, pop.SIGMAS, bounds),
            f"{out}/income_summary": profile.income_summary(spark, folder, valid=valid, bounds=bounds),
            f"{out}/income_histogram": profile.income_histogram(spark, folder, valid=valid, span=(lo, hi)),
            low: profile.low_income_outliers(spark, folder, valid=valid, bounds=bounds),
            high: profile.high_income_outliers(spark, folder, valid=valid, bounds=bounds),
        }
    )
    tails = written[low].union(written[high])
    write_table(profile.outlier_tail_profiles(spark, folder, valid=tails, bounds=bounds), f"{out}/outlier_tail_profiles")
    return written[f"{out}/clean"]


CLEAN_SURVEY_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT {", ".join(ANALYSIS_COLUMNS)} FROM clean
"""

# The answers of the cohort report, each computed from the written cohorts table.
COHORT_ANSWERS = {
    "gender_by_year": cleaned.gender_by_year,
    "gender_by_area": cleaned.gender_by_area,
    "mean_income_by_area": cleaned.mean_income_by_area,
    "max_income_by_area": cleaned.max_income_by_area,
    "occupation_ranking": cleaned.occupation_ranking,
    "top_earner_occupation": cleaned.top_earner_occupation,
    "top_earner_industry": cleaned.top_earner_industry,
    "above_mean_counts": cleaned.above_mean_counts,
    "above_mean_gender_by_year": cleaned.above_mean_gender_by_year,
}


def cohort_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean the survey, keep the two largest ethnic groups and write the comparisons.

    Writes the preparation (as :func:`clean_survey`), the ethnic ranking of
    the clean rows, the cohorts table and each answer of ``COHORT_ANSWERS``;
    returns the cohorts table.
    """
    out = output or run_folder(spark, "cohort_report")
    clean = clean_survey(spark, folder, f"{out}/preparation")
    cohorts = write_table(keep_top_categories(clean, COHORT, pop.COHORT_COUNT), f"{out}/cohorts")
    answers = {f"{out}/{name}": answer(spark, folder, cohorts=cohorts) for name, answer in COHORT_ANSWERS.items()}
    answers[f"{out}/ethnicity_ranking"] = cleaned.ethnicity_ranking(spark, folder, clean=clean)
    write_tables(answers)
    return cohorts


COHORT_REPORT_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT {", ".join(ANALYSIS_COLUMNS)} FROM cohorts
"""

RAW_COHORT_ANSWERS = {
    "raw_gender_counts": uncleaned.raw_gender_counts,
    "raw_gender_shares": uncleaned.raw_gender_shares,
    "share_percent_labels": uncleaned.share_percent_labels,
    "raw_above_mean_counts": uncleaned.raw_above_mean_counts,
    "raw_above_mean_gender_shares": uncleaned.raw_above_mean_gender_shares,
}

URBAN_ANSWERS = {
    "raw_urban_counts": uncleaned.raw_urban_counts,
    "raw_urban_mean_income": uncleaned.raw_urban_mean_income,
    "raw_urban_income_range": uncleaned.raw_urban_income_range,
    "raw_urban_occupation_ranking": uncleaned.raw_urban_occupation_ranking,
    "raw_top_earner_occupation": uncleaned.raw_top_earner_occupation,
    "raw_top_earner_industry": uncleaned.raw_top_earner_industry,
}


def raw_cohort_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Compare the two largest ethnic groups of the uncleaned survey.

    Writes the ethnic ranking of all rows, the cohorts table (17 columns,
    NULL incomes and copies kept), gender counts and shares, the urban
    counts, mean income, income range, occupation ranking and top earners,
    and the counts at or above each cohort's mean with their gender shares;
    returns the cohorts table.
    """
    out = output or run_folder(spark, "raw_cohort_report")
    raw = respondents(spark, folder)
    cohorts = write_table(pop.raw_cohorts(raw), f"{out}/raw_cohorts")
    urban = cohorts.where(F.col(AREA) == F.lit(URBAN))
    answers = {f"{out}/raw_ethnicity_ranking": uncleaned.raw_ethnicity_ranking(spark, folder, raw=raw)}
    answers.update({f"{out}/{name}": answer(spark, folder, raw_cohorts=cohorts) for name, answer in RAW_COHORT_ANSWERS.items()})
    answers.update({f"{out}/{name}": answer(spark, folder, urban=urban) for name, answer in URBAN_ANSWERS.items()})
    write_tables(answers)
    return cohorts


RAW_COHORT_REPORT_SQL = f"""
WITH {RAW_POPULATIONS_SQL}
SELECT * FROM raw_cohorts
"""

VIEW_NAMES = ("raw", "valid", "clean", "cohorts")


def register_views(raw: DataFrame, prefix: str = "") -> dict[str, DataFrame]:
    """Register the raw, valid, clean and cohort populations as temporary SQL views.

    Views are lazy: each SQL query over them runs its own optimised plan,
    with filters and column pruning pushed to the survey scan.
    """
    frames = {
        "raw": raw,
        "valid": pop.valid(raw),
        "clean": pop.clean(raw),
        "cohorts": pop.cohorts(raw),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return frames


def survey_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the population views and return their sizes, computed through SQL."""
    register_views(respondents(spark, folder))
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{v}' AS view_name, count(*) AS rows FROM {v}" for v in VIEW_NAMES
        )
    )


SURVEY_SQL_VIEWS_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT 'raw' AS view_name, count(*) AS rows FROM respondents
UNION ALL SELECT 'valid', count(*) FROM valid
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT 'cohorts', count(*) FROM cohorts
"""
