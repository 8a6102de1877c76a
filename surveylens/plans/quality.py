"""Data quality queries over the survey table.

Exact copies, conflicting records of one person in one wave, values outside
the codebook and misspelt variants of codebook labels. Queries that are
jobs write their outputs into a fresh run folder under the session's
checkpoint directory and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.operators import quality, tabulation
from surveylens.operators.spreading import distinct_rows
from surveylens.schema import CODED_COLUMNS, MONTH, PERSON, SURVEY_COLUMNS, YEAR
from surveylens.session import checkpoint_root, run_folder
from surveylens.sources.tables import category_codes, respondents, write_table, write_tables

_ALL = ", ".join(SURVEY_COLUMNS)


def duplicate_respondent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows identical in all 17 columns, with their number of copies."""
    return quality.duplicate_rows(respondents(spark, folder))


DUPLICATE_RESPONDENT_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM respondents GROUP BY ALL HAVING count(*) >= 2
"""


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct row, NULL equal to NULL; rows differing anywhere all stay."""
    return distinct_rows(df)


def dedup_respondents(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the survey table without exact repeated rows, and return it."""
    output = output or run_folder(spark, "dedup_respondents")
    return write_table(deduplicate(respondents(spark, folder)), output)


DEDUP_RESPONDENTS_SQL = "SELECT DISTINCT * FROM respondents"


def conflicting_person_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Person ids holding two or more different records within one survey wave."""
    return quality.conflicting_versions(respondents(spark, folder), [PERSON, YEAR, MONTH])


CONFLICTING_PERSON_IDS_SQL = """
SELECT id_persona, anio, mes, count(*) AS versions
FROM (SELECT DISTINCT * FROM respondents
      WHERE id_persona IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL)
GROUP BY id_persona, anio, mes HAVING count(*) >= 2
"""


def invalid_category_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine rows whose coded values are missing from the codebook.

    Every row is written with the names of its invalid columns: the rows that
    pass into ``<output>/quarantined=false`` and the quarantined ones apart into
    ``<output>/quarantined=true``. Each part is a write of its own, as one write
    into both folders would first sort all rows by folder. Returns the
    quarantined rows, read back from their folder alone.
    """
    output = output or run_folder(spark, "invalid_category_rows")
    marked = quality.flag_invalid_columns(
        respondents(spark, folder), category_codes(spark, folder), CODED_COLUMNS
    )
    invalid, bad = F.size("bad_columns") > 0, f"{output}/quarantined=true"
    written = write_tables({bad: marked.where(invalid), f"{output}/quarantined=false": marked.where(~invalid)})
    return written[bad].select(*SURVEY_COLUMNS, "bad_columns")


def _invalid_sql() -> str:
    checks = ", ".join(
        f"CASE WHEN {c} IS NOT NULL AND {c} NOT IN "
        f"(SELECT value_text FROM category_codes WHERE variable = '{c}') THEN '{c}' END"
        for c in sorted(CODED_COLUMNS)
    )
    return (
        f"SELECT * FROM (SELECT {_ALL}, list_filter([{checks}], lambda x: x IS NOT NULL) AS bad_columns "
        "FROM respondents) WHERE len(bad_columns) > 0"
    )


INVALID_CATEGORY_ROWS_SQL = _invalid_sql()


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt coded values that normalise to exactly one codebook label, with counts."""
    return quality.label_variants(
        respondents(spark, folder), category_codes(spark, folder), CODED_COLUMNS
    )


def _variants_sql() -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{c}' AS variable, {c} AS value FROM respondents WHERE {c} IS NOT NULL"
        for c in CODED_COLUMNS
    )
    norm = "lower(trim(regexp_replace(nfc_normalize({x}), '\\s+', ' ', 'g')))"
    return f"""
WITH v AS (SELECT variable, value, count(*) AS n FROM ({unions}) GROUP BY ALL),
unknown AS (SELECT * FROM v WHERE NOT EXISTS (
  SELECT 1 FROM category_codes c WHERE c.variable = v.variable AND c.value_text = v.value)),
m AS (SELECT u.variable, u.value, u.n, c.value_text FROM unknown u JOIN category_codes c
      ON c.variable = u.variable AND {norm.format(x='c.value_text')} = {norm.format(x='u.value')})
SELECT variable, value, min(value_text) AS canonical, n FROM m
GROUP BY variable, value, n HAVING count(*) = 1
"""


LABEL_VARIANTS_SQL = _variants_sql()


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value of every coded column, NULL and each variant spelling its own value."""
    return tabulation.value_counts(respondents(spark, folder), CODED_COLUMNS)


VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM respondents GROUP BY {c}"
    for c in CODED_COLUMNS
)


def canonical_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """The survey table with misspelt coded values replaced by their codebook label."""
    checkpoint_root(spark)
    return quality.canonicalize_labels(
        respondents(spark, folder), category_codes(spark, folder), CODED_COLUMNS
    )


def _canonical_sql() -> str:
    joins = " ".join(
        f"LEFT JOIN vm m{i} ON m{i}.variable = '{c}' AND m{i}.value = r.{c}"
        for i, c in enumerate(CODED_COLUMNS)
    )
    index = {c: i for i, c in enumerate(CODED_COLUMNS)}
    cols = ", ".join(
        f"coalesce(m{index[c]}.canonical, r.{c}) AS {c}" if c in index else f"r.{c}" for c in SURVEY_COLUMNS
    )
    return f"WITH vm AS ({LABEL_VARIANTS_SQL}) SELECT {cols} FROM respondents r {joins}"


CANONICAL_RESPONDENTS_SQL = _canonical_sql()
