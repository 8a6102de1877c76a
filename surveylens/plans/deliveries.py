"""Queries over the raw survey deliveries.

Reading every delivery permissively, the quarantine list of lines that
cannot be loaded, files received more than once and records that belong to
another wave than their file's name says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.functions import parsing
from surveylens.schema import SURVEY_SCHEMA
from surveylens.session import run_folder
from surveylens.sources import deliveries as dl
from surveylens.sources.tables import survey_lines, write_table


def read_survey_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered record, re-deliveries included, typed by position.

    Missing trailing fields are NULL, fields past the 17th are dropped, and a
    number that does not parse is NULL while the rest of the row stays.
    """
    return dl.typed_records(dl.data_lines(survey_lines(spark, folder)))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest deliveries that cannot be loaded, with the reason."""
    data = dl.with_reason(dl.data_lines(dl.latest_delivery_lines(lines, distinct=False)))
    return data.where(F.col("reason").isNotNull()).select(dl.FILE, dl.LINE_NO, "reason", dl.LINE)


def malformed_survey_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the quarantine list of delivered lines that cannot be loaded, and return it."""
    output = output or run_folder(spark, "malformed_survey_lines")
    return write_table(malformed_lines(survey_lines(spark, folder)), output)


LATEST_DATA_LINES_SQL = """
latest AS (
  SELECT DISTINCT l.file_name, l.line_no, l.line FROM survey_lines l
  JOIN (SELECT file_name, max(received_at) AS r FROM survey_lines GROUP BY file_name) m
    ON l.file_name = m.file_name AND l.received_at = m.r
),
data AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f
  FROM latest WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''
)
"""

_INT_OK = "(f[{i}] = '' OR (regexp_full_match(f[{i}], '-?[0-9]+') AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL))"
BAD_NUMBER_SQL = " OR ".join(
    ["NOT (f[1] = '' OR regexp_full_match(f[1], '[0-9]{1,26}'))"]
    + [f"NOT {_INT_OK.format(i=i)}" for i in (2, 3, 4, 5, 8, 12)]
    + ["NOT (f[17] = '' OR regexp_full_match(f[17], '-?[0-9]+(\\.[0-9]+)?'))"]
)

MALFORMED_SURVEY_LINES_SQL = f"""
WITH {LATEST_DATA_LINES_SQL}
SELECT file_name, line_no,
       CASE WHEN len(f) <> 17 THEN 'field_count' ELSE 'bad_number' END AS reason, line
FROM data WHERE len(f) <> 17 OR ({BAD_NUMBER_SQL})
"""


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once: how often, first and last time."""
    deliveries = survey_lines(spark, folder).select(dl.FILE, dl.RECEIVED).distinct()
    return (
        deliveries.groupBy(dl.FILE)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min(dl.RECEIVED).alias("first_received_at"),
            F.max(dl.RECEIVED).alias("last_received_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


REDELIVERED_FILES_SQL = """
SELECT file_name, count(DISTINCT received_at) AS deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM survey_lines GROUP BY file_name HAVING count(DISTINCT received_at) >= 2
"""


def late_wave_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the latest deliveries whose year and month differ from their file's wave."""
    data = dl.data_lines(dl.latest_delivery_lines(survey_lines(spark, folder), distinct=False))
    fields = F.col("fields")
    year = parsing.parse_integer(parsing.raw_field(fields, 1))
    month = parsing.parse_integer(parsing.raw_field(fields, 2))
    file_year, file_month = dl.file_wave(F.col(dl.FILE))
    out = data.select(
        dl.FILE,
        dl.LINE_NO,
        year.alias("anio"),
        month.alias("mes"),
        file_year.alias("file_anio"),
        file_month.alias("file_mes"),
    )
    # NULL year or month, or a different wave; each parsed value is read once.
    same_year = F.coalesce(F.col("anio") == F.col("file_anio"), F.lit(False))
    same_month = F.coalesce(F.col("mes") == F.col("file_mes"), F.lit(False))
    return out.where(~(same_year & same_month))


LATE_WAVE_ROWS_SQL = f"""
WITH {LATEST_DATA_LINES_SQL},
w AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(coalesce(f[2], ''), '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS anio,
         CASE WHEN regexp_full_match(coalesce(f[3], ''), '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS mes,
         CAST(regexp_extract(file_name, '^envio_([0-9]{{4}})_([0-9]{{2}})_', 1) AS INTEGER) AS file_anio,
         CAST(regexp_extract(file_name, '^envio_([0-9]{{4}})_([0-9]{{2}})_', 2) AS INTEGER) AS file_mes
  FROM data
)
SELECT * FROM w
WHERE anio IS NULL OR mes IS NULL OR anio <> file_anio OR mes <> file_mes
"""


def _typed_select_sql() -> str:
    cols = []
    for i, f in enumerate(SURVEY_SCHEMA.fields, start=1):
        v = f"f[{i}]"
        kind = type(f.dataType).__name__
        if kind == "DecimalType":
            e = f"CASE WHEN regexp_full_match({v}, '[0-9]{{1,26}}') THEN CAST({v} AS DECIMAL(26,0)) END"
        elif kind == "IntegerType":
            e = f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"
        elif kind == "DoubleType":
            e = f"CASE WHEN regexp_full_match({v}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({v} AS DOUBLE) END"
        else:
            e = f"NULLIF({v}, '')"
        cols.append(f"{e} AS {f.name}")
    return ",\n       ".join(cols)


TYPED_SELECT_SQL = _typed_select_sql()

READ_SURVEY_TEXT_SQL = f"""
WITH d AS (SELECT DISTINCT file_name, received_at, line_no, line FROM survey_lines),
data AS (
  SELECT string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f
  FROM d WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''
)
SELECT {TYPED_SELECT_SQL}
FROM data
"""
