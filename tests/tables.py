"""Building small survey tables on disk for query-level tests."""

from __future__ import annotations

import datetime as dt

from surveylens.schema import SURVEY_COLUMNS, SURVEY_SCHEMA
from surveylens.sources.tables import table_path

LINES_DDL = "file_name STRING, line_no BIGINT, line STRING, received_at TIMESTAMP"
CODES_DDL = "variable STRING, code INT, value_text STRING, description STRING"


def person(**values):
    """A survey row as a tuple in schema order; unnamed columns are NULL."""
    unknown = set(values) - set(SURVEY_COLUMNS)
    assert not unknown, unknown
    return tuple(values.get(c) for c in SURVEY_COLUMNS)


def write_respondents(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, SURVEY_SCHEMA).coalesce(1).write.parquet(table_path(folder, "respondents"))


def write_lines(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, LINES_DDL).coalesce(1).write.parquet(table_path(folder, "survey_lines"))


def write_codes(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, CODES_DDL).coalesce(1).write.parquet(table_path(folder, "category_codes"))


def at(day: int) -> dt.datetime:
    return dt.datetime(2019, 1, day, 12, 0, 0)
