"""Sources: the Parquet survey tables and delimited survey files."""

from surveylens.sources.delimited import read_survey, write_survey
from surveylens.sources.tables import (
    category_codes,
    read_table,
    respondents,
    survey_lines,
    table_path,
)

__all__ = [
    "category_codes",
    "read_survey",
    "read_table",
    "respondents",
    "survey_lines",
    "table_path",
    "write_survey",
]
