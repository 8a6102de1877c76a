"""Survey deliveries received as raw text lines.

A delivery is one ``(file_name, received_at)`` pair: a tab-delimited text
file whose lines are the distinct ``(line_no, line)`` rows of that pair.
Line 1 is a header and is skipped whatever its names; blank lines are
ignored; one trailing carriage return is not data. Fields bind to the
survey columns by position.

Everything here is built-in column expressions plus joins and aggregates,
so it runs inside Spark's generated code on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylens.functions import parsing

FILE = "file_name"
LINE_NO = "line_no"
LINE = "line"
RECEIVED = "received_at"

# Delivery file names: envio_<year>_<month>_<lot>_<batch>.tsv
FILE_WAVE_PATTERN = r"^envio_([0-9]{4})_([0-9]{2})_"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each delivery's distinct lines; identical repeated rows count once."""
    return lines.select(FILE, RECEIVED, LINE_NO, LINE).dropDuplicates([FILE, RECEIVED, LINE_NO, LINE])


def latest_delivery_times(lines: DataFrame) -> DataFrame:
    """The latest ``received_at`` of every file name."""
    return lines.groupBy(FILE).agg(F.max(RECEIVED).alias(RECEIVED))


def latest_delivery_lines(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """The (distinct) lines of each file's latest delivery only.

    The per-file latest times are an aggregate with one row per file; the
    join back matches on file and time, and adaptive execution broadcasts
    that side once it has measured it as small.
    """
    latest = latest_delivery_times(lines)
    kept = lines.join(latest, [FILE, RECEIVED], "left_semi")
    return distinct_lines(kept) if distinct else kept


def _split(lines: DataFrame) -> DataFrame:
    text = parsing.strip_carriage_return(F.col(LINE))
    is_data = (F.col(LINE_NO) > 1) & (text != F.lit(""))
    return lines.withColumn("is_data", is_data).withColumn(
        "fields", F.when(F.col("is_data"), parsing.split_fields(text))
    )


def data_lines(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Lines that carry a record: not the header, not blank once the carriage return is gone.

    With ``distinct``, repeated identical lines of a delivery count once; they
    are dropped before parsing, so every distinct line is split once. Adds
    ``fields``, the line split on tabs.
    """
    source = distinct_lines(lines) if distinct else lines
    return _split(source).where(F.col("is_data")).drop("is_data")


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``is_data``, its ``fields`` and, for data lines, the malformed ``reason``."""
    split = _split(lines)
    return split.withColumn("reason", F.when(F.col("is_data"), malformed_reason(F.col("fields"))))


def malformed_reason(fields: Column) -> Column:
    """'field_count' unless exactly 17 fields, else 'bad_number' if a number fails, else NULL."""
    return F.when(F.size(fields) != parsing.FIELD_COUNT, F.lit("field_count")).when(
        parsing.has_bad_number(fields), F.lit("bad_number")
    )


def typed_records(data: DataFrame, *keep: str) -> DataFrame:
    """The 17 typed survey columns of each data line (bad numbers NULL), plus ``keep``."""
    return data.select(*parsing.typed_fields(F.col("fields")), *keep)


def with_reason(data: DataFrame) -> DataFrame:
    return data.withColumn("reason", malformed_reason(F.col("fields")))


def file_wave(file_name: Column) -> tuple[Column, Column]:
    """The survey year and month a delivery file is named for."""
    year = F.regexp_extract(file_name, FILE_WAVE_PATTERN, 1)
    month = F.regexp_extract(file_name, FILE_WAVE_PATTERN, 2)
    return (
        F.when(year != "", year.cast("int")),
        F.when(month != "", month.cast("int")),
    )

