"""Reading headed, tab-delimited survey files under the declared schema.

The load is permissive and positional: header names are ignored, field i
binds to column i, a field that does not parse becomes NULL while the rest
of the row stays, short rows are padded with NULL and extra fields dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from surveylens.functions.parsing import parser_for, plain_decimal, strip_carriage_return
from surveylens.schema import SURVEY_SCHEMA

DEFAULT_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    # A carriage return inside a field is data and does not end the record.
    "lineSep": "\n",
    # Survey text may hold quote characters; they are data, not quoting.
    "quote": "\u0000",
    "enforceSchema": "true",
}


def read_survey(
    spark: SparkSession, path: str, schema: StructType = SURVEY_SCHEMA, **options: str
) -> DataFrame:
    """Read delimited survey files at ``path`` with ``schema``; options override the defaults.

    Fields are read as text and parsed by the same strict rules as delivered lines. One
    carriage return at the end of a record is not data. Records of white space only are
    skipped, also those of empty fields.
    """
    opts = {**DEFAULT_OPTIONS, **{k: str(v) for k, v in options.items()}}
    # The column after the last one shows whether a record has fields beyond the schema.
    names = [f"field_{i}" for i in range(len(schema.fields) + 1)]
    text = spark.read.schema(", ".join(f"{n} STRING" for n in names)).options(**opts).csv(path)

    def value(i: int):
        is_last = F.coalesce(*names[i + 1 :]).isNull()
        return F.when(is_last, F.nullif(strip_carriage_return(F.col(names[i])), F.lit(""))).otherwise(F.col(names[i]))

    return text.select(*[parser_for(f.dataType)(value(i)).alias(f.name) for i, f in enumerate(schema.fields)])


def write_survey(df: DataFrame, path: str, **options: str) -> None:
    """Write a survey table as headed, tab-delimited text (the delivery format)."""
    opts = {"sep": "\t", "header": "true", "quote": "\u0000", "emptyValue": "", **options}
    columns = [
        plain_decimal(F.col(f.name)).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*columns).write.options(**opts).csv(path)
