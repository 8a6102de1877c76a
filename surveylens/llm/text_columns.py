"""Column expressions on document texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def lines(text: str) -> Column:
    r"""The \n-separated lines of a text column; null counts as one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_fields(documents: DataFrame, added: Column, names: Sequence[str]) -> DataFrame:
    """The documents with the fields of a struct column, which replace columns of these names.

    Columns of any other name stay, also those with dots in it.
    """
    packed = documents.select(F.struct("*").alias("row"), added.alias("added"))
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c.lower() not in names]
    return packed.select(*kept, *[F.col("added")[c].alias(c) for c in names])


def each_text(texts: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow batch one after another, so that only one is held twice."""
    return (text.as_py() for text in texts)
