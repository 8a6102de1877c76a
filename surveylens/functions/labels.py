"""Label and share formatting helpers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(labels: Column) -> Column:
    """Unicode NFC, lower case, trimmed, inner white space runs collapsed to one space.

    Spark has no Unicode normalisation function, so this runs in Python over
    Arrow batches; callers apply it to distinct values, never to every row.
    The function is built here so that it ships to executors by value.
    """

    def normalize(texts: pd.Series) -> pd.Series:
        import unicodedata

        return texts.map(
            lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).lower().split())
        )

    return F.pandas_udf(normalize, "string")(labels)


def percent_label(n: Column, total: Column) -> Column:
    """``100 * n / total`` rounded half up to two decimals, with a percent sign.

    Integer arithmetic on hundredths of a percent keeps the rounding exact,
    where formatting a double could round a value just below a half-way point.
    """
    a = F.lit(20000) * n.cast("long") + total.cast("long")
    b = F.lit(2) * total.cast("long")
    guess = F.floor(a / b).cast("long")
    hundredths = (
        F.when(guess * b > a, guess - 1)
        .when((guess + 1) * b <= a, guess + 1)
        .otherwise(guess)
    )
    return F.when(
        total > 0,
        F.format_string(
            "%d.%02d%%", F.floor(hundredths / 100).cast("long"), F.pmod(hundredths, F.lit(100))
        ),
    )
