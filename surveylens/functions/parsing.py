"""Column expressions that parse raw delivery lines into typed survey fields.

All of them are built-in Spark expressions, so parsing runs inside
whole-stage code generation. A field that does not parse becomes NULL; no
expression raises on bad input, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegerType, StringType

from surveylens.schema import SURVEY_SCHEMA

FIELD_COUNT = len(SURVEY_SCHEMA.fields)

# Accepted spellings of numbers in delivered files, each captured whole as group 1.
# They end in \z because $ would also match before a final line terminator.
INTEGER_PATTERN = r"^(-?[0-9]+)\z"  # optional minus sign and digits, leading zeros allowed
ID_PATTERN = r"^([0-9]{1,26})\z"  # a person id has at most 26 digits
DECIMAL_PATTERN = r"^(-?[0-9]+(\.[0-9]+)?)\z"  # a plain decimal number


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """The tab-separated fields of a line, empty trailing fields kept."""
    return F.split(line, "\t", -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) as text; NULL when empty or missing."""
    return F.nullif(F.get(fields, position), F.lit(""))


def raw_field(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) as written, '' when empty, NULL when missing."""
    return F.get(fields, position)


def _matched(text: Column, pattern: str) -> Column:
    # The whole text when it matches, else '' (which no cast accepts); the text is
    # referenced once, so an inlined filter evaluates it once.
    return F.regexp_extract(text, pattern, 1)


def parse_integer(text: Column) -> Column:
    """An INT from optional minus sign and digits; NULL if malformed, empty or out of range."""
    return _matched(text, INTEGER_PATTERN).try_cast(IntegerType())


def parse_person_id(text: Column) -> Column:
    """A DECIMAL(26,0) person id from up to 26 digits; NULL otherwise."""
    return _matched(text, ID_PATTERN).try_cast(DecimalType(26, 0))


def parse_decimal(text: Column) -> Column:
    """A DOUBLE from a plain decimal number; NULL otherwise."""
    return _matched(text, DECIMAL_PATTERN).try_cast(DoubleType())


def plain_decimal(x: Column) -> Column:
    """A DOUBLE as the shortest decimal that reads back as the same number, without an exponent."""
    text = x.cast("string")
    sign, whole, fraction, exponent = (
        F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z", k) for k in range(1, 5)
    )
    digits = F.concat(whole, F.regexp_replace(fraction, r"0+\z", ""))
    places = exponent.try_cast("int")
    rest = F.substring(digits, places + 2, F.length(digits))
    large = F.concat(F.rpad(digits, places + 1, "0"), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits)
    return F.when(places.isNull(), text).otherwise(F.concat(sign, F.when(places >= 0, large).otherwise(small)))


def parser_for(dtype: DataType):
    if isinstance(dtype, DecimalType):
        return parse_person_id
    if isinstance(dtype, IntegerType):
        return parse_integer
    if isinstance(dtype, DoubleType):
        return parse_decimal
    if isinstance(dtype, StringType):
        return lambda text: text
    raise TypeError(f"no parser for {dtype}")


def typed_fields(fields: Column) -> list[Column]:
    """The 17 survey columns bound by position from an array of text fields."""
    return [
        (field(fields, i) if isinstance(f.dataType, StringType) else parser_for(f.dataType)(raw_field(fields, i))).alias(f.name)
        for i, f in enumerate(SURVEY_SCHEMA.fields)
    ]


def _kind(dtype: DataType) -> str:
    if isinstance(dtype, DecimalType):
        return "id"
    if isinstance(dtype, IntegerType):
        return "int"
    if isinstance(dtype, DoubleType):
        return "decimal"
    return "text"


# How each of the 17 fields parses, in schema order.
FIELD_KINDS = [_kind(f.dataType) for f in SURVEY_SCHEMA.fields]


def has_bad_number(fields: Column) -> Column:
    """True when a non-empty numeric field fails to parse.

    One higher-order ``exists`` over the fields paired with their kinds, so
    the array is referenced once even where the optimizer inlines it.
    """
    kinds = F.array(*[F.lit(k) for k in FIELD_KINDS])

    def bad(pair: Column) -> Column:
        text, kind = pair["text"], pair["kind"]
        present = text.isNotNull() & (text != F.lit(""))
        return (
            F.when(kind == "id", present & parse_person_id(text).isNull())
            .when(kind == "int", present & parse_integer(text).isNull())
            .when(kind == "decimal", present & parse_decimal(text).isNull())
            .otherwise(F.lit(False))
        )

    return F.exists(F.arrays_zip(fields.alias("text"), kinds.alias("kind")), bad)
