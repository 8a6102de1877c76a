"""The survey record: its declared schema, column groups and coded labels.

Every survey file binds its 17 fields to these columns by position. The
record is flat and every column is nullable. Category values are whole
strings of the form ``"<code> - <label>"`` and compare exactly: case, spaces
and accents all matter.
"""

from __future__ import annotations

from pyspark.sql import types as T

SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("id_persona", T.DecimalType(26, 0)),
        T.StructField("anio", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("provincia", T.IntegerType()),
        T.StructField("canton", T.IntegerType()),
        T.StructField("area", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("edad", T.IntegerType()),
        T.StructField("estado_civil", T.StringType()),
        T.StructField("nivel_de_instruccion", T.StringType()),
        T.StructField("etnia", T.StringType()),
        T.StructField("ingreso_laboral", T.IntegerType()),
        T.StructField("condicion_actividad", T.StringType()),
        T.StructField("sectorizacion", T.StringType()),
        T.StructField("grupo_ocupacion", T.StringType()),
        T.StructField("rama_actividad", T.StringType()),
        T.StructField("factor_expansion", T.DoubleType()),
    ]
)

SURVEY_COLUMNS = [f.name for f in SURVEY_SCHEMA.fields]

# The labour income: the one measure every analysis is about.
INCOME = "ingreso_laboral"
COHORT = "etnia"
AREA = "area"
GENDER = "genero"
YEAR = "anio"
MONTH = "mes"
OCCUPATION = "grupo_ocupacion"
INDUSTRY = "rama_actividad"
WEIGHT = "factor_expansion"
PERSON = "id_persona"

# The eight columns kept for the analyses once missing incomes are dropped.
ANALYSIS_COLUMNS = [
    "id_persona",
    "anio",
    "area",
    "genero",
    "etnia",
    "ingreso_laboral",
    "grupo_ocupacion",
    "rama_actividad",
]

# Columns whose values are codebook labels.
CODED_COLUMNS = [
    "area",
    "genero",
    "estado_civil",
    "nivel_de_instruccion",
    "etnia",
    "condicion_actividad",
    "sectorizacion",
    "grupo_ocupacion",
    "rama_actividad",
]

# Numeric columns, profiled with mean and standard deviation.
INTEGER_COLUMNS = ["anio", "mes", "provincia", "canton", "edad", "ingreso_laboral"]
NUMERIC_COLUMNS = ["id_persona", *INTEGER_COLUMNS, "factor_expansion"]

# Survey labels the named analyses filter and pivot on, exactly as coded.
MAN = "1 - Hombre"
WOMAN = "2 - Mujer"
URBAN = "1 - Urbana"
RURAL = "2 - Rural"
GENDERS = [MAN, WOMAN]
AREAS = [URBAN, RURAL]

# Segment of the cleaned analyses: cohort x area x gender, values as stored.
SEGMENT = [COHORT, AREA, GENDER]
