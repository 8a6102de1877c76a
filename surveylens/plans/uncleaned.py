"""Analyses of the uncleaned survey table.

These answer the first questions asked of the survey, before any cleaning:
NULL incomes, extreme and code values and repeated rows all stay. Cohorts
are the two commonest non-NULL ``etnia`` values of the whole table; groups
are values as stored, so NULLs and misspelt variants form their own groups.
Beside each query is SQL stating the same result, compared in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens.operators import segments, tabulation
from surveylens.operators.profiling import approx_quantiles
from surveylens.plans import populations as pop
from surveylens.plans.sql import RAW_POPULATIONS_SQL
from surveylens.schema import (
    AREA,
    AREAS,
    COHORT,
    GENDER,
    GENDERS,
    INCOME,
    INDUSTRY,
    OCCUPATION,
    PERSON,
    URBAN,
    MAN,
    YEAR,
)
from surveylens.sources.tables import respondents

URBAN_GROUP = [COHORT, GENDER]


def _given(df: DataFrame | None, build) -> DataFrame:
    return build() if df is None else df


def raw_ethnicity_ranking(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    """All respondents per ethnic group, largest first, with their place."""
    return tabulation.frequencies(_given(raw, lambda: respondents(spark, folder)), COHORT)


RAW_ETHNICITY_RANKING_SQL = """
SELECT etnia, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, etnia ASC NULLS FIRST) AS INTEGER) AS position
FROM respondents GROUP BY etnia
"""


def raw_gender_counts(spark: SparkSession, folder: str, raw_cohorts: DataFrame | None = None) -> DataFrame:
    """Rows per gender value in each of the two largest ethnic groups."""
    rows = _given(raw_cohorts, lambda: pop.raw_cohorts(respondents(spark, folder)))
    return rows.groupBy(COHORT, GENDER).agg(F.count(F.lit(1)).alias("n"))


RAW_GENDER_COUNTS_SQL = f"""
WITH {RAW_POPULATIONS_SQL}
SELECT etnia, genero, count(*) AS n FROM raw_cohorts GROUP BY etnia, genero
"""


def raw_gender_shares(spark: SparkSession, folder: str, raw_cohorts: DataFrame | None = None) -> DataFrame:
    """Each gender value's percentage of its cohort's rows."""
    return tabulation.shares(_given(raw_cohorts, lambda: pop.raw_cohorts(respondents(spark, folder))), GENDER, [COHORT])


RAW_GENDER_SHARES_SQL = f"""
WITH {RAW_POPULATIONS_SQL}
SELECT etnia, genero, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY etnia) AS pct
FROM raw_cohorts GROUP BY etnia, genero
"""


def share_percent_labels(spark: SparkSession, folder: str, raw_cohorts: DataFrame | None = None) -> DataFrame:
    """Gender shares per cohort, labelled as percentages with two decimals."""
    return tabulation.labelled_shares(_given(raw_cohorts, lambda: pop.raw_cohorts(respondents(spark, folder))), GENDER, [COHORT])


SHARE_PERCENT_LABELS_SQL = f"""
WITH {RAW_POPULATIONS_SQL},
c AS (SELECT etnia, genero, count(*) AS n, sum(count(*)) OVER (PARTITION BY etnia) AS total
      FROM raw_cohorts GROUP BY etnia, genero),
h AS (SELECT *, CAST((20000 * n + total) // (2 * total) AS BIGINT) AS hundredths FROM c)
SELECT etnia, genero, n, 100.0 * n / total AS pct,
       CAST(hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0') || '%' AS label
FROM h
"""


def raw_urban_counts(spark: SparkSession, folder: str, urban: DataFrame | None = None) -> DataFrame:
    """Urban rows per gender value in each of the two largest ethnic groups."""
    rows = _given(urban, lambda: pop.urban(respondents(spark, folder)))
    return rows.groupBy(*URBAN_GROUP).agg(F.count(F.lit(1)).alias("n"))


RAW_URBAN_COUNTS_SQL = f"""
WITH {RAW_POPULATIONS_SQL}
SELECT etnia, genero, count(*) AS n FROM urban GROUP BY etnia, genero
"""


def raw_urban_mean_income(spark: SparkSession, folder: str, urban: DataFrame | None = None) -> DataFrame:
    """Mean income of urban men and women per cohort, NULL incomes skipped."""
    rows = _given(urban, lambda: pop.urban(respondents(spark, folder)))
    return rows.groupBy(*URBAN_GROUP).agg(F.avg(INCOME).alias("mean_income"))


RAW_URBAN_MEAN_INCOME_SQL = f"""
WITH {RAW_POPULATIONS_SQL}
SELECT etnia, genero, avg(ingreso_laboral) AS mean_income FROM urban GROUP BY etnia, genero
"""


def raw_urban_occupation_ranking(spark: SparkSession, folder: str, urban: DataFrame | None = None) -> DataFrame:
    """Occupation groups of urban men and women per cohort, by frequency."""
    return tabulation.frequencies(_given(urban, lambda: pop.urban(respondents(spark, folder))), OCCUPATION, URBAN_GROUP)


RAW_URBAN_OCCUPATION_RANKING_SQL = f"""
WITH {RAW_POPULATIONS_SQL}
SELECT etnia, genero, grupo_ocupacion, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY etnia, genero
                               ORDER BY count(*) DESC, grupo_ocupacion ASC NULLS FIRST) AS INTEGER) AS position
FROM urban GROUP BY etnia, genero, grupo_ocupacion
"""


def raw_urban_income_range(spark: SparkSession, folder: str, urban: DataFrame | None = None) -> DataFrame:
    """Lowest and highest income of urban men and women per cohort."""
    rows = _given(urban, lambda: pop.urban(respondents(spark, folder)))
    return rows.groupBy(*URBAN_GROUP).agg(
        F.min(INCOME).alias("min_income"), F.max(INCOME).alias("max_income")
    )


RAW_URBAN_INCOME_RANGE_SQL = f"""
WITH {RAW_POPULATIONS_SQL}
SELECT etnia, genero, min(ingreso_laboral) AS min_income, max(ingreso_laboral) AS max_income
FROM urban GROUP BY etnia, genero
"""


def _urban_top_earners(spark: SparkSession, folder: str, urban: DataFrame | None, *attributes: str) -> DataFrame:
    rows = _given(urban, lambda: pop.urban(respondents(spark, folder))).select(*URBAN_GROUP, *attributes, INCOME)
    return segments.rows_at_group_max(rows, INCOME, URBAN_GROUP).drop(INCOME)


def raw_top_earner_occupation(spark: SparkSession, folder: str, urban: DataFrame | None = None) -> DataFrame:
    """Occupation of every urban top earner per cohort and gender, copies kept."""
    return _urban_top_earners(spark, folder, urban, OCCUPATION)


_URBAN_TOPS_SQL = f"""
WITH {RAW_POPULATIONS_SQL},
tops AS (SELECT etnia, genero, max(ingreso_laboral) AS top FROM urban GROUP BY etnia, genero),
top_rows AS (
  SELECT u.* FROM urban u JOIN tops t
    ON u.etnia = t.etnia AND u.genero IS NOT DISTINCT FROM t.genero AND u.ingreso_laboral = t.top
)
"""

RAW_TOP_EARNER_OCCUPATION_SQL = _URBAN_TOPS_SQL + "SELECT etnia, genero, grupo_ocupacion FROM top_rows"


def raw_top_earner_industry(spark: SparkSession, folder: str, urban: DataFrame | None = None) -> DataFrame:
    """Occupation and industry of every urban top earner per cohort and gender."""
    return _urban_top_earners(spark, folder, urban, OCCUPATION, INDUSTRY)


RAW_TOP_EARNER_INDUSTRY_SQL = (
    _URBAN_TOPS_SQL + "SELECT etnia, genero, grupo_ocupacion, rama_actividad FROM top_rows"
)


def raw_above_mean_counts(spark: SparkSession, folder: str, raw_cohorts: DataFrame | None = None) -> DataFrame:
    """Per cohort: its mean income and how many earn at or above it."""
    rows = segments.with_group_mean(
        _given(raw_cohorts, lambda: pop.raw_cohorts(respondents(spark, folder))), INCOME, [COHORT], "mean_income", small=True
    )
    return rows.groupBy(COHORT, "mean_income").agg(
        F.count_if(F.col(INCOME) >= F.col("mean_income")).alias("n")
    )


RAW_ABOVE_MEAN_COUNTS_SQL = f"""
WITH {RAW_POPULATIONS_SQL},
means AS (SELECT etnia, avg(ingreso_laboral) AS mean_income FROM raw_cohorts GROUP BY etnia)
SELECT m.etnia, m.mean_income,
       CAST(count(CASE WHEN c.ingreso_laboral >= m.mean_income THEN 1 END) AS BIGINT) AS n
FROM raw_cohorts c JOIN means m ON c.etnia = m.etnia GROUP BY m.etnia, m.mean_income
"""


def raw_above_mean_gender_shares(spark: SparkSession, folder: str, raw_cohorts: DataFrame | None = None) -> DataFrame:
    """Gender split of those at or above their cohort's mean, as shares of them."""
    above = segments.above_group_mean(
        _given(raw_cohorts, lambda: pop.raw_cohorts(respondents(spark, folder))), INCOME, [COHORT], inclusive=True, small=True
    )
    return tabulation.shares(above, GENDER, [COHORT])


RAW_ABOVE_MEAN_GENDER_SHARES_SQL = f"""
WITH {RAW_POPULATIONS_SQL},
means AS (SELECT etnia, avg(ingreso_laboral) AS mean_income FROM raw_cohorts GROUP BY etnia),
above AS (SELECT c.* FROM raw_cohorts c JOIN means m ON c.etnia = m.etnia
          WHERE c.ingreso_laboral >= m.mean_income)
SELECT etnia, genero, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY etnia) AS pct
FROM above GROUP BY etnia, genero
"""


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the eight cohort-area-gender segments, empty segments as 0."""
    raw = respondents(spark, folder)
    top = segments.top_categories(raw, COHORT, pop.COHORT_COUNT)
    grid = top.select(
        COHORT, F.explode(F.array(*[F.lit(a) for a in AREAS])).alias(AREA)
    ).select(COHORT, AREA, F.explode(F.array(*[F.lit(g) for g in GENDERS])).alias(GENDER))
    wanted = (
        raw.join(F.broadcast(top), COHORT, "left_semi")
        .where(F.col(AREA).isin(AREAS) & F.col(GENDER).isin(GENDERS))
    )
    return tabulation.count_segments(wanted, grid, [COHORT, AREA, GENDER])


SEGMENT_COUNTS_SQL = f"""
WITH {RAW_POPULATIONS_SQL},
grid AS (
  SELECT t.etnia, a.area, g.genero FROM raw_top2 t,
    (VALUES ('1 - Urbana'), ('2 - Rural')) a(area), (VALUES ('1 - Hombre'), ('2 - Mujer')) g(genero)
)
SELECT g.etnia, g.area, g.genero, CAST(count(r.etnia) AS BIGINT) AS n
FROM grid g LEFT JOIN raw_cohorts r ON r.etnia = g.etnia AND r.area = g.area AND r.genero = g.genero
GROUP BY g.etnia, g.area, g.genero
"""


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each ethnic group's percentage of all survey rows."""
    return tabulation.shares(respondents(spark, folder), COHORT)


CATEGORY_SHARES_SQL = """
SELECT etnia, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM respondents GROUP BY etnia
"""


def province_ethnicity_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each ethnic group's percentage of respondents within each province."""
    return tabulation.shares(respondents(spark, folder), COHORT, ["provincia"])


PROVINCE_ETHNICITY_SHARES_SQL = """
SELECT provincia, etnia, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY provincia) AS pct
FROM respondents GROUP BY provincia, etnia
"""


def canton_income_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and income statistics per province and canton.

    One canton may hold a large share of all rows; map-side partial
    aggregation reduces every partition to one row per canton before the
    shuffle, so that canton costs no more than the others downstream.
    """
    x = F.col(INCOME)
    return respondents(spark, folder).groupBy("provincia", "canton").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(x).alias("income_rows"),
        F.avg(x).alias("mean_income"),
        F.max(x).alias("max_income"),
    )


CANTON_INCOME_STATS_SQL = """
SELECT provincia, canton, count(*) AS rows, count(ingreso_laboral) AS income_rows,
       avg(ingreso_laboral) AS mean_income, max(ingreso_laboral) AS max_income
FROM respondents GROUP BY provincia, canton
"""


def approx_median_by_canton(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median income per canton from mergeable quantile sketches."""
    q = approx_quantiles(respondents(spark, folder), INCOME, [0.5], by=["canton"])
    return q.where(F.col("n") > 0).select(
        "canton", "n", F.col("quantiles")[0].cast("int").alias("median_income")
    )


def approx_distinct_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct persons interviewed per year (HyperLogLog++, 1% error)."""
    return respondents(spark, folder).groupBy(YEAR).agg(
        F.approx_count_distinct(PERSON, rsd=0.01).alias("persons")
    )


def distinct_areas(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct values of the area column, exactly as stored."""
    return respondents(spark, folder).select(AREA).distinct()


DISTINCT_AREAS_SQL = "SELECT DISTINCT area FROM respondents"


def top_income_values(spark: SparkSession, folder: str) -> DataFrame:
    """The four commonest income values, NULL included."""
    top = tabulation.top_frequent(respondents(spark, folder), INCOME, 4)
    return top.select("position", INCOME, "n")


TOP_INCOME_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ingreso_laboral ASC NULLS FIRST) AS INTEGER) AS position,
       ingreso_laboral, count(*) AS n
FROM respondents GROUP BY ingreso_laboral
ORDER BY n DESC, ingreso_laboral ASC NULLS FIRST LIMIT 4
"""


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All rows, rows with an income and rows without one."""
    x = F.col(INCOME)
    return respondents(spark, folder).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(x).alias("valid_rows"),
        F.count_if(x.isNull()).alias("null_income_rows"),
    )


ROW_COUNTS_SQL = """
SELECT count(*) AS raw_rows, count(ingreso_laboral) AS valid_rows,
       CAST(count(*) - count(ingreso_laboral) AS BIGINT) AS null_income_rows
FROM respondents
"""


def valid_income_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The eight analysis columns of every row with a labour income."""
    return pop.valid(respondents(spark, folder))


VALID_INCOME_ROWS_SQL = """
SELECT id_persona, anio, area, genero, etnia, ingreso_laboral, grupo_ocupacion, rama_actividad
FROM respondents WHERE ingreso_laboral IS NOT NULL
"""

# The ethnic group selected by label, with a precomposed accent.
INDIGENOUS = "1 - Indígena"


def category_rows(spark: SparkSession, folder: str, label: str = INDIGENOUS) -> DataFrame:
    """Rows whose ethnic group equals ``label`` exactly."""
    return respondents(spark, folder).where(F.col(COHORT) == F.lit(label))


CATEGORY_ROWS_SQL = "SELECT * FROM respondents WHERE etnia = '1 - Indígena'"

# The two occupation groups of the segment lookup.
SEGMENT_OCCUPATIONS = [
    "02 - Profesionales de ciencias y humanidades",
    "03 - Técnicos y asistentes de nivel medio",
]


def segment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Urban men in either of two occupation groups: ANDed predicates with an OR."""
    return respondents(spark, folder).where(
        (F.col(AREA) == F.lit(URBAN))
        & (F.col(GENDER) == F.lit(MAN))
        & F.col(OCCUPATION).isin(SEGMENT_OCCUPATIONS)
    )


SEGMENT_ROWS_SQL = """
SELECT * FROM respondents
WHERE area = '1 - Urbana' AND genero = '1 - Hombre'
  AND grupo_ocupacion IN ('02 - Profesionales de ciencias y humanidades',
                          '03 - Técnicos y asistentes de nivel medio')
"""


def income_between_rows(spark: SparkSession, folder: str, lo: int = 0, hi: int = 29206) -> DataFrame:
    """Rows whose income lies in the closed range [lo, hi]."""
    return respondents(spark, folder).where(F.col(INCOME).between(lo, hi))


INCOME_BETWEEN_ROWS_SQL = "SELECT * FROM respondents WHERE ingreso_laboral BETWEEN 0 AND 29206"

# An income threshold as it was written: text holding a fractional number.
TEXT_THRESHOLD = "516.6195378181872"


def income_text_threshold_rows(
    spark: SparkSession, folder: str, threshold: str = TEXT_THRESHOLD
) -> DataFrame:
    """Rows with income at least a threshold given as text, compared as exact numbers."""
    t = F.lit(threshold).cast("decimal(38,18)")
    return respondents(spark, folder).where(F.col(INCOME).cast("decimal(38,18)") >= t)


INCOME_TEXT_THRESHOLD_ROWS_SQL = (
    "SELECT * FROM respondents WHERE CAST(ingreso_laboral AS DECIMAL(38,18)) >= "
    "CAST('516.6195378181872' AS DECIMAL(38,18))"
)

# Employment statuses that count as unemployment, as coded.
UNEMPLOYED = ["7 - Desempleo abierto", "8 - Desempleo oculto"]


def unemployment_rate_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Survey-weighted unemployment rate per province and wave.

    Over rows with an employment status and a positive weight: the weighted
    share, in percent, of the two unemployment statuses.
    """
    w = F.col("factor_expansion")
    status = F.col("condicion_actividad")
    counted = respondents(spark, folder).where(status.isNotNull() & w.isNotNull() & (w > 0))
    return counted.groupBy("provincia", YEAR, "mes").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(w).alias("labour_force"),
        F.coalesce(F.sum(F.when(status.isin(UNEMPLOYED), w)), F.lit(0.0)).alias("unemployed"),
    ).withColumn("rate_pct", F.lit(100.0) * F.col("unemployed") / F.col("labour_force"))


UNEMPLOYMENT_RATE_BY_PROVINCE_SQL = """
SELECT provincia, anio, mes, count(*) AS rows, sum(factor_expansion) AS labour_force,
       coalesce(sum(CASE WHEN condicion_actividad IN ('7 - Desempleo abierto', '8 - Desempleo oculto')
                         THEN factor_expansion END), 0.0) AS unemployed,
       100.0 * coalesce(sum(CASE WHEN condicion_actividad IN ('7 - Desempleo abierto', '8 - Desempleo oculto')
                                 THEN factor_expansion END), 0.0) / sum(factor_expansion) AS rate_pct
FROM respondents
WHERE condicion_actividad IS NOT NULL AND factor_expansion > 0
GROUP BY provincia, anio, mes
"""


def weighted_gender_shares(spark: SparkSession, folder: str, raw_cohorts: DataFrame | None = None) -> DataFrame:
    """Gender shares of each of the two largest ethnic groups, estimated with the survey weights.

    Rows without a positive weight represent nobody and are left out.
    """
    w = F.col("factor_expansion")
    rows = _given(raw_cohorts, lambda: pop.raw_cohorts(respondents(spark, folder)))
    weighted = rows.where(w.isNotNull() & (w > 0)).groupBy(COHORT, GENDER).agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("population")
    )
    total = F.sum("population").over(Window.partitionBy(COHORT))
    return weighted.withColumn("pct", F.lit(100.0) * F.col("population") / total)


WEIGHTED_GENDER_SHARES_SQL = f"""
WITH {RAW_POPULATIONS_SQL}
SELECT etnia, genero, count(*) AS n, sum(factor_expansion) AS population,
       100.0 * sum(factor_expansion) / sum(sum(factor_expansion)) OVER (PARTITION BY etnia) AS pct
FROM raw_cohorts WHERE factor_expansion > 0
GROUP BY etnia, genero
"""


def wave_response_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Income non-response per survey wave and province.

    The unemployed have no labour income by design, so the rate counts only
    the other respondents (NULL status included): how many of them lack an
    income, in percent; NULL when a group has none of them.
    """
    status, x = F.col("condicion_actividad"), F.col(INCOME)
    expected = status.isNull() | ~status.isin(UNEMPLOYED)
    out = respondents(spark, folder).groupBy(YEAR, "mes", "provincia").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(expected).alias("expected_income_rows"),
        F.count_if(expected & x.isNull()).alias("missing_income"),
    )
    return out.withColumn(
        "non_response_pct",
        F.when(F.col("expected_income_rows") > 0, F.lit(100.0) * F.col("missing_income") / F.col("expected_income_rows")),
    )


WAVE_RESPONSE_RATES_SQL = """
SELECT anio, mes, provincia, count(*) AS rows,
       count(*) FILTER (WHERE condicion_actividad IS NULL
                        OR condicion_actividad NOT IN ('7 - Desempleo abierto', '8 - Desempleo oculto')) AS expected_income_rows,
       count(*) FILTER (WHERE (condicion_actividad IS NULL
                        OR condicion_actividad NOT IN ('7 - Desempleo abierto', '8 - Desempleo oculto'))
                        AND ingreso_laboral IS NULL) AS missing_income,
       CASE WHEN count(*) FILTER (WHERE condicion_actividad IS NULL
                        OR condicion_actividad NOT IN ('7 - Desempleo abierto', '8 - Desempleo oculto')) > 0
            THEN 100.0 * count(*) FILTER (WHERE (condicion_actividad IS NULL
                        OR condicion_actividad NOT IN ('7 - Desempleo abierto', '8 - Desempleo oculto'))
                        AND ingreso_laboral IS NULL)
                 / count(*) FILTER (WHERE condicion_actividad IS NULL
                        OR condicion_actividad NOT IN ('7 - Desempleo abierto', '8 - Desempleo oculto')) END AS non_response_pct
FROM respondents GROUP BY anio, mes, provincia
"""


def panel_income_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Income change of people interviewed again, between consecutive waves.

    Records are first reduced to one row per (person, wave) with the mean of
    their non-NULL incomes, so each person holds at most one row per wave;
    the window that pairs consecutive waves then runs over those few rows,
    even for an id repeated across a large share of the table. Rows without
    id, year or month are left out; a wave without an income gives NULLs.
    """
    waves = (
        respondents(spark, folder)
        .where(F.col(PERSON).isNotNull() & F.col(YEAR).isNotNull() & F.col("mes").isNotNull())
        .groupBy(PERSON, YEAR, "mes")
        .agg(F.avg(INCOME).alias("mean_income"))
    )
    order = Window.partitionBy(PERSON).orderBy(YEAR, "mes")
    paired = waves.select(
        PERSON,
        F.lag(YEAR).over(order).alias("from_anio"),
        F.lag("mes").over(order).alias("from_mes"),
        F.col(YEAR).alias("to_anio"),
        F.col("mes").alias("to_mes"),
        F.lag("mean_income").over(order).alias("from_income"),
        F.col("mean_income").alias("to_income"),
    )
    return paired.where(F.col("from_anio").isNotNull()).withColumn(
        "change", F.col("to_income") - F.col("from_income")
    )


PANEL_INCOME_CHANGES_SQL = """
WITH w AS (
  SELECT id_persona, anio, mes, avg(ingreso_laboral) AS mean_income FROM respondents
  WHERE id_persona IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL
  GROUP BY id_persona, anio, mes
),
p AS (
  SELECT id_persona,
         lag(anio) OVER (PARTITION BY id_persona ORDER BY anio, mes) AS from_anio,
         lag(mes) OVER (PARTITION BY id_persona ORDER BY anio, mes) AS from_mes,
         anio AS to_anio, mes AS to_mes,
         lag(mean_income) OVER (PARTITION BY id_persona ORDER BY anio, mes) AS from_income,
         mean_income AS to_income
  FROM w
)
SELECT *, to_income - from_income AS change FROM p WHERE from_anio IS NOT NULL
"""
