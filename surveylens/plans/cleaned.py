"""Comparisons of the two largest ethnic groups after cleaning.

Every query reads the survey table from ``folder``, drops missing incomes,
trims global 3-sigma outliers, keeps the two commonest ethnic groups and
compares them by year, area and gender. Segments are (etnia, area, genero)
as stored: NULLs and misspelt variants are values of their own. Gender
cross-tabulations report the exact labels '1 - Hombre' and '2 - Mujer' as
``hombre`` and ``mujer``; a cell without rows is NULL, never 0.

Beside each query is a SQL statement stating the same result over the
tables registered as views; the tests compare the two on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens.operators import segments, tabulation
from surveylens.operators.outliers import bound_values
from surveylens.operators.profiling import approx_quantiles, exact_quantile, histogram
from surveylens.plans import populations as pop
from surveylens.plans.sql import CLEAN_POPULATIONS_SQL
from surveylens.schema import (
    ANALYSIS_COLUMNS,
    AREA,
    COHORT,
    GENDER,
    GENDERS,
    INCOME,
    INDUSTRY,
    OCCUPATION,
    SEGMENT,
    WEIGHT,
    YEAR,
)
from surveylens.sources.tables import respondents

PIVOT_NAMES = ["hombre", "mujer"]


def _cohorts(
    spark: SparkSession, folder: str, given: DataFrame | None = None, columns=ANALYSIS_COLUMNS
) -> DataFrame:
    if given is not None:
        return given
    return pop.cohorts(respondents(spark, folder), columns)


def _gender_table(df: DataFrame, rows: list[str], agg: str, measure: str | None = None) -> DataFrame:
    # Ordered by the row keys, NULLs first; the sort runs over the few aggregated rows.
    table = tabulation.crosstab(df, rows, GENDER, agg, measure, GENDERS, PIVOT_NAMES)
    return table.orderBy(*[F.asc_nulls_first(r) for r in rows])


def ethnicity_ranking(spark: SparkSession, folder: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean respondents per ethnic group, largest first, with their place."""
    clean = pop.clean(respondents(spark, folder)) if clean is None else clean
    return tabulation.frequencies(clean, COHORT)


ETHNICITY_RANKING_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT etnia, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, etnia ASC NULLS FIRST) AS INTEGER) AS position
FROM clean GROUP BY etnia
"""


def gender_by_year(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Men and women per cohort and year."""
    return _gender_table(_cohorts(spark, folder, cohorts), [COHORT, YEAR], "count")


GENDER_BY_YEAR_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT etnia, anio,
       CAST(sum(CASE WHEN genero = '1 - Hombre' THEN 1 END) AS BIGINT) AS hombre,
       CAST(sum(CASE WHEN genero = '2 - Mujer' THEN 1 END) AS BIGINT) AS mujer
FROM cohorts GROUP BY etnia, anio
"""


def gender_by_area(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Men and women per cohort and area."""
    return _gender_table(_cohorts(spark, folder, cohorts), [COHORT, AREA], "count")


GENDER_BY_AREA_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT etnia, area,
       CAST(sum(CASE WHEN genero = '1 - Hombre' THEN 1 END) AS BIGINT) AS hombre,
       CAST(sum(CASE WHEN genero = '2 - Mujer' THEN 1 END) AS BIGINT) AS mujer
FROM cohorts GROUP BY etnia, area
"""


def mean_income_by_area(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Mean labour income of men and women per cohort and area: the flagship comparison."""
    return _gender_table(_cohorts(spark, folder, cohorts), [COHORT, AREA], "avg", INCOME)


MEAN_INCOME_BY_AREA_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT etnia, area,
       avg(CASE WHEN genero = '1 - Hombre' THEN ingreso_laboral END) AS hombre,
       avg(CASE WHEN genero = '2 - Mujer' THEN ingreso_laboral END) AS mujer
FROM cohorts GROUP BY etnia, area
"""


def max_income_by_area(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Highest labour income of men and women per cohort and area."""
    return _gender_table(_cohorts(spark, folder, cohorts), [COHORT, AREA], "max", INCOME)


MAX_INCOME_BY_AREA_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT etnia, area,
       max(CASE WHEN genero = '1 - Hombre' THEN ingreso_laboral END) AS hombre,
       max(CASE WHEN genero = '2 - Mujer' THEN ingreso_laboral END) AS mujer
FROM cohorts GROUP BY etnia, area
"""


def occupation_ranking(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Occupation groups by frequency within every cohort-area-gender segment."""
    return tabulation.frequencies(_cohorts(spark, folder, cohorts), OCCUPATION, SEGMENT)


OCCUPATION_RANKING_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT etnia, area, genero, grupo_ocupacion, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY etnia, area, genero
                               ORDER BY count(*) DESC, grupo_ocupacion ASC NULLS FIRST) AS INTEGER) AS position
FROM cohorts GROUP BY etnia, area, genero, grupo_ocupacion
"""


def top_earner_occupation(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """The distinct occupation groups held by each segment's top earners (ties all kept)."""
    return segments.distinct_at_group_max(_cohorts(spark, folder, cohorts), INCOME, SEGMENT, OCCUPATION, small=True)


TOP_EARNER_OCCUPATION_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
tops AS (SELECT etnia, area, genero, max(ingreso_laboral) AS top FROM cohorts GROUP BY ALL)
SELECT DISTINCT c.etnia, c.area, c.genero, c.grupo_ocupacion
FROM cohorts c JOIN tops t
  ON c.etnia IS NOT DISTINCT FROM t.etnia AND c.area IS NOT DISTINCT FROM t.area
 AND c.genero IS NOT DISTINCT FROM t.genero AND c.ingreso_laboral = t.top
"""


def top_earner_industry(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Occupation and industry of every top earner per segment, copies and ties kept."""
    earners = _cohorts(spark, folder, cohorts).select(*SEGMENT, OCCUPATION, INDUSTRY, INCOME)
    return segments.rows_at_group_max(earners, INCOME, SEGMENT, small=True).drop(INCOME)


TOP_EARNER_INDUSTRY_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
tops AS (SELECT etnia, area, genero, max(ingreso_laboral) AS top FROM cohorts GROUP BY ALL)
SELECT c.etnia, c.area, c.genero, c.grupo_ocupacion, c.rama_actividad
FROM cohorts c JOIN tops t
  ON c.etnia IS NOT DISTINCT FROM t.etnia AND c.area IS NOT DISTINCT FROM t.area
 AND c.genero IS NOT DISTINCT FROM t.genero AND c.ingreso_laboral = t.top
"""


def above_mean_counts(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Per cohort: its mean income (all years pooled) and how many earn strictly more."""
    rows = segments.with_group_mean(_cohorts(spark, folder, cohorts), INCOME, [COHORT], "mean_income", small=True)
    return rows.groupBy(COHORT, "mean_income").agg(
        F.count_if(F.col(INCOME) > F.col("mean_income")).alias("n")
    )


ABOVE_MEAN_COUNTS_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
means AS (SELECT etnia, avg(ingreso_laboral) AS mean_income FROM cohorts GROUP BY etnia)
SELECT m.etnia, m.mean_income,
       CAST(count(CASE WHEN c.ingreso_laboral > m.mean_income THEN 1 END) AS BIGINT) AS n
FROM cohorts c JOIN means m ON c.etnia = m.etnia GROUP BY m.etnia, m.mean_income
"""


def _above_own_mean(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    return segments.above_group_mean(_cohorts(spark, folder, cohorts), INCOME, [COHORT], small=True)


def above_mean_gender_by_year(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Men and women per cohort and year among those above their own cohort's mean."""
    return _gender_table(_above_own_mean(spark, folder, cohorts), [COHORT, YEAR], "count")


ABOVE_MEAN_GENDER_BY_YEAR_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
means AS (SELECT etnia, avg(ingreso_laboral) AS mean_income FROM cohorts GROUP BY etnia),
above AS (SELECT c.* FROM cohorts c JOIN means m ON c.etnia = m.etnia
          WHERE c.ingreso_laboral > m.mean_income)
SELECT etnia, anio,
       CAST(sum(CASE WHEN genero = '1 - Hombre' THEN 1 END) AS BIGINT) AS hombre,
       CAST(sum(CASE WHEN genero = '2 - Mujer' THEN 1 END) AS BIGINT) AS mujer
FROM above GROUP BY etnia, anio
"""


def above_mean_by_occupation(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Occupation groups of those above their own cohort's mean, as shares of them."""
    return tabulation.shares(_above_own_mean(spark, folder, cohorts), OCCUPATION, [COHORT])


ABOVE_MEAN_BY_OCCUPATION_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
means AS (SELECT etnia, avg(ingreso_laboral) AS mean_income FROM cohorts GROUP BY etnia),
above AS (SELECT c.* FROM cohorts c JOIN means m ON c.etnia = m.etnia
          WHERE c.ingreso_laboral > m.mean_income)
SELECT etnia, grupo_ocupacion, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY etnia) AS pct
FROM above GROUP BY etnia, grupo_ocupacion
"""


def segment_income_profile(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact median and max income per segment."""
    x = F.col(INCOME)
    return _cohorts(spark, folder, cohorts).groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean_income"),
        F.stddev_samp(x).alias("stddev_income"),
        F.min(x).alias("min_income"),
        exact_quantile(INCOME, 0.5).cast("int").alias("median_income"),
        F.max(x).alias("max_income"),
    )


SEGMENT_INCOME_PROFILE_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY etnia, area, genero ORDER BY ingreso_laboral) AS r,
         count(*) OVER (PARTITION BY etnia, area, genero) AS m
  FROM cohorts
)
SELECT etnia, area, genero, count(*) AS n, avg(ingreso_laboral) AS mean_income,
       stddev_samp(ingreso_laboral) AS stddev_income, min(ingreso_laboral) AS min_income,
       min(CASE WHEN r >= 0.5 * m THEN ingreso_laboral END) AS median_income,
       max(ingreso_laboral) AS max_income
FROM ranked GROUP BY etnia, area, genero
"""


def income_by_year_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean clean income per year, ethnic group and gender, all groups."""
    clean = pop.clean(respondents(spark, folder))
    return clean.groupBy(YEAR, COHORT, GENDER).agg(
        F.count(F.lit(1)).alias("n"), F.avg(INCOME).alias("mean_income")
    )


INCOME_BY_YEAR_SEGMENT_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT anio, etnia, genero, count(*) AS n, avg(ingreso_laboral) AS mean_income
FROM clean GROUP BY anio, etnia, genero
"""


def gender_income_gap(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Women's mean income relative to men's per cohort and area."""
    means = tabulation.crosstab(
        _cohorts(spark, folder, cohorts), [COHORT, AREA], GENDER, "avg", INCOME, GENDERS,
        ["mean_hombre", "mean_mujer"],
    )
    men, women = F.col("mean_hombre"), F.col("mean_mujer")
    return means.withColumn("ratio", F.when(men != 0, women / men))


GENDER_INCOME_GAP_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
m AS (
  SELECT etnia, area,
         avg(CASE WHEN genero = '1 - Hombre' THEN ingreso_laboral END) AS mean_hombre,
         avg(CASE WHEN genero = '2 - Mujer' THEN ingreso_laboral END) AS mean_mujer
  FROM cohorts GROUP BY etnia, area
)
SELECT etnia, area, mean_hombre, mean_mujer,
       CASE WHEN mean_hombre <> 0 THEN mean_mujer / mean_hombre END AS ratio
FROM m
"""


def occupation_shares_by_segment(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Each occupation group's percentage of its cohort-area-gender segment."""
    return tabulation.shares(_cohorts(spark, folder, cohorts), OCCUPATION, SEGMENT)


OCCUPATION_SHARES_BY_SEGMENT_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT etnia, area, genero, grupo_ocupacion, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY etnia, area, genero) AS pct
FROM cohorts GROUP BY etnia, area, genero, grupo_ocupacion
"""


def industry_ranking_by_cohort(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Industries by frequency within each cohort."""
    return tabulation.frequencies(_cohorts(spark, folder, cohorts), INDUSTRY, [COHORT])


INDUSTRY_RANKING_BY_COHORT_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT etnia, rama_actividad, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY etnia
                               ORDER BY count(*) DESC, rama_actividad ASC NULLS FIRST) AS INTEGER) AS position
FROM cohorts GROUP BY etnia, rama_actividad
"""


def segment_top_occupation(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """The commonest occupation group(s) of each segment; ties all kept."""
    return tabulation.group_mode(_cohorts(spark, folder, cohorts), OCCUPATION, SEGMENT)


SEGMENT_TOP_OCCUPATION_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
counts AS (SELECT etnia, area, genero, grupo_ocupacion, count(*) AS n FROM cohorts GROUP BY ALL)
SELECT etnia, area, genero, grupo_ocupacion, n FROM counts
QUALIFY n = max(n) OVER (PARTITION BY etnia, area, genero)
"""


def cohort_income_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Five equal-width half-open income bins per cohort over the clean income range."""
    clean = pop.clean(respondents(spark, folder))
    span = clean.agg(F.min(INCOME).alias("lo"), F.max(INCOME).alias("hi"))
    cohorts = segments.keep_top_categories(clean, COHORT, pop.COHORT_COUNT)
    groups = segments.top_categories(clean, COHORT, pop.COHORT_COUNT)
    return histogram(
        cohorts, INCOME, bins=5,
        lo=span.select("lo").scalar(), hi=span.select("hi").scalar(),
        closed=False, by=[COHORT], groups=groups,
    )


COHORT_INCOME_HISTOGRAMS_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
span AS (SELECT CAST(min(ingreso_laboral) AS DOUBLE) AS lo, CAST(max(ingreso_laboral) AS DOUBLE) AS hi FROM clean),
grid AS (
  SELECT t.etnia, b.bin, CASE WHEN s.lo = s.hi THEN 1 ELSE 5 END AS nb, s.lo, s.hi
  FROM top2 t, span s, range(1, 6) b(bin)
),
edges AS (
  SELECT etnia, CAST(bin AS INTEGER) AS bin, nb, lo, hi,
         lo + (bin - 1) * (hi - lo) / 5.0 AS lower,
         CASE WHEN bin = nb THEN hi ELSE lo + bin * (hi - lo) / 5.0 END AS upper
  FROM grid WHERE bin <= nb
)
SELECT e.etnia, e.bin, e.lower, e.upper,
       CAST(count(c.ingreso_laboral) AS BIGINT) AS n
FROM edges e LEFT JOIN cohorts c
  ON c.etnia = e.etnia AND c.ingreso_laboral >= e.lower
 AND (c.ingreso_laboral < e.upper OR (e.bin = e.nb AND c.ingreso_laboral <= e.upper))
GROUP BY e.etnia, e.bin, e.lower, e.upper
"""


def trim_effect_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean income of each cohort before and after outlier trimming.

    One pass over the cohorts' valid rows: the 3-sigma bounds arrive as
    scalar subqueries and mark which rows the trimming keeps.
    """
    raw = respondents(spark, folder)
    valid = pop.valid(raw)
    lower, upper = bound_values(valid, INCOME, pop.SIGMAS)
    clean = pop.clean(raw)
    top = segments.top_categories(clean, COHORT, pop.COHORT_COUNT)
    x = F.col(INCOME)
    kept = F.when((x > lower) & (x < upper), x)
    return (
        valid.join(F.broadcast(top), COHORT, "left_semi")
        .groupBy(COHORT)
        .agg(
            F.count(x).alias("valid_rows"),
            F.avg(x).alias("mean_valid"),
            F.count(kept).alias("clean_rows"),
            F.avg(kept).alias("mean_clean"),
        )
        .withColumn("removed", F.col("valid_rows") - F.col("clean_rows"))
    )


TRIM_EFFECT_BY_COHORT_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
v AS (SELECT etnia, count(*) AS valid_rows, avg(ingreso_laboral) AS mean_valid FROM valid
      WHERE etnia IN (SELECT etnia FROM top2) GROUP BY etnia),
c AS (SELECT etnia, count(*) AS clean_rows, avg(ingreso_laboral) AS mean_clean FROM cohorts GROUP BY etnia)
SELECT v.etnia, v.valid_rows, v.mean_valid, c.clean_rows, c.mean_clean,
       v.valid_rows - c.clean_rows AS removed
FROM v JOIN c ON v.etnia = c.etnia
"""


def weighted_population_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and the population they represent (sum of survey weights) per segment."""
    w = F.col(WEIGHT)
    rows = _cohorts(spark, folder, columns=[*ANALYSIS_COLUMNS, WEIGHT])
    return rows.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(w), F.lit(0.0)).alias("population"),
        F.count_if(w.isNull()).alias("rows_without_weight"),
    )


WEIGHTED_POPULATION_BY_SEGMENT_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT etnia, area, genero, count(*) AS rows,
       coalesce(sum(factor_expansion), 0.0) AS population,
       CAST(count(*) - count(factor_expansion) AS BIGINT) AS rows_without_weight
FROM cohorts GROUP BY etnia, area, genero
"""


def weighted_mean_income_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Survey-weighted mean income per segment, over rows with a positive weight."""
    w, x = F.col(WEIGHT), F.col(INCOME)
    positive = w.isNotNull() & (w > 0)
    rows = _cohorts(spark, folder, columns=[*ANALYSIS_COLUMNS, WEIGHT])
    return rows.groupBy(*SEGMENT).agg(
        F.try_divide(F.sum(F.when(positive, w * x)), F.sum(F.when(positive, w))).alias(
            "weighted_mean_income"
        )
    )


WEIGHTED_MEAN_INCOME_BY_SEGMENT_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL}
SELECT etnia, area, genero,
       sum(CASE WHEN factor_expansion > 0 THEN factor_expansion * ingreso_laboral END)
       / sum(CASE WHEN factor_expansion > 0 THEN factor_expansion END) AS weighted_mean_income
FROM cohorts GROUP BY etnia, area, genero
"""


def approx_income_deciles_by_cohort(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Approximate income deciles of each cohort from a mergeable quantile sketch."""
    deciles = [d / 10 for d in range(1, 10)]
    q = approx_quantiles(_cohorts(spark, folder, cohorts), INCOME, deciles, by=[COHORT])
    return q.select(COHORT, F.posexplode("quantiles").alias("pos", "income")).select(
        COHORT, (F.col("pos") + 1).cast("int").alias("decile"), F.col("income").cast("int")
    )


def income_gap_by_year(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Women's mean income relative to men's per cohort and survey year, after cleaning."""
    means = tabulation.crosstab(
        _cohorts(spark, folder, cohorts), [COHORT, YEAR], GENDER, "avg", INCOME, GENDERS,
        ["mean_hombre", "mean_mujer"],
    )
    men, women = F.col("mean_hombre"), F.col("mean_mujer")
    return means.withColumn("ratio", F.when(men != 0, women / men))


INCOME_GAP_BY_YEAR_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
m AS (
  SELECT etnia, anio,
         avg(CASE WHEN genero = '1 - Hombre' THEN ingreso_laboral END) AS mean_hombre,
         avg(CASE WHEN genero = '2 - Mujer' THEN ingreso_laboral END) AS mean_mujer
  FROM cohorts GROUP BY etnia, anio
)
SELECT etnia, anio, mean_hombre, mean_mujer,
       CASE WHEN mean_hombre <> 0 THEN mean_mujer / mean_hombre END AS ratio
FROM m
"""

SECTOR = "sectorizacion"


def sector_gender_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Women's mean income relative to men's per cohort and employment sector, after cleaning."""
    means = tabulation.crosstab(
        _cohorts(spark, folder, columns=[*ANALYSIS_COLUMNS, SECTOR]), [COHORT, SECTOR], GENDER, "avg", INCOME,
        GENDERS, ["mean_hombre", "mean_mujer"],
    )
    men, women = F.col("mean_hombre"), F.col("mean_mujer")
    return means.withColumn("ratio", F.when(men != 0, women / men))


SECTOR_GENDER_GAP_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL.replace("factor_expansion", "factor_expansion, sectorizacion")},
m AS (
  SELECT etnia, sectorizacion,
         avg(CASE WHEN genero = '1 - Hombre' THEN ingreso_laboral END) AS mean_hombre,
         avg(CASE WHEN genero = '2 - Mujer' THEN ingreso_laboral END) AS mean_mujer
  FROM cohorts GROUP BY etnia, sectorizacion
)
SELECT etnia, sectorizacion, mean_hombre, mean_mujer,
       CASE WHEN mean_hombre <> 0 THEN mean_mujer / mean_hombre END AS ratio
FROM m
"""

SCHOOLING = "nivel_de_instruccion"


def education_income_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean and exact median cleaned income per schooling level in each cohort."""
    rows = _cohorts(spark, folder, columns=[*ANALYSIS_COLUMNS, SCHOOLING])
    return rows.groupBy(COHORT, SCHOOLING).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(INCOME).alias("mean_income"),
        exact_quantile(INCOME, 0.5).cast("int").alias("median_income"),
    )


EDUCATION_INCOME_PROFILE_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL.replace("factor_expansion", "factor_expansion, nivel_de_instruccion")},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY etnia, nivel_de_instruccion ORDER BY ingreso_laboral) AS r,
         count(*) OVER (PARTITION BY etnia, nivel_de_instruccion) AS m
  FROM cohorts
)
SELECT etnia, nivel_de_instruccion, count(*) AS n, avg(ingreso_laboral) AS mean_income,
       min(CASE WHEN r >= 0.5 * m THEN ingreso_laboral END) AS median_income
FROM ranked GROUP BY etnia, nivel_de_instruccion
"""


def weighted_income_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact survey-weighted income deciles of each cohort after cleaning.

    Decile d is the smallest income whose cumulative weight (rows with a
    positive weight, incomes ascending) reaches d/10 of the cohort's total
    weight. Weights are summed per distinct income first, so the running
    sum runs over one row per income value, not over the rows.
    """
    w = F.col(WEIGHT)
    rows = _cohorts(spark, folder, columns=[*ANALYSIS_COLUMNS, WEIGHT]).where(w.isNotNull() & (w > 0))
    per_income = rows.groupBy(COHORT, INCOME).agg(F.sum(w).alias("weight"))
    running = Window.partitionBy(COHORT).orderBy(INCOME).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = per_income.select(
        COHORT,
        INCOME,
        F.sum("weight").over(running).alias("through"),
        F.sum("weight").over(Window.partitionBy(COHORT)).alias("total"),
    )
    reached = cumulative.select("*", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("decile")).where(
        F.col("through") >= F.col("decile") / F.lit(10.0) * F.col("total")
    )
    return reached.groupBy(COHORT, "decile").agg(F.min(INCOME).alias("income"))


WEIGHTED_INCOME_DECILES_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
w AS (SELECT etnia, ingreso_laboral AS x, sum(factor_expansion) AS weight
      FROM cohorts WHERE factor_expansion > 0 GROUP BY etnia, ingreso_laboral),
c AS (SELECT etnia, x,
             sum(weight) OVER (PARTITION BY etnia ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through,
             sum(weight) OVER (PARTITION BY etnia) AS total
      FROM w),
d AS (SELECT DISTINCT c.etnia, CAST(t.decile AS INTEGER) AS decile FROM c, range(1, 10) t(decile))
SELECT d.etnia, d.decile, min(c.x) AS income
FROM d JOIN c ON c.etnia = d.etnia AND c.through >= d.decile / 10.0 * c.total
GROUP BY d.etnia, d.decile
"""

AGE = "edad"


def age_band_income_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean and exact median cleaned income per ten-year age band, cohort and gender.

    Bands start at 15 (15-24, 25-34, ...); a NULL age is its own band.
    """
    rows = _cohorts(spark, folder, columns=[*ANALYSIS_COLUMNS, AGE])
    start = F.lit(15) + F.lit(10) * F.floor((F.col(AGE) - F.lit(15)) / F.lit(10)).cast("int")
    band = F.concat(start.cast("string"), F.lit("-"), (start + F.lit(9)).cast("string"))
    return rows.withColumn("age_band", band).groupBy(COHORT, GENDER, "age_band").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(INCOME).alias("mean_income"),
        exact_quantile(INCOME, 0.5).cast("int").alias("median_income"),
    )


AGE_BAND_INCOME_PROFILE_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL.replace("factor_expansion", "factor_expansion, edad")},
b AS (
  SELECT *, CAST(15 + 10 * floor((edad - 15) / 10) AS INTEGER) AS band_start FROM cohorts
),
l AS (SELECT *, CAST(band_start AS VARCHAR) || '-' || CAST(band_start + 9 AS VARCHAR) AS age_band FROM b),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY etnia, genero, age_band ORDER BY ingreso_laboral) AS r,
         count(*) OVER (PARTITION BY etnia, genero, age_band) AS m
  FROM l
)
SELECT etnia, genero, age_band, count(*) AS n, avg(ingreso_laboral) AS mean_income,
       min(CASE WHEN r >= 0.5 * m THEN ingreso_laboral END) AS median_income
FROM ranked GROUP BY etnia, genero, age_band
"""


def occupation_income_ladder(spark: SparkSession, folder: str, cohorts: DataFrame | None = None) -> DataFrame:
    """Rows, mean and exact median cleaned income per occupation group within each cohort.

    ``rank`` orders each cohort's occupation groups by mean income, highest
    first, ties by occupation ascending with NULL first.
    """
    stats = _cohorts(spark, folder, cohorts).groupBy(COHORT, OCCUPATION).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(INCOME).alias("mean_income"),
        exact_quantile(INCOME, 0.5).cast("int").alias("median_income"),
    )
    ladder = Window.partitionBy(COHORT).orderBy(F.desc("mean_income"), F.asc_nulls_first(OCCUPATION))
    return stats.withColumn("rank", F.row_number().over(ladder))


OCCUPATION_INCOME_LADDER_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY etnia, grupo_ocupacion ORDER BY ingreso_laboral) AS r,
         count(*) OVER (PARTITION BY etnia, grupo_ocupacion) AS m
  FROM cohorts
),
s AS (
  SELECT etnia, grupo_ocupacion, count(*) AS n, avg(ingreso_laboral) AS mean_income,
         min(CASE WHEN r >= 0.5 * m THEN ingreso_laboral END) AS median_income
  FROM ranked GROUP BY etnia, grupo_ocupacion
)
SELECT *, CAST(row_number() OVER (PARTITION BY etnia ORDER BY mean_income DESC, grupo_ocupacion ASC NULLS FIRST) AS INTEGER) AS rank
FROM s
"""

PROVINCE = "provincia"


def province_income_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cleaned income per province and year, with the change from the province's previous year.

    Over all clean rows (every ethnic group). The previous year is the
    province's latest earlier year present; NULL provinces and years are
    groups of their own, and a NULL year has no previous one.
    """
    clean = pop.clean(respondents(spark, folder), [*ANALYSIS_COLUMNS, PROVINCE])
    yearly = clean.groupBy(PROVINCE, YEAR).agg(F.count(F.lit(1)).alias("n"), F.avg(INCOME).alias("mean_income"))
    earlier = Window.partitionBy(PROVINCE).orderBy(F.asc_nulls_first(YEAR))
    previous = F.when(F.col(YEAR).isNotNull(), F.lag("mean_income").over(earlier))
    previous_year = F.when(F.col(YEAR).isNotNull(), F.lag(YEAR).over(earlier))
    return yearly.select(
        PROVINCE,
        YEAR,
        "n",
        "mean_income",
        F.when(previous_year.isNotNull(), F.col("mean_income") - previous).alias("change"),
    )


PROVINCE_INCOME_TREND_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL.replace("factor_expansion", "factor_expansion, provincia")},
y AS (SELECT provincia, anio, count(*) AS n, avg(ingreso_laboral) AS mean_income FROM clean GROUP BY provincia, anio),
l AS (
  SELECT *, lag(anio) OVER (PARTITION BY provincia ORDER BY anio ASC NULLS FIRST) AS prev_year,
         lag(mean_income) OVER (PARTITION BY provincia ORDER BY anio ASC NULLS FIRST) AS prev_income
  FROM y
)
SELECT provincia, anio, n, mean_income,
       CASE WHEN anio IS NOT NULL AND prev_year IS NOT NULL THEN mean_income - prev_income END AS change
FROM l
"""
