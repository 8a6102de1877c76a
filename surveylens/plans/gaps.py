"""Income differences within and between the two largest ethnic groups after cleaning."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.operators.inequality import gini
from surveylens.operators.segments import top_categories
from surveylens.plans import populations as pop
from surveylens.plans.sql import CLEAN_POPULATIONS_SQL
from surveylens.schema import AREAS, COHORT, GENDERS, INCOME, RURAL, WOMAN, YEAR
from surveylens.sources.tables import respondents

AGE, SCHOOLING, AREA, GENDER = "edad", "nivel_de_instruccion", "area", "genero"
BASE_TERMS = ["intercept", "edad", "edad_2", "mujer", "rural", "etnia"]


def income_inequality_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Gini coefficient of labour income in each of the two largest ethnic groups per year."""
    rows = pop.cohorts(respondents(spark, folder), [COHORT, YEAR, INCOME])
    return gini(rows, INCOME, [COHORT, YEAR]).withColumnRenamed("mean", "mean_income")


INCOME_INEQUALITY_BY_YEAR_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL},
c AS (SELECT etnia, anio, ingreso_laboral AS x, count(*) AS n FROM cohorts GROUP BY ALL),
pairs AS (
  SELECT a.etnia, a.anio, sum(CAST(a.n AS DOUBLE) * b.n * abs(a.x - b.x)) AS apart
  FROM c a JOIN c b ON a.etnia = b.etnia AND a.anio IS NOT DISTINCT FROM b.anio GROUP BY a.etnia, a.anio
),
g AS (SELECT etnia, anio, count(*) AS n, avg(ingreso_laboral) AS mean_income FROM cohorts GROUP BY etnia, anio)
SELECT g.etnia, g.anio, g.n, g.mean_income,
       CASE WHEN g.mean_income <> 0 THEN p.apart / (2 * CAST(g.n AS DOUBLE) * g.n * g.mean_income) END AS gini
FROM g JOIN pairs p ON p.etnia = g.etnia AND p.anio IS NOT DISTINCT FROM g.anio
"""


def adjusted_income_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Income gaps that remain at equal age and schooling, by least squares on log income.

    One row per term with its coefficient and classical standard error. The terms are an
    intercept, age and its square, 0/1 indicators of women, of rural areas and of the smaller of
    the two largest ethnic groups, and one of each schooling value but the smallest. If the
    rows do not determine all of them, every coefficient and error is NULL.

    The table is summed once, into one row for each age, schooling value and combination of the
    indicators. The fit needs only these sums, whose number does not grow with the respondents.
    """
    columns = [COHORT, GENDER, AREA, AGE, SCHOOLING, INCOME]
    clean = pop.clean(respondents(spark, folder), columns)
    groups = [row[COHORT] for row in top_categories(clean, COHORT, pop.COHORT_COUNT).collect()]
    used = clean.where(
        F.col(COHORT).isin(groups)
        & F.col(GENDER).isin(GENDERS)
        & F.col(AREA).isin(AREAS)
        & (F.col(INCOME) > 0)
        & F.col(AGE).isNotNull()
        & F.col(SCHOOLING).isNotNull()
    )
    log_income = F.log(F.col(INCOME))
    cells = (
        used.groupBy(
            AGE,
            (F.col(GENDER) == WOMAN).cast("int").alias("mujer"),
            (F.col(AREA) == RURAL).cast("int").alias("rural"),
            (F.col(COHORT) != F.lit(groups[0] if groups else None)).cast("int").alias(COHORT),
            SCHOOLING,
        )
        .agg(F.count(F.lit(1)).alias("n"), F.avg(log_income).alias("mean"), F.var_pop(log_income).alias("variance"))
        .collect()
    )
    schooling = sorted({c[SCHOOLING] for c in cells})[1:]
    design = [
        [1, c[AGE], c[AGE] ** 2, c["mujer"], c["rural"], c[COHORT], *(int(c[SCHOOLING] == s) for s in schooling)]
        for c in cells
    ]
    fit = fit_cells(design, [c["n"] for c in cells], [c["mean"] for c in cells], [c["variance"] for c in cells])
    terms = BASE_TERMS + schooling
    rows = [(t, *(fit[k] if fit else (None, None))) for k, t in enumerate(terms)]
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double")


def fit_cells(
    design: list[list[int]], counts: list[int], means: list[float], variances: list[float]
) -> list[tuple[float, float]] | None:
    """Least squares on rows given as cells with equal terms: coefficients and standard errors.

    The terms are whole numbers, so the normal equations are inverted exactly, which also tells
    exactly whether the cells determine every term. None if not, or without spare rows.
    """
    if not design or sum(counts) <= len(design[0]):
        return None
    x = np.array(design, dtype=object)
    weighted = x * np.array(counts, dtype=object)[:, None]
    inverse = inverted((weighted.T @ x).tolist())
    if inverse is None:
        return None
    # Subtracting the overall mean first keeps the sums small; it only moves the intercept.
    n, y = np.array(counts, float), np.array(means)
    centre = float(n @ y / n.sum())
    sums = [Fraction(math.fsum(column.astype(float) * (y - centre))) for column in weighted.T]
    solved = [float(sum(a * b for a, b in zip(row, sums))) for row in inverse]
    fitted = np.array(design, float) @ solved
    squares = float(n @ (np.array(variances) + (y - centre - fitted) ** 2))
    spread = squares / (sum(counts) - len(solved))
    solved[0] += centre
    return [(b, math.sqrt(spread * inverse[k][k])) for k, b in enumerate(solved)]


def inverted(matrix: list[list[int]]) -> list[list[Fraction]] | None:
    """The exact inverse of a whole-numbered square matrix; None if it has none."""
    size = len(matrix)
    rows = [[Fraction(int(v)) for v in row] + [Fraction(int(k == j)) for j in range(size)] for k, row in enumerate(matrix)]
    for k in range(size):
        pivot = next((j for j in range(k, size) if rows[j][k]), None)
        if pivot is None:
            return None
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [v / rows[k][k] for v in rows[k]]
        for j in range(size):
            if j != k and rows[j][k]:
                rows[j] = [a - rows[j][k] * b for a, b in zip(rows[j], rows[k])]
    return [row[size:] for row in rows]
