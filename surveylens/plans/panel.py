"""Changes of people interviewed in more than one wave.

Every record is first reduced to one point per person and wave. The windows over a person then
hold at most as many rows as there are waves, however often a record is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens.plans import populations as pop
from surveylens.plans.sql import CLEAN_POPULATIONS_SQL
from surveylens.schema import COHORT, INCOME, MONTH, PERSON, YEAR
from surveylens.sources.tables import respondents

STATUS = "condicion_actividad"


def employment_status_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between employment statuses from one interview of a person to the next, per year.

    A wave in which a person's records hold different statuses, or none, is skipped: the flow
    leads from the interview before it to the one after. ``anio`` is the year of the later one
    and ``pct`` the share among all flows of that year from the same status.
    """
    known = respondents(spark, folder).where(F.col(PERSON).isNotNull() & F.col(YEAR).isNotNull() & F.col(MONTH).isNotNull())
    points = (
        known.groupBy(PERSON, YEAR, MONTH)
        .agg(F.min(STATUS).alias("to_status"), F.max(STATUS).alias("last"))
        .where(F.col("to_status") == F.col("last"))
    )
    in_time = Window.partitionBy(PERSON).orderBy(YEAR, MONTH)
    flows = (
        points.withColumn("from_status", F.lag("to_status").over(in_time))
        .where(F.col("from_status").isNotNull())
        .groupBy(YEAR, "from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return flows.withColumn("pct", 100 * F.col("n") / F.sum("n").over(Window.partitionBy(YEAR, "from_status")))


EMPLOYMENT_STATUS_FLOWS_SQL = """
WITH points AS (
  SELECT id_persona, anio, mes, min(condicion_actividad) AS status FROM respondents
  WHERE id_persona IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL
  GROUP BY id_persona, anio, mes HAVING count(DISTINCT condicion_actividad) = 1
),
moves AS (
  SELECT anio, lag(status) OVER (PARTITION BY id_persona ORDER BY anio, mes) AS from_status, status AS to_status
  FROM points
),
flows AS (
  SELECT anio, from_status, to_status, count(*) AS n FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * n / sum(n) OVER (PARTITION BY anio, from_status) AS pct FROM flows
"""


def cohort_income_mobility(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between income quintiles from one wave of a person to the next, per ethnic group.

    People are ranked by their mean cleaned income among those of their group and wave; equal
    incomes share the quintile of the last of them. ``pct`` is the share of the group's moves.

    A wave's ranks come from counts per distinct income and their running sum, so no task sorts
    all people of a large wave.
    """
    rows = pop.cohorts(respondents(spark, folder), [COHORT, PERSON, YEAR, MONTH, INCOME])
    known = rows.where(F.col(PERSON).isNotNull() & F.col(YEAR).isNotNull() & F.col(MONTH).isNotNull())
    points = known.groupBy(COHORT, PERSON, YEAR, MONTH).agg(F.avg(INCOME).alias("income"))

    wave = Window.partitionBy(COHORT, YEAR, MONTH)
    counts = points.groupBy(COHORT, YEAR, MONTH, "income").agg(F.count(F.lit(1)).alias("same"))
    up_to = F.sum("same").over(wave.orderBy("income").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    quintile = F.ceil(5 * up_to / F.sum("same").over(wave)).cast("int")
    ranked = points.join(counts.withColumn("to_quintile", quintile).drop("same"), [COHORT, YEAR, MONTH, "income"])

    in_time = Window.partitionBy(COHORT, PERSON).orderBy(YEAR, MONTH)
    moves = (
        ranked.withColumn("from_quintile", F.lag("to_quintile").over(in_time))
        .where(F.col("from_quintile").isNotNull())
        .groupBy(COHORT, "from_quintile", "to_quintile")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return moves.withColumn("pct", 100 * F.col("n") / F.sum("n").over(Window.partitionBy(COHORT)))


COHORT_INCOME_MOBILITY_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL.replace("factor_expansion", "factor_expansion, mes")},
points AS (
  SELECT etnia, id_persona, anio, mes, avg(ingreso_laboral) AS income FROM cohorts
  WHERE id_persona IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY etnia, anio, mes ORDER BY income) AS r,
         count(*) OVER (PARTITION BY etnia, anio, mes) AS m
  FROM points
),
q AS (SELECT *, CAST((5 * r + m - 1) // m AS INTEGER) AS quintile FROM ranked),
moves AS (
  SELECT etnia, lag(quintile) OVER (PARTITION BY etnia, id_persona ORDER BY anio, mes) AS from_quintile,
         quintile AS to_quintile
  FROM q
),
flows AS (SELECT etnia, from_quintile, to_quintile, count(*) AS n FROM moves WHERE from_quintile IS NOT NULL GROUP BY ALL)
SELECT *, 100 * n / sum(n) OVER (PARTITION BY etnia) AS pct FROM flows
"""
