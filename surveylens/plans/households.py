"""Labour income of households, from their rosters and their members' survey records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.operators.spreading import spread
from surveylens.plans import populations as pop
from surveylens.plans.sql import CLEAN_POPULATIONS_SQL
from surveylens.schema import INCOME, MONTH, YEAR
from surveylens.sources.tables import HOUSEHOLD_MEMBERS, read_table, respondents

PERSON, HOUSEHOLD, MEMBER = "id_persona", "id_hogar", "miembro"


def household_income(spark: SparkSession, folder: str) -> DataFrame:
    """Members, earners and labour income of every visited household, also per member.

    A member's income is the mean of their cleaned records of that wave. Members without
    such a record count as members without income.
    """
    visit = [HOUSEHOLD, YEAR, MONTH]
    in_wave = [PERSON, YEAR, MONTH]
    roster = read_table(spark, folder, HOUSEHOLD_MEMBERS).select(*visit, MEMBER, PERSON)
    size, has_id = roster.count(), F.col(PERSON).isNotNull()
    records = pop.clean(respondents(spark, folder), [*in_wave, INCOME]).where(has_id)
    incomes = spread(records, size, *in_wave).groupBy(*in_wave).agg(F.avg(INCOME).alias("income"))
    # Members without an id, a third of all, match nothing and need not enter the join.
    known = spread(roster.where(has_id), size, *in_wave).join(incomes, in_wave, "left")
    unknown = roster.where(~has_id).withColumn("income", F.lit(None).cast("double"))
    # Repeated roster rows have equal incomes too, so they can go once the household is together.
    return (
        spread(known.select(*unknown.columns).union(unknown), size, *visit)
        .distinct()
        .groupBy(*visit)
        .agg(F.count(F.lit(1)).alias("members"), F.count("income").alias("earners"), F.sum("income").alias("income"))
        .withColumn("income_per_member", F.col("income") / F.col("members"))
    )


HOUSEHOLD_INCOME_SQL = f"""
WITH {CLEAN_POPULATIONS_SQL.replace("factor_expansion", "factor_expansion, mes")},
person AS (SELECT id_persona, anio, mes, avg(ingreso_laboral) AS income FROM clean GROUP BY ALL),
roster AS (SELECT DISTINCT id_hogar, anio, mes, miembro, id_persona FROM household_members)
SELECT r.id_hogar, r.anio, r.mes, count(*) AS members, count(p.income) AS earners,
       sum(p.income) AS income, sum(p.income) / count(*) AS income_per_member
FROM roster r LEFT JOIN person p ON p.id_persona = r.id_persona AND p.anio = r.anio AND p.mes = r.mes
GROUP BY r.id_hogar, r.anio, r.mes
"""
