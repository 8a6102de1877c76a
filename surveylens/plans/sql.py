"""Reference SQL pieces shared by the queries' test SQL.

Each query module keeps, beside its code, a SQL statement that states the
same result over the tables registered as views under their own names
(``respondents``, ``survey_lines``, ``category_codes``). The tests run those
statements on DuckDB and compare. These common table expressions define the
populations once.
"""

# valid, the 3-sigma bounds, clean, the two largest cohorts of clean, cohorts.
CLEAN_POPULATIONS_SQL = """
valid AS (
  SELECT id_persona, anio, area, genero, etnia, ingreso_laboral, grupo_ocupacion,
         rama_actividad, factor_expansion
  FROM respondents WHERE ingreso_laboral IS NOT NULL
),
bounds AS (
  SELECT avg(ingreso_laboral) - 3 * stddev_samp(ingreso_laboral) AS lower,
         avg(ingreso_laboral) + 3 * stddev_samp(ingreso_laboral) AS upper
  FROM valid
),
clean AS (
  SELECT v.* FROM valid v, bounds b
  WHERE v.ingreso_laboral > b.lower AND v.ingreso_laboral < b.upper
),
top2 AS (
  SELECT etnia FROM clean WHERE etnia IS NOT NULL
  GROUP BY etnia ORDER BY count(*) DESC, etnia ASC LIMIT 2
),
cohorts AS (SELECT * FROM clean WHERE etnia IN (SELECT etnia FROM top2))
"""

# The two largest cohorts of the raw table and their rows.
RAW_POPULATIONS_SQL = """
raw_top2 AS (
  SELECT etnia FROM respondents WHERE etnia IS NOT NULL
  GROUP BY etnia ORDER BY count(*) DESC, etnia ASC LIMIT 2
),
raw_cohorts AS (SELECT * FROM respondents WHERE etnia IN (SELECT etnia FROM raw_top2)),
urban AS (SELECT * FROM raw_cohorts WHERE area = '1 - Urbana')
"""
