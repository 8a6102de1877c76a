"""Profiling the survey before and after cleaning.

Row and NULL counts, moments, typed column profiles, quartiles, the income
histogram, the 3-sigma bounds and both outlier tails. Statistics of two
populations (valid and clean, or the low and high tail) come from one pass
with conditional aggregates, then are unpivoted into one row per population.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens.operators import outliers as out
from surveylens.operators.profiling import (
    describe_columns as describe_all,
    exact_quantile,
    histogram,
    income_moments as moments_of,
    null_counts,
)
from surveylens.plans import populations as pop
from surveylens.schema import ANALYSIS_COLUMNS, INCOME, NUMERIC_COLUMNS, SURVEY_COLUMNS
from surveylens.session import checkpoint_root
from surveylens.sources.tables import respondents

# A lower and an upper income.
Bounds = tuple[Column, Column]

# How many of the largest high outliers the listing shows.
HIGH_OUTLIER_DISPLAY_CAP = 504742


def column_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL values per survey column, and all rows, in schema order."""
    return null_counts(respondents(spark, folder))


COLUMN_NULL_COUNTS_SQL = (
    'SELECT column_name, CAST(nulls AS BIGINT) AS nulls, "rows" FROM (UNPIVOT (SELECT count(*) AS "rows", '
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in SURVEY_COLUMNS)
    + ' FROM respondents) ON COLUMNS(* EXCLUDE ("rows")) INTO NAME column_name VALUE nulls)'
)


def income_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of labour income in one pass."""
    return moments_of(respondents(spark, folder), INCOME)


INCOME_MOMENTS_SQL = """
SELECT count(ingreso_laboral) AS n, avg(ingreso_laboral) AS mean_income,
       stddev_samp(ingreso_laboral) AS stddev_income,
       min(ingreso_laboral) AS min_income, max(ingreso_laboral) AS max_income
FROM respondents
"""


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Typed profile of every survey column: n, mean, deviation, min and max as text."""
    return describe_all(respondents(spark, folder))


def _describe_sql(column: str) -> str:
    numeric = column in NUMERIC_COLUMNS
    mean = f"avg(CAST({column} AS DOUBLE))" if numeric else "CAST(NULL AS DOUBLE)"
    sd = f"stddev_samp(CAST({column} AS DOUBLE))" if numeric else "CAST(NULL AS DOUBLE)"
    return (
        f"SELECT '{column}' AS column_name, count({column}) AS n, {mean} AS mean, {sd} AS stddev, "
        f"CAST(min({column}) AS VARCHAR) AS min_value, CAST(max({column}) AS VARCHAR) AS max_value "
        "FROM respondents"
    )


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(_describe_sql(c) for c in SURVEY_COLUMNS)


def _two_populations(
    df: DataFrame, names: tuple[str, str], masks: tuple[Column, Column], stats
) -> DataFrame:
    """Aggregate ``stats(x)`` over two filtered views of ``x`` in one pass, one row each."""
    x = F.col(INCOME)
    aggs, structs = [], []
    for i, (name, mask) in enumerate(zip(names, masks)):
        sx = F.when(mask, x)
        cols = stats(sx)
        aggs.extend(c.alias(f"{k}_{i}") for k, c in cols)
        structs.append(
            F.struct(F.lit(name).alias("population"), *[F.col(f"{k}_{i}").alias(k) for k, _ in cols])
        )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def _clean_mask(valid: DataFrame, bounds: Bounds | None = None) -> Column:
    lower, upper = bounds or out.bound_values(valid, INCOME, pop.SIGMAS)
    x = F.col(INCOME)
    return (x > lower) & (x < upper)


def _valid(spark: SparkSession, folder: str, valid: DataFrame | None) -> DataFrame:
    return pop.valid(respondents(spark, folder)) if valid is None else valid


def income_summary(
    spark: SparkSession,
    folder: str,
    valid: DataFrame | None = None,
    accuracy: int = 10000,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Moments and approximate quartiles of income, for the valid and the clean rows."""
    valid = _valid(spark, folder, valid)

    def stats(sx: Column):
        q = F.percentile_approx(sx, [0.25, 0.5, 0.75], accuracy)
        return [
            ("n", F.count(sx)),
            ("mean_income", F.avg(sx)),
            ("stddev_income", F.stddev_samp(sx)),
            ("min_income", F.min(sx)),
            ("p25", q[0]),
            ("p50", q[1]),
            ("p75", q[2]),
            ("max_income", F.max(sx)),
        ]

    return _two_populations(valid, ("valid", "clean"), (F.lit(True), _clean_mask(valid, bounds)), stats)


def income_quartiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact, non-interpolated income quartiles of the valid and the clean rows."""
    valid = pop.valid(respondents(spark, folder))
    marked = valid.select(
        F.col(INCOME).alias("valid_income"),
        F.when(_clean_mask(valid), F.col(INCOME)).alias("clean_income"),
    )
    aggs, structs = [], []
    for name in ("valid", "clean"):
        col = f"{name}_income"
        aggs.append(F.count(col).alias(f"n_{name}"))
        for q in (25, 50, 75):
            aggs.append(exact_quantile(col, q / 100).alias(f"p{q}_{name}"))
        structs.append(
            F.struct(
                F.lit(name).alias("population"),
                F.col(f"n_{name}").alias("n"),
                *[F.col(f"p{q}_{name}").cast("int").alias(f"p{q}") for q in (25, 50, 75)],
            )
        )
    return marked.agg(*aggs).select(F.inline(F.array(*structs)))


INCOME_QUARTILES_EXACT_SQL = """
WITH valid AS (SELECT ingreso_laboral AS x FROM respondents WHERE ingreso_laboral IS NOT NULL),
bounds AS (SELECT avg(x) - 3 * stddev_samp(x) AS lower, avg(x) + 3 * stddev_samp(x) AS upper FROM valid),
pops AS (
  SELECT 'valid' AS population, x FROM valid
  UNION ALL
  SELECT 'clean', x FROM valid, bounds WHERE x > lower AND x < upper
),
ranked AS (
  SELECT population, x, row_number() OVER (PARTITION BY population ORDER BY x) AS r,
         count(*) OVER (PARTITION BY population) AS m FROM pops
),
q AS (
  SELECT population, count(*) AS n,
         min(CASE WHEN r >= 0.25 * m THEN x END) AS p25,
         min(CASE WHEN r >= 0.5 * m THEN x END) AS p50,
         min(CASE WHEN r >= 0.75 * m THEN x END) AS p75
  FROM ranked GROUP BY population
)
SELECT p.population, coalesce(q.n, 0) AS n, q.p25, q.p50, q.p75
FROM (VALUES ('valid'), ('clean')) p(population) LEFT JOIN q ON p.population = q.population
"""


def income_histogram(
    spark: SparkSession, folder: str, valid: DataFrame | None = None, span: Bounds | None = None
) -> DataFrame:
    """Five equal-width income bins, closed at both ends (inner edges count twice).

    ``span`` is the lowest and the highest valid income, if known; both are NULL without any.
    """
    lo, hi = span or (None, None)
    groups = None if span is None else spark.range(1).where(lo.isNotNull())
    return histogram(_valid(spark, folder, valid), INCOME, bins=5, lo=lo, hi=hi, closed=True, groups=groups)


def income_histogram_half_open(spark: SparkSession, folder: str, valid: DataFrame | None = None) -> DataFrame:
    """Five equal-width income bins, half-open so every value counts once."""
    return histogram(_valid(spark, folder, valid), INCOME, bins=5, closed=False)


_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(ingreso_laboral AS DOUBLE) AS x FROM respondents WHERE ingreso_laboral IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
e AS (
  SELECT CAST(b.bin AS INTEGER) AS bin, CASE WHEN lo = hi THEN 1 ELSE 5 END AS nb, lo, hi,
         lo + (b.bin - 1) * ((hi - lo) / 5.0) AS lower,
         CASE WHEN b.bin = (CASE WHEN lo = hi THEN 1 ELSE 5 END) THEN hi
              ELSE lo + b.bin * ((hi - lo) / 5.0) END AS upper
  FROM s, range(1, 6) b(bin) WHERE s.lo IS NOT NULL
)
SELECT e.bin, e.lower, e.upper, CAST(count(v.x) AS BIGINT) AS n
FROM e LEFT JOIN v ON e.bin <= e.nb AND v.x >= e.lower AND {upper}
WHERE e.bin <= e.nb
GROUP BY e.bin, e.lower, e.upper
"""

INCOME_HISTOGRAM_SQL = _HISTOGRAM_SQL.format(upper="v.x <= e.upper")
INCOME_HISTOGRAM_HALF_OPEN_SQL = _HISTOGRAM_SQL.format(
    upper="(v.x < e.upper OR (e.bin = e.nb AND v.x <= e.upper))"
)


def income_sigma_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Global outlier bounds: mean -/+ 3 sample standard deviations of valid incomes."""
    b = out.sigma_bounds(pop.valid(respondents(spark, folder)), INCOME, pop.SIGMAS)
    return b.select(
        "n",
        F.col("mean").alias("mean_income"),
        F.col("stddev").alias("stddev_income"),
        "lower",
        "upper",
        F.lit(pop.SIGMAS).cast("int").alias("k"),
    )


INCOME_SIGMA_BOUNDS_SQL = """
SELECT count(ingreso_laboral) AS n, avg(ingreso_laboral) AS mean_income,
       stddev_samp(ingreso_laboral) AS stddev_income,
       avg(ingreso_laboral) - 3 * stddev_samp(ingreso_laboral) AS lower,
       avg(ingreso_laboral) + 3 * stddev_samp(ingreso_laboral) AS upper,
       3 AS k
FROM respondents WHERE ingreso_laboral IS NOT NULL
"""


def low_income_outliers(
    spark: SparkSession, folder: str, valid: DataFrame | None = None, bounds: Bounds | None = None
) -> DataFrame:
    """Valid rows strictly below the lower 3-sigma bound, in the eight analysis columns."""
    return out.outliers(_valid(spark, folder, valid), INCOME, "low", pop.SIGMAS, bounds)


def high_income_outliers(
    spark: SparkSession, folder: str, valid: DataFrame | None = None, bounds: Bounds | None = None
) -> DataFrame:
    """Valid rows strictly above the upper 3-sigma bound, in the eight analysis columns."""
    return out.outliers(_valid(spark, folder, valid), INCOME, "high", pop.SIGMAS, bounds)


_OUTLIERS_SQL = """
WITH valid AS (
  SELECT id_persona, anio, area, genero, etnia, ingreso_laboral, grupo_ocupacion, rama_actividad
  FROM respondents WHERE ingreso_laboral IS NOT NULL
),
b AS (SELECT avg(ingreso_laboral) - 3 * stddev_samp(ingreso_laboral) AS lower,
             avg(ingreso_laboral) + 3 * stddev_samp(ingreso_laboral) AS upper FROM valid)
SELECT valid.* FROM valid, b WHERE {condition}
"""

LOW_INCOME_OUTLIERS_SQL = _OUTLIERS_SQL.format(condition="ingreso_laboral < lower")
HIGH_INCOME_OUTLIERS_SQL = _OUTLIERS_SQL.format(condition="ingreso_laboral > upper")


def top_high_outliers(spark: SparkSession, folder: str, cap: int = HIGH_OUTLIER_DISPLAY_CAP) -> DataFrame:
    """High outliers, largest income first, up to ``cap`` rows, with their place.

    The limit is part of the question. Counting the outliers per income value
    (one row per distinct income) gives the lowest income the first ``cap``
    rows reach; only rows at or above it are put in order. They are partitioned
    by range of the full order, so rows of one income spread over many tasks,
    and each is numbered from the rows in the partitions before its own.
    """
    checkpoint_root(spark)
    high = high_income_outliers(spark, folder)
    per_income = high.groupBy(INCOME).agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy(F.desc(INCOME)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cutoff = (
        per_income.withColumn("through", F.sum("n").over(running))
        .where(F.col("through") >= cap)
        .agg(F.max(INCOME))
        .scalar()
    )
    candidates = high.where(cutoff.isNull() | (F.col(INCOME) >= cutoff))
    order = [F.desc(INCOME), F.asc_nulls_first("id_persona")] + [
        F.asc_nulls_first(c) for c in ANALYSIS_COLUMNS if c not in (INCOME, "id_persona")
    ]
    # The generated ids tell equal rows apart; in the ordered rows, they hold partition and place.
    order.append(F.asc("copy"))
    placed = (
        candidates.withColumn("copy", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(*ANALYSIS_COLUMNS, F.monotonically_increasing_id().alias("place"))
        .checkpoint()
    )
    part = F.shiftright("place", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(part.alias("part"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    position = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (
        placed.join(F.broadcast(offsets), part == F.col("part"))
        .where(position <= cap)
        .select(position.cast("int").alias("position"), *ANALYSIS_COLUMNS)
    )


TOP_HIGH_OUTLIERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY ingreso_laboral DESC, id_persona ASC NULLS FIRST, "
    "anio ASC NULLS FIRST, area ASC NULLS FIRST, genero ASC NULLS FIRST, etnia ASC NULLS FIRST, "
    "grupo_ocupacion ASC NULLS FIRST, rama_actividad ASC NULLS FIRST) AS INTEGER) AS position, * "
    "FROM (" + HIGH_INCOME_OUTLIERS_SQL + ") h "
    "ORDER BY position LIMIT 504742"
)


def outlier_tail_profiles(
    spark: SparkSession, folder: str, valid: DataFrame | None = None, bounds: Bounds | None = None
) -> DataFrame:
    """Count, mean, deviation, min and max of the low and the high outlier tail.

    With ``bounds`` given, ``valid`` may hold the outliers alone.
    """
    valid = _valid(spark, folder, valid)
    lower, upper = bounds or out.bound_values(valid, INCOME, pop.SIGMAS)
    x = F.col(INCOME)

    def stats(sx: Column):
        return [
            ("n", F.count(sx)),
            ("mean_income", F.avg(sx)),
            ("stddev_income", F.stddev_samp(sx)),
            ("min_income", F.min(sx)),
            ("max_income", F.max(sx)),
        ]

    table = _two_populations(valid, ("low", "high"), (x < lower, x > upper), stats)
    return table.withColumnRenamed("population", "tail")


OUTLIER_TAIL_PROFILES_SQL = """
WITH valid AS (SELECT ingreso_laboral AS x FROM respondents WHERE ingreso_laboral IS NOT NULL),
b AS (SELECT avg(x) - 3 * stddev_samp(x) AS lower, avg(x) + 3 * stddev_samp(x) AS upper FROM valid),
t AS (SELECT CASE WHEN x < lower THEN 'low' WHEN x > upper THEN 'high' END AS tail, x FROM valid, b)
SELECT p.tail, count(t.x) AS n, avg(t.x) AS mean_income, stddev_samp(t.x) AS stddev_income,
       min(t.x) AS min_income, max(t.x) AS max_income
FROM (VALUES ('low'), ('high')) p(tail) LEFT JOIN t ON t.tail = p.tail
GROUP BY p.tail
"""
