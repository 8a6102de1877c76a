"""The physical plans have the intended shape.

No Python in the analyses' hot path, no cartesian products or nested-loop
joins, filters pushed into the Parquet scan, and only provably small sides
broadcast by hint.
"""

from __future__ import annotations

import re

import pytest
from conftest import data_dir

from surveylens.plans import cleaned, profile, quality, uncleaned


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ANALYSES = [
    cleaned.mean_income_by_area,
    cleaned.occupation_ranking,
    cleaned.top_earner_industry,
    cleaned.above_mean_gender_by_year,
    cleaned.cohort_income_histograms,
    cleaned.trim_effect_by_cohort,
    uncleaned.segment_counts,
    uncleaned.raw_top_earner_industry,
    profile.income_summary,
    profile.outlier_tail_profiles,
    quality.duplicate_respondent_rows,
]


@pytest.mark.parametrize("query", ANALYSES, ids=lambda q: q.__name__)
def test_no_python_and_no_cartesian_product(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_cleaning_filter_reaches_the_scan(spark):
    df = cleaned.mean_income_by_area(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(ingreso_laboral)" in plan
    assert "ReadSchema: struct<area:string,genero:string,etnia:string,ingreso_laboral:int>" in plan


def test_bounds_are_one_merged_scalar_subquery(spark):
    optimized = cleaned.mean_income_by_area(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    merged = set(re.findall(r"stddev_samp\(.*?\)", optimized))
    assert len(merged) == 1, merged


@pytest.fixture
def nothing_small(spark):
    """Tables of a few kilobytes count as too large to broadcast, as the survey is on a cluster."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "9000")
    yield
    for n, value in old.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


TOP_EARNERS = [
    cleaned.top_earner_industry,
    cleaned.top_earner_occupation,
    uncleaned.raw_top_earner_industry,
    uncleaned.raw_top_earner_occupation,
]


def _below_exchanges(plan: str) -> list[str]:
    """The first aggregate or scan under each shuffle by key."""
    lines = plan.splitlines()
    return [
        next(m[0] for m in map(_FIRST_BELOW_WINDOW.search, lines[k + 1 :]) if m)
        for k, line in enumerate(lines)
        if "Exchange hashpartitioning" in line
    ]


@pytest.mark.parametrize("query", TOP_EARNERS, ids=lambda q: q.__name__)
def test_top_earners_shuffle_counted_rows_only(spark, nothing_small, query):
    below = _below_exchanges(plan_of(query(spark, data_dir("sf0.01"))))
    assert below
    assert all(node.endswith("Aggregate") for node in below), below


def test_label_repair_does_not_shuffle_the_survey(spark, nothing_small):
    plan = plan_of(quality.canonical_respondents(spark, data_dir("sf0.01")))
    assert plan.count("BroadcastHashJoin") == 9
    assert not _below_exchanges(plan)


def test_crosstab_with_known_values_is_one_aggregation(spark):
    df = cleaned.gender_by_area(spark, data_dir("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Pivot" not in optimized
    assert len(re.findall(r"Aggregate \[etnia#\d+, area#\d+\]", optimized)) == 1


WINDOWED = [
    cleaned.ethnicity_ranking,
    cleaned.occupation_ranking,
    cleaned.occupation_shares_by_segment,
    cleaned.segment_top_occupation,
    cleaned.above_mean_by_occupation,
    cleaned.weighted_income_deciles,
    cleaned.occupation_income_ladder,
    cleaned.province_income_trend,
    uncleaned.raw_urban_occupation_ranking,
    uncleaned.panel_income_changes,
    uncleaned.province_ethnicity_shares,
    profile.top_high_outliers,
]

_FIRST_BELOW_WINDOW = re.compile(
    r"(HashAggregate|SortAggregate|ObjectHashAggregate|TakeOrderedAndProject|GlobalLimit|Scan parquet|FileScan)"
)


def _inputs_of_windows(plan: str) -> list[str]:
    """For each Window node, the first aggregate, limit or scan below it."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1:]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            m = _FIRST_BELOW_WINDOW.search(below)
            if m:
                found.append(m.group(1))
                break
    return found


@pytest.mark.parametrize("query", WINDOWED, ids=lambda q: q.__name__)
def test_windows_run_over_aggregated_or_bounded_rows(spark, query):
    df = query(spark, data_dir("sf0.001"))
    df.collect()
    inputs = _inputs_of_windows(df._jdf.queryExecution().executedPlan().toString())
    assert inputs, "expected a window in the plan"
    assert all(kind not in ("Scan parquet", "FileScan") for kind in inputs), inputs


def test_window_check_sees_a_window_over_raw_rows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{data_dir('sf0.001')}/respondents.parquet")
    df = raw.select("etnia", F.avg("ingreso_laboral").over(Window.partitionBy("etnia")).alias("m"))
    df.collect()
    inputs = _inputs_of_windows(df._jdf.queryExecution().executedPlan().toString())
    assert any(kind in ("Scan parquet", "FileScan") for kind in inputs), inputs
