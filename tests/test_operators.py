"""Edge cases of the operators on small hand-built tables.

The schema is ``g STRING, c STRING, x INT`` (group, attribute, measure) or
the part of it shown.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveylens.functions.labels import percent_label
from surveylens.operators import outliers, profiling, quality, segments, tabulation

SCHEMA = "g STRING, c STRING, x INT"


def measures(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x INT")


def sorted_values(df, col="x"):
    return sorted(r[col] for r in df.collect())


def test_each_group_is_compared_with_its_own_mean(spark):
    df = spark.createDataFrame(
        [("A", "a", 100), ("A", "a", 200), ("A", "a", 600), ("B", "b", 10), ("B", "b", 20), ("B", "b", 60)],
        SCHEMA,
    )
    above = segments.above_group_mean(df, "x", ["g"])
    assert sorted((r.g, r.x) for r in above.collect()) == [("A", 600), ("B", 60)]


def test_strict_and_inclusive_mean_on_the_mean(spark):
    df = spark.createDataFrame([("A", "a", v) for v in (10, 20, 30)], SCHEMA)
    assert sorted_values(segments.above_group_mean(df, "x", ["g"])) == [30]
    assert sorted_values(segments.above_group_mean(df, "x", ["g"], inclusive=True)) == [20, 30]


def test_null_group_keys_form_their_own_group(spark):
    df = spark.createDataFrame([(None, "a", 1), (None, "b", 3), ("A", "c", 5)], SCHEMA)
    assert sorted_values(segments.above_group_mean(df, "x", ["g"])) == [3]


@pytest.mark.parametrize(
    "closed,expected", [(True, [2, 2, 0, 0, 1]), (False, [1, 2, 0, 0, 1])]
)
def test_histogram_bin_edges(spark, closed, expected):
    df = measures(spark, [0, 29206, 29207, 146030, None])
    rows = profiling.histogram(df, "x", bins=5, closed=closed).orderBy("bin").collect()
    assert [r.n for r in rows] == expected
    assert [r.bin for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0].lower == 0.0 and rows[-1].upper == 146030.0
    assert rows[1].lower == pytest.approx(29206.0)


def test_histogram_with_one_value_has_one_bin(spark):
    rows = profiling.histogram(measures(spark, [7, 7, 7]), "x").collect()
    assert [(r.bin, r.lower, r.upper, r.n) for r in rows] == [(1, 7.0, 7.0, 3)]


def test_half_open_histogram_counts_every_value_once(spark):
    values = [3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610]
    rows = profiling.histogram(measures(spark, values), "x", bins=7, closed=False).collect()
    assert sum(r.n for r in rows) == len(values)


def test_value_on_a_bound_is_neither_kept_nor_an_outlier(spark):
    df = measures(spark, [0, 10, 20])
    assert sorted_values(outliers.trim_outliers(df, "x", k=1)) == [10]
    assert outliers.outliers(df, "x", "low", k=1).count() == 0
    assert outliers.outliers(df, "x", "high", k=1).count() == 0
    b = outliers.sigma_bounds(df, "x", k=1).first()
    assert (b.lower, b.upper) == (pytest.approx(0.0), pytest.approx(20.0))


def test_low_outlier(spark):
    df = measures(spark, [0] + [100] * 20)
    assert sorted_values(outliers.outliers(df, "x", "low")) == [0]
    assert outliers.trim_outliers(df, "x").count() == 20


@pytest.mark.parametrize("values", [[5, 5, 5], [5], [None]])
def test_no_spread_keeps_nothing(spark, values):
    df = measures(spark, values)
    assert outliers.trim_outliers(df, "x").count() == 0
    assert outliers.outliers(df, "x", "low").count() == 0
    assert outliers.outliers(df, "x", "high").count() == 0


TIES = [("A", "p", 9), ("A", "p", 9), ("A", "q", 9), ("A", "r", 1), (None, "s", 4), ("B", "t", None)]


def test_rows_at_group_max_keep_ties_and_copies(spark):
    df = spark.createDataFrame(TIES, SCHEMA)
    assert sorted_values(segments.rows_at_group_max(df, "x", ["g"]), "c") == ["p", "p", "q", "s"]
    assert sorted_values(segments.distinct_at_group_max(df, "x", ["g"], "c"), "c") == ["p", "q", "s"]


def test_tied_mode_keeps_all_and_ranking_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("A", c, 1) for c in "ppqqr"], SCHEMA)
    assert sorted_values(tabulation.group_mode(df, "c", ["g"]), "c") == ["p", "q"]
    ranked = tabulation.frequencies(df, "c", ["g"]).orderBy("position").collect()
    assert [(r.c, r.n, r.position) for r in ranked] == [("p", 2, 1), ("q", 2, 2), ("r", 1, 3)]


def test_ranking_puts_null_first_among_ties(spark):
    df = spark.createDataFrame([("A", None, 1), ("A", "a", 1)], SCHEMA)
    ranked = tabulation.frequencies(df, "c").orderBy("position").collect()
    assert [r.c for r in ranked] == [None, "a"]


def test_sparse_crosstab_leaves_empty_cells_null(spark):
    df = spark.createDataFrame([("A", "m", 1), ("A", "f", None), ("B", "m", 3)], SCHEMA)
    counts = {r.g: (r.f, r.m) for r in tabulation.crosstab(df, ["g"], "c", "count", values=["f", "m"]).collect()}
    assert counts == {"A": (1, 1), "B": (None, 1)}
    means = {r.g: (r.f, r.m) for r in tabulation.crosstab(df, ["g"], "c", "avg", "x", values=["f", "m"]).collect()}
    assert means == {"A": (None, 1.0), "B": (None, 3.0)}


def test_crosstab_discovers_values_without_a_list(spark):
    df = spark.createDataFrame([("A", "m", 1), ("B", "f", 2)], SCHEMA)
    out = tabulation.crosstab(df, ["g"], "c", "max", "x")
    assert sorted(out.columns) == ["f", "g", "m"]


def test_exact_quartiles_do_not_interpolate(spark):
    row = profiling.exact_quantiles(measures(spark, [1, 2, 3, 4]), "x", [0.25, 0.5, 0.75]).first()
    assert (row.n, row.p25, row.p50, row.p75) == (4, 1, 2, 3)


@pytest.mark.parametrize("n", [1, 2, 3, 5, 7, 10, 33])
def test_exact_quantile_is_smallest_value_covering_the_share(spark, n):
    values = [(i * 37) % 101 for i in range(n)]
    row = profiling.exact_quantiles(measures(spark, values), "x", [0.25, 0.5, 0.75]).first()
    ordered = sorted(values)
    for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        expected = next(v for v in ordered if sum(1 for w in ordered if w <= v) >= q * n)
        assert got == expected


def test_empty_profile(spark):
    row = profiling.income_moments(measures(spark, []), "x").first()
    assert row.n == 0
    assert (row.mean_income, row.stddev_income, row.min_income, row.max_income) == (None,) * 4


def test_one_value_has_no_deviation(spark):
    row = profiling.income_moments(measures(spark, [4]), "x").first()
    assert (row.n, row.mean_income, row.stddev_income) == (1, 4.0, None)


def test_share_denominator_counts_null_values(spark):
    df = spark.createDataFrame([("A", c, 1) for c in ["m", "m", "f", None]], SCHEMA)
    pct = {r.c: r.pct for r in tabulation.shares(df, "c", ["g"]).collect()}
    assert pct == {"m": 50.0, "f": 25.0, None: 25.0}


@pytest.mark.parametrize(
    "n,total,label", [(1, 32, "3.13%"), (1, 4, "25.00%"), (1, 3, "33.33%"), (2, 3, "66.67%"), (4, 4, "100.00%"), (0, 9, "0.00%")]
)
def test_percent_label_rounds_half_up(spark, n, total, label):
    row = spark.range(1).select(percent_label(F.lit(n), F.lit(total)).alias("label")).first()
    assert row.label == label


def test_count_segments_reports_empty_segments_as_zero(spark):
    df = spark.createDataFrame([("A", "m", 1), ("A", "m", 2)], SCHEMA)
    grid = spark.createDataFrame([("A", "m"), ("A", "f")], "g STRING, c STRING")
    out = {(r.g, r.c): r.n for r in tabulation.count_segments(df, grid, ["g", "c"]).collect()}
    assert out == {("A", "m"): 2, ("A", "f"): 0}


def test_top_categories_never_picks_null_and_breaks_ties_by_value(spark):
    df = spark.createDataFrame([(None, "a", 1)] * 5 + [("B", "a", 1)] * 2 + [("A", "a", 1)] * 2 + [("C", "a", 1)], SCHEMA)
    assert sorted_values(segments.top_categories(df, "g", 2), "g") == ["A", "B"]
    assert segments.keep_top_categories(df, "g", 2).columns == ["g", "c", "x"]


def test_value_counts_include_null(spark):
    df = spark.createDataFrame([("A", None, 1), ("A", "x", 1), (None, "x", 1)], SCHEMA)
    out = {(r.column_name, r.value): r.n for r in tabulation.value_counts(df, ["g", "c"]).collect()}
    assert out == {("g", "A"): 2, ("g", None): 1, ("c", None): 1, ("c", "x"): 2}


def test_histogram_per_group_keeps_null_groups_and_empty_bins(spark):
    df = spark.createDataFrame([("A", "a", 0), ("A", "a", 10), (None, "b", 5)], SCHEMA)
    rows = profiling.histogram(df, "x", bins=2, closed=False, by=["g"]).collect()
    assert {(r.g, r.bin): r.n for r in rows} == {("A", 1): 1, ("A", 2): 1, (None, 1): 0, (None, 2): 1}


def test_labels_are_normalised_after_counting(spark):
    df = spark.createDataFrame([("A  b", None), ("A  b", " "), ("a B", ""), (None, "x")], "g STRING, c STRING")
    codes = spark.createDataFrame([("g", "a b"), ("c", ""), ("c", None)], "variable STRING, value_text STRING")
    found = quality.label_variants(df, codes, ["g", "c"])
    assert sorted(map(tuple, found.collect())) == [("c", " ", "", 1), ("g", "A  b", "a b", 2), ("g", "a B", "a b", 1)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    below_counts = plan[plan.index("partial_count(1)", plan.index("EvalPython")) : plan.index("Expand")]
    assert "EvalPython" not in below_counts
