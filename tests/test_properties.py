"""Properties of the operators on random small tables, against brute force in Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surveylens.operators import outliers, profiling, segments, tabulation

SCHEMA = "g STRING, c STRING, x INT"

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C", None]),
        st.sampled_from(["p", "q", "r", None]),
        st.one_of(st.none(), st.integers(min_value=-50, max_value=400)),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


def frame(spark, rows, partitions=3):
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


@SETTINGS
@given(rows=rows_strategy)
def test_trim_tails_and_bounds_partition_the_valid_rows(spark, rows):
    df = frame(spark, rows)
    values = [x for _, _, x in rows if x is not None]
    b = outliers.sigma_bounds(df, "x").first()
    kept = outliers.trim_outliers(df, "x").count()
    low = outliers.outliers(df, "x", "low").count()
    high = outliers.outliers(df, "x", "high").count()
    if len(values) < 2:
        assert (kept, low, high) == (0, 0, 0)
        return
    on_bound = sum(1 for v in values if v == b.lower or v == b.upper)
    assert low + kept + high + on_bound == len(values)
    assert kept == sum(1 for v in values if b.lower < v < b.upper)


@SETTINGS
@given(rows=rows_strategy)
def test_rows_at_group_max_match_brute_force(spark, rows):
    tops = defaultdict(lambda: None)
    for g, _, x in rows:
        if x is not None and (tops[g] is None or x > tops[g]):
            tops[g] = x
    expected = sorted(((g, c, x) for g, c, x in rows if x is not None and x == tops[g]), key=repr)
    got = segments.rows_at_group_max(frame(spark, rows), "x", ["g"]).collect()
    assert sorted(((r.g, r.c, r.x) for r in got), key=repr) == expected


@SETTINGS
@given(rows=rows_strategy, bins=st.integers(min_value=1, max_value=6))
def test_histograms_count_every_value(spark, rows, bins):
    df = frame(spark, rows)
    values = [x for _, _, x in rows if x is not None]
    half_open = profiling.histogram(df, "x", bins=bins, closed=False).collect()
    closed = {r.bin: r.n for r in profiling.histogram(df, "x", bins=bins, closed=True).collect()}
    if not values:
        assert half_open == [] and closed == {}
        return
    assert sum(r.n for r in half_open) == len(values)
    assert all(closed[r.bin] >= r.n for r in half_open)
    expected_bins = 1 if min(values) == max(values) else bins
    assert sorted(r.bin for r in half_open) == list(range(1, expected_bins + 1))


@SETTINGS
@given(rows=rows_strategy)
def test_ranking_positions_follow_counts_then_values(spark, rows):
    got = tabulation.frequencies(frame(spark, rows), "c", ["g"]).collect()
    counts = Counter((g, c) for g, c, _ in rows)
    by_group = defaultdict(list)
    for (g, c), n in counts.items():
        by_group[g].append((-n, (c is not None, c or ""), c, n))
    expected = {}
    for g, items in by_group.items():
        for position, (_, _, c, n) in enumerate(sorted(items), start=1):
            expected[(g, c)] = (n, position)
    assert {(r.g, r.c): (r.n, r.position) for r in got} == expected


@SETTINGS
@given(rows=rows_strategy)
def test_exact_median_per_group(spark, rows):
    got = {r.g: r.p50 for r in profiling.exact_quantiles(frame(spark, rows), "x", [0.5], by=["g"]).collect()}
    groups = defaultdict(list)
    for g, _, x in rows:
        groups[g].append(x)
    for g, xs in groups.items():
        values = sorted(v for v in xs if v is not None)
        if not values:
            assert got[g] is None
            continue
        expected = next(v for v in values if sum(1 for w in values if w <= v) >= 0.5 * len(values))
        assert got[g] == expected


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(g, c, (i * 37) % 211) for i, (g, c) in enumerate([("A", "p"), ("B", "q"), ("A", "r")] * 30)]
    one = tabulation.crosstab(frame(spark, rows, 1), ["g"], "c", "avg", "x", values=["p", "q", "r"])
    many = tabulation.crosstab(frame(spark, rows, 7), ["g"], "c", "avg", "x", values=["p", "q", "r"])
    assert sorted(one.collect()) == sorted(many.collect())
    assert one.agg(F.count(F.lit(1))).first()[0] == 2
