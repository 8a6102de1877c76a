"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import data_dir

from surveylens.plans import cleaned, profile, populations as pop, uncleaned
from surveylens.sources.tables import respondents

FOLDERS = ["sf0.01", "odd"]


def _rank_ok(values: list[int], got: int, q: float) -> bool:
    """True when ``got`` is present at a 1-based rank r with |r - q*m| <= 0.01*m + 1."""
    m = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * m) <= 0.01 * m + 1 for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohort_deciles_within_rank_error(spark, folder):
    path = data_dir(folder)
    incomes = defaultdict(list)
    for r in pop.cohorts(respondents(spark, path)).select("etnia", "ingreso_laboral").collect():
        incomes[r.etnia].append(r.ingreso_laboral)
    rows = cleaned.approx_income_deciles_by_cohort(spark, path).collect()
    assert len(rows) == 9 * len(incomes)
    for r in rows:
        assert _rank_ok(sorted(incomes[r.etnia]), r.income, r.decile / 10), r


@pytest.mark.parametrize("folder", FOLDERS)
def test_canton_medians_within_rank_error(spark, folder):
    path = data_dir(folder)
    incomes = defaultdict(list)
    for r in respondents(spark, path).where("ingreso_laboral IS NOT NULL").select("canton", "ingreso_laboral").collect():
        incomes[r.canton].append(r.ingreso_laboral)
    rows = uncleaned.approx_median_by_canton(spark, path).collect()
    assert {r.canton for r in rows} == set(incomes)
    for r in rows:
        assert r.n == len(incomes[r.canton])
        assert _rank_ok(sorted(incomes[r.canton]), r.median_income, 0.5), r


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_persons_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = defaultdict(set)
    for r in respondents(spark, path).select("anio", "id_persona").collect():
        if r.id_persona is not None:
            exact[r.anio].add(r.id_persona)
    rows = uncleaned.approx_distinct_persons(spark, path).collect()
    assert {r.anio for r in rows} == set(exact) | {r.anio for r in rows}
    for r in rows:
        truth = len(exact.get(r.anio, ()))
        assert abs(r.persons - truth) <= 0.05 * truth, (r, truth)


@pytest.mark.parametrize("folder", FOLDERS)
def test_income_summary_quartiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    valid = pop.valid(respondents(spark, path))
    populations = {
        "valid": sorted(r[0] for r in valid.select("ingreso_laboral").collect()),
        "clean": sorted(r[0] for r in pop.clean(respondents(spark, path)).select("ingreso_laboral").collect()),
    }
    rows = {r.population: r for r in profile.income_summary(spark, path).collect()}
    assert set(rows) == {"valid", "clean"}
    for name, values in populations.items():
        row = rows[name]
        assert row.n == len(values)
        assert (row.min_income, row.max_income) == (values[0], values[-1])
        assert row.mean_income == pytest.approx(sum(values) / len(values))
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _rank_ok(values, got, q), (name, q, got)
