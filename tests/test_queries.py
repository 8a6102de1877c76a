"""Query-level checks on small tables built by the tests, including odd rows."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from conftest import data_dir
from tables import person, write_codes, write_respondents

from surveylens.operators import outliers
from surveylens.plans import cleaned, profile, quality, reports, uncleaned

M, W = "1 - Hombre", "2 - Mujer"
U, R = "1 - Urbana", "2 - Rural"
MESTIZO, INDIGENA, OTHER = "6 - Mestizo", "1 - Indígena", "7 - Blanco"
# Made-up respondents; the decomposed-accent label is a deliberate misspelling.
INDIGENA_NFD = "1 - Indi\u0301gena"


@pytest.fixture
def small_survey(spark, scratch_dir):
    rows = []
    for i in range(30):
        rows.append(person(id_persona=Decimal(10**25 + i), anio=2015 + i % 3, mes=3, area=U if i % 2 else R,
                           genero=M if i % 3 else W, etnia=MESTIZO, ingreso_laboral=100 + 10 * (i % 7),
                           grupo_ocupacion="09 - Ocupaciones elementales" if i % 4 else None,
                           rama_actividad="06 - Construcción", factor_expansion=1.5))
    for i in range(12):
        rows.append(person(id_persona=Decimal(2 * 10**25 + i), anio=2016, mes=6, area=U, genero=W if i % 2 else None,
                           etnia=INDIGENA, ingreso_laboral=None if i == 0 else 80 + i,
                           grupo_ocupacion="06 - Agricultores y trabaj. agropecuarios calif."))
    rows.append(rows[-1])  # an exact copy
    rows.append(person(etnia=OTHER, ingreso_laboral=10_000_000, genero=M, area=U))  # one extreme income
    rows.append(person(etnia=INDIGENA_NFD, ingreso_laboral=90, genero="2 - Mujer "))
    rows.append(person(etnia=None, ingreso_laboral=95))
    write_respondents(spark, scratch_dir, rows)
    return scratch_dir


def test_extreme_income_is_trimmed_before_cohorts_are_chosen(spark, small_survey):
    ranking = {r.etnia: r.n for r in cleaned.ethnicity_ranking(spark, small_survey).collect()}
    assert OTHER not in ranking
    assert ranking[MESTIZO] == 30 and ranking[INDIGENA] == 12


def test_flagship_comparison_by_area_and_gender(spark, small_survey):
    out = {(r.etnia, r.area): (r.hombre, r.mujer) for r in cleaned.mean_income_by_area(spark, small_survey).collect()}
    assert set(out) == {(MESTIZO, U), (MESTIZO, R), (INDIGENA, U)}
    # Indigenous urban rows have no men; women are the odd ids 1..11 with income 80 + i.
    assert out[(INDIGENA, U)] == (None, pytest.approx(sum(80 + i for i in (1, 3, 5, 7, 9, 11, 11)) / 7))


def test_misspelt_and_null_gender_fill_no_cell_but_keep_their_group(spark, small_survey):
    counts = {(r.etnia, r.anio): (r.hombre, r.mujer) for r in cleaned.gender_by_year(spark, small_survey).collect()}
    assert counts[(INDIGENA, 2016)] == (None, 7)


def test_raw_cohorts_keep_null_incomes_and_copies(spark, small_survey):
    counts = {(r.etnia, r.genero): r.n for r in uncleaned.raw_gender_counts(spark, small_survey).collect()}
    assert counts[(INDIGENA, None)] == 6 and counts[(INDIGENA, W)] == 7


def test_duplicates_and_dedup(spark, small_survey, scratch_dir):
    dups = quality.duplicate_respondent_rows(spark, small_survey).collect()
    assert [r.copies for r in dups] == [2]
    deduped = quality.dedup_respondents(spark, small_survey, f"{scratch_dir}/dedup")
    assert deduped.count() == 45  # 46 rows, one of them a copy


def test_label_variants_and_invalid_categories(spark, small_survey, scratch_dir):
    write_codes(spark, small_survey, [
        ("etnia", 1, INDIGENA, "Indígena"), ("etnia", 6, MESTIZO, "Mestizo"),
        ("genero", 1, M, "Hombre"), ("genero", 2, W, "Mujer"),
        ("area", 1, U, "Urbana"), ("area", 2, R, "Rural"),
    ])
    variants = {(r.variable, r.value): (r.canonical, r.n) for r in quality.label_variants(spark, small_survey).collect()}
    assert variants == {("etnia", INDIGENA_NFD): (INDIGENA, 1), ("genero", "2 - Mujer "): (W, 1)}
    bad = quality.invalid_category_rows(spark, small_survey, f"{scratch_dir}/codes").collect()
    by_label = sorted(tuple(r.bad_columns) for r in bad)
    assert ("etnia", "genero") in by_label
    assert ("etnia",) in by_label  # the extreme row's etnia is not in this codebook
    assert all(list(r.bad_columns) == sorted(r.bad_columns) for r in bad)


def test_share_labels_use_the_cohort_as_denominator(spark, small_survey):
    rows = {(r.etnia, r.genero): (r.n, r.label) for r in uncleaned.share_percent_labels(spark, small_survey).collect()}
    assert rows[(INDIGENA, W)] == (7, "53.85%")
    assert rows[(INDIGENA, None)] == (6, "46.15%")


def test_top_high_outliers_cutoff_matches_brute_force(spark, scratch_dir):
    # Made-up incomes: many ordinary values and a tail with ties at the cap boundary.
    incomes = [100] * 200 + [5000, 5000, 4000, 4000, 4000, 3500, 3500, 3000]
    rows = [person(id_persona=Decimal(i), etnia=MESTIZO, ingreso_laboral=v) for i, v in enumerate(incomes)]
    write_respondents(spark, scratch_dir, rows)
    from surveylens.plans import profile

    high = [r for r in profile.high_income_outliers(spark, scratch_dir).collect()]
    ordered = sorted(high, key=lambda r: (-r.ingreso_laboral, r.id_persona))
    for cap in (1, 3, 4, 5, 100):
        got = profile.top_high_outliers(spark, scratch_dir, cap=cap).orderBy("position").collect()
        assert [r.position for r in got] == list(range(1, min(cap, len(ordered)) + 1))
        assert [int(r.id_persona) for r in got] == [int(r.id_persona) for r in ordered[:cap]]


def test_command_line_runs_a_job(spark, small_survey, scratch_dir, capsys):
    from surveylens.__main__ import main

    assert main(["dedup_respondents", small_survey, "--output", f"{scratch_dir}/cli"]) == 0
    assert "dedup_respondents: 45 rows" in capsys.readouterr().out


def test_top_high_outliers_number_ties_and_stop_at_the_cap(spark, scratch_dir):
    rows = [person(id_persona=Decimal(k), ingreso_laboral=100 + k % 3, area="1 - Urbana") for k in range(4000)]
    rows += [person(id_persona=Decimal(k // 2), ingreso_laboral=999999) for k in range(60)] + [person(id_persona=Decimal(1), ingreso_laboral=500000)]
    write_respondents(spark, scratch_dir, rows)
    for cap in (1000, 25):
        got = sorted(profile.top_high_outliers(spark, scratch_dir, cap=cap).collect(), key=lambda r: r.position)
        wanted = [(999999, k // 2) for k in range(60)] + [(500000, 1)]
        assert [(r.ingreso_laboral, int(r.id_persona)) for r in got] == wanted[:cap]
        assert [r.position for r in got] == list(range(1, len(got) + 1))


def test_reports_write_what_the_single_queries_return(spark, scratch_dir):
    folder = data_dir("sf0.001")
    reports.cohort_report(spark, folder, f"{scratch_dir}/clean")
    reports.raw_cohort_report(spark, folder, f"{scratch_dir}/raw")
    answers = {f"clean/{name}": answer for name, answer in reports.COHORT_ANSWERS.items()}
    answers |= {f"raw/{name}": answer for name, answer in (reports.RAW_COHORT_ANSWERS | reports.URBAN_ANSWERS).items()}
    answers |= {"clean/ethnicity_ranking": cleaned.ethnicity_ranking, "raw/raw_ethnicity_ranking": uncleaned.raw_ethnicity_ranking}
    for query in (uncleaned.row_counts, uncleaned.top_income_values, profile.income_histogram, profile.low_income_outliers,
                  profile.high_income_outliers, profile.outlier_tail_profiles, profile.income_summary):
        answers[f"clean/preparation/{query.__name__}"] = query
    for path, query in answers.items():
        written = spark.read.parquet(f"{scratch_dir}/{path}")
        assert written.columns == query(spark, folder).columns, path
        assert sorted(map(rounded, written.collect())) == sorted(map(rounded, query(spark, folder).collect())), path
    tables = {str(p.relative_to(scratch_dir).parent) for p in Path(scratch_dir).rglob("_SUCCESS")}
    assert tables == {*answers, "clean/preparation/clean", "clean/cohorts", "raw/raw_cohorts"}


@pytest.mark.parametrize("incomes", [[None, None], [7, None], [100, 110] * 30 + [-90_000, 90_000, None]])
def test_cleaning_finds_the_bounds_once(spark, scratch_dir, monkeypatch, incomes):
    write_respondents(spark, scratch_dir, [person(id_persona=Decimal(i), ingreso_laboral=v) for i, v in enumerate(incomes)])
    checks = (profile.income_histogram, profile.low_income_outliers, profile.high_income_outliers,
              profile.outlier_tail_profiles, profile.income_summary)
    alone = {query.__name__: sorted(map(rounded, query(spark, scratch_dir).collect())) for query in checks}
    calls, once = [], outliers.sigma_bounds
    monkeypatch.setattr(outliers, "sigma_bounds", lambda *given: calls.append(given) or once(*given))
    clean = reports.clean_survey(spark, scratch_dir, f"{scratch_dir}/out")
    assert len(calls) == 1
    assert clean.count() == (60 if len(incomes) > 2 else 0)
    for name, rows in alone.items():
        assert sorted(map(rounded, spark.read.parquet(f"{scratch_dir}/out/{name}").collect())) == rows, name


def test_only_top_earners_are_counted_and_shuffled(spark, small_survey):
    # Without size estimates, as for a large survey.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.read.parquet(f"{small_survey}/respondents.parquet")
        found = cleaned.top_earner_industry(spark, small_survey, cohorts=rows)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert plan.index("partial_count(1)") < plan.index("BroadcastHashJoin")
        # The woman who earns most among the Indigenous is there twice.
        assert [r.etnia for r in found.collect()].count(INDIGENA) == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def rounded(row) -> str:
    return repr([round(v, 6) if isinstance(v, float) else v for v in row])
