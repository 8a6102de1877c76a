"""Adjusted income gaps and the Gini coefficient against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from tables import person, write_respondents

from surveylens.operators.inequality import gini
from surveylens.plans.gaps import adjusted_income_gap

SCHOOLS = ["01 - Ninguno", "05 - Primaria", "08 - Superior"]


def respondents(seed: int, count: int) -> list[tuple]:
    """Made-up survey records."""
    rng = np.random.default_rng(seed)
    return [
        person(
            edad=None if rng.random() < 0.05 else int(rng.integers(15, 90)),
            genero=str(rng.choice(["1 - Hombre", "2 - Mujer", "2 - mujer"], p=[0.5, 0.45, 0.05])),
            area=str(rng.choice(["1 - Urbana", "2 - Rural"])),
            etnia=str(rng.choice(["6 - Mestizo", "1 - Indígena", "3 - Negro"], p=[0.6, 0.3, 0.1])),
            nivel_de_instruccion=str(rng.choice(SCHOOLS)),
            ingreso_laboral=int(rng.integers(0, 900)),
        )
        for _ in range(count)
    ]


def fitted(rows: list[tuple]) -> dict[str, tuple[float, float]]:
    from surveylens.schema import SURVEY_COLUMNS

    at = {c: k for k, c in enumerate(SURVEY_COLUMNS)}
    used = [
        r for r in rows
        if r[at["ingreso_laboral"]] > 0 and r[at["edad"]] is not None
        and r[at["genero"]] != "2 - mujer" and r[at["etnia"]] != "3 - Negro"
    ]
    x = np.array(
        [
            [1, (a := r[at["edad"]]), a * a, r[at["genero"]] == "2 - Mujer", r[at["area"]] == "2 - Rural",
             r[at["etnia"]] == "1 - Indígena", *(r[at["nivel_de_instruccion"]] == s for s in SCHOOLS[1:])]
            for r in used
        ],
        float,
    )
    y = np.log([r[at["ingreso_laboral"]] for r in used])
    b, squares = np.linalg.lstsq(x, y, rcond=None)[:2]
    errors = np.sqrt(squares[0] / (len(y) - len(b)) * np.diag(np.linalg.inv(x.T @ x)))
    terms = ["intercept", "edad", "edad_2", "mujer", "rural", "etnia", *SCHOOLS[1:]]
    return dict(zip(terms, zip(b.tolist(), errors.tolist())))


def test_gap_matches_numpy(spark, scratch_dir):
    rows = respondents(3, 900)
    write_respondents(spark, scratch_dir, rows)
    got = {r.term: (r.coefficient, r.std_error) for r in adjusted_income_gap(spark, scratch_dir).collect()}
    want = fitted(rows)
    assert list(got) == list(want)
    for term, values in want.items():
        assert got[term] == pytest.approx(values, rel=1e-6), term


def test_undetermined_terms_are_null(spark, scratch_dir):
    rows = [r for r in respondents(4, 300) if "2 - Rural" not in r]
    write_respondents(spark, scratch_dir, rows)
    got = adjusted_income_gap(spark, scratch_dir).collect()
    assert [r.term for r in got] == ["intercept", "edad", "edad_2", "mujer", "rural", "etnia", *SCHOOLS[1:]]
    assert all(r.coefficient is None and r.std_error is None for r in got)


def test_gap_of_an_empty_table(spark, scratch_dir):
    write_respondents(spark, scratch_dir, [])
    assert [(r.term, r.coefficient) for r in adjusted_income_gap(spark, scratch_dir).collect()][-1] == ("etnia", None)


def test_gini_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    groups = {"a": [7] * 50 + rng.integers(0, 99, 40).tolist(), "b": [5, 5], None: [0, 0, 0], "c": [1, 3]}
    rows = [(g, x) for g, xs in groups.items() for x in xs] + [("a", None)]
    got = {r.g: r for r in gini(spark.createDataFrame(rows, "g STRING, x INT"), "x", ["g"]).collect()}
    for g, xs in groups.items():
        x = np.array(xs, float)
        apart = np.abs(x[:, None] - x).sum()
        assert got[g].n == len(x)
        assert got[g].gini == (pytest.approx(apart / (2 * len(x) ** 2 * x.mean())) if x.mean() else None)
