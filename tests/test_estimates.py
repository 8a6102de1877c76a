"""Imputed incomes, calibrated weights and standard errors on made-up survey records."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest
from tables import person

from surveylens.operators.calibration import raking_factors
from surveylens.schema import SURVEY_COLUMNS

CODES = [("area", 1, "1 - Urbana", "u"), ("area", 2, "2 - Rural", "r"), ("genero", 1, "1 - Hombre", "h")]


def survey(seed: int, count: int) -> list[tuple]:
    rng = np.random.default_rng(seed)

    def one(values, nulls=0.1):
        return None if rng.random() < nulls else values[int(rng.integers(len(values)))]

    return [
        person(
            anio=one([2018, 2019]),
            mes=k,
            provincia=one([1, 1, 1, 2, 3]),
            area=one(["1 - Urbana", "2 - Rural", "2 - rural"]),
            genero=one(["1 - Hombre", "2 - Mujer"]),
            nivel_de_instruccion=one(["a", "b"]),
            etnia=one(["x", "y"], 0.3),
            grupo_ocupacion=one(["p", "q", "r"]),
            condicion_actividad=one(["1 - Empleo", "7 - Desempleo abierto"]),
            ingreso_laboral=one([100, 200, 300, 400 + k, 90_000 if k == 3 else 250], 0.5),
            factor_expansion=one([1.5, 40.0, 300.25, float("inf"), 0.0], 0.05),
        )
        for k in range(count)
    ]


def as_dicts(rows) -> list[dict]:
    return [dict(zip(SURVEY_COLUMNS, r)) for r in rows]


def works(row: dict) -> bool:
    return row["condicion_actividad"] == "1 - Empleo"


def test_factors_are_products_of_multipliers():
    members = np.array([[1, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    weights = np.array([1.0, 2.0, 3.0, 4000.0])
    factors = raking_factors(members, weights, np.array([50.0, 5000.0, 40.0, 5010.0]))
    assert members.T @ (weights * factors) == pytest.approx([50, 5000, 40, 5010])
    assert factors[0] * factors[3] == pytest.approx(factors[1] * factors[2])
    # Only an empty first cell would meet these totals.
    assert raking_factors(members[:3], np.ones(3), np.array([2.0, 3.0, 3.0, 2.0])) is None
