"""Exact results when one key or one copied row holds a third of the rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from tables import person, write_respondents

from surveylens.operators import quality, segments, tabulation
from surveylens.plans import uncleaned

SCHEMA = "g STRING, c STRING, x INT"


def test_copies_of_one_row_are_counted_exactly(spark):
    hot = [("A", "p", 7)] * 3000
    rest = [(f"G{i % 50}", f"c{i}", i) for i in range(6000)]
    df = spark.createDataFrame(hot + rest, SCHEMA).repartition(16)
    dups = quality.duplicate_rows(df).collect()
    assert [(r.g, r.c, r.x, r.copies) for r in dups] == [("A", "p", 7, 3000)]


def test_group_maximum_in_a_hot_group(spark):
    hot = [("A", f"c{i}", i % 997) for i in range(3000)]
    rest = [(f"G{i % 50}", "c", i % 13) for i in range(6000)]
    df = spark.createDataFrame(hot + rest, SCHEMA).repartition(16)
    tops = segments.rows_at_group_max(df, "x", ["g"]).where(F.col("g") == "A").collect()
    assert sorted(r.x for r in tops) == [996] * 3
    ranked = tabulation.frequencies(df, "g").where(F.col("position") == 1).collect()
    assert [(r.g, r.n) for r in ranked] == [("A", 3000)]


def test_panel_of_a_hot_person_has_one_pair_per_consecutive_wave(spark, scratch_dir):
    # Made-up records: one id repeated over a third of the rows, across four waves.
    hot = [person(id_persona=Decimal(1), anio=2015 + (i % 4), mes=3, ingreso_laboral=100 * (1 + i % 4)) for i in range(3000)]
    rest = [person(id_persona=Decimal(10 + i), anio=2016, mes=6, ingreso_laboral=50) for i in range(6000)]
    write_respondents(spark, scratch_dir, hot + rest)
    rows = uncleaned.panel_income_changes(spark, scratch_dir).collect()
    assert sorted((r.from_anio, r.to_anio, r.change) for r in rows) == [
        (2015, 2016, 100.0),
        (2016, 2017, 100.0),
        (2017, 2018, 100.0),
    ]
