"""The survey release equals a full build after any order of deliveries."""

from __future__ import annotations

import itertools
from decimal import Decimal

import pytest
from tables import CODES_DDL, at, person
from test_ingest import delivery, lines_df, record

from surveylens.plans import release
from surveylens.schema import SURVEY_SCHEMA

CODES = [("etnia", 6, "6 - Mestizo", "Mestizo"), ("area", 1, "1 - Urbana", "Urbana")]


def started(spark, store: str):
    stored = [
        person(id_persona=Decimal(50), anio=2019, mes=1, etnia=" 6 -  mestizo"),
        person(id_persona=Decimal(50), anio=2019, mes=1, etnia="6 - Mestizo"),
        person(id_persona=Decimal(51), anio=None, mes=None, etnia="other"),
        person(id_persona=Decimal(52), anio=2018, mes=3, area="1 - URBANA"),
    ]
    codes = spark.createDataFrame(CODES, CODES_DDL)
    release.start_release(store, spark.createDataFrame(stored, SURVEY_SCHEMA))
    return codes


def people(df) -> list[tuple]:
    return sorted((int(r.id_persona), r.anio or 0, r.etnia or "", r.area or "") for r in df.collect())


FIRST = delivery("a.tsv", 1, [record(1), record(2), record(3, anio="2018")])
SECOND = delivery("b.tsv", 2, [record(2), record(4).replace("6 - Mestizo", "6 - MESTIZO "), record(9, "12.5")])
# The file again, later: record 1 is gone, record 2 too, but the other file still has that one.
THIRD = delivery("a.tsv", 3, [record(3, anio="2018"), record(5)])


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_any_order_gives_a_full_build(spark, scratch_dir, order):
    store = f"{scratch_dir}/store"
    codes = started(spark, store)
    deliveries = [FIRST, SECOND, THIRD]
    for k in order:
        got = release.update_release(spark, store, lines_df(spark, deliveries[k]), codes)
    # Delivered again, nothing changes.
    got = release.update_release(spark, store, lines_df(spark, deliveries[order[0]]), codes)
    full = f"{scratch_dir}/full"
    started(spark, full)
    at_once = release.update_release(spark, full, lines_df(spark, FIRST + SECOND + THIRD), codes)
    assert people(got) == people(at_once)
    assert [p[0] for p in people(got)] == [2, 3, 4, 5, 50, 51, 52]
    assert {p[2:] for p in people(got)} == {("6 - Mestizo", "1 - Urbana"), ("6 - Mestizo", ""), ("other", ""), ("", "1 - Urbana")}
    rejected = release.rejected_lines(spark, store).collect()
    assert [(r.file_name, r.line_no, r.reason) for r in rejected] == [("b.tsv", 4, "bad_number")]


def test_an_update_that_stopped_is_made_up_for(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    codes = started(spark, store)
    release.update_release(spark, store, lines_df(spark, FIRST), codes)
    # The deliveries were loaded, but the release was not updated.
    release.ingest.ingest_deliveries(spark, lines_df(spark, THIRD), f"{store}/deliveries")
    got = release.update_release(spark, store, lines_df(spark, FIRST), codes)
    assert [p[0] for p in people(got)] == [3, 5, 50, 51, 52]


def test_only_touched_waves_are_written(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    codes = started(spark, store)
    release.update_release(spark, store, lines_df(spark, FIRST), codes)
    release.update_release(spark, store, lines_df(spark, [(f, n, line, at(9)) for f, n, line, _ in SECOND]), codes)
    waves = spark.read.parquet(f"{store}/versions").where("version = 2").first().waves
    assert waves == ["w2019_1"]
