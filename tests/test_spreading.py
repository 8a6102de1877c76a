"""Steps over whole tables use more tasks for more rows, whatever the session's default is."""

from __future__ import annotations

from decimal import Decimal

import pytest
from tables import CODES_DDL, person
from surveylens.plans import release
from surveylens.schema import SURVEY_SCHEMA


def test_a_large_wave_is_released_by_many_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(release, "ROWS_PER_TASK", 40, raising=False)
    rows = [person(id_persona=Decimal(i % 300), anio=2015, mes=3) for i in range(400)]
    release.start_release(scratch_dir, spark.createDataFrame(rows, SURVEY_SCHEMA))
    lines = spark.createDataFrame([], "file_name string, line_no long, line string, received_at timestamp")
    got = release.update_release(spark, scratch_dir, lines, spark.createDataFrame([], CODES_DDL))
    assert got.count() == 300
    assert len(got.inputFiles()) > 5


def test_waves_are_dealt_out_in_one_pass_over_the_records(spark, scratch_dir, monkeypatch):
    def ranges(*_):
        raise AssertionError("finding ranges computes all records once more")

    monkeypatch.setattr(release, "ROWS_PER_TASK", 40)
    # A large wave, ten small ones, records without a wave, and every record twice.
    waves = [(2015, 3)] * 200 + [(2016, 1 + i % 10) for i in range(60)] + [(None, None), (None, 4)] * 10
    rows = [person(id_persona=Decimal(i), anio=year, mes=month) for i, (year, month) in enumerate(waves)]
    records = spark.createDataFrame(rows * 2, SURVEY_SCHEMA)
    monkeypatch.setattr(type(records), "repartitionByRange", ranges)
    release.start_release(scratch_dir, records)
    lines = spark.createDataFrame([], "file_name string, line_no long, line string, received_at timestamp")
    got = release.update_release(spark, scratch_dir, lines, spark.createDataFrame([], CODES_DDL))
    assert sorted(map(str, got.collect())) == sorted(map(str, records.distinct().collect()))
    # 15 tasks hold 13 waves laid end to end.
    assert len(got.inputFiles()) <= 15 + 13 - 1
    assert spark.read.parquet(f"{scratch_dir}/versions").first().waves.count("wnone_none") == 1
