"""Streaming jobs: results over all input, and restarts that neither lose nor double count."""

from __future__ import annotations

import datetime as dt

from tables import LINES_DDL, at, person

from surveylens.schema import SURVEY_SCHEMA
from surveylens.streaming import jobs


def test_wave_stats_resume_from_checkpoint(spark, scratch_dir):
    source, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    first = [person(anio=2019, mes=3, etnia="6 - Mestizo", ingreso_laboral=v) for v in (100, 200, None)]
    spark.createDataFrame(first, SURVEY_SCHEMA).coalesce(1).write.parquet(f"{source}/part=1")
    jobs.wave_income_stats(spark, f"{source}/*", out, ckpt)
    second = [person(anio=2019, mes=3, etnia="6 - Mestizo", ingreso_laboral=600), person(anio=None, etnia=None)]
    spark.createDataFrame(second, SURVEY_SCHEMA).coalesce(1).write.parquet(f"{source}/part=2")
    jobs.wave_income_stats(spark, f"{source}/*", out, ckpt)
    jobs.wave_income_stats(spark, f"{source}/*", out, ckpt)
    got = sorted(
        (r.anio or 0, r.rows, r.income_rows, r.mean_income) for r in jobs.wave_income_table(spark, out).collect()
    )
    assert got == [(0, 1, 0, None), (2019, 4, 3, 300.0)]


def test_delivery_counts_resume_and_note_redeliveries(spark, scratch_dir):
    source, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # Made-up delivery lines.
    first = [("a.tsv", 1, "h", at(1)), ("a.tsv", 2, "x\r", at(1)), ("a.tsv", 3, "\r", at(1)), ("a.tsv", 2, "x\r", at(1))]
    spark.createDataFrame(first, LINES_DDL).coalesce(1).write.parquet(f"{source}/part=1")
    jobs.delivery_line_counts(spark, f"{source}/*", out, ckpt)
    second = [("a.tsv", 4, "y", at(1)), ("a.tsv", 1, "h", at(5)), ("a.tsv", 2, "z", at(5)), ("b.tsv", 1, "h", at(6))]
    spark.createDataFrame(second, LINES_DDL).coalesce(1).write.parquet(f"{source}/part=2")
    jobs.delivery_line_counts(spark, f"{source}/*", out, ckpt)
    got = {r.file_name: (r.deliveries, r.lines, r.data_lines, r.last_received_at) for r in jobs.delivery_counts_table(spark, out).collect()}
    assert got == {"a.tsv": (2, 2, 1, at(5)), "b.tsv": (1, 1, 0, at(6))}


def test_late_deliveries_and_replayed_batches_are_counted_once(spark, scratch_dir):
    source, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # Made-up deliveries: one of January comes after one of March.
    days = {"a.tsv": dt.datetime(2019, 1, 1), "b.tsv": dt.datetime(2019, 3, 1), "c.tsv": dt.datetime(2019, 1, 5)}
    for part, (name, day) in enumerate(days.items()):
        rows = [(name, 1, "h", day), (name, 2, "x", day), (None, part + 1, "x", day)]
        batch = spark.createDataFrame(rows, LINES_DDL).coalesce(1)
        batch.write.parquet(f"{source}/part={part}")
        jobs.delivery_line_counts(spark, f"{source}/*", out, ckpt)
        jobs.log_new_lines(batch, out)
    got = {r.file_name: (r.deliveries, r.lines, r.data_lines) for r in jobs.delivery_counts_table(spark, out).collect()}
    assert got == {"a.tsv": (1, 2, 1), "b.tsv": (1, 2, 1), "c.tsv": (1, 2, 1), None: (3, 1, 1)}


def test_stream_ingest_upserts_redelivered_files(spark, scratch_dir):
    from test_ingest import delivery, record

    source, store, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/store", f"{scratch_dir}/ckpt"
    spark.createDataFrame(delivery("a.tsv", 1, [record(1), record(2)]), LINES_DDL).coalesce(1).write.parquet(f"{source}/part=1")
    jobs.ingest_stream(spark, f"{source}/*", store, ckpt)
    spark.createDataFrame(delivery("a.tsv", 2, [record(3)]), LINES_DDL).coalesce(1).write.parquet(f"{source}/part=2")
    jobs.ingest_stream(spark, f"{source}/*", store, ckpt)
    jobs.ingest_stream(spark, f"{source}/*", store, ckpt)
    from surveylens.plans.ingest import survey_table

    assert sorted(int(r.id_persona) for r in survey_table(spark, store).collect()) == [3]


def test_wave_stats_over_several_micro_batches(spark, scratch_dir):
    source, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for part, values in enumerate([(10, 20), (30,), (None, 40)]):
        rows = [person(anio=2018, mes=6, etnia="1 - Indígena", ingreso_laboral=v) for v in values]
        spark.createDataFrame(rows, SURVEY_SCHEMA).coalesce(1).write.parquet(f"{source}/part={part}")
    jobs.wave_income_stats(spark, f"{source}/*", out, ckpt, max_files_per_trigger=1)
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 3
    row = jobs.wave_income_table(spark, out).first()
    assert (row.rows, row.income_rows, row.mean_income) == (5, 4, 25.0)
