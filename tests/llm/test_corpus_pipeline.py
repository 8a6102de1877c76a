"""The corpus pipeline from documents to piece ids."""

from __future__ import annotations

import corpus_pipeline
from conftest import data_dir


def test_stages_keep_columns_and_take_effect(spark, scratch_dir):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    read, in_language, lines_dropped, single, mixed, encoded = counts
    assert 0.8 * read < in_language <= read
    assert in_language == lines_dropped > single
    assert mixed == encoded
    assert docs.where("NOT round_trip").count() == 0


def test_an_empty_table_passes_through(spark, scratch_dir):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").where("false")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
