"""Exactly-once results of streaming aggregations, without rewriting files.

A stateful stream in update mode emits, per micro-batch, the keys whose
value changed. :func:`append_changes` appends them, tagged with the batch
id, to a Parquet changelog; :func:`latest_state` reads the newest version of
every key. A micro-batch replayed after a failure recomputes the same rows
for the same batch id, so readers that keep one row per (key, batch) see no
double counting, and no file is ever overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.sources.tables import read_if_written

BATCH = "batch_id"


def append_changes(changes: DataFrame, batch_id: int, path: str) -> None:
    """Append one micro-batch's changed rows to the changelog at ``path``."""
    changes.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def latest_state(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """The newest row of every key in the changelog, or None before the first batch."""
    log = read_if_written(spark, path)
    if log is None:
        return None
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v"))
    return newest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])
