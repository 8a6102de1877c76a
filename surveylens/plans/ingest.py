"""Loading survey deliveries into the typed survey table, with a quarantine.

Storage layout under one ``store`` folder, all append-only:

* ``rows/load_id=<id>/``: typed rows of well-formed lines, with
  ``source_file``, ``line_no`` and the delivery's ``received_at``;
* ``quarantine/load_id=<id>/``: malformed lines with the reason;
* ``reports/load_id=<id>/``: per file, lines read, loaded and quarantined;
* ``read/load_id=<id>/``: the keys of every line the load read, headers
  and blank lines included;
* ``ledger/load_id=<id>/``: the deliveries a load committed. Written last,
  it is the commit record: a load that stopped before it is invisible.

The survey table is a view: rows whose ``(source_file, received_at)`` is
the latest committed delivery of that file. A re-delivered file therefore
replaces, never adds to, its earlier rows, without rewriting or deleting
any file. A rerun, or a restart after a stop, first compares the input
with the ledger and loads only lines not yet committed, so no delivery is
loaded twice. ``load_id`` is a partition column, so the view's join with
the ledger prunes superseded and uncommitted loads at scan time.

Every step is a Spark job over the input; the same function serves the
batch job and each micro-batch of the streaming ingest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylens.schema import SURVEY_COLUMNS, SURVEY_SCHEMA
from surveylens.session import resumable_folder, run_folder
from surveylens.sources import deliveries as dl
from surveylens.sources.tables import (
    SURVEY_LINES,
    read_if_written,
    survey_lines,
    table_path,
    write_table,
    write_tables,
)
from surveylens.plans.deliveries import LATEST_DATA_LINES_SQL, TYPED_SELECT_SQL, BAD_NUMBER_SQL

LOAD = "load_id"
SOURCE = "source_file"


def committed_deliveries(spark: SparkSession, store: str) -> DataFrame | None:
    """The ledger: one row per delivery a load committed."""
    return read_if_written(spark, f"{store}/ledger")


def current_deliveries(ledger: DataFrame) -> DataFrame:
    """Per file, the loads of its latest committed delivery."""
    latest = ledger.groupBy(dl.FILE).agg(F.max(dl.RECEIVED).alias(dl.RECEIVED))
    return ledger.join(latest, [dl.FILE, dl.RECEIVED], "left_semi").select(dl.FILE, dl.RECEIVED, LOAD)


def survey_table(spark: SparkSession, store: str) -> DataFrame:
    """The typed survey table: rows of each file's latest committed delivery."""
    ledger = committed_deliveries(spark, store)
    rows = read_if_written(spark, f"{store}/rows")
    if ledger is None or rows is None:
        return spark.createDataFrame([], _table_schema())
    current = current_deliveries(ledger).withColumnRenamed(dl.FILE, SOURCE)
    return rows.join(current, [SOURCE, dl.RECEIVED, LOAD], "left_semi").select(
        *SURVEY_COLUMNS, SOURCE, dl.LINE_NO
    )


def quarantine_table(spark: SparkSession, store: str) -> DataFrame | None:
    """Malformed lines of each file's latest committed delivery."""
    ledger = committed_deliveries(spark, store)
    bad = read_if_written(spark, f"{store}/quarantine")
    if ledger is None or bad is None:
        return None
    return bad.join(current_deliveries(ledger), [dl.FILE, dl.RECEIVED, LOAD], "left_semi")


def _table_schema() -> T.StructType:
    return T.StructType(
        [*SURVEY_SCHEMA.fields, T.StructField(SOURCE, T.StringType()), T.StructField(dl.LINE_NO, T.LongType())]
    )


def pending_lines(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Distinct lines of each file's latest delivery in ``lines`` not yet committed.

    A delivery older than the one already committed for its file is
    ignored; lines of the committed delivery itself are loaded only if no
    committed load read them yet (a delivery may arrive in pieces).
    """
    incoming = dl.latest_delivery_lines(lines)
    ledger = committed_deliveries(spark, store)
    if ledger is None:
        return incoming
    newest = ledger.groupBy(dl.FILE).agg(F.max(dl.RECEIVED).alias("__committed"))
    fresh = incoming.join(newest, dl.FILE, "left").where(
        F.col("__committed").isNull() | (F.col(dl.RECEIVED) >= F.col("__committed"))
    ).drop("__committed")
    read = read_if_written(spark, f"{store}/read")
    if read is None:
        return fresh
    # Only the manifest of the deliveries being loaded matters; restrict it to
    # them before the anti-join so its shuffle does not grow with history.
    touched = fresh.select(dl.FILE, dl.RECEIVED).distinct()
    committed = (
        read.join(ledger.select(dl.FILE, dl.RECEIVED, LOAD), [dl.FILE, dl.RECEIVED, LOAD], "left_semi")
        .join(touched, [dl.FILE, dl.RECEIVED], "left_semi")
        .select(dl.FILE, dl.RECEIVED, dl.LINE_NO)
    )
    return fresh.join(committed, [dl.FILE, dl.RECEIVED, dl.LINE_NO], "left_anti")


def ingest_deliveries(spark: SparkSession, lines: DataFrame, store: str, load_id: str | None = None) -> str | None:
    """Load the pending lines of ``lines`` into ``store``; returns the load id, or None.

    Writes rows, quarantine, the per-file report and the keys of the lines
    read, then commits the deliveries to the ledger. The pending lines are
    parsed and staged once as columns, so the writes neither recompute the
    input nor re-parse lines, and each reads only what it needs.
    """
    load_id = load_id or f"load-{uuid.uuid4().hex}"
    lines_in = write_table(dl.classified_lines(pending_lines(spark, lines, store)), run_folder(spark, "ingest"))
    if lines_in.isEmpty():
        return None
    data = lines_in.where(F.col("is_data"))
    good = data.where(F.col("reason").isNull())
    bad = data.where(F.col("reason").isNotNull())
    report = lines_in.groupBy(dl.FILE, dl.RECEIVED).agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("is_data") & F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("is_data") & F.col("reason").isNotNull()).alias("quarantined"),
    )
    part = f"{LOAD}={load_id}"
    write_tables(
        {
            f"{store}/rows/{part}": dl.typed_records(good, F.col(dl.FILE).alias(SOURCE), dl.LINE_NO, dl.RECEIVED),
            f"{store}/quarantine/{part}": bad.select(dl.FILE, dl.RECEIVED, dl.LINE_NO, "reason", dl.LINE),
            f"{store}/reports/{part}": report,
            f"{store}/read/{part}": lines_in.select(dl.FILE, dl.RECEIVED, dl.LINE_NO),
        }
    )
    # The ledger entry commits the load; it is written only after the rest.
    lines_in.select(dl.FILE, dl.RECEIVED).distinct().write.mode("errorifexists").parquet(
        f"{store}/ledger/{LOAD}={load_id}"
    )
    return load_id


def ingest_survey_files(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the delivered survey files into the typed survey table and return it.

    ``store`` defaults to a folder under the session's checkpoint directory
    that later runs over the same input go on with, also when files were added.
    """
    if store is None:
        store = resumable_folder(spark, "ingest_survey_files", table_path(folder, SURVEY_LINES)) + "/store"
    ingest_deliveries(spark, survey_lines(spark, folder), store)
    return survey_table(spark, store)


INGEST_SURVEY_FILES_SQL = f"""
WITH {LATEST_DATA_LINES_SQL}
SELECT {TYPED_SELECT_SQL},
       file_name AS source_file, line_no
FROM data WHERE len(f) = 17 AND NOT ({BAD_NUMBER_SQL})
"""
