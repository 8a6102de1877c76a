"""Structured Streaming jobs over arriving survey rows and delivery lines.

Each job reads a file source (a folder where new Parquet files land, or a
glob), keeps its progress and state in a checkpoint so a restart neither
loses nor double-counts rows, and updates its result table as each
micro-batch arrives. ``trigger_once=True`` processes what is available and
stops, which is how the registered queries run them; a service would run
them with a processing-time trigger instead.

Running sums per wave and ethnic group live in Spark's state store. What was
read of each delivery is looked up in the written tables instead, so late
deliveries count like any other and no state grows with the lines.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surveylens.functions.parsing import strip_carriage_return
from surveylens.plans.ingest import INGEST_SURVEY_FILES_SQL, ingest_deliveries, survey_table
from surveylens.schema import COHORT, INCOME, MONTH, SURVEY_SCHEMA, YEAR
from surveylens.session import resumable_folder
from surveylens.sources import deliveries as dl
from surveylens.sources.tables import RESPONDENTS, SURVEY_LINES, read_if_written, table_path
from surveylens.streaming.changelog import append_changes, latest_state

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, received_at TIMESTAMP"


def single_file_source(path: str) -> str:
    """A glob matching exactly one file, for streaming a single-file table."""
    return f"{path[:-1]}[{path[-1]}]"


def _run(writer, trigger_once: bool):
    query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        query.awaitTermination()
    return query


WAVE_KEYS = [YEAR, MONTH, COHORT]


def wave_income_stats(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    schema: StructType = SURVEY_SCHEMA,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
    state_partitions: int = 8,
):
    """Running rows, rows with income and income sum per (year, month, ethnic group).

    The state holds one entry per (year, month, group), a few thousand at
    most at any scale, so it is kept in ``state_partitions`` partitions. The
    stream runs in a session of its own, since a stream takes that number from
    its session's settings.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    reader = session.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    x = F.col(INCOME)
    totals = reader.parquet(source).groupBy(*WAVE_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(x).alias("income_rows"),
        F.sum(x.cast("long")).alias("income_sum"),
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda changes, batch_id: append_changes(changes, batch_id, output))
    )
    return _run(writer, trigger_once)


def wave_income_table(spark: SparkSession, output: str) -> DataFrame:
    """The current result of :func:`wave_income_stats`."""
    state = latest_state(spark, output, WAVE_KEYS)
    if state is None:
        return spark.createDataFrame([], "anio INT, mes INT, etnia STRING, rows BIGINT, income_rows BIGINT, mean_income DOUBLE")
    return state.select(
        *WAVE_KEYS,
        "rows",
        "income_rows",
        F.try_divide(F.col("income_sum").cast("double"), F.col("income_rows")).alias("mean_income"),
    )


def stream_wave_income_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running respondent counts and mean income per wave and ethnic group, as rows arrive."""
    source = single_file_source(table_path(folder, RESPONDENTS))
    base = resumable_folder(spark, "stream_wave_income_stats", source)
    wave_income_stats(spark, source, f"{base}/changes", f"{base}/checkpoint")
    return wave_income_table(spark, f"{base}/changes")


DELIVERY_KEYS = [dl.FILE, dl.RECEIVED]
LINE_KEYS = [*DELIVERY_KEYS, dl.LINE_NO]


def delivery_line_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Log every delivery's distinct lines as they arrive, however late.

    Each micro-batch appends the lines that the log does not hold yet. The log is the
    only state, so a replayed batch, a repeated line or a delivery that comes in pieces
    counts no line twice, and memory does not grow with what was read before.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: log_new_lines(batch, output))
    )
    return _run(writer, trigger_once)


def log_new_lines(batch: DataFrame, output: str) -> None:
    """Append the lines of a batch that the log at ``output`` does not hold yet."""
    text = strip_carriage_return(F.col(dl.LINE))
    is_data = (F.col(dl.LINE_NO) > 1) & (text != F.lit(""))
    lines = batch.groupBy(*LINE_KEYS).agg(F.max(is_data).alias("is_data"))
    logged = read_if_written(batch.sparkSession, output)
    if logged is not None:
        # Only the deliveries at hand matter, so the log of all others is not shuffled.
        touched = batch.select(*DELIVERY_KEYS).distinct()
        logged = logged.join(touched, _same(logged, touched, DELIVERY_KEYS), "left_semi")
        lines = lines.join(logged, _same(lines, logged, LINE_KEYS), "left_anti")
    lines.write.mode("append").parquet(output)


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Both sides agree in all keys; NULL equals NULL."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) for k in keys])


def delivery_counts_table(spark: SparkSession, output: str) -> DataFrame:
    """Per file: deliveries, distinct lines and data lines of its latest one, last arrival."""
    log = read_if_written(spark, output)
    if log is None:
        return spark.createDataFrame(
            [], "file_name STRING, deliveries BIGINT, lines BIGINT, data_lines BIGINT, last_received_at TIMESTAMP"
        )
    per_delivery = log.groupBy(*DELIVERY_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_data").alias("data_lines")
    )
    return per_delivery.groupBy(dl.FILE).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by("lines", dl.RECEIVED).alias("lines"),
        F.max_by("data_lines", dl.RECEIVED).alias("data_lines"),
        F.max(dl.RECEIVED).alias("last_received_at"),
    )


def stream_delivery_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running line counts per delivery file as raw lines arrive, noting re-deliveries."""
    source = single_file_source(table_path(folder, SURVEY_LINES))
    base = resumable_folder(spark, "stream_delivery_line_counts", source)
    delivery_line_counts(spark, source, f"{base}/changes", f"{base}/checkpoint")
    return delivery_counts_table(spark, f"{base}/changes")


def ingest_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Ingest delivery lines continuously into the survey table at ``store``.

    Each micro-batch runs the batch ingest: the latest delivery of each file
    replaces earlier ones, malformed lines go to the quarantine, and the
    ledger makes a replayed micro-batch load nothing twice.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: ingest_deliveries(spark, batch, store))
    )
    return _run(writer, trigger_once)


def stream_ingest_survey_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest survey deliveries continuously and return the current survey table."""
    source = single_file_source(table_path(folder, SURVEY_LINES))
    base = resumable_folder(spark, "stream_ingest_survey_files", source)
    ingest_stream(spark, source, f"{base}/store", f"{base}/checkpoint")
    return survey_table(spark, f"{base}/store")


STREAM_WAVE_INCOME_STATS_SQL = """
SELECT anio, mes, etnia, count(*) AS rows, count(ingreso_laboral) AS income_rows,
       avg(ingreso_laboral) AS mean_income
FROM respondents GROUP BY anio, mes, etnia
"""

STREAM_DELIVERY_LINE_COUNTS_SQL = """
WITH d AS (
  SELECT file_name, received_at, count(DISTINCT line_no) AS lines,
         count(DISTINCT CASE WHEN line_no > 1 AND regexp_replace(line, '\\r$', '') <> '' THEN line_no END) AS data_lines
  FROM survey_lines GROUP BY file_name, received_at
)
SELECT file_name, count(*) AS deliveries, arg_max(lines, received_at) AS lines,
       arg_max(data_lines, received_at) AS data_lines, max(received_at) AS last_received_at
FROM d GROUP BY file_name
"""

# The streamed survey table equals the batch-loaded one.
STREAM_INGEST_SURVEY_FILES_SQL = INGEST_SURVEY_FILES_SQL
