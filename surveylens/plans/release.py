"""One analysis-ready survey table from stored records and delivered files, kept up to date.

The release holds every distinct record of the stored survey table and of each file's latest
delivery, with misspelt labels repaired. Two records that differ only in such spelling are one.

Equal records belong to the same survey wave, so the release is kept by wave. An update loads
the new deliveries and rebuilds the waves that these, or the deliveries that they replace, have
records in. A record that a repeated delivery no longer holds so disappears exactly if no other
source supports it, and all other waves stay as they are.

Layout under one ``store`` folder, all append-only:

* ``deliveries/``: the loaded files (see :mod:`surveylens.plans.ingest`), rejected lines included;
* ``stored/``: the stored records, as they came;
* ``release/version=<n>/wave=<wave>/``: the waves that version ``n`` rebuilt;
* ``versions/version=<n>/``: which waves and loads version ``n`` covers. Written last, it commits
  the version: an update that stopped before it is invisible and is made up for by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylens.operators.quality import canonicalize_labels
from surveylens.operators.spreading import ROWS_PER_TASK
from surveylens.plans import ingest
from surveylens.plans.deliveries import BAD_NUMBER_SQL, LATEST_DATA_LINES_SQL, TYPED_SELECT_SQL
from surveylens.plans.quality import LABEL_VARIANTS_SQL
from surveylens.schema import CODED_COLUMNS, MONTH, SURVEY_COLUMNS, SURVEY_SCHEMA, YEAR
from surveylens.session import run_folder
from surveylens.sources import deliveries as dl
from surveylens.sources.tables import category_codes, read_if_written, respondents, survey_lines, write_table

WAVE, VERSION = "wave", "version"


def wave_name() -> Column:
    """A record's wave as a folder name; a missing year or month counts as a value."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in (YEAR, MONTH)]
    return F.concat(F.lit("w"), parts[0], F.lit("_"), parts[1])


def repaired(records: DataFrame, codes: DataFrame) -> DataFrame:
    """The records with misspelt labels replaced by the one codebook label they stand for."""
    labels = codes.select("variable", "value_text").distinct()
    return canonicalize_labels(records.select(*SURVEY_COLUMNS), labels, CODED_COLUMNS)


def distinct_by_wave(records: DataFrame, sizes: DataFrame) -> DataFrame:
    """The distinct records, each wave in few tasks and all tasks about equally large.

    ``sizes`` has the ``rows`` of every wave. With the waves laid end to end, a record's hash
    gives its place within its wave, and every stretch of ``ROWS_PER_TASK`` places is a task.
    Equal records have equal places, so they meet there.
    """
    total = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    earlier = Window.orderBy(WAVE).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    place = F.col("start") + F.pmod(F.xxhash64(*SURVEY_COLUMNS), F.col("rows"))
    placed = records.withColumn(WAVE, wave_name()).join(F.broadcast(starts), WAVE)
    tasks = placed.select(*SURVEY_COLUMNS, F.floor(place / ROWS_PER_TASK).cast("int").alias("task"))
    return tasks.repartitionById(total // ROWS_PER_TASK + 1, "task").distinct().drop("task")


def start_release(store: str, records: DataFrame) -> None:
    """Put the stored survey records into a new store, to which deliveries are then added."""
    write_table(records.select(*SURVEY_COLUMNS), f"{store}/stored")


def update_release(spark: SparkSession, store: str, lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Add delivered lines to a started release and return the whole release.

    Lines that were loaded before and outdated deliveries change nothing, in any order of
    deliveries the result equals a build from all of them at once.
    """
    ingest.ingest_deliveries(spark, lines, f"{store}/deliveries")
    versions = read_if_written(spark, f"{store}/versions")
    ledger = ingest.committed_deliveries(spark, f"{store}/deliveries")
    number, waves, loads = 1, None, None
    if ledger is not None:
        loads = ledger.select(ingest.LOAD).distinct()
    if versions is not None:
        number = versions.agg(F.max(VERSION)).first()[0] + 1
        if loads is not None:
            loads = loads.join(versions.select(F.explode("loads").alias(ingest.LOAD)), ingest.LOAD, "left_anti")
        if loads is None or loads.isEmpty():
            return released_records(spark, store)
        # Every record that any delivery of the new loads' files has ever had.
        files = ledger.join(loads, ingest.LOAD, "left_semi").select(F.col(dl.FILE).alias(ingest.SOURCE)).distinct()
        rows = spark.read.parquet(f"{store}/deliveries/rows")
        waves = rows.join(files, ingest.SOURCE, "left_semi").select(wave_name().alias(WAVE)).distinct()
        waves = write_table(waves, run_folder(spark, "release_waves"))

    stored = spark.read.schema(SURVEY_SCHEMA).parquet(f"{store}/stored").select(*SURVEY_COLUMNS, wave_name().alias(WAVE))
    delivered = ingest.survey_table(spark, f"{store}/deliveries").select(*SURVEY_COLUMNS, wave_name().alias(WAVE))
    if waves is not None:
        stored, delivered = (t.join(waves, WAVE, "left_semi") for t in (stored, delivered))
    both = stored.unionByName(delivered)
    sizes = write_table(both.groupBy(WAVE).agg(F.count(F.lit(1)).alias("rows")), run_folder(spark, "release_sizes"))
    records = distinct_by_wave(repaired(both, codes), sizes).withColumn(WAVE, wave_name())
    write_table(records, f"{store}/release/{VERSION}={number}", partition_by=[WAVE])
    covered = (sizes if waves is None else waves).agg(F.collect_list(WAVE).alias("waves"))
    known = loads if loads is not None else spark.createDataFrame([], f"{ingest.LOAD} string")
    loaded = known.agg(F.collect_list(ingest.LOAD)).scalar()
    write_table(covered.withColumn("loads", loaded), f"{store}/versions/{VERSION}={number}")
    return released_records(spark, store)


def _by_wave() -> T.StructType:
    return T.StructType([*SURVEY_SCHEMA.fields, T.StructField(WAVE, T.StringType())])


def released_records(spark: SparkSession, store: str) -> DataFrame:
    """The current release: every wave as its latest version has it."""
    versions = spark.read.parquet(f"{store}/versions").select(VERSION, F.explode("waves").alias(WAVE))
    latest = versions.groupBy(WAVE).agg(F.max(VERSION).alias(VERSION))
    schema = _by_wave().add(VERSION, T.IntegerType())
    # One row a wave: it prunes the outdated folders before they are read.
    return (
        spark.read.schema(schema).parquet(f"{store}/release").join(F.broadcast(latest), [WAVE, VERSION], "left_semi")
    ).select(*SURVEY_COLUMNS)


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """Lines of the latest deliveries that could not be read, with file, line number and reason."""
    return ingest.quarantine_table(spark, f"{store}/deliveries")


def build_survey_release(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Build the release from a folder of survey tables, or update the one in ``store``.

    Without ``store`` a new one is made under the session's checkpoint folder. With it, a first
    run builds the release and later runs add what was delivered since. A store keeps the survey
    records that it started with.
    """
    store = store or run_folder(spark, "survey_release")
    codes = category_codes(spark, folder)
    if read_if_written(spark, f"{store}/stored") is None:
        start_release(store, respondents(spark, folder))
    return update_release(spark, store, survey_lines(spark, folder), codes)


def _release_sql() -> str:
    index = {c: i for i, c in enumerate(CODED_COLUMNS)}
    joins = " ".join(f"LEFT JOIN vm m{i} ON m{i}.variable = '{c}' AND m{i}.value = r.{c}" for c, i in index.items())
    columns = ", ".join(f"coalesce(m{index[c]}.canonical, r.{c}) AS {c}" if c in index else f"r.{c}" for c in SURVEY_COLUMNS)
    return f"""
WITH {LATEST_DATA_LINES_SQL},
records AS (
  SELECT {", ".join(SURVEY_COLUMNS)} FROM respondents
  UNION ALL
  SELECT {TYPED_SELECT_SQL} FROM data WHERE len(f) = 17 AND NOT ({BAD_NUMBER_SQL})
),
vm AS ({LABEL_VARIANTS_SQL.replace("FROM respondents", "FROM records")})
SELECT DISTINCT {columns} FROM records r {joins}
"""


BUILD_SURVEY_RELEASE_SQL = _release_sql()
