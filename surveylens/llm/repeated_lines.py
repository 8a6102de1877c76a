"""Lines that many documents share: keep each in one document only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylens.llm.joins import broadcast_if_small
from surveylens.llm.text_columns import WHITE_SPACE, lines, lower_ascii
from surveylens.session import checkpoint_root

# Parts into which the occurrences of one line are dealt, so that a line found in a
# large share of all documents spreads over many tasks.
SLICES = 512


def keep_bitmaps(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Run-length compressed keep bitmaps of the documents that lose lines.

    Two lines are the same if they are equal after white space is stripped at both
    ends and A-Z is lower-cased. A line of at least ``min_chars`` characters found
    in at least ``min_documents`` documents stays in the largest doc_id that holds
    it and is dropped everywhere else. Reads ``doc_id`` and ``text``.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_dropped`` and
    ``keep_runs``: the runs of kept lines as (first line, number of lines), counted
    from 0. Documents that keep every line have no row. Repeated rows share one.
    Rows without a doc_id are not counted as documents and lose every shared line.

    Line hashes are partitioned by range and sorted by document and position, so
    documents are counted in one streaming pass that holds no group in memory.
    """
    checkpoint_root(documents.sparkSession)
    key = lower_ascii(F.btrim(F.col("line"), F.lit(WHITE_SPACE)))
    found = (
        documents.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("text_key"),
            F.posexplode(lines("text")).alias("position", "line"),
        )
        .withColumn("key", key)
        .where(F.length("key") >= min_chars)
        .select("doc_id", "text_key", "position", F.unhex(F.md5("key")).alias("line_hash"))
        .checkpoint()
    )
    slices = F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice")
    in_order = Window.partitionBy("line_hash", "slice").orderBy(F.desc("doc_id"), "text_key", "position")
    repeated = (
        found.where("doc_id IS NOT NULL")
        .select("*", slices)
        .repartitionByRange("line_hash", "slice")
        .withColumn("previous", F.lag("doc_id").over(in_order))
        .where("previous IS NULL OR previous <> doc_id")
        .groupBy("line_hash")
        .agg(F.count(F.lit(1)).alias("n_documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_documents") >= min_documents)
        .select("line_hash", "keeper")
        .checkpoint()
    )
    dropped = (
        found.join(broadcast_if_small(repeated), "line_hash")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_set("position")).alias("dropped"))
    )
    # Kept runs lie between neighbouring dropped lines; the last one has no end yet.
    before = F.concat(F.array(F.lit(-1)), F.col("dropped"))
    after = F.concat(F.col("dropped"), F.array(F.lit(2**31 - 1)))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("length")))
    return dropped.select(
        "doc_id",
        "text_key",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.filter(runs, lambda run: run["length"] > 0).alias("keep_runs"),
    )


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """The documents without the lines that :func:`keep_bitmaps` drops.

    Keeps every row and column; ``text`` holds the remaining lines, and ``n_lines``
    (before dropping) and ``n_dropped`` are added, replacing columns of these names.
    A null text stays null and counts as one empty line.
    """
    bitmaps = keep_bitmaps(documents, min_chars, min_documents).checkpoint()
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    changes = bitmaps.select(F.struct("doc_id", "text_key").alias("key"), "n_dropped", "keep_runs")
    kept = F.flatten(F.transform("keep_runs", lambda run: F.slice(lines("text"), run["first"] + 1, run["length"])))
    joined = documents.select(F.struct("*").alias("row"), key.alias("key"), "text").join(
        broadcast_if_small(changes), "key", "left"
    )
    text = F.when(F.col("n_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    names = [c for c in documents.columns if c.lower() not in ("n_lines", "n_dropped")]
    return joined.select(
        *[(text if c.lower() == "text" else F.col("row")[c]).alias(c) for c in names],
        F.size(lines("text")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
