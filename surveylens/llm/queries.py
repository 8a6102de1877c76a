"""Each corpus operator applied to a folder of tables, one row per document or vector.

The operators return texts, spans and copies; these queries reduce them to counts
and digests that are cheap to store and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm import (
    languages,
    licenses,
    near_duplicates,
    personal_data,
    quality_rules,
    repeated_lines,
    shingle_join,
    source_divergence,
    source_mixing,
    toxicity,
    vector_search,
    whitening,
    word_pieces,
)
from surveylens.llm.joins import broadcast_if_small


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from each document, and its source's target."""
    mixed = source_mixing.mix_sources(_documents(spark, folder).select("doc_id", "text", "source"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their distinct word pairs."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), shingle_words=2)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many shared lines each document loses, and a digest of what remains."""
    kept = repeated_lines.drop_repeated_lines(_documents(spark, folder).select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return kept.select("doc_id", "n_lines", "n_dropped", digest)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every text and whether the quality rules keep it."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality_rules.apply_quality_rules(_documents(spark, folder), labels)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "rejected_by")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pieces of each text, and digests of their ids and of the text they give."""
    model = word_pieces.read_model()
    both = word_pieces.encode_and_decode(_documents(spark, folder).select("doc_id", "text"), model)
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), " ")
    return both.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 20)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses whose notices each document holds, with their places."""
    found = licenses.scan_licenses(_documents(spark, folder))
    names = F.array_sort(F.array_distinct(F.col("notices.license"))).alias("licenses")
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), names, "notices")


def _fold(folds: int) -> Column:
    """The part of the data that a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text, learned from three quarters of the documents."""
    documents = _documents(spark, folder)
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = languages.train(documents.where(~held_out).select("text", "lang"))
    judged = languages.identify(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return judged.select(
        "doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("similarity").alias("score"), "accepted"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each text is, learned from four fifths of the labelled documents."""
    documents = _documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(_fold(5) != 0)
    model = toxicity.train(documents.join(broadcast_if_small(labels), "doc_id").select("text", "toxic"))
    scored = toxicity.score_toxicity(documents.withColumn("held_out", held_out), model)
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), predicted)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses and numbers of persons in each text: counts and places.

    The counts and the digest cover what the rules find, ``spans`` what the tagger adds too.
    """
    documents = _documents(spark, folder).select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.train(documents))
    by_rule = F.filter("personal_data", lambda s: s["by_rule"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 16 leading directions of their covariance, one row a direction."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    grid = whitening.on_grid(vectors, "vec_id", "embedding").checkpoint()
    fit = whitening.fit_whitening(grid, components=16)
    if fit is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    rows = whitening.whiten(grid, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.lit(fit.explained.tolist() or [0.0])
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


WHITENED_SCHEMA = """
vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double
"""


def source_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their terms, and by which ones."""
    return source_divergence.source_divergence(_documents(spark, folder).select("text", "lang", "source"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their distinct runs of four words."""
    return shingle_join.similar_text_groups(_documents(spark, folder), shingle_words=4, percent=85)
