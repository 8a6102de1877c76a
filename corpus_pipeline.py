"""Turn a table of documents into training sequences, in five stored stages.

Documents in no known language go; lines that many documents share stay in one of them; one
document of each group of near-duplicates stays; sources are repeated or thinned to their
target weights; and the texts that remain are encoded. Each stage reads what the one before
it wrote, so a lost executor costs no more than the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm import languages, near_duplicates, repeated_lines, source_mixing, word_pieces
from surveylens.llm.joins import broadcast_if_small
from surveylens.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents near enough to a language that the labelled ones teach.

    Null texts and those without a letter go. If no document has a language, all go.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    judged = languages.identify(rows, languages.train(docs))
    return judged.where("accepted").select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that another document keeps for them."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    kept = repeated_lines.drop_repeated_lines(rows)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return kept.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Documents without a doc_id or without words are no duplicates of others.
    """
    repeated = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(broadcast_if_small(repeated.checkpoint()), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    mixed = source_mixing.mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def encoded_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each text, and whether decoding them gives the text again."""
    both = word_pieces.encode_and_decode(docs.select("doc_id", "text", "lang", "source"), word_pieces.read_model())
    return both.select(
        "doc_id",
        "lang",
        "source",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("known_language", known_language),
    ("without_repeated_lines", without_repeated_lines),
    ("without_near_duplicates", without_near_duplicates),
    ("mixed_sources", mixed_sources),
    ("encoded_texts", encoded_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in a folder of tables; returns the last one's rows."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
