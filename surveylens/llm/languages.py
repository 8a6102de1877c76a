"""Tell the language of texts by their nearest centroid of letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylens.llm.text_columns import each_text, with_fields
from surveylens.session import checkpoint_root

UNKNOWN = "und"
# Hashed n-grams of 2 and 3 letters, word borders included, share this many features.
FEATURES = 1 << 14
# Texts per language, evenly spread by a hash, from which its centroids are clustered.
SAMPLE_TEXTS = 2_000
CLUSTERS = 4
ROUNDS = 8
# A text is rejected if its similarity to the nearest centroid is below this share of what
# training texts of about its length have.
REJECTION = 0.25

_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of unit length, the language of each, n-gram weights and usual similarities."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    weights: np.ndarray
    usual: np.ndarray


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """The features of a whole text, how often each occurs, and the number of letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _IS_LETTER[points]
    n_letters = int(letter.sum())
    if not n_letters:
        return np.empty(0, np.int64), np.empty(0), 0
    # Other characters become one word border; runs of them collapse.
    codes = np.where(letter, points, 32).astype(np.uint32)
    keep = np.ones(len(codes), bool)
    keep[1:] = letter[1:] | letter[:-1]
    codes = np.concatenate(([32], codes[keep], [32])).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - FEATURES.bit_length() + 1)
    counts = np.bincount(np.concatenate((pairs, triples)) >> shift, minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(np.float64), n_letters


def _vector(found: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * weights[found]
    return values / max(np.linalg.norm(values), 1e-12)


def _length_class(n_letters: int) -> int:
    return min(15, n_letters.bit_length())


def sampled_texts(known: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """About ``sample_texts`` distinct texts of each language, or all if there are fewer."""
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text", 0.02).alias("n"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # Few distinct texts are counted nearly exactly, but a slight excess must not drop any.
    wanted = 1.05 * sample_texts / F.col("n")
    return known.join(F.broadcast(sizes), "lang").where(chance < wanted).select("text", "lang").distinct()


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows in which either is null do not count.

    The document frequency of every n-gram comes from all texts. The centroids come from
    about ``sample_texts`` distinct texts a language: spherical k-means with ``CLUSTERS`` centroids.
    One task a language holds their n-grams, at most 6 * ``FEATURES`` bytes a text, never the texts.
    Without any text the model knows no language.
    """
    checkpoint_root(labelled.sparkSession)
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in each_text(batch.column("text")):
                seen[ngram_counts(text)[0]] += 1
        feature = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(seen[feature])], ["feature", "texts"])

    counted = known.select("text").mapInArrow(frequencies, "feature long, texts long")
    rows = counted.groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas()
    total = known.count()
    weights = np.full(FEATURES, np.log(1 + total))
    weights[rows["feature"]] = np.log((1 + total) / (1 + rows["texts"]))
    weights += 1e-3

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text, key in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "key"))):
                found, counts, n_letters = ngram_counts(text)
                if n_letters:
                    values = _vector(found, counts, weights).astype(np.float32)
                    rows.append((lang, key, found.astype(np.uint16).tobytes(), values.tobytes(), _length_class(n_letters)))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["lang", "key", "features", "values", "length"]
            )

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "features"])
        centroids, usual = _clustered(
            [np.frombuffer(f, np.uint16) for f in group["features"]],
            [np.frombuffer(v, np.float32) for v in group["values"]],
            group["length"].to_numpy(),
        )
        return pd.DataFrame(
            {
                "lang": group["lang"].iloc[0],
                "centroid": [c.astype(np.float32).tobytes() for c in centroids],
                "usual": [u.tobytes() for u in usual],
            }
        )

    learned = (
        sampled_texts(known, sample_texts)
        .withColumn("key", F.xxhash64("text"))
        .mapInArrow(vectors, "lang string, key long, features binary, values binary, length int")
        .groupBy("lang")
        .applyInPandas(cluster, "lang string, centroid binary, usual binary")
        .toPandas()
    ).sort_values(["lang", "centroid"])
    return LanguageModel(
        tuple(learned["lang"]),
        np.array([np.frombuffer(c, np.float32) for c in learned["centroid"]]).reshape(-1, FEATURES),
        weights,
        np.array([np.frombuffer(u) for u in learned["usual"]]).reshape(-1, 16),
    )


def _clustered(
    features: list[np.ndarray], values: list[np.ndarray], lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of sparse unit vectors, and the mean similarity to them by length of text."""
    count = min(CLUSTERS, len(features))
    centroids = np.zeros((count, FEATURES))
    for centroid, k in zip(centroids, np.linspace(0, len(features) - 1, count).astype(int)):
        centroid[features[k]] = values[k]
    sizes = np.array([len(f) for f in features])
    feature, value = np.concatenate(features), np.concatenate(values)

    def similarities() -> np.ndarray:
        return np.stack([np.add.reduceat(value * c[feature], np.cumsum(sizes) - sizes) for c in centroids])

    for _ in range(ROUNDS):
        nearest = np.repeat(similarities().argmax(axis=0), sizes)
        for k in range(count):
            own = nearest == k
            if own.any():
                total = np.bincount(feature[own], value[own], FEATURES)
                centroids[k] = total / np.linalg.norm(total)
    similar = similarities().max(axis=0)
    seen = [k for k in range(16) if (lengths == k).any()]
    means = [similar[lengths == k].mean() for k in seen]
    return centroids, np.tile(np.interp(np.arange(16), seen, means), (count, 1))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, ``similarity`` and ``accepted`` to every row, replacing such columns.

    The language is that of the centroid with the largest cosine to the whole text. A text
    that is much farther from it than training texts of its length is not accepted. Null
    texts and those without a letter get ``und``, similarity 0, and are not accepted; so
    does every text if the model knows no language.
    """
    table = (model.centroids * model.weights).T.astype(np.float32)

    def judge(text: str | None) -> tuple[str, float, bool]:
        found, counts, n_letters = ngram_counts(text)
        if not n_letters or not model.languages:
            return UNKNOWN, 0.0, False
        values = 1 + np.log(counts)
        cosines = values @ table[found] / np.linalg.norm(values * model.weights[found])
        best = int(cosines.argmax())
        similarity = float(min(1, max(0, cosines[best])))
        return model.languages[best], similarity, similarity >= REJECTION * model.usual[best, _length_class(n_letters)]

    @F.arrow_udf("struct<language string, similarity double, accepted boolean>")
    def judged(texts: pa.Array) -> pa.Array:
        rows = [judge(t) for t in each_text(texts)]
        return pa.StructArray.from_arrays(
            [
                pa.array([r[0] for r in rows], pa.string()),
                pa.array([r[1] for r in rows], pa.float64()),
                pa.array([bool(r[2]) for r in rows], pa.bool_()),
            ],
            ["language", "similarity", "accepted"],
        )

    return with_fields(documents, judged("text"), ["language", "similarity", "accepted"])
