"""Exact similarity join of texts by their shingles, counted in fragments of one global order.

All shingles stand in one order, frequent ones last. Two similar sets share one of their first
shingles in it, which finds the pairs to check. For these, the order is cut into fragments: every
fragment counts its own part of the overlap, and the parts add up per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylens.llm import fingerprints
from surveylens.llm.components import connected_components
from surveylens.llm.joins import broadcast_if_small
from surveylens.llm.text_columns import each_text
from surveylens.session import checkpoint_root

# Parts of the global order, and how many are counted before pairs that can no longer reach the
# wanted similarity are given up.
FRAGMENTS, FIRST_FRAGMENTS = 16, 3
# Shingles that stand behind all others, most frequent last. The order changes the work, never
# the result, so rarer ones need no exact count.
FREQUENT = 1 << 20
# A batch of texts reports the shingles that it holds at least so often.
REPORTED = 4
_RANK_BITS = 6


def frequent_shingles(documents: DataFrame, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The commonest shingle hashes, sorted, and a rank from 1 that grows with their frequency."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [fingerprints.shingle_set(t, shingle_words) for t in each_text(batch.column("text"))]
            shingles, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
            often = counts >= REPORTED
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"]
            )

    found = (
        documents.select("text").mapInArrow(count, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle").limit(FREQUENT)
        .toPandas()
    )
    shingles = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    ranks = np.minimum(np.log2(found["n"].to_numpy(np.float64)), 2**_RANK_BITS // 2 - 1).astype(np.int64)
    return shingles[order], ranks[order]


def ordered(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A shingle set as sorted places in the global order."""
    places = (shingles >> np.uint64(_RANK_BITS)).astype(np.int64)
    known, ranks = frequent
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        places += np.where(known[at] == shingles, ranks[at], 0) << (64 - _RANK_BITS)
    return np.sort(places)


def similar_text_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked, directly or through others, by similar sets of shingles.

    Reads ``doc_id`` and ``text``. Two documents are linked if the sets of their distinct
    ``shingle_words``-word shingles share at least ``percent`` of their union. Returns one row per
    input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id of the group.

    Null, empty and blank texts have no shingles and form groups of their own; a text shorter
    than a shingle is one. Rows without a doc_id come back without a group. Repeated rows count
    as copies. Documents with equal sets are joined before anything is compared.

    Only links between groups matter. So every shared shingle first links its documents to the
    one in which it comes first, the one with the fewest rare words of its own. What that leaves
    apart is then compared in full, so no link between two groups is missed.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = frequent_shingles(texts, shingle_words)
    sketched = texts.mapInArrow(
        _first_shingles(shingle_words, percent, frequent),
        "doc_id long, n_shingles long, set_key binary, first_shingles array<long>",
    ).checkpoint()
    sets = (
        sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"))
        .checkpoint()
    )
    first_ids = sets.select(F.col("first_id").alias("doc_id"))
    distinct = sketched.where("n_shingles > 0").join(broadcast_if_small(first_ids), "doc_id", "left_semi")
    postings = distinct.select(
        "doc_id", F.col("n_shingles").cast("int").alias("size"), F.posexplode("first_shingles").alias("place", "shingle")
    )
    shared = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    members = postings.join(shared, "shingle").distinct().checkpoint()

    leaders = members.groupBy("shingle").agg(F.min(F.struct("place", "doc_id", "size")).alias("leader"))
    to_leader = _pairs(members.join(leaders, "shingle"), F.col("leader"), percent).checkpoint()
    links = _linked(texts, to_leader, shingle_words, percent, frequent)
    groups = connected_components(links)

    # A shingle with two holders has had its only pair compared.
    labelled = (
        members.where("holders > 2")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    leading = labelled.groupBy("shingle").agg(F.min_by("component", F.struct("place", "doc_id")).alias("leading"))
    apart = labelled.join(leading, "shingle").where("component <> leading")
    others = labelled.select("shingle", F.struct("place", "doc_id", "size", "component").alias("other"))
    rest = _pairs(apart.join(others, "shingle").where("component <> other.component"), F.col("other"), percent)
    more = _linked(texts, rest.join(to_leader, ["one", "other"], "left_anti").checkpoint(), shingle_words, percent, frequent)
    groups = connected_components(links.union(more)).select(F.col("node").alias("first_id"), "component")

    copies = sets.join(groups, "first_id", "left").select("set_key", F.coalesce("component", "first_id").alias("component"))
    return sketched.join(copies, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def _first_shingles(shingle_words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, firsts = [], [], []
            for text in each_text(batch.column("text")):
                shingles = fingerprints.shingle_set(text, shingle_words)
                # A similar set holds at least so many of these, so one of the others or the next.
                least = -(-percent * len(shingles) // 100)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                firsts.append(ordered(shingles, frequent)[: len(shingles) - least + 1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(firsts, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "first_shingles"],
            )

    return run


def _pairs(met: DataFrame, other: Column, percent: int) -> DataFrame:
    """The pairs of documents that meet in a shingle and may be similar, as ``one`` < ``other``.

    If it is the first shingle that they share, their overlap lies in what follows it.
    """
    most = F.least(F.col("size") - F.col("place"), other["size"] - other["place"])
    possible = (100 + percent) * most >= percent * (F.col("size") + other["size"])
    return (
        met.where((F.col("doc_id") != other["doc_id"]) & possible)
        .select(F.least("doc_id", other["doc_id"]).alias("one"), F.greatest("doc_id", other["doc_id"]).alias("other"))
        .distinct()
    )


def _linked(
    texts: DataFrame, pairs: DataFrame, shingle_words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]
) -> DataFrame:
    """The pairs whose overlaps, counted by fragment, add up to enough.

    The first fragments already rule out most pairs that only share a passage.
    """
    pairs = pairs.withColumn("overlap", F.lit(0).cast("long"))
    for numbers in (range(FIRST_FRAGMENTS), range(FIRST_FRAGMENTS, FRAGMENTS)):
        ids = pairs.select(F.explode(F.array("one", "other")).alias("doc_id")).distinct().checkpoint()
        fragments = (
            texts.join(broadcast_if_small(ids), "doc_id", "left_semi")
            .mapInArrow(
                _fragments(numbers, shingle_words, frequent),
                "doc_id long, fragment int, shingles array<long>, size long, later long",
            )
            .checkpoint()
        )
        one, other = (
            fragments.select(F.col("doc_id").alias(side), "fragment", F.struct("shingles", "size", "later").alias(f"of_{side}"))
            for side in ("one", "other")
        )
        overlap = F.col("overlap") + F.sum(F.size(F.array_intersect("of_one.shingles", "of_other.shingles")))
        most = F.col("overlap") + F.least("later_one", "later_other")
        pairs = (
            other.join(broadcast_if_small(pairs), "other")
            .join(one, ["one", "fragment"])
            .groupBy(
                "one",
                "other",
                "overlap",
                (F.col("of_one.size") + F.col("of_other.size")).alias("sizes"),
                F.col("of_one.later").alias("later_one"),
                F.col("of_other.later").alias("later_other"),
            )
            .agg(overlap.alias("counted"))
            .drop("overlap")
            .withColumnRenamed("counted", "overlap")
            .where((100 + percent) * most >= percent * F.col("sizes"))
            .select("one", "other", "overlap")
            .checkpoint()
        )
    return pairs.select("one", "other")


def _fragments(numbers: range, shingle_words: int, frequent: tuple[np.ndarray, np.ndarray]) -> Callable:
    """Cuts sets into these fragments; the first one is there even if it is empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rare shingles are spread evenly; frequent ones make the last fragment.
        bounds = np.arange(1, FRAGMENTS, dtype=np.int64) * ((1 << (64 - _RANK_BITS)) // (FRAGMENTS - 1))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), each_text(batch.column("text"))):
                places = ordered(fingerprints.shingle_set(text, shingle_words), frequent)
                parts = np.split(places, np.searchsorted(places, bounds))
                later = sum(len(part) for part in parts[numbers.stop :])
                rows += [
                    (doc_id, k, parts[k], len(places), later) for k in numbers if len(parts[k]) or k == numbers.start
                ]
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int64())
            names = ["doc_id", "fragment", "shingles", "size", "later"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return cut
