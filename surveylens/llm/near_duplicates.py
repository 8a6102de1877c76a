"""Near-duplicate documents: HyperMinHash candidates, verified on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylens.llm import fingerprints
from surveylens.llm.components import connected_components
from surveylens.llm.joins import broadcast_if_small
from surveylens.llm.text_columns import each_text
from surveylens.session import checkpoint_root

# Registers in a band. With 51 bands of 5, a pair of similarity 0.8 shares no band
# about once in 600 million times.
BAND_ROWS = 5
# Documents compared at once; larger candidate groups are split into pairs of such blocks.
BLOCK_DOCUMENTS = 1000


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group documents linked, directly or through others, by near-equal shingle sets.

    Reads ``doc_id`` and ``text``; other columns are ignored. Two documents are
    linked if the Jaccard similarity of their sets of distinct ``shingle_words``
    -word shingles is at least ``similarity``. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id of the
    group) and ``kept`` (whether the document is that one).

    Texts without a word (null, empty, white space) have no shingles and form
    groups of their own; a text shorter than a shingle counts as one shingle.
    Repeated rows count as copies of each other. Rows without a doc_id take no
    part: they are kept and get no component.

    Documents with equal sets collapse first, so copies cost nothing afterwards.
    The remaining ones meet in bands of HyperMinHash registers; each bucket's
    members join the group of its smallest doc_id, whose whole texts are compared
    in blocks of bounded size. Only the links that connect something are returned.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    sketched = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(
            _sketches(shingle_words),
            "doc_id long, n_shingles long, set_key binary, bands array<long>",
        )
        .checkpoint()
    )
    sets = (
        sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"))
        .checkpoint()
    )
    bands = (
        sketched.where("n_shingles > 0")
        .join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.explode("bands").alias("band"))
    )
    shared = (
        bands.groupBy("band")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .where("leader < last")
        .drop("last")
    )
    members = bands.join(shared, "band").select("leader", "doc_id").distinct().checkpoint()
    links = _links(documents, members, shingle_words, similarity)
    groups = connected_components(links).select(
        F.col("node").alias("first_id"), F.col("component").alias("component_id")
    )
    copies = sets.join(groups, "first_id", "left").select(
        "set_key", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return sketched.join(copies, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )


def _sketches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in each_text(batch.column("text")):
                shingles = fingerprints.shingle_set(text, shingle_words)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bands.append(
                    fingerprints.band_keys(fingerprints.registers(shingles), BAND_ROWS)
                    if len(shingles)
                    else None
                )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


def _links(
    documents: DataFrame, members: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Verified links among the members of each candidate group."""
    sizes = members.groupBy("leader").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).cast("int").alias("blocks")
    )
    meetings = (
        members.join(sizes, "leader")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "doc_id",
            "leader",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        )
        .checkpoint()
    )
    return (
        documents.select(F.col("doc_id").cast("long"), "text")
        .join(broadcast_if_small(meetings), "doc_id")
        .groupBy("leader", "low", "high")
        .applyInArrow(_compare(shingle_words, similarity), "one long, other long")
    )


def _compare(shingle_words: int, similarity: float):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        sets = [fingerprints.shingle_set(t, shingle_words) for t in group.column("text").to_pylist()]
        links = linked_pairs(sets, similarity)
        return pa.table(
            {
                "one": pa.array([ids[a] for a, _ in links], pa.int64()),
                "other": pa.array([ids[b] for _, b in links], pa.int64()),
            }
        )

    return run


def linked_pairs(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar sets, without closing circles.

    A set is compared only with those not yet connected to it: first by its
    sketch, leaving five standard deviations below the threshold, then exactly.
    """
    filled = [k for k, s in enumerate(sets) if len(s)]
    if len(filled) < 2:
        return []
    sets = [sets[k] for k in filled]
    sketches = np.stack([fingerprints.registers(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(distinct), bool)
    # Sets smaller than the sketch fill its registers from few independent values.
    spread = np.sqrt(similarity * (1 - similarity) / np.minimum(sizes, fingerprints.REGISTERS))
    group, links = np.arange(len(sets)), []
    for k, size in enumerate(sizes):
        apart = np.flatnonzero(group != group[k])
        apart = apart[apart > k]
        near = fingerprints.estimated_similarity(sketches[k], sketches[apart])
        likely = apart[near >= similarity - 5 * np.maximum(spread[k], spread[apart])]
        if not len(likely):
            continue
        own = numbers[starts[k] : starts[k] + size]
        present[own] = True
        for other in likely:
            if group[other] == group[k]:
                continue
            both = int(present[numbers[starts[other] : starts[other] + sizes[other]]].sum())
            if both >= similarity * (size + int(sizes[other]) - both) - 1e-9:
                links.append((filled[k], filled[int(other)]))
                group[group == group[other]] = group[k]
        present[own] = False
    return links
