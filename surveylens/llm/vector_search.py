"""Nearest vectors by inner product, found through randomly rotated one-bit codes."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylens.session import checkpoint_root

# Vectors and queries that one task compares; each pair of blocks is a task of its own.
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 16_384
# Queries estimated at once within a task, which bounds its memory.
QUERY_TILE = 128
# Standard deviations that an estimate's error bound spans.
ERROR_WIDTH = 3.0


@functools.lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors with ``size`` components."""
    square = np.random.default_rng(size).standard_normal((size, size))
    q, r = np.linalg.qr(square)
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes of non-zero vectors, their lengths and their agreement with their code.

    The code is the sign of each rotated component. The agreement is the inner product of
    the unit vector with the unit vector of its code; it corrects the estimates.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    turned = vectors / lengths[:, None] @ rotation(vectors.shape[1])
    agreement = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, agreement


def estimate(
    queries: np.ndarray, codes: np.ndarray, lengths: np.ndarray, agreement: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of queries and coded vectors, and bounds on their errors."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(size)).astype(np.float32)
    estimates = turned @ signs.T * (lengths / agreement / np.sqrt(size)).astype(np.float32)
    spread = np.sqrt(np.maximum(0, 1 - agreement**2)) / agreement / np.sqrt(max(1, size - 1))
    bounds = ERROR_WIDTH * np.linalg.norm(queries, axis=1)[:, None] * (lengths * spread)
    return estimates, bounds.astype(np.float32) + 1e-5 * np.abs(estimates)


def index_vectors(vectors: DataFrame) -> DataFrame:
    """Code every usable vector: ``vec_id``, ``embedding``, ``code``, ``length``, ``agreement``.

    Null and zero vectors and those with a null or non-finite component are left out, as are
    rows without a vec_id. Of several vectors with one vec_id the smallest counts. Nothing is
    fitted: the rotation depends on the number of components only. Single-precision vectors
    stay so, which halves what is stored and shuffled; all others become double.
    """
    single_precision = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    kind = "array<float>" if single_precision else "array<double>"
    usable = F.forall(
        "embedding",
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")),
    ) & F.exists("embedding", lambda x: x != 0)
    single = (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind))
        .where(usable & F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in _same_size(pa.Table.from_batches([batch])):
                codes, lengths, agreement = encode(_matrix(table.column("embedding")).astype(np.float64))
                added = {
                    "code": pa.array([c.tobytes() for c in codes], pa.binary()),
                    "length": pa.array(lengths),
                    "agreement": pa.array(agreement),
                }
                for name, column in added.items():
                    table = table.append_column(name, column)
                yield from table.to_batches()

    return single.mapInArrow(
        code, f"vec_id long, embedding {kind}, code binary, length double, agreement double"
    )


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query vector.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query``, a condition on ``vec_id``,
    picks the queries. Each is compared with every other vector of as many components.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in
    double precision; equal scores rank by vec_id. :func:`index_vectors` says which vectors
    take part.

    Blocks of queries meet blocks of vectors. In each meeting the codes give every inner
    product within an error bound. The ``count`` best estimates are scored on their original
    components first; then only those vectors that may still beat them by their bound. A
    meeting returns ``count`` rows a query at most. The original vectors travel with their
    codes: a query may need a tenth of all vectors scored, and sending pairs for those would
    take far more bytes than a block of vectors, which thousands of queries share.
    """
    checkpoint_root(vectors.sparkSession)
    coded = index_vectors(vectors).checkpoint()
    queries = coded.where(is_query)
    blocks, query_blocks = coded.count() // VECTOR_BLOCK + 1, queries.count() // QUERY_BLOCK + 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    components = F.size("embedding").alias("components")
    meeting = ["components", "block", "query_block"]
    left = coded.select("*", components, block(blocks).alias("block"), every(query_blocks).alias("query_block"))
    right = queries.select(
        "vec_id", "embedding", components, every(blocks).alias("block"), block(query_blocks).alias("query_block")
    )
    found = (
        left.groupBy(*meeting)
        .cogroup(right.groupBy(*meeting))
        .applyInArrow(_meet(count), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def _meet(count: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if vectors.num_rows and queries.num_rows:
            ids = vectors.column("vec_id").to_numpy()
            originals = _matrix(vectors.column("embedding"))
            codes = np.array([np.frombuffer(c, np.uint8) for c in vectors.column("code").to_pylist()])
            lengths, agreement = (vectors.column(c).to_numpy() for c in ("length", "agreement"))
            query_ids = queries.column("vec_id").to_numpy()
            asked = _matrix(queries.column("embedding")).astype(np.float64)
            for start in range(0, len(asked), QUERY_TILE):
                tile = slice(start, start + QUERY_TILE)
                estimates, bounds = estimate(asked[tile], codes, lengths, agreement)
                own = query_ids[tile, None] == ids
                likely = ~own
                if len(ids) > count:
                    first = np.argpartition(np.where(own, -np.inf, estimates), -count, axis=1)[:, -count:]
                    floor = np.einsum("qcd,qd->qc", originals[first], asked[tile]).min(axis=1, keepdims=True)
                    likely &= estimates + bounds >= floor
                    np.put_along_axis(likely, first, True, axis=1)
                for k, row in enumerate(likely):
                    near = np.flatnonzero(row)
                    scores = (originals[near] * asked[start + k]).sum(axis=1)
                    best = np.lexsort((ids[near], -scores))[:count]
                    found.append((np.full(len(best), query_ids[start + k]), ids[near[best]], scores[best]))
        query_id, vec_id, score = (np.concatenate([f[c] for f in found]) if found else [] for c in range(3))
        return pa.table(
            {
                "query_id": pa.array(query_id, pa.int64()),
                "vec_id": pa.array(vec_id, pa.int64()),
                "score": pa.array(score, pa.float64()),
            }
        )

    return run


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _same_size(table: pa.Table) -> list[pa.Table]:
    """Split a table by the number of components of its vectors."""
    sizes = np.array([len(v) for v in table.column("embedding")], int)
    return [table.filter(pa.array(sizes == size)) for size in np.unique(sizes)]
