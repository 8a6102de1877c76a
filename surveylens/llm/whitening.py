"""Whiten vectors: leading eigenvectors of their covariance by filtered subspace iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylens.session import checkpoint_root

# Directions followed beside each wanted one. More of them mean fewer passes over the data.
GUARDS = 2
# Products with the covariance, each a pass over the data, between two orthogonalisations.
DEGREE = 8
MAX_ROUNDS = 60
# Largest accepted residual of an eigenvector, as a share of the largest eigenvalue. Rounding
# alone leaves about a hundredth of it.
TOLERANCE = 1e-12
# Bytes of vectors that one task of a pass reads.
TASK_BYTES = 64 << 20


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector, fitted to ``count`` distinct ones.

    ``directions`` has one unit eigenvector a column, by falling eigenvalue, and ``variances``
    the eigenvalues. ``explained`` are their shares of the total variance. ``identity_error``
    is the largest absolute difference of the whitened vectors' covariance from the identity.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``id_column`` and ``x``, whole numbers floor(scale * component) + offset.

    Rows whose vector is null, empty or holds null or non-finite components are left out, and so
    are vectors without the commonest number of components (ties: the larger one).
    """
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.select(id_column, F.col(vector_column).cast("array<double>").alias("x")).where(finite & (F.size("x") > 0))
    sizes = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1)
    return usable.where(F.size("x") == sizes.select("size").scalar()).select(
        id_column, F.transform("x", lambda c: F.floor(c * scale) + offset).alias("x")
    )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("x")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(fitted: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors; its size must not depend on their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = np.asarray(part(_matrix(batch)), np.float64).ravel()
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = fitted.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("place")["value"].to_numpy()


def fit_whitening(grid: DataFrame, components: int = 16) -> Whitening | None:
    """Fit to the distinct vectors ``x`` of ``grid``; None if there are none.

    The covariance is never formed: every pass over the data multiplies it with a narrow block
    of directions, from centred vectors. A Chebyshev polynomial of these products shrinks what
    lies outside the wanted directions, then the block is made orthogonal and solved within
    (Rayleigh-Ritz), until the residuals certify each wanted eigenvector. Directions without
    variance are left out, so there may be fewer than ``components``.
    """
    checkpoint_root(grid.sparkSession)
    fitted = grid.select("x").distinct().checkpoint()
    # One further entry counts the vectors.
    sums = _summed(fitted, lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(sums):
        return None
    count, sums = int(sums[-1]), sums[:-1]
    size, mean = len(sums), sums / count
    fitted = fitted.coalesce(1 + count * size * 8 // TASK_BYTES)

    def times_covariance(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _summed(fitted, part).reshape(block.shape) / count

    total = float(_summed(fitted, lambda x: ((x - mean) ** 2).sum()).item()) / count
    width = min(size, components * (1 + GUARDS))
    block = np.linalg.qr(np.random.default_rng(size).standard_normal((size, width)))[0]
    for _ in range(MAX_ROUNDS):
        product = times_covariance(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        wanted = slice(0, min(components, int((values > TOLERANCE * max(total, 1e-300)).sum())))
        residuals = np.linalg.norm(product - block * values, axis=0)[wanted]
        if width == size or (residuals <= TOLERANCE * values[0]).all():
            break
        block = np.linalg.qr(_filtered(times_covariance, block, product, values[-1]))[0]
    else:
        raise RuntimeError(f"the eigenvectors did not settle within {MAX_ROUNDS} rounds")
    directions, variances = block[:, wanted], values[wanted]
    whitened = directions.T @ product[:, wanted] / np.sqrt(np.outer(variances, variances))
    error = float(np.abs(whitened - np.eye(len(variances))).max(initial=0))
    return Whitening(count, sums, directions, variances, variances / (total or 1), error)


def _filtered(
    times_covariance: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, cut: float
) -> np.ndarray:
    """The Chebyshev polynomial of the covariance that stays small from 0 to ``cut``, times the block.

    ``product`` is the covariance times the block. Each step is scaled by the last one's largest
    entry, so nothing overflows.
    """
    half = max(cut, 1e-300) / 2
    before, now = block, (product - half * block) / half
    for _ in range(DEGREE - 1):
        scale = np.abs(now).max()
        before, now = before / scale, now / scale
        before, now = now, 2 * (times_covariance(now) - half * now) / half - before
    return now


def whiten(grid: DataFrame, fit: Whitening) -> DataFrame:
    """Add ``whitened`` and ``deviation`` to every row of a grid.

    ``whitened`` has the vector's distance from the mean along each direction, in standard
    deviations; ``deviation`` is the exact sum of (count * x - sums) ** 2.
    """
    sums, mean = fit.sums.astype(np.int64), fit.sums / fit.count
    schema = "struct<whitened: array<double>, deviation: decimal(38,0)>"

    @F.arrow_udf(schema)
    def values(x: pa.Array) -> pa.Array:
        vectors = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
        scores = (vectors - mean) @ fit.directions / np.sqrt(fit.variances)
        off = fit.count * vectors - sums
        if len(off) and float(np.abs(off).max()) ** 2 * off.shape[1] >= 2**63:
            off = off.astype(object)
        squares = (off * off).sum(axis=1)
        ends = np.arange(len(x) + 1, dtype=np.int32) * scores.shape[1]
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(pa.array(ends), pa.array(scores.ravel())),
                pa.array([int(s) for s in squares], pa.decimal128(38, 0)),
            ],
            ["whitened", "deviation"],
        )

    return grid.withColumn("_values", values("x")).select("*", "_values.*").drop("_values")
