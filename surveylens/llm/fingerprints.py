"""Hashes of words and shingles, and HyperMinHash sketches of shingle sets.

Everything here works on one text at a time with numpy; Spark spreads the texts.
A word is a run of bytes other than the six ASCII white-space characters, with
A-Z lower-cased.
"""

from __future__ import annotations

import functools

import numpy as np

REGISTERS = 256
MANTISSA_BITS = 10

_RANDOM = np.random.default_rng(20)
_BYTE_VALUES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = _BYTE_VALUES[_LOWER]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_PROBES = _RANDOM.integers(0, REGISTERS, (4 * REGISTERS, REGISTERS))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2**64."""
    powers = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        powers.append(np.cumprod(factors))
    return powers[0], powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in the bytes of a text."""
    outside = np.ones(len(data) + 2, bool)
    outside[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order."""
    data = np.frombuffer(text if isinstance(text, bytes) else (text or "").encode(), np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; fewer words make one run, none make no run."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    hashes = np.full(count, size, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(_BASE) + words[k : k + count]
    return mix(hashes)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return np.unique(shingle_hashes(word_hashes(text), size))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a sorted, non-empty shingle set.

    A hash's first bits choose its bucket. Each bucket keeps its smallest
    remaining bits as their count of leading zeros and the bits that follow the
    first one. An empty bucket borrows from the first filled one on a fixed
    random walk, so sets of any size fill every register.
    """
    bits = REGISTERS.bit_length() - 1
    buckets = (shingles >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    rest = (shingles[first] << np.uint64(bits)) | np.uint64(1)
    zeros = 63 - np.frexp(rest.astype(np.float64))[1].astype(np.int64) + 1
    zeros = np.clip(zeros, 0, 63).astype(np.uint64)
    mantissa = ((rest << zeros) << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    filled = np.zeros(REGISTERS, np.uint16)
    filled[buckets[first]] = (zeros << np.uint64(MANTISSA_BITS)) + mantissa
    taken = np.zeros(REGISTERS, bool)
    taken[buckets[first]] = True
    result, missing = filled.copy(), np.flatnonzero(~taken)
    for probe in _PROBES:
        if not len(missing):
            return result
        found = taken[probe[missing]]
        result[missing[found]] = filled[probe[missing[found]]]
        missing = missing[~found]
    result[missing] = filled[buckets[first[0]]]
    return result


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one sketch to each of others, corrected for chance agreement.

    Unequal minima of one bucket share their leading zeros with probability 1/3
    at most and then all mantissa bits with probability 2**-MANTISSA_BITS.
    """
    chance = 2.0**-MANTISSA_BITS / 3
    agreeing = (others == one).mean(axis=1)
    return np.clip((agreeing - chance) / (1 - chance), 0, 1)


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` registers."""
    bands = len(sketch) // rows
    table = sketch[: bands * rows].reshape(bands, rows).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(_BASE) + table[:, k])
    return keys.view(np.int64)
