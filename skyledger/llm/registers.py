"""HyperMinHash registers: compressed minimum hashes of a set.

A 64-bit hash picks one of ``BUCKETS`` buckets by its low bits; of the rest, a
bucket keeps the smallest value, as its number of leading zeros and the bits
after the first one.  Two sets agree in a bucket with a chance of their Jaccard
similarity, plus the small chance that different values compress alike.

A bucket that a small set leaves empty borrows the register of the first
filled bucket in an order of its own, so it agrees as often as any other.
"""

from __future__ import annotations

import numpy as np

from skyledger.llm.wordhash import mix

BUCKETS = 128
MANTISSA_BITS = 10
ROWS_PER_BAND = 4  # four 16-bit registers make one 64-bit key
BANDS = BUCKETS // ROWS_PER_BAND

_BUCKET_BITS = BUCKETS.bit_length() - 1
_VALUE_BITS = 64 - _BUCKET_BITS
_ORDER = np.argsort(
    mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64) + np.uint64(1)).reshape(BUCKETS, BUCKETS), axis=1
)


def compress(values: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of ``_VALUE_BITS``-bit values, as 16-bit registers."""
    _, exponent = np.frexp(values.astype(np.float64))  # the float keeps the 53 highest bits
    exponent = np.minimum(exponent, _VALUE_BITS).astype(np.int64)
    zeros = _VALUE_BITS - exponent
    shift = np.maximum(exponent - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    mantissa = (values >> shift) & np.uint64((1 << MANTISSA_BITS) - 1)
    return (zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def registers(elements: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set given as ascending distinct 64-bit hashes."""
    spread = mix(elements)
    values, buckets = spread >> np.uint64(_BUCKET_BITS), (spread & np.uint64(BUCKETS - 1)).astype(np.int64)
    lowest = np.full(BUCKETS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(lowest, buckets, values)
    filled = lowest != np.iinfo(np.uint64).max
    if not filled.all():
        donors = _ORDER[np.arange(BUCKETS), filled[_ORDER].argmax(axis=1)]
        lowest = lowest[donors]
    return compress(lowest)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal only where all registers of the band are equal."""
    packed = np.ascontiguousarray(signature, dtype="<u2").view("<u8").astype(np.uint64)
    return mix(packed + mix(np.arange(1, BANDS + 1, dtype=np.uint64)))


def collision_rate(n: float, m: float) -> float:
    """Expected share of buckets in which disjoint sets of n and m elements agree by chance.

    Both minima must fall in the same register cell.  For the smallest of a
    bucket's ``a`` (or ``b``) uniform values that has the chance
    ``sum over cells of P_a(cell) * P_b(cell)``, the sum over halvings
    ``2**-z`` of the range, each cut into ``2**MANTISSA_BITS`` equal cells.
    """
    a, b = max(n / BUCKETS, 1.0), max(m / BUCKETS, 1.0)
    low = 2.0 ** -np.arange(1, _VALUE_BITS + 1)
    width = low / (1 << MANTISSA_BITS)
    middle = 1.5 * low
    density = a * b * (1 - np.minimum(middle, 1)) ** (a + b - 2)
    return float(np.sum(density * width * width * (1 << MANTISSA_BITS)))


def estimated_jaccard(agreeing: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of agreeing registers, less the chance agreements."""
    chance = collision_rate(float(np.median(n)), float(np.median(m))) if np.ndim(n) else collision_rate(n, m)
    return np.clip((agreeing - chance) / (1 - chance), 0.0, 1.0)
