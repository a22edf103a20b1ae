"""Binary quantization for unbiased inner product estimation (RaBitQ; Gao and Long, 2024).

A unit vector is randomly rotated, and its *code* is the sign bit of each coordinate. The stored
*factor* is the inner product of the vector with its unit-normalized code. For another unit
vector q, <code, q> / factor is then an unbiased estimate of their inner product, with
sub-Gaussian error. The query q needs only four bits per dimension, with stochastic rounding to
keep the estimate unbiased.
"""

import math
from typing import NamedTuple

import numpy as np

from driftmend.llm.hashing import hash_uint64

# Vectors are zero-padded to a multiple of this many dimensions before rotation.
CODE_BITS_STEP = 64
QUERY_LEVELS = 16


class QuantizedVectors(NamedTuple):
    """Quantized vectors, one per row: packed ``signs``, correction ``factor`` and packed ``levels``.

    A rotated coordinate is approximately ``low + level * step``.
    """

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    low: np.ndarray
    step: np.ndarray


def random_rotation(n_dimensions: int, seed: int) -> np.ndarray:
    """Build a matrix that zero-pads vectors and applies a uniformly random orthogonal transform."""
    n_bits = math.ceil(n_dimensions / CODE_BITS_STEP) * CODE_BITS_STEP
    rng = np.random.default_rng([seed, n_dimensions])
    orthogonal, triangular = np.linalg.qr(rng.standard_normal((n_bits, n_dimensions)))
    return (orthogonal * np.sign(np.diag(triangular))).T


def encode(rotated: np.ndarray, dither_keys: np.ndarray) -> QuantizedVectors:
    """Quantize rotated unit vectors. Each vector's rounding dither depends only on its key."""
    n_bits = rotated.shape[1]
    low = rotated.min(axis=1)
    step = (rotated.max(axis=1) - low) / (QUERY_LEVELS - 1)
    dither = (
        hash_uint64(dither_keys[:, None] + np.arange(n_bits, dtype=np.uint64), 1)
        / 2.0**64
    )
    levels = ((rotated - low[:, None]) / step[:, None] + dither).astype(np.uint8)
    levels = levels.clip(max=QUERY_LEVELS - 1)
    factor = np.abs(rotated).sum(axis=1) / math.sqrt(n_bits)
    packed_levels = levels[:, : n_bits // 2] << 4 | levels[:, n_bits // 2 :]
    scalars = [values.astype(np.float32) for values in (factor, low, step)]
    return QuantizedVectors(
        np.packbits(rotated > 0, axis=1), scalars[0], packed_levels, *scalars[1:]
    )


def estimate_inner_products(
    data: QuantizedVectors, queries: QuantizedVectors
) -> np.ndarray:
    """Estimate pairwise inner products between ``data`` (rows) and ``queries`` (columns)."""
    signs = 2 * np.unpackbits(data.signs, axis=1).astype(np.float32) - 1
    levels = np.hstack([queries.levels >> 4, queries.levels & 15])
    dequantized_queries = queries.low[:, None] + levels * queries.step[:, None]
    return (
        signs / (data.factor[:, None] * math.sqrt(signs.shape[1]))
    ) @ dequantized_queries.T


def may_reach_threshold(
    data: QuantizedVectors,
    queries: QuantizedVectors,
    threshold: float,
    miss_rate: float,
) -> np.ndarray:
    """Return a boolean mask of pairs whose upper confidence bound is at least ``threshold``.

    A pair whose true inner product meets the threshold is missed with probability at most about
    ``miss_rate``.
    """
    n_bits = 8 * data.signs.shape[1]
    sign_variance = (1 - threshold**2) * (1 - data.factor**2).clip(min=0) / (n_bits - 1)
    rounding_variance = queries.step**2 / 4
    std_dev = np.sqrt(sign_variance[:, None] + rounding_variance) / data.factor[:, None]
    error_bound = math.sqrt(-2 * math.log(miss_rate)) * std_dev
    return estimate_inner_products(data, queries) + error_bound >= threshold
