"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts without storing keys.

A count is quantized to a *level* on a logarithmic scale, and the key is inserted once for every
level up to its own. A lookup probes levels 1, 2, ... until the first miss. A level is therefore
never underestimated, and is overestimated by d only after d consecutive false positives.

The filter is sharded by the high bits of the key. Each shard is sized for its insertion count, so
the error rate is the same for any corpus. All bits of an insertion fall in one 64-bit word, which
makes a probe a single memory access.
"""

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from driftmend.llm.hashing import hash_uint64

# Together these give a false positive rate of about 1% per probe.
BITS_PER_INSERTION = 12
BITS_PER_PROBE = 5
MAX_LEVEL = 100
# Minimum count for each level, starting at level 1: 1, 2, 3, 5, 8, 12, growing by about 1.5x.
_LEVEL_MIN_COUNTS = np.array(
    [*accumulate(range(MAX_LEVEL), lambda n, _: (3 * n + 1) // 2, initial=1)]
)
# Probe keys in batches of this size so that temporary arrays fit in the CPU cache.
KEYS_PER_SLICE = 32_768


class CountFilter(NamedTuple):
    """A sharded filter. Shard ``s`` is ``words[bounds[s]:bounds[s + 1]]`` and has at least one word."""

    words: np.ndarray
    bounds: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's count level using repeated membership probes; 0 for an absent key."""
        batches = np.array_split(keys, 1 + len(keys) // KEYS_PER_SLICE)
        return np.concatenate([self._probe(batch) for batch in batches])

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = assign_shards(keys, len(self.bounds) - 1)
        shard_starts = self.bounds[shard_ids]
        shard_sizes = self.bounds[shard_ids + 1] - shard_starts
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            word_offsets, masks = _locate_bits(
                keys[active_indices], level, shard_sizes[active_indices]
            )
            active_indices = active_indices[
                self.words[shard_starts[active_indices] + word_offsets] & masks == masks
            ]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's array of 64-bit words from distinct keys and their counts."""
    levels = quantize_counts(counts)
    words = np.zeros(
        max(1, math.ceil(levels.sum() * BITS_PER_INSERTION / 64)), np.uint64
    )
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_locate_bits(keys, level, len(words)))
    return words


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each key's shard ID. The mapping is monotonic, so sorted keys give sorted shard IDs."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Map each count to its level; a count of 0 maps to level 0."""
    return np.searchsorted(_LEVEL_MIN_COUNTS, counts, "right")


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each level's minimum and maximum count; 0 for level 0."""
    return np.r_[0, np.sqrt(_LEVEL_MIN_COUNTS[:-1] * (_LEVEL_MIN_COUNTS[1:] - 1.0))][
        levels
    ]


def _locate_bits(
    keys: np.ndarray, level: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return each key's word offset within its shard and its bit mask at the given level."""
    hashes = hash_uint64(keys, level)
    masks = np.zeros_like(hashes)
    for i in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return (hashes >> 33).view(np.int64) * n_words >> 31, masks
