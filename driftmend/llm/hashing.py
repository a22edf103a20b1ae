"""Scrambling arrays of 64-bit keys inside a task."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash_uint64(keys: np.ndarray, seed: int) -> np.ndarray:
    """A hash of each unsigned 64-bit key. For one ``seed``, different keys get different hashes."""
    state = keys + np.uint64(seed * _INCREMENT % 2**64)
    state = (state ^ (state >> 30)) * _FIRST_MULTIPLIER
    state = (state ^ (state >> 27)) * _SECOND_MULTIPLIER
    return state ^ (state >> 31)
