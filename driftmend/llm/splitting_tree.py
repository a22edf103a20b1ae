"""Allocate exact block quotas to shards as a global shuffle would, without running the shuffle.

The root of the tree holds every source's quota. Each node assigns a multivariate hypergeometric
sample of its blocks to the left half of its shards and the remainder to the right half. Sampling
is seeded by the node's position, so each shard computes its own allocation by traversing from the
root, and the allocations are consistent without any coordination.
"""

import numpy as np

from driftmend.llm.hashing import hash_uint64

FEISTEL_STEPS = 6


def get_shard_blocks(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source index and block index of each block in a shard, in shuffled order.

    Across all shards, every block ``0 <= b < quotas[s]`` of every source ``s`` appears exactly
    once, and shard sizes differ by at most one block.
    """
    offsets, counts = compute_shard_allocation(quotas, shard, n_shards, seed)
    sources = np.repeat(np.arange(len(quotas)), counts)
    draw_indices = (
        np.arange(len(sources)) + (offsets - (np.cumsum(counts) - counts))[sources]
    )
    blocks = permute(
        draw_indices, quotas[sources], hash_uint64(sources.astype(np.uint64), seed)
    )
    order = np.random.default_rng([seed, shard, shard + 1]).permutation(len(sources))
    return sources[order], blocks[order]


def compute_shard_allocation(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts allocated to all earlier shards and to this shard."""
    n_blocks = int(quotas.sum())
    offsets, counts = np.zeros_like(quotas), quotas
    low, high = 0, n_shards
    while high - low > 1:
        mid = (low + high) // 2
        n_left = mid * n_blocks // n_shards - low * n_blocks // n_shards
        left_counts = draw_without_replacement(
            counts, n_left, np.random.default_rng([seed, low, high])
        )
        if shard < mid:
            counts, high = left_counts, mid
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = mid
    return offsets, counts


def draw_without_replacement(
    counts: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts for a multivariate hypergeometric sample of ``n_draws`` items.

    NumPy's sampler is limited to 10^9 items. This one samples every item with equal probability,
    then repeatedly corrects the surplus or shortfall the same way, reducing the error to about its
    square root each time. All items are treated alike, so the sample is uniform over subsets of
    that size.
    """
    drawn = np.zeros_like(counts)
    while residual := n_draws - int(drawn.sum()):
        pool = counts - drawn if residual > 0 else drawn
        drawn = drawn + np.sign(residual) * rng.binomial(
            pool, abs(residual) / pool.sum()
        )
    return drawn


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through a keyed permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_idx in range(FEISTEL_STEPS):
            left, right = (
                right,
                left ^ hash_uint64(right ^ keys[pending], round_idx) & mask,
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.view(np.int64)
