"""Hilbert curve keys for documents, computed from a low-dimensional projection of their hashed token vectors."""

import numpy as np

from kinledger.llm.kernels.text import Ragged, mix64

BUCKET_BITS = 9
DIMENSIONS, COORDINATE_BITS = 6, 10

# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1


def compute_hilbert_keys(tokens: Ragged) -> np.ndarray:
    """Return the Hilbert key for each row of token ids. Documents with similar tokens tend to get nearby keys."""
    buckets = (tokens.values.astype(np.uint32) * _HASH_MULTIPLIER) >> (32 - BUCKET_BITS)
    counts = np.bincount(
        (tokens.owners() << BUCKET_BITS) + buckets, minlength=len(tokens) << BUCKET_BITS
    )
    # Log-scale counts to their bit lengths. Integers sum exactly, so keys do not depend on chunking.
    vectors = np.frexp(counts.reshape(len(tokens), -1))[1].astype(np.float64)
    signs = (mix64(np.arange(DIMENSIONS << BUCKET_BITS, dtype=np.uint64)) & 1).reshape(
        -1, DIMENSIONS
    ) * 2.0 - 1
    projected = (
        vectors @ signs / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )
    # A projected unit vector is roughly standard normal, so this sigmoid spreads the values evenly over the grid.
    cells = (2**COORDINATE_BITS - 1) / (1 + np.exp(-1.7 * projected))
    return hilbert_index(cells.astype(np.int64), COORDINATE_BITS)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the distance along the Hilbert curve for each row of coordinates below ``2**bits`` (Skilling, 2004)."""
    axes = points.T.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_reflected = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    # The axes now hold the Gray-coded index in transposed form. Interleave their bits and decode it.
    index = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> bit)) & 1)
    return index
