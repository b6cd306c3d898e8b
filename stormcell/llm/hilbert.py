"""Hilbert curve sort keys that place documents with similar tokens close together."""

import numpy as np

from stormcell.llm.ragged import RaggedArray, count_unique
from stormcell.llm.text import GOLDEN, mix64

_FEATURE_BITS = 16
_KEY_BITS = 62


def compute_hilbert_keys(tokens: RaggedArray, dimensions: int) -> np.ndarray:
    """Compute the Hilbert key of each non-empty row of token ids.

    Each row is feature-hashed into a unit vector of log-scaled counts, then reduced by a random sign projection.
    The resulting coordinates are approximately normal, so a logistic function spreads them over the grid.
    """
    buckets = tokens.values.astype(np.uint64) * GOLDEN >> 64 - _FEATURE_BITS
    row_bucket_keys, counts = count_unique(
        tokens.owners << _FEATURE_BITS | buckets.view(np.int64)
    )
    weights = RaggedArray(
        1 + np.log(counts),
        np.searchsorted(
            row_bucket_keys, np.arange(len(tokens.offsets)) << _FEATURE_BITS
        ),
    )
    sign_bits = mix64(
        (row_bucket_keys & (1 << _FEATURE_BITS) - 1).view(np.uint64) + GOLDEN
    )
    positive_sums = [
        weights.holding(weights.values * (sign_bits & 1 << axis != 0)).sums()
        for axis in range(dimensions)
    ]
    projected = (2 * np.array(positive_sums) - weights.sums()) / np.sqrt(
        weights.holding(weights.values**2).sums()
    )
    bits = min(_KEY_BITS // dimensions, 31)
    return hilbert_index(
        ((1 + np.tanh(0.85 * projected)) / 2 * ((1 << bits) - 1)).astype(np.int64), bits
    )


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given one row of coordinates per axis (Skilling 2004)."""
    coords = coords.copy()
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in coords:
            should_reflect = axis >> level & 1 == 1
            swap_mask = np.where(should_reflect, 0, (coords[0] ^ axis) & low_mask)
            coords[0] ^= np.where(should_reflect, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(coords.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in coords:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
