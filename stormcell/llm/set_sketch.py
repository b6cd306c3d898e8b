"""SetSketch (Ertl 2021): registers that hold the truncated logarithms of exponentially distributed minima.

The probability that a register matches between two sets approximates their Jaccard similarity. The sketch of a
union is the register-wise maximum of the sketches.
"""

import numpy as np

from stormcell.llm.ragged import RaggedArray
from stormcell.llm.text import GOLDEN, mix64

REGISTER_DTYPE = np.dtype("<u2")
# The paper's base and rate for 16-bit registers.
_BASE, _RATE = 1.001, 20.0


def sketch(sets: RaggedArray, num_registers: int) -> np.ndarray:
    """Compute one row of registers for each set of 64-bit hashes. Empty sets get all-zero registers."""
    non_empty = sets.lengths > 0
    elements = (sets.values >> 32).astype(np.uint32) | 1
    starts = sets.starts[non_empty]
    multipliers = (
        mix64(np.arange(1, num_registers + 1, dtype=np.uint64) * GOLDEN).astype(
            np.uint32
        )
        | 1
    )
    minima = np.empty((num_registers, len(starts)), np.uint32)
    permuted = np.empty_like(elements)
    for multiplier, register_minima in zip(multipliers, minima):
        np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts, out=register_minima
        )
    exponentials = -np.log1p(-(minima.T / 2**32)) / _RATE
    sketches = np.zeros((len(non_empty), num_registers), REGISTER_DTYPE)
    sketches[non_empty] = np.clip(
        np.floor(1 - np.log(exponentials) / np.log(_BASE)),
        0,
        np.iinfo(REGISTER_DTYPE).max,
    )
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood Jaccard estimate from the sketches of two non-empty sets of known sizes.

    Let ``u`` and ``v`` be the set sizes as fractions of their sum. A register is greater in ``left`` with probability
    ``u - vJ``, greater in ``right`` with probability ``v - uJ``, and otherwise equal. These approximations are accurate
    to 0.1% for a base this close to 1, and reduce the estimate to the smaller root of a quadratic.
    """
    num_registers = left.shape[-1]
    num_greater = (left > right).sum(axis=-1)
    num_less = (left < right).sum(axis=-1)
    u = left_size / (left_size + right_size)
    v = right_size / (left_size + right_size)
    linear_coeff = u * u * (num_registers - num_greater) + v * v * (
        num_registers - num_less
    )
    discriminant = (
        linear_coeff**2
        - 4 * num_registers * (num_registers - num_greater - num_less) * (u * v) ** 2
    )
    return (linear_coeff - np.sqrt(np.maximum(discriminant, 0))) / (
        2 * num_registers * u * v
    )
