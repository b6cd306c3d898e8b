"""Vectorized word tokenization, byte n-grams and hashing for batches of texts.

A word is a run of characters other than ASCII whitespace. Tasks process texts in chunks of about a megabyte,
so memory usage scales with the longest single text rather than with the partition size.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, md5, regexp_count, unhex

from stormcell.llm.ragged import RaggedArray, run_start_mask

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20

# Odd 64-bit constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
SCRAMBLE_1 = 0xBF58476D1CE4E5B9
SCRAMBLE_2 = 0x94D049BB133111EB


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def text_or_empty(text: Column | str) -> Column:
    """Replace a null text with an empty string."""
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the 16-byte MD5 digest of a text, treating null as empty."""
    return unhex(md5(text_or_empty(text)))


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable:
    """Create an Arrow UDF that applies ``kernel`` to chunks of a text column and any additional columns."""

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        chunk_slices = chunks(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunk_slices]
        )

    return arrow_udf(apply_kernel, return_type)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each within ``chunk_bytes`` excluding its last text."""
    # Arrow would otherwise retain memory freed by earlier batches and tasks for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // chunk_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_lowercase_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, lowercasing ASCII letters only."""
    text_bytes = RaggedArray.of_bytes(texts)
    return text_bytes.holding(
        text_bytes.values
        + (text_bytes.values - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - 0x09 > 0x0D - 0x09)


def word_spans(text_bytes: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the flat byte offsets of word starts, grouped by text, and of the exclusive word ends."""
    in_word = is_word_byte(text_bytes.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_bytes.offsets] = False
    return (
        text_bytes.positions(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Compute a 64-bit hash for each word of each text, after ASCII lowercasing."""
    text_bytes = to_lowercase_bytes(texts)
    starts, ends = word_spans(text_bytes)
    return starts.holding(span_hashes(text_bytes.values, starts.values, ends))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * SCRAMBLE_1
    values ^= values >> 27
    values *= SCRAMBLE_2
    values ^= values >> 31
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each byte span, reading it in 8-byte blocks."""
    lengths = ends - starts
    block_indices = RaggedArray.of_ranges(np.zeros_like(starts), (lengths + 7) >> 3)
    span_indices = block_indices.owners
    offsets = block_indices.values << 3
    blocks = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    excess_bits = (
        np.maximum(8 - (lengths[span_indices] - offsets), 0).view(np.uint64) << 3
    )
    terms = mix64(
        (blocks[starts[span_indices] + offsets] << excess_bits)
        + offsets.view(np.uint64) * GOLDEN
    )
    return mix64(block_indices.holding(terms).sums(np.uint64) + lengths.view(np.uint64))


def run_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN
) -> np.ndarray:
    """Compute a polynomial rolling hash, with an odd ``base``, for each run ``hashes[start:end]``.

    Each hash is derived from a difference of prefix sums, so the cost doesn't depend on run length or overlap.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), factor, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * compute_powers(base), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * compute_powers(pow(base, -1, 1 << 64))[starts]
    )


def byte_ngrams(text_bytes: RaggedArray, width: int) -> RaggedArray:
    """Return the n-gram of ``width`` bytes (at most 7) ending at each byte, packed into a big-endian integer.

    N-grams that extend before the start of a text are left-padded with zeros.
    """
    padded = np.concatenate(
        [np.zeros(7, np.uint8), text_bytes.values, np.zeros(1, np.uint8)]
    )
    ngrams = np.ndarray(len(text_bytes.values), ">i8", padded, strides=1).astype(
        np.int64
    )
    ngrams &= (1 << 8 * width) - 1
    for prefix_len in range(1, width):
        ngrams[
            text_bytes.starts[text_bytes.lengths >= prefix_len] + prefix_len - 1
        ] &= (1 << 8 * prefix_len) - 1
    return text_bytes.holding(ngrams)
