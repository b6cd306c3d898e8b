"""Context-triggered piecewise hashing (Kornblum 2006): short fuzzy hashes that stay similar when a text is edited.

A rolling hash over a seven-byte window determines piece boundaries, so an edit only moves nearby boundaries.
Each piece hashes to one character. The fingerprint format is ``block size:signature:signature at twice the block size``,
where the block size is the mean piece length in bytes.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    exists,
    greatest,
    length,
    levenshtein,
    lit,
    sequence,
    split_part,
    when,
)

from stormcell.llm.ragged import RaggedArray
from stormcell.llm.text import GOLDEN, byte_ngrams, mix64, span_hashes, make_text_udf

_BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)
_WINDOW_BYTES = 7
_BLOCK_SIZES = 3 << np.arange(32)
_FEWEST_PIECES = 16
_USUAL_PIECES = 64
_MOST_PIECES = 128
_TRIGGER_LOOKBACK = 16


def fingerprint(text: Column | str) -> Column:
    """Compute a text's fingerprint, always under 300 characters. Null is treated as empty and yields ``3::``.

    The initial block size is based on the text length. It is halved while there are too few pieces and doubled while
    there are too many, so the text is never truncated. Identical texts have identical fingerprints.
    """
    return make_text_udf(_compute_fingerprints, "string", chunk_bytes=1 << 18)(text)


def fingerprint_similarity(
    left: Column, right: Column, min_common_length: int = 5
) -> Column:
    """Score two fingerprints from 0 to 1, as one minus the normalized edit distance of their signatures.

    Only signatures with the same block size are comparable, and the highest-scoring pair is used. Signatures with no
    common substring of ``min_common_length`` match only by chance and score 0. Identical fingerprints score 1.
    Returns null if either input is null.
    """

    def score_signatures(left_sig: Column, right_sig: Column) -> Column:
        starts = sequence(lit(1), length(left_sig) - min_common_length + 1)
        has_common_substring = exists(
            starts,
            lambda start: right_sig.contains(
                left_sig.substr(start, lit(min_common_length))
            ),
        )
        similarity = 1 - levenshtein(left_sig, right_sig) / greatest(
            length(left_sig), length(right_sig)
        )
        return (
            when(length(left_sig) < min_common_length, 0.0)
            .when(has_common_substring, similarity)
            .otherwise(0.0)
        )

    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _parse_fingerprint(left),
        _parse_fingerprint(right),
    )
    return (
        when(left == right, 1.0)
        .when(
            left_size == right_size,
            greatest(
                score_signatures(left_fine, right_fine),
                score_signatures(left_coarse, right_coarse),
            ),
        )
        .when(left_size == 2 * right_size, score_signatures(left_fine, right_coarse))
        .when(2 * left_size == right_size, score_signatures(left_coarse, right_fine))
        .when(left != right, 0.0)
    )


def _parse_fingerprint(value: Column) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        split_part(value, lit(":"), lit(part)) for part in (1, 2, 3)
    )
    return block_size.try_cast("long"), fine, coarse


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    text_bytes = RaggedArray.of_bytes(texts)
    triggers, trigger_levels = _find_trigger_points(text_bytes)
    levels = _select_block_levels(text_bytes.lengths, triggers.owners, trigger_levels)
    level_margins = trigger_levels - np.repeat(levels, triggers.lengths)
    signatures = [
        _compute_signatures(
            text_bytes, triggers.values[level_margins >= step] + 1, levels + step
        )
        for step in (0, 1)
    ]
    return pc.binary_join_element_wise(
        pa.array(_BLOCK_SIZES[levels]).cast(pa.string()), *signatures, ":"
    )


def _find_trigger_points(text_bytes: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the byte positions that end a piece at the smallest block size, and each one's highest block size index.

    Contexts that triggered recently are skipped, because a frequently repeated word would otherwise fill the signature.
    """
    rolling_hashes = (
        mix64(byte_ngrams(text_bytes, _WINDOW_BYTES).values.view(np.uint64) + GOLDEN)
        >> 32
    ).view(np.int64) + 1
    threshold = (1 << 32) // _BLOCK_SIZES[0]
    triggers = text_bytes.positions(rolling_hashes <= threshold)
    contexts = rolling_hashes[triggers.values] + (triggers.owners << 32)
    is_new_context = np.ones(len(contexts), bool)
    for lag in range(1, _TRIGGER_LOOKBACK + 1):
        is_new_context[lag:] &= contexts[lag:] != contexts[:-lag]
    triggers = triggers.where(is_new_context)
    return triggers, np.frexp(threshold / rolling_hashes[triggers.values])[1] - 1


def _select_block_levels(
    lengths: np.ndarray, text_indices: np.ndarray, trigger_levels: np.ndarray
) -> np.ndarray:
    """Return each text's block size as an index into ``_BLOCK_SIZES``."""
    num_levels = len(_BLOCK_SIZES)
    level_counts = np.bincount(
        text_indices * num_levels + trigger_levels, minlength=len(lengths) * num_levels
    ).reshape(-1, num_levels)
    boundary_counts = level_counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    initial_levels = np.searchsorted(_BLOCK_SIZES * _USUAL_PIECES, lengths)
    max_levels = (boundary_counts >= _FEWEST_PIECES).sum(axis=1) - 1
    min_levels = (boundary_counts >= _MOST_PIECES).sum(axis=1)
    return np.maximum(np.minimum(initial_levels, max_levels), min_levels)


def _compute_signatures(
    text_bytes: RaggedArray, boundaries: np.ndarray, levels: np.ndarray
) -> pa.Array:
    offsets = np.union1d(boundaries, text_bytes.offsets)
    pieces = RaggedArray(
        span_hashes(text_bytes.values, offsets[:-1], offsets[1:]),
        np.searchsorted(offsets, text_bytes.offsets),
    )
    hashes = mix64(pieces.values + np.repeat(levels, pieces.lengths).view(np.uint64))
    return (
        pieces.holding(_BASE64_ALPHABET[hashes % len(_BASE64_ALPHABET)])
        .to_binary()
        .cast(pa.string())
    )
