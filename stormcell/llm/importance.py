"""Data selection via importance resampling (DSIR, Xie et al. 2023): sample raw documents resembling a target corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log, shiftrightunsigned, xxhash64

from stormcell.llm.features import count_features, build_count_matrix
from stormcell.llm.ragged import RaggedArray
from stormcell.llm.ranges import with_prefix_sum
from stormcell.llm.rows import nest_columns, unnest_columns, materialize_with_row_id
from stormcell.llm.text import GOLDEN, mix64, make_text_udf, word_hashes

_RANDOM_BITS = 52


def with_log_weights(
    raw: DataFrame, target: DataFrame, num_buckets: int = 10_000, raw_share: float = 0.2
) -> DataFrame:
    """Add ``log_weight``: the log-likelihood ratio of each ``text`` under the target model versus the raw model.

    Both models are bags of word unigrams and bigrams, hashed into ``num_buckets`` and fitted on all rows, including
    duplicates. Using more than the paper's 10,000 buckets only helps if the target has dozens of words per bucket.
    The target model is interpolated with the raw model, weighted by ``raw_share``, to bound the penalty for n-grams
    unseen in the target. The log weight is 0 for texts without words, and for all texts if the target has no words.
    """

    def extract_features(texts: pa.Array) -> RaggedArray:
        return _hash_ngrams(texts, num_buckets)

    raw_counts, target_counts = (
        build_count_matrix(
            count_features(docs, col("text"), lit(0), extract_features), 1, num_buckets
        )[0]
        for docs in (raw, target)
    )
    raw_model = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_model = (
        target_counts / target_counts.sum() if target_counts.any() else raw_model
    )
    log_ratios = raw.sparkSession.sparkContext.broadcast(
        np.log1p((1 - raw_share) * (target_model / raw_model - 1))
    )

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        ngrams = extract_features(texts)
        return pa.array(ngrams.holding(log_ratios.value[ngrams.values]).sums())

    return raw.withColumn(
        "log_weight", make_text_udf(compute_log_weights, "double")("text")
    )


def gumbel_top_k(df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Sample ``k`` rows without replacement, with each draw's probability proportional to ``exp(log_weight)``.

    Returns all rows with ``rank`` (the 1-based sampling order) and ``kept`` (``rank <= k``). The Gumbel noise is
    derived from a hash of ``seed`` and ``doc_id``, so results are deterministic. Ties go to the smaller id, duplicate
    rows get consecutive ranks, and null weights rank last.
    """
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _RANDOM_BITS)
    gumbel_noise = -log(-log((random_bits + 0.5) / 2**_RANDOM_BITS))
    sort_key = coalesce(-(col("log_weight") + gumbel_noise), lit(float("inf")))
    rows = materialize_with_row_id(nest_columns(df, turn=sort_key, id="doc_id"))
    ranked = with_prefix_sum(rows, "ahead", lit(1), ["turn", "id", "serial"])
    return unnest_columns(
        ranked.withColumns({"rank": col("ahead") + 1, "kept": col("ahead") < k}),
        "rank",
        "kept",
    )


def _hash_ngrams(texts: pa.Array, num_buckets: int) -> RaggedArray:
    """Return two hash buckets per word: one for its unigram and one for the bigram ending at that word."""
    words = word_hashes(texts)
    previous = np.roll(words.values, 1)
    previous[words.starts[words.lengths > 0]] = 0
    ngrams = np.column_stack(
        [words.values, mix64(previous * GOLDEN + words.values)]
    ).ravel()
    return RaggedArray(
        ((ngrams >> 32) * num_buckets >> 32).view(np.int64), 2 * words.offsets
    )
