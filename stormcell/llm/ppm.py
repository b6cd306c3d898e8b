"""Language model scoring with prediction by partial matching (PPM; Cleary and Witten 1984, Howard's escape rule).

The byte-context trie is stored as a table. Each edge is an integer whose base-256 digits are a context followed by
a symbol, so dropping the most significant digit backs off to the next shorter context. A context has at most 256
edges and 256 longer contexts, so no group in this module exceeds 65,536 rows, regardless of corpus size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    log10,
    map_from_entries,
    rint,
    shiftright,
    struct,
    when,
)

from stormcell.llm.features import FeatureExtractor, FeatureLookup, count_features
from stormcell.llm.ragged import RaggedArray
from stormcell.llm.rows import nest_columns, unnest_columns, materialize_with_row_id
from stormcell.llm.text import (
    byte_ngrams,
    to_lowercase_bytes,
    is_word_byte,
    word_hashes,
    word_spans,
)
from stormcell.storage import materialize, materialize_result

_ALPHABET_SIZE = 256
_END_BYTE = ord("\n")
_END_TOKEN = 0
# Log probabilities are summed as integer multiples of this value so that summation order doesn't matter.
_LOG_PROB_PRECISION = 2.0**-32


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 6,
    smoothing: float = 0.1,
    keep: Sequence[str] = ("doc_id",),
    head_size: int = 1 << 20,
) -> DataFrame:
    """Score each full ``text`` with PPM and unigram models trained on the rows where ``training`` is true.

    Each text is split into ASCII-lowercased words followed by an end token. Returns the ``keep`` columns plus:

    - ``score``: the log10 probability of the words, joined by spaces and followed by an end byte, under a PPM
      model with up to ``order`` bytes of context. ``-score / log10(2)`` is the code length in bits.
    - ``bits_per_byte``: the code length per encoded byte, which is comparable across texts of different lengths.
    - ``base_score``: the log10 probability of the tokens under a unigram model with additive ``smoothing``.
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total tokens in the training set).

    Null or empty text is scored as just the end marker. A null ``training`` value is treated as false, and with no
    training rows all bytes are equally likely. Duplicate rows are counted and scored separately. ``head_size``
    bounds the broadcast part of each model and doesn't affect the result.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")

    def extract_edges(texts: pa.Array) -> RaggedArray:
        return byte_ngrams(_encode_bytes(texts), order + 1)

    def build_trie() -> DataFrame:
        return _compute_log_probabilities(
            _with_probabilities(
                _aggregate_feature_counts(docs, training, extract_edges), order
            ),
            col("probability"),
        )

    byte_model = FeatureLookup(
        materialize_result(docs.sparkSession, build_trie), extract_edges, head_size
    )
    vocabulary = _aggregate_feature_counts(docs, training, _tokenize)
    num_train_tokens, vocab_size = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count_if(col("count") > 0)
    ).first()
    unigram_prob = (col("count") + smoothing) / (
        num_train_tokens + smoothing * (vocab_size + 1)
    )
    word_model = FeatureLookup(
        _compute_log_probabilities(vocabulary, unigram_prob), _tokenize, head_size
    )

    text = col("text")
    partial_sums = materialize_with_row_id(
        nest_columns(
            docs,
            keep,
            coded=byte_model.head_sums(text),
            words=word_model.head_sums(text),
        )
    )
    scored = (
        partial_sums.select("serial", "row")
        .join(byte_model.completed(partial_sums, "coded"), "serial")
        .join(word_model.completed(partial_sums, "words"), "serial")
    )
    output_columns = {
        "n_tokens": col("words.size"),
        "n_known": col("words.known"),
        "train_tokens": lit(num_train_tokens).cast("long"),
        "base_score": col("words.value") * _LOG_PROB_PRECISION,
        "score": col("coded.value") * _LOG_PROB_PRECISION,
        "bits_per_byte": col("coded.value")
        * _LOG_PROB_PRECISION
        / log10(lit(0.5))
        / col("coded.size"),
    }
    return unnest_columns(scored.withColumns(output_columns), *output_columns)


def _with_probabilities(edges: DataFrame, order: int) -> DataFrame:
    """Add the ``probability`` of each edge's symbol given its context of ``order`` bytes.

    Each symbol seen in a context is discounted by half a count, which goes to the escape. Seen symbols are excluded
    after an escape, so the unseen ones share the escape mass in proportion to their backoff probabilities. A symbol's
    count in a shorter context is the number of distinct longer contexts it was seen in (update exclusion).

    Edges are joined to the next lower order on ``parent``, the shorter context. That join also co-locates each
    context's edges, so the window aggregations need no extra shuffle.
    """
    is_seen = col("count") > 0
    suffix = col("feature").bitwiseAND(_ALPHABET_SIZE**order - 1)
    edges = edges.withColumn("parent", shiftright(suffix, 8))
    if order == 0:
        edges = edges.withColumn("fallback", lit(1 / _ALPHABET_SIZE))
    else:
        suffix_counts = materialize(
            edges.groupBy(suffix.alias("feature")).agg(count_if(is_seen).alias("count"))
        )
        parent_distributions = _build_context_distributions(
            _with_probabilities(suffix_counts, order - 1)
        ).toDF("parent", "by_symbol")
        edges = (
            edges.join(parent_distributions, "parent")
            .withColumn("fallback", col("by_symbol")[_extract_symbol()])
            .drop("by_symbol")
        )

    edges = edges.withColumn("context", shiftright("feature", 8))
    context_window = Window.partitionBy("parent", "context").orderBy("feature")
    context_window = context_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context_total = F.sum("count").over(context_window)
    escape_prob = count_if(is_seen).over(context_window) / 2 / context_total
    excluded_mass = F.sum(when(is_seen, col("fallback"))).over(context_window)
    probability = (
        when(context_total == 0, col("fallback"))
        .when(is_seen, (col("count") - 0.5) / context_total)
        .otherwise(escape_prob * col("fallback") / (1 - excluded_mass))
    )
    return edges.withColumn("probability", probability)


def _build_context_distributions(edges: DataFrame) -> DataFrame:
    """Return each ``context`` with a map from symbol to probability."""
    probs_by_symbol = map_from_entries(
        collect_list(struct(_extract_symbol(), "probability"))
    )
    return edges.groupBy("parent", "context").agg(probs_by_symbol).drop("parent")


def _extract_symbol() -> Column:
    return col("feature").bitwiseAND(_ALPHABET_SIZE - 1).cast("short")


def _aggregate_feature_counts(
    docs: DataFrame, training: Column, extractor: FeatureExtractor
) -> DataFrame:
    """Count each feature across all texts (``occurrences``) and across training texts (``count``)."""
    partial_counts = count_features(
        docs, col("text"), coalesce(training, lit(False)), extractor
    )
    train_count = F.sum(col("count") * col("label")).alias("count")
    return materialize(
        partial_counts.groupBy("feature").agg(
            F.sum("count").alias("occurrences"), train_count
        )
    )


def _compute_log_probabilities(counts: DataFrame, probability: Column) -> DataFrame:
    quantized_log_prob = rint(log10(probability) / _LOG_PROB_PRECISION).cast("long")
    return counts.select(
        "feature",
        "occurrences",
        quantized_log_prob.alias("value"),
        (col("count") > 0).alias("known"),
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    hashes = word_hashes(texts)
    return hashes.holding(hashes.values.view(np.int64)).ended_with(_END_TOKEN)


def _encode_bytes(texts: pa.Array) -> RaggedArray:
    raw = to_lowercase_bytes(texts)
    starts, ends = word_spans(raw)
    keep_mask = is_word_byte(raw.values)
    separator_indices = np.delete(ends, starts.offsets[1:][starts.lengths > 0] - 1)
    keep_mask[separator_indices], raw.values[separator_indices] = True, ord(" ")
    return raw.where(keep_mask).ended_with(_END_BYTE)
