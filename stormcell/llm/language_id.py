"""Bayesian language identification from four signals: text, declared language, top-level domain (TLD) and host."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    create_map,
    element_at,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    rint,
    transform,
    when,
    zip_with,
)

from stormcell.llm.features import count_features, build_count_matrix
from stormcell.llm.ragged import RaggedArray
from stormcell.llm.rows import array_literal, nest_columns, unnest_columns
from stormcell.llm.text import (
    GOLDEN,
    byte_ngrams,
    is_word_byte,
    make_struct_array,
    make_text_udf,
)
from stormcell.scaling.joins import lookup_join
from stormcell.storage import materialize

UNDETERMINED = "und"

# Country-code TLDs whose sites are mostly in one language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?\.[^.]+)$"
)
_HOST_LEVELS = ("suffix", "domain", "host")
_NGRAM_BYTES = 3
_BUCKET_BITS = 16
_MAX_LANGUAGES = 256
_UNSEEN_PROBABILITY_MASS = 0.05
# Votes are rounded to multiples of this value so that their sums don't depend on summation order.
_VOTE_PRECISION = 2.0**-12


@dataclass(frozen=True)
class TrigramModel:
    """Per-language log probabilities of hashed byte trigrams. The last language, ``und``, is uniform."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class EvidenceConfig:
    """Evidence weights and the thresholds for accepting a document.

    ``declared`` and ``suffix`` are likelihood ratios: how much more likely a hint is to name the true language than
    any single other one. ``smoothing`` is the pseudo-count, in documents, of the prior that a host or domain
    inherits from its parent level.
    """

    declared: float = 20.0
    suffix: float = 5.0
    smoothing: float = 10.0
    min_confidence: float = 0.8
    min_letter_share: float = 0.5


def fit_text_model(labelled_docs: DataFrame) -> TrigramModel:
    """Fit a trigram model on the ``text`` of all rows that have a ``lang``. The model uses 256 kB per language."""
    label = _parse_language_code(col("lang"))
    distinct_codes = (
        labelled_docs.select(label.alias("code"))
        .where(col("code") != UNDETERMINED)
        .distinct()
    )
    languages = sorted(row.code for row in distinct_codes.take(_MAX_LANGUAGES + 1))
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {_MAX_LANGUAGES} languages")
    label_index = (
        nullif(array_position(array_literal(languages, "string"), label), lit(0)) - 1
    )
    partial_counts = count_features(
        labelled_docs,
        make_valid_utf8("text"),
        label_index,
        lambda texts: _hash_trigrams(_normalize_letters(texts)),
    )
    counts = build_count_matrix(partial_counts, len(languages) + 1, 1 << _BUCKET_BITS)
    counts[-1] = 1
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (
        1 - _UNSEEN_PROBABILITY_MASS
    ) * frequencies + _UNSEEN_PROBABILITY_MASS / counts.shape[1]
    return TrigramModel((*languages, UNDETERMINED), np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    text: Column,
    declared: Column,
    host: Column,
    config: EvidenceConfig = EvidenceConfig(),
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the ``keep`` columns with ``language``, its posterior ``confidence``, ``text_language`` and ``kept``.

    The likelihoods of the full text, the ``declared`` code and the host's TLD are multiplied by a leave-one-out
    prior from the host's other documents. The prior is smoothed hierarchically: host towards domain, domain towards
    TLD and TLD towards corpus, each parent excluding its child. ``text_language`` is the text-only prediction.

    Text that is null, empty, mostly non-letters or unlike every language in the model is labelled ``und``. ``kept``
    is false for those rows and for rows below ``config.min_confidence``. A null declared code is ignored, and rows
    without a host are grouped as one host. Ties are broken alphabetically. Duplicate rows are counted separately.
    """
    languages = array_literal(model.languages, "string")
    host = lower(coalesce(host, lit("")))
    rows = nest_columns(
        docs,
        keep,
        read=_read(docs, model, text),
        declared=_parse_language_code(declared),
        host=host,
    ).withColumns(
        {
            "suffix": regexp_extract("host", r"\.([^.]+)$", 1),
            "domain": regexp_extract("host", _DOMAIN_PATTERN, 1),
        }
    )
    suffix_map_args = [
        item
        for code, suffixes in SUFFIXES_BY_LANGUAGE.items()
        for suffix in suffixes
        for item in (suffix, code)
    ]
    likelihoods = _apply_language_hint(
        col("read.scores"), col("declared"), config.declared, languages
    )
    likelihoods = _apply_language_hint(
        likelihoods,
        create_map(*map(lit, suffix_map_args))[col("suffix")],
        config.suffix,
        languages,
    )
    has_enough_letters = col("read.letter_share") >= config.min_letter_share
    rows = materialize(
        rows.withColumn("likelihood", likelihoods)
        .withColumn("vote", when(has_enough_letters, _quantize_vote(col("likelihood"))))
        .select(
            "row",
            *_HOST_LEVELS,
            "likelihood",
            "vote",
            _argmax_language(col("read.scores"), languages).alias("by_text"),
        )
    )

    with_priors = lookup_join(
        rows,
        _compute_host_priors(rows, len(model.languages), config.smoothing),
        ["host"],
        "left",
    )
    prior = _leave_one_out_prior(
        col("host_votes"), col("vote"), col("prior"), config.smoothing
    )
    with_joint = with_priors.withColumn(
        "joint",
        zip_with(
            "likelihood", prior, lambda likelihood, prior_prob: likelihood * prior_prob
        ),
    )
    has_enough_letters = col("vote").isNotNull()
    predictions = with_joint.withColumns(
        {
            "language": when(
                has_enough_letters, _argmax_language(col("joint"), languages)
            ).otherwise(UNDETERMINED),
            "confidence": when(
                has_enough_letters, array_max("joint") / _array_sum(col("joint"))
            ).otherwise(0.0),
            "text_language": when(has_enough_letters, col("by_text")).otherwise(
                UNDETERMINED
            ),
        }
    )
    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= config.min_confidence
    )
    return unnest_columns(
        predictions.withColumn("kept", is_accepted),
        "language",
        "confidence",
        "text_language",
        "kept",
    )


def _compute_host_priors(
    rows: DataFrame, num_languages: int, smoothing: float
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and a ``prior`` estimated from other hosts' documents."""

    def sum_votes(votes_col: str, level: str) -> Column:
        return array(
            *(F.sum(col(votes_col)[index]) for index in range(num_languages))
        ).alias(f"{level}_votes")

    hosts = materialize(
        rows.where(col("vote").isNotNull())
        .groupBy(*_HOST_LEVELS)
        .agg(sum_votes("vote", "host"))
    )
    parent_votes = array_literal(
        hosts.agg(sum_votes("host_votes", "corpus")).first()[0], "double"
    )
    prior = array_repeat(lit(1 / num_languages), num_languages)
    priors = None
    for depth, level in enumerate(_HOST_LEVELS):
        groups = hosts.groupBy(*_HOST_LEVELS[: depth + 1]).agg(
            sum_votes("host_votes", level)
        )
        groups = lookup_join(groups, priors, _HOST_LEVELS[:depth]) if depth else groups
        level_votes = col(f"{level}_votes")
        priors = groups.select(
            *_HOST_LEVELS[: depth + 1],
            level_votes,
            _leave_one_out_prior(parent_votes, level_votes, prior, smoothing).alias(
                "prior"
            ),
        )
        parent_votes, prior = level_votes, col("prior")
    return priors.select("host", "host_votes", "prior")


def _leave_one_out_prior(
    group_votes: Column, member_votes: Column, prior: Column, smoothing: float
) -> Column:
    """Subtract a member's votes from its group's, add ``smoothing`` pseudo-counts from ``prior``, and normalize."""
    other_votes = zip_with(
        group_votes, member_votes, lambda group, member: group - member
    )
    return _normalize(
        zip_with(
            other_votes, prior, lambda count, prior_prob: count + smoothing * prior_prob
        )
    )


def _apply_language_hint(
    likelihoods: Column, hint: Column, ratio: float, languages: Column
) -> Column:
    """Multiply the hinted language's likelihood by ``ratio``. A language not in the model counts as ``und``."""
    hinted_code = when(array_contains(languages, hint), hint).when(
        hint.isNotNull(), UNDETERMINED
    )
    return zip_with(
        likelihoods,
        languages,
        lambda value, code: when(code == hinted_code, value * ratio).otherwise(value),
    )


def _quantize_vote(likelihoods: Column) -> Column:
    return transform(
        _normalize(likelihoods),
        lambda prob: rint(prob / _VOTE_PRECISION) * _VOTE_PRECISION,
    )


def _normalize(values: Column) -> Column:
    return aggregate(
        values,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(values, lambda x: x / total),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _argmax_language(scores: Column, languages: Column) -> Column:
    return element_at(languages, array_position(scores, array_max(scores)).cast("int"))


def _parse_language_code(tag: Column) -> Column:
    return nullif(lower(regexp_extract(tag, r"^\s*([A-Za-z]+)", 1)), lit(""))


def _read(docs: DataFrame, model: TrigramModel, text: Column) -> Column:
    """Return ``scores`` (likelihoods over their maximum) and ``letter_share`` (letter bytes over word bytes)."""
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        raw = RaggedArray.of_bytes(texts)
        letters = _normalize_letters(texts)
        trigrams = _hash_trigrams(letters)
        # Each byte appears in three trigrams, which would otherwise count as three independent observations.
        log_likelihoods = (
            np.column_stack(
                [
                    trigrams.holding(row[trigrams.values]).sums()
                    for row in broadcast_log_probs.value
                ]
            )
            / _NGRAM_BYTES
        )
        scores = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        word_byte_counts = np.maximum(raw.holding(is_word_byte(raw.values)).sums(), 1)
        return make_struct_array(
            scores=RaggedArray(
                scores.ravel(), np.arange(len(texts) + 1) * scores.shape[1]
            ).to_lists(),
            letter_share=letters.holding(letters.values > 0).sums() / word_byte_counts,
        )

    return make_text_udf(
        score_batch, "scores array<double>, letter_share double", 1 << 18
    )(make_valid_utf8(text))


def _normalize_letters(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each lowercased text, with non-letter ASCII characters replaced by 0."""
    raw = RaggedArray.of_bytes(pc.utf8_lower(texts))
    return raw.holding(
        raw.values * ((raw.values >= 0x80) | (raw.values - ord("a") < 26))
    )


def _hash_trigrams(letters: RaggedArray) -> RaggedArray:
    """Return the hash bucket of each trigram whose middle byte is a letter."""
    trigrams = byte_ngrams(letters.ended_with(0), _NGRAM_BYTES)
    trigrams = trigrams.where(trigrams.values & 0xFF00 != 0)
    return trigrams.holding(
        (trigrams.values.view(np.uint64) * GOLDEN >> 64 - _BUCKET_BITS).view(np.int64)
    )
