"""Tests for SetSketch, and for near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from stormcell.llm import set_sketch
from stormcell.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from stormcell.llm.ragged import RaggedArray
from stormcell.llm.similarity import ShingleSimilarity
from stormcell.llm.text import mix64
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    words_of,
)


def build_sketches(*ranges):
    elements = [mix64(np.arange(*bounds, dtype=np.uint64) + 1) for bounds in ranges]
    return set_sketch.sketch(
        RaggedArray.of_lengths(np.concatenate(elements), list(map(len, elements))), 256
    )


def cluster_duplicates_brute_force(texts, threshold_percent):
    def extract_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    shingles = [extract_shingles(words_of(text)) for text in texts]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(
            shingles[i] & shingles[j]
        ) >= threshold_percent * len(shingles[i] | shingles[j]):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_merged_sketches_equal_sketch_of_union():
    left, empty, right, union = build_sketches((0, 700), (0, 0), (400, 1000), (0, 1000))
    assert (set_sketch.merge(left, right) == union).all() and (
        set_sketch.merge(left, empty) == left
    ).all()


@pytest.mark.parametrize(
    ("size", "shift", "other_size"),
    [(1000, 80, 1000), (1000, 500, 1000), (1000, 100, 300)],
)
def test_jaccard_estimate_is_unbiased_and_no_worse_than_counting_equal_registers(
    size, shift, other_size
):
    starts = range(0, 2_000_000, 10_000)
    left_sketches = build_sketches(*((start, start + size) for start in starts))
    right_sketches = build_sketches(
        *((start + shift, start + shift + other_size) for start in starts)
    )
    true_jaccard = (min(size, shift + other_size) - shift) / max(
        size, shift + other_size
    )
    errors = (
        set_sketch.estimate_jaccard(left_sketches, right_sketches, size, other_size)
        - true_jaccard
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 1.15 * np.sqrt(
        true_jaccard * (1 - true_jaccard) / 256
    )


def test_band_length_is_largest_within_false_negative_bound():
    for threshold_percent in (50, 80, 85, 95):
        band_length = ShingleSimilarity(threshold_percent).band_length
        false_negative_rates = [
            (1 - (threshold_percent / 100) ** length) ** (256 // length)
            for length in (band_length, band_length + 1)
        ]
        assert false_negative_rates[0] <= 1e-5 < false_negative_rates[1]


@pytest.mark.usefixtures("no_broadcasts")
def test_clusters_match_brute_force_near_similarity_threshold(spark):
    base_text = generate_text("base", 150)
    passage = generate_text("passage", 70)
    words = generate_text("exact", 104).split()
    variants = [replace_random_words(base_text, 1 + i % 4, i) for i in range(150)]
    sliding_windows = [
        " ".join(generate_text("chain", 400).split()[start : start + 200])
        for start in range(0, 200, 12)
    ]
    shared_passage_texts = [
        f"{generate_text(i, 10 + i % 9)} {passage}" for i in range(60)
    ]
    boundary_texts = [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    texts = [
        *variants,
        *sliding_windows,
        *shared_passage_texts,
        *boundary_texts,
        *variants[:9],
        "A b",
        "a\tB ",
        "a b c",
    ]
    texts += EDGE_CASE_TEXTS * 2

    clusters_df = near_duplicate_classes(
        create_documents_df(spark, texts),
        ShingleSimilarity(percent=85),
        tile_shingles=8_000,
    )
    expected = cluster_duplicates_brute_force(texts, 85)
    assert (
        collect_rows(clusters_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )
    assert 10 < sum(is_kept for *_, is_kept in expected[:150]) < 140


def test_keeps_one_row_per_cluster(spark):
    text = generate_text("text", 100)
    other_text = generate_text("other", 100)
    long_text = generate_text("long", 200_000)
    expected = [
        (1, text),
        (1, other_text),
        (2, long_text),
        (4, None),
        (5, None),
        (6, ""),
        (None, "only without an id"),
    ]
    duplicates = [
        (1, text),
        (None, text),
        (7, replace_random_words(text, 2, 0)),
        (8, other_text.upper().replace("É", "é")),
    ]
    duplicates += [
        (3, replace_random_words(long_text, 500, 0)),
        (4, None),
        (None, "only without an id"),
    ]
    docs = with_clashing_columns(create_documents_df(spark, [*duplicates, *expected]))
    result = drop_near_duplicates(docs).collect()
    assert_clashing_columns_preserved(result)
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).collect() == []
