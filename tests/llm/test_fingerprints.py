"""Tests for piecewise fingerprints and fingerprint similarity."""

from statistics import mean

import pytest
from pyspark.sql.functions import col

from stormcell.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.building import make_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def compute_similarities(spark, pairs, to_fingerprint=fingerprint):
    pairs_df = (
        make_df(spark, "one string, other string", pairs)
        .select(to_fingerprint("one"), to_fingerprint("other"))
        .toDF("a", "b")
    )
    scores = pairs_df.select(
        fingerprint_similarity(col("a"), col("b")),
        fingerprint_similarity(col("b"), col("a")),
    ).collect()
    assert all(forward == reverse for forward, reverse in scores)
    return [forward for forward, _ in scores]


def test_fingerprint_is_compact_and_independent_of_other_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "so " * 5_000,
        "ab" * 9,
        generate_text(0, 30) * 400,
        *(generate_text(n, 4**n) for n in range(10)),
    ]
    multi_partition, single_partition = (
        collect_rows(
            create_documents_df(spark, rows, partitions).select(
                "doc_id", fingerprint("text")
            )
        )
        for rows, partitions in [
            (enumerate(texts), 8),
            (list(enumerate(texts))[::-1], 1),
        ]
    )
    fingerprints = [value for _, value in multi_partition]
    assert (
        multi_partition == single_partition
        and fingerprints[:2] == ["3::", "3::"]
        and len(set(fingerprints)) == len(texts) - 1
    )
    assert max(map(len, fingerprints)) < 300


def test_similarity_decreases_as_more_text_changes(spark):
    texts = [generate_text(i, 100 + 37 * i) for i in range(60)]
    edits = {
        "none": lambda text: text,
        "word": lambda text: f"put in front {replace_random_words(text, 1, 0)}",
        "half": lambda text: text[: len(text) // 2]
        + generate_text(text, len(text) // 28),
        "all": lambda text: generate_text(text, len(text.split())),
    }
    scores = {
        name: compute_similarities(spark, [(text, edit(text)) for text in texts])
        for name, edit in edits.items()
    }
    assert set(scores["none"]) == {1} and set(scores["all"]) == {0}
    assert (
        0.75 < min(scores["word"])
        and min(scores["half"]) > 0
        and 0.4 < mean(scores["half"]) < 0.6
    )


def test_detects_change_at_end_of_long_text(spark):
    text = generate_text("long", 300_000)
    assert 0.9 < compute_similarities(spark, [(text, f"{text}!")])[0] < 1


def test_compares_only_signatures_with_matching_block_size(spark):
    cases = {
        ("6:ABCDEFGHIJ:abcde", "6:ABCDEFGHXY:vwxyz"): 0.8,
        ("6:ABCDEFGHIJ:abcdefgh", "12:abcdef:QRS"): 0.75,
        ("6:ABCDEFGHIJ:abcde", "12:ABCDEFGHIJ:abcde"): 0,
        ("6:ABCDEFGHIJ:abcde", "24:ABCDEFGHIJ:abcde"): 0,
        ("6:ABCD1FGHI2:a", "6:ABCDEFGHIJ:a"): 0,
        ("3::", "3::"): 1,
        ("3::", "3:A:b"): 0,
        ("3::", None): None,
    }
    assert compute_similarities(spark, cases, col) == pytest.approx(
        list(cases.values())
    )
