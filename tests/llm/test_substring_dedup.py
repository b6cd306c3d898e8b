"""Tests for deduplication of lines, paragraphs and passages."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from stormcell.llm.substring_dedup import (
    DedupConfig,
    remove_repeats,
    deduplicate_corpus,
)
from stormcell.session import session_settings
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    remove_repeats_brute_force,
)


def collect_deduplicated_texts(docs_df, *args):
    return [
        text
        for _, text in collect_rows(remove_repeats(docs_df, *args), "doc_id", "text")
    ]


def test_line_dedup_matches_brute_force_and_spans_index_original_text(spark):
    rng = random.Random(1)
    lines = [generate_text(i, i % 9) + " İ⚡" * (i % 2) for i in range(60)]
    formatters = [
        str,
        lambda line: f" {line.replace(' ', ' \t')}\r",
        lambda line: line.upper(),
    ]
    texts = [
        "\n".join(rng.choice(formatters)(rng.choice(lines)) for _ in range(6))
        for _ in range(80)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = (
            remove_repeats(
                create_documents_df(spark, texts), DedupConfig(passage_words=None)
            )
            .orderBy("doc_id")
            .collect()
        )

    seen = set()
    for text, row in zip(texts, result, strict=True):
        expected = []
        for line in text.split("\n"):
            if tuple(line.lower().split()) not in seen:
                expected += line.split()
            seen.add(tuple(line.lower().split()))
        assert row.text.split() == expected
        removed_offsets = [
            offset for start, end in row.removed for offset in range(start, end)
        ]
        assert (
            removed_offsets == sorted(set(removed_offsets))
            and len(removed_offsets) == row.removed_chars
        )
        assert row.text == "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )


@pytest.mark.parametrize(
    ("units", "gap"), [(DedupConfig(), "\n"), (DedupConfig(paragraphs=True), "\n\n")]
)
def test_keeps_first_occurrence_of_short_and_unspaced_lines(spark, units, gap):
    # The footers are synthetic test data.
    footers = ["All rights reserved.", "版权所有，未经许可不得转载。", "Share"]
    bodies = [generate_text(i, 9) + gap for i in range(9)]
    texts = [body + footers[i % 3] for i, body in enumerate(bodies)]
    deduplicated = collect_deduplicated_texts(
        create_documents_df(spark, [*texts, f"read more{gap}" * 5]), units
    )
    assert deduplicated == [*texts[:3], *bodies[3:], f"read more{gap}"]


@pytest.mark.parametrize("units", [DedupConfig(), DedupConfig(edge_words=0)])
def test_line_of_any_length_is_not_its_own_duplicate(spark, units):
    texts = [
        "\n".join(generate_text((word_count, i), word_count) for i in range(30))
        for word_count in range(30, 70)
    ]
    assert collect_deduplicated_texts(create_documents_df(spark, texts), units) == texts


def test_keeps_inline_passage_only_in_first_document(spark):
    passages = [[f"p{i}w{j}" for j in range(50 + 3 * i)] for i in range(15)]
    doc_parts = [
        (
            generate_text(("before", n), 30 + n),
            " ".join(passages[n % 15]),
            generate_text(("after", n), 40),
        )
        for n in range(60)
    ]
    texts = collect_deduplicated_texts(
        create_documents_df(spark, map(" ".join, doc_parts))
    )
    assert texts[:15] == [" ".join(parts) for parts in doc_parts[:15]]
    assert texts[15:] == [f"{prefix} {suffix}" for prefix, _, suffix in doc_parts[15:]]


def test_keeps_first_occurrence_of_passage_repeated_within_document(spark):
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 49)
    line = generate_text("line", 60)
    texts = [f"a {passage} b {passage} {passage} c", f"d {line} e\n{line}", "so " * 100]
    unchanged_texts = [f"f {short_passage} g {short_passage} h", "no " * 99]
    deduplicated = collect_deduplicated_texts(
        create_documents_df(spark, [*texts, *unchanged_texts], partitions=1)
    )
    assert deduplicated == [
        f"a {passage} b c",
        f"d {line} e\n",
        "so " * 50,
        *unchanged_texts,
    ]


@pytest.mark.parametrize(("edge_words", "batch_rows"), [(5, 1), (5, 9), (2, 1000)])
def test_overlapping_passage_dedup_matches_brute_force_for_any_batch_size(
    spark, no_broadcasts, edge_words, batch_rows
):
    rng = random.Random(2)
    sources = [generate_text(i, 60).split() for i in range(8)] + [["so", "É"] * 30]

    def sample_excerpt():
        start = rng.randrange(50)
        return " ".join(
            rng.choice(sources)[start : start + rng.randint(3, 30)]
        ) + rng.choice("  \n")

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 4))) for _ in range(90)
    ]
    texts += [*texts[:5], *(f"{text[20:]} {text[:20]}".upper() for text in texts[:25])]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        deduplicated = collect_deduplicated_texts(
            create_documents_df(spark, texts),
            DedupConfig(passage_words=12, edge_words=edge_words),
        )
    assert deduplicated == remove_repeats_brute_force(texts, passage_words=12)


def test_zero_edge_words_removes_exactly_the_duplicate_windows(spark):
    passage = generate_text("shared", 12)
    texts = [
        f"a b {passage} c",
        f"d {passage} e f",
        f"g {passage.rpartition(' ')[0]} h",
    ]
    deduplicated = collect_deduplicated_texts(
        create_documents_df(spark, texts), DedupConfig(passage_words=12, edge_words=0)
    )
    assert deduplicated == [texts[0], "d e f", texts[2]]


def test_deduplicates_paragraphs_with_custom_rank(spark):
    texts = [
        "one two\nthree four\n\nown words",
        "one two three\nfour\n \nmore words",
        "one two\nthree five",
    ]
    deduplicated = collect_deduplicated_texts(
        create_documents_df(spark, texts), DedupConfig(paragraphs=True), -col("doc_id")
    )
    assert deduplicated == ["own words", *texts[1:]]


def test_handles_edge_case_rows(spark):
    line = generate_text("line", 8)
    long_text = generate_text("long", 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS[:4], 10),
        (20, long_text),
        (21, "so " * 300),
    ]
    rows += [(22, line), (22, line), (23, "a"), (23, "b")]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*rows, (None, line), (30, f"{long_text}\nend")])
    )
    result = remove_repeats(docs_df).collect()
    assert_clashing_columns_preserved(result)
    retained_rows = [row for row in rows if row[0] not in (13, 21)] + [
        (21, "so " * 50),
        (30, "end"),
    ]
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [*retained_rows, (13, ""), (None, "")]
    )

    deduplicated_df = deduplicate_corpus(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and deduplicated_df.count() == len(retained_rows)
    )


def test_tied_ranks_keep_one_occurrence_and_empty_input_returns_no_rows(spark):
    line = generate_text("line", 8)
    assert (
        sum(
            line in text
            for text in collect_deduplicated_texts(
                create_documents_df(spark, [(1, f"a\n{line}"), (1, f"b\n{line}")])
            )
        )
        == 1
    )
    assert collect_deduplicated_texts(create_documents_df(spark, [])) == []


def test_rejects_edge_words_too_large_for_passage_length():
    with pytest.raises(ValueError, match="edge_words"):
        DedupConfig(passage_words=20, edge_words=10)
