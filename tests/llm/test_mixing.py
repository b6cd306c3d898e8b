"""Tests for per-source target sizes and systematic sampling."""

import random
from collections import Counter
from itertools import groupby

import pytest

from stormcell.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.building import make_df, collect_rows
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    with_clashing_columns,
    words_of,
)


def create_weights_df(spark, **weights):
    return make_df(spark, "source string, weight double", weights.items())


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a10", "a2", "￿", "😀", None]
    weights_df = assign_round_robin_weights(
        create_documents_df(spark, [(0, "x", "xx", source) for source in sources * 2]),
        [5, 2, 1],
    )
    assert dict(collect_rows(weights_df)) == dict(zip(sources, [5, 2, 1, 5, 2, 1, 5]))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 500, "d": 380, "unweighted": 10, "wordless": 0}
    docs = create_documents_df(
        spark, [(0, "w " * size, "xx", source) for source, size in sizes.items()]
    )
    plan_df = plan_mix(docs, create_weights_df(spark, a=5, b=2, c=2, d=1, wordless=1))
    expected = {
        "a": 30,
        "b": 300,
        "c": 670 * 2 / 3,
        "d": 670 / 3,
        "unweighted": 0,
        "wordless": 0,
    }
    assert dict(collect_rows(plan_df, "source", "target")) == pytest.approx(expected)


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), "xx", rng.choice("aaaabbc"))
        for n in range(3_000)
    ]
    weights_df = create_weights_df(spark, a=1, b=2, c=1.5)
    plan_df, repartitioned_df = (
        plan_mix(create_documents_df(spark, rows, partitions), weights_df)
        for partitions in (1, 7)
    )
    assert collect_rows(plan_df, "doc_id", "copies") == collect_rows(
        repartitioned_df, "doc_id", "copies"
    )
    assert not any(
        keyword in get_physical_plan(plan_df)
        for keyword in ("Python", "Pandas", "Arrow", "SinglePartition")
    )
    for _, group in groupby(
        plan_df.orderBy("source").collect(), lambda row: row.source
    ):
        group = list(group)
        sampling_rate = group[0].target / group[0].source_size
        assert {row.copies for row in group} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
        assert abs(sum(row.copies for row in group) - sampling_rate * len(group)) < 1
        assert abs(sum(row.taken for row in group) - group[0].target) <= max(
            row.size for row in group
        )


def test_random_offset_samples_single_document_sources_at_expected_rate(spark):
    docs = create_documents_df(
        spark, [(doc_id, "w", "xx", f"source {doc_id}") for doc_id in range(2_000)]
    )
    baseline, reseeded = (
        collect_rows(
            mix_sources(docs, assign_round_robin_weights(docs, [1]), 0.25, seed=seed),
            "doc_id",
        )
        for seed in (0, 1)
    )
    assert baseline != reseeded and 440 < len(baseline) < 560


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 200_000, "twice", "twice"]
    rows = [
        (None if text == "x" else len(text or ""), text, None, None) for text in texts
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows)).withColumnRenamed(
        "n_chars", "copies"
    )
    plan_rows = plan_mix(docs, assign_round_robin_weights(docs, [5]), share=9).collect()
    assert all(
        row.taken == 3 * row.size == 3 * len(words_of(row.text)) for row in plan_rows
    )
    mixed_rows = mix_sources(
        docs, assign_round_robin_weights(docs, [5]), share=2
    ).collect()
    assert_clashing_columns_preserved(mixed_rows)
    assert Counter(mixed_rows) == Counter(docs.collect() * 2)

    empty_df = create_documents_df(spark, [])
    assert plan_mix(empty_df, assign_round_robin_weights(empty_df, [5])).collect() == []
