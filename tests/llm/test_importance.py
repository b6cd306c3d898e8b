"""Tests for importance weights and Gumbel top-k sampling."""

import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, log, when

from stormcell.llm.importance import gumbel_top_k, with_log_weights
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    words_of,
)


def test_log_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    def extract_ngrams(*texts):
        return [
            ngram
            for words in map(words_of, texts)
            for ngram in [*words, *pairwise([None, *words])]
        ]

    texts = ["a b c", "A b\nd d", "e a b", "f", None, ""]
    num_buckets = 1 << 16
    raw_counts = Counter(extract_ngrams(*texts))
    target_counts = Counter(extract_ngrams(*texts[:2]))

    def compute_log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (0.75 * target_counts[ngram] / target_counts.total() + 0.25 * raw_prob)
            / raw_prob
        )

    weighted_df = with_log_weights(
        create_documents_df(spark, texts),
        create_documents_df(spark, texts[:2]),
        num_buckets,
        raw_share=0.25,
    )
    weights = [
        weight for _, weight in collect_rows(weighted_df, "doc_id", "log_weight")
    ]
    assert weights == pytest.approx(
        [sum(map(compute_log_ratio, extract_ngrams(text))) for text in texts]
    )


def test_samples_unseen_documents_similar_to_target_and_rejects_noise(spark):
    texts = [
        generate_text(n, 80 + n, "ka lo mi ne").replace(
            " ", "!! " if n % 5 == 0 else " "
        )
        for n in range(200)
    ]
    target_df = create_documents_df(
        spark, [generate_text(("target", n), 200, "ka lo mi ne") for n in range(200)]
    )
    sampled_df = gumbel_top_k(
        with_log_weights(create_documents_df(spark, texts), target_df), k=160
    )
    assert collect_rows(sampled_df.where(~col("kept")), "doc_id") == [
        (n,) for n in range(0, 200, 5)
    ]


def test_sampling_depends_on_weights_and_seed_but_not_partitioning(spark):
    weighted_df = (
        spark.range(40_000)
        .select("id", log(1 + 2 * (col("id") % 2)))
        .toDF("doc_id", "log_weight")
    )
    baseline, repartitioned, reseeded = (
        collect_rows(
            gumbel_top_k(weighted_df.repartition(partitions), 1000, seed).where("kept"),
            "doc_id",
            "rank",
        )
        for partitions, seed in [(1, 0), (5, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded
    assert sorted(rank for _, rank in baseline) == list(range(1, 1001))
    assert 700 < sum(doc_id % 2 for doc_id, _ in baseline) < 795


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, generate_text("long", 200_000)),
        (9, "twice"),
        (9, "twice"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    empty_df = create_documents_df(spark, [])
    weighted_df = with_log_weights(docs, empty_df)
    null_weight_df = weighted_df.withColumn(
        "log_weight", when(~col("doc_id").eqNullSafe(3), col("log_weight"))
    )
    result = gumbel_top_k(null_weight_df, k=99).orderBy("rank").collect()
    assert_clashing_columns_preserved(result)
    assert [(row.rank, row.kept) for row in result] == [
        (rank + 1, True) for rank in range(len(rows))
    ]
    assert [row.log_weight for row in result] == [0.0] * (len(rows) - 1) + [None]
    assert gumbel_top_k(with_log_weights(empty_df, docs), k=5).collect() == []
