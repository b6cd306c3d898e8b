"""Tests for PPM scoring against a byte-by-byte reference implementation."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from stormcell.llm.ppm import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    words_of,
)


class ReferencePPMModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for contexts, symbol in self.steps(text):
                for context in contexts:
                    self.counts[context][symbol] += 1
                    if self.counts[context][symbol] > 1:
                        break

    def steps(self, text):
        data = bytes(self.order) + " ".join(words_of(text)).encode() + b"\n"
        for i in range(self.order, len(data)):
            yield [data[i - length : i] for length in range(self.order, -1, -1)], data[
                i
            ]

    def probability(self, contexts, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, map(self.counts.get, contexts)):
            total = (
                sum(
                    count - 0.5
                    for candidate, count in counts.items()
                    if candidate not in excluded
                )
                + len(counts) / 2
            )
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / total
            escape_prob *= len(counts) / 2 / total
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferencePPMModel([generate_text(1, 200)], 3)
    for contexts, _ in reference_model.steps(generate_text(2, 5) + " qq"):
        assert sum(
            reference_model.probability(contexts, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "head_size"), [(4, 300), (0, 1 << 20), (6, 0)])
def test_scores_match_reference_model_regardless_of_broadcast_size(
    spark, order, head_size
):
    texts = [
        *(generate_text(seed, 40) for seed in range(20)),
        "KA Lo\n\nnever SEEN",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    result = score_documents(
        docs, col("doc_id") % 4 > 0, order, keep=["*"], head_size=head_size
    ).collect()
    assert_clashing_columns_preserved(result)
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)

    train_texts = [text for doc_id, text in rows if doc_id and doc_id % 4]
    reference_model = ReferencePPMModel(train_texts, order)
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    for row in result:
        tokens = [*words_of(row.text), None]
        unigram_score = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.train_tokens == counts.total()
        assert (row.base_score, row.score) == pytest.approx(
            (unigram_score, reference_model.score(row.text)), rel=1e-9
        )


def test_long_held_out_text_has_fewer_bits_per_byte_than_foreign_text(spark):
    texts = [
        generate_text("long", 200_000),
        generate_text("foreign", 200, "ak ol im en ur as"),
        *(generate_text(n, 300) for n in range(20)),
    ]
    long_doc, foreign_doc = (
        score_documents(create_documents_df(spark, texts), col("doc_id") > 1)
        .orderBy("doc_id")
        .take(2)
    )
    assert (
        long_doc.n_tokens == 200_001
        and long_doc.bits_per_byte < 2.5 < 4 < foreign_doc.bits_per_byte
    )


def test_untrained_model_assigns_uniform_byte_probabilities(spark):
    (row,) = score_documents(
        create_documents_df(spark, ["ab c"]), lit(False), order=1
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (
        0,
        0,
        0,
    ) and row.bits_per_byte == pytest.approx(8)
    assert (
        score_documents(create_documents_df(spark, []), lit(True), order=1).collect()
        == []
    )
