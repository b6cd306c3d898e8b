"""Tests for Hilbert curve indexing, tokenization and lossless sequence packing."""

import os
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stormcell.llm.hilbert import hilbert_index
from stormcell.llm.packing import assemble_sequences, pack_documents
from stormcell.llm.queries import load_word_encoder
from stormcell.llm.tokenizing import Encoder
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [*"aZé1 \n.,!'#<|̸́ \u0085Σ", "'s", "'ll", "<|endoftext|>", "word"]


def get_vocabulary_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def encoder(spark):
    return load_word_encoder(spark)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    indices = hilbert_index(cells.T, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packs_every_token_exactly_once(spark, name, by_word):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text("long", 50_000),
                *(generate_text(n, 9 * n) for n in range(30)),
            ]
        )
    ]
    rows += [(None, "no id"), *[(99, generate_text("again", 10))] * 3]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    chunks_df = pack_documents(
        docs,
        Encoder(spark, get_vocabulary_path(name), by_word),
        end_id=1,
        sequence_length=100,
    )

    token_stream = []
    tokens_by_doc = defaultdict(list)
    for chunk in chunks_df.orderBy("sequence_id", "offset").collect():
        doc_token_ids = tokens_by_doc[chunk.doc_id, chunk.copy, chunk.doc_tokens]
        assert (chunk.sequence_id, chunk.offset) == divmod(
            len(token_stream), 100
        ) and chunk.start == len(doc_token_ids)
        assert 0 < chunk.length == len(chunk.input_ids) <= 100 - chunk.offset
        token_stream += chunk.input_ids
        doc_token_ids += chunk.input_ids
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    expected = [
        (
            doc_id,
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        )
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, *token_ids) for (doc_id, _, _), token_ids in tokens_by_doc.items()
    ) == Counter(expected)
    assert all(
        len(token_ids) == num_tokens
        for (_, _, num_tokens), token_ids in tokens_by_doc.items()
    )

    sequences = (
        assemble_sequences(chunks_df, pad_id=-1, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    pad_length = (
        0 if (len(token_stream) % 100).bit_count() == 1 else -len(token_stream) % 100
    )
    assert [
        token_id for row in sequences for token_id in row.input_ids
    ] == token_stream + [-1] * pad_length


def test_groups_by_topic_and_separates_duplicates_regardless_of_partitioning(
    spark, encoder
):
    topics = ["ka lo", "the of", "un der", "mi su", "po re"]
    rows = [
        (doc_id, generate_text(doc_id, 150, topics[doc_id % 5]))
        for doc_id in range(100)
    ] * 2
    packed_dfs = (
        pack_documents(create_documents_df(spark, rows, partitions), encoder, 1)
        for partitions in (1, 5)
    )
    baseline, repartitioned = (
        collect_rows(df.where("start = 0"), "sequence_id", "offset", "doc_id")
        for df in packed_dfs
    )
    adjacent_pairs = list(pairwise(doc_id for _, _, doc_id in baseline))
    assert baseline == repartitioned and all(
        left != right for left, right in adjacent_pairs
    )
    assert sum(left % 5 == right % 5 for left, right in adjacent_pairs) > 0.85 * len(
        adjacent_pairs
    )


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_rows(
    spark, encoder
):
    sequences_df = assemble_sequences(
        pack_documents(create_documents_df(spark, [None] * 4), encoder, 1), pad_id=0
    )
    assert collect_rows(sequences_df) == [(0, [1, 1, 1, 1], [0, 1, 2, 3], [0, 1, 2, 3])]
    assert pack_documents(create_documents_df(spark, []), encoder, 1).collect() == []
