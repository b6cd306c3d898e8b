"""Tests for the built-in corpus queries on the sample tables."""

import os
import zlib
from collections import Counter
from statistics import mean

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stormcell.llm import queries
from stormcell.plans.catalog import get_reference_sql
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpus import remove_repeats_brute_force


@pytest.fixture(scope="module")
def table(sample_data):
    return lambda name: {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_data}/{name}.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.best_matching_vectors, queries.source_mix],
)
def test_query_matches_reference_sql(spark, sample_data, query):
    assert_same_table(
        query(spark, sample_data), run_sql(get_reference_sql(query), sample_data)
    )


def test_substring_deduplication_matches_brute_force(spark, sample_data, table):
    texts = {doc_id: row["text"] for doc_id, row in sorted(table("documents").items())}
    deduplicated = {
        row.doc_id: row.text
        for row in queries.deduplicate_substrings(spark, sample_data).collect()
    }
    assert deduplicated == dict(zip(texts, remove_repeats_brute_force(texts.values())))
    assert len(texts) / 4 < len(deduplicated.items() & texts.items()) < len(texts)


def test_packed_chunk_checksums_match_tokenizer_output(spark, sample_data, table):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    documents = table("documents")
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        for doc_id, row in documents.items()
    }
    num_packed_tokens = 0
    for chunk in (
        queries.pack_training_sequences(spark, sample_data)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = tokens_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        )
        assert (chunk.sequence_id, chunk.offset, chunk.doc_tokens) == (
            *divmod(num_packed_tokens, 2048),
            len(tokens_by_doc[chunk.doc_id]),
        )
        num_packed_tokens += chunk.length
    assert num_packed_tokens == sum(map(len, tokens_by_doc.values()))


def test_shard_sizes_differ_by_less_than_largest_document(spark, sample_data, table):
    rows = queries.build_balanced_shards(spark, sample_data).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    checksums = {
        doc_id: zlib.crc32(row["text"].encode())
        for doc_id, row in table("documents").items()
    }
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums
    assert sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) < max(
        row.size for row in rows
    )


def test_resampling_keeps_high_quality_documents_outside_target_and_drops_most_low_quality(
    spark, sample_data, table
):
    is_kept = {
        row.doc_id: row.kept
        for row in queries.resample_by_quality(spark, sample_data).collect()
    }
    labels = table("labels")
    assert is_kept.keys() == table("documents").keys()
    assert (
        mean(
            is_kept[doc_id]
            for doc_id, row in labels.items()
            if row["quality"] and row["toxic"]
        )
        > 0.85
    )
    assert (
        mean(is_kept[doc_id] for doc_id, row in labels.items() if not row["quality"])
        < 0.3
    )


def test_byte_model_outperforms_unigram_model_on_held_out_documents(
    spark, sample_data, table
):
    rows = queries.compute_language_model_scores(spark, sample_data).collect()
    documents = table("documents")
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in documents
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
    assert mean(row.bits_per_byte for row in rows if row.held_out) < 3


def test_text_only_predictions_match_labels_and_declared_languages(
    spark, sample_data, table
):
    rows = queries.identify_corpus_languages(spark, sample_data).collect()
    documents = table("documents")
    page_rows = [row for row in rows if row.page_id is not None]
    assert len(rows) - len(page_rows) == len(documents)
    assert (
        mean(
            row.language == documents[row.doc_id]["lang"]
            for row in rows
            if row.page_id is None
        )
        > 0.95
    )
    text_only_accuracy = mean(row.text_language == row.declared for row in page_rows)
    assert (
        mean(row.language == row.declared for row in page_rows)
        >= text_only_accuracy
        > 0.95
    )
