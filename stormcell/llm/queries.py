"""Predefined corpus queries. Each reads full tables from a data directory with one ``<table>.parquet`` per table."""

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log1p,
    transform,
)

from stormcell.llm import markup
from stormcell.llm.importance import gumbel_top_k, with_log_weights
from stormcell.llm.language_id import fit_text_model, identify_languages
from stormcell.llm.mixing import assign_round_robin_weights, plan_mix
from stormcell.llm.near_dedup import near_duplicate_classes
from stormcell.llm.packing import pack_documents
from stormcell.llm.ppm import score_documents
from stormcell.llm.ragged import RaggedArray
from stormcell.llm.sharding import assign_shards
from stormcell.llm.similarity import ShingleSimilarity
from stormcell.llm.substring_dedup import remove_repeats
from stormcell.llm.text import text_or_empty
from stormcell.llm.tokenizing import Encoder
from stormcell.llm.vector_search import is_finite, top_inner_products
from stormcell.scaling.joins import lookup_join

END_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_word_encoder(spark: SparkSession, tokenizer_dir: str | None = None) -> Encoder:
    """Load the word-level BPE encoder from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Encoder(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        by_word=True,
    )


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and long passages that appear in an earlier document, and report the removed spans."""
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment's position and token id checksum."""

    @arrow_udf("long")
    def compute_checksum(ids: pa.Array) -> pa.Array:
        token_ids = RaggedArray.of_lists(ids)
        token_ids = token_ids.holding(token_ids.values.astype("<i4", copy=False))
        return pa.array(
            [zlib.crc32(token_ids.row(index)) for index in range(len(ids))], pa.int64()
        )

    segments = pack_documents(
        read_table(spark, data_dir, "documents"), load_word_encoder(spark), END_ID
    )
    crc = compute_checksum("input_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        crc,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "curve_key",
    )


def build_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, range-partitioned by length, language and source."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty("text"))
    )
    sharded = assign_shards(
        docs,
        [log1p("n_chars"), "lang", "source"],
        shards=24,
        keep=["doc_id", "text_crc32"],
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def resample_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-resample documents towards those labelled high-quality and non-toxic.

    The sampling fraction equals the fraction of high-quality labels.
    """
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    docs = docs.select("doc_id", "text")
    target_labels = labels.where(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1) & col("doc_id").isNotNull()
    )
    target_docs = lookup_join(
        docs, target_labels.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    sample_fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    return gumbel_top_k(
        with_log_weights(docs, target_docs).drop("text"),
        k=round(sample_fraction * docs.count()),
    )


def compute_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a PPM model and a unigram baseline, both trained on a 90% split."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", is_held_out.alias("held_out")
    )
    return score_documents(docs, training=~col("held_out"), keep=["doc_id", "held_out"])


def identify_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document. Each row has either a ``page_id`` or a ``doc_id``.

    Pages are classified by their text, markup, URL and the other pages on their host. Documents are classified by
    text and source only, since their ``lang`` is the text model's training label.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        markup.extract_visible_text("html").alias("text"),
        markup.extract_host("url").alias("host"),
        markup.extract_declared_language("html").alias("declared"),
    )
    corpus = docs.select("doc_id", "text", col("source").alias("host")).unionByName(
        pages, allowMissingColumns=True
    )
    evidence_columns = (col(name) for name in ("text", "declared", "host"))
    return identify_languages(
        corpus,
        fit_text_model(docs),
        *evidence_columns,
        keep=["doc_id", "page_id", "host", "declared"],
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% similarity threshold on five-word shingle sets."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, ShingleSimilarity(percent=85), keep=["doc_id"])


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, flooring components to 1/64 units."""
    quantized = transform(
        "embedding", lambda component: floor(64 * component.cast("double"))
    )
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .where(is_finite("embedding"))
        .withColumn("embedding", quantized)
    )
    top_matches = top_inner_products(
        vectors.where(col("vec_id") % 20 == 0), vectors, k=20
    )
    return top_matches.withColumn("score", col("score").try_cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document with round-robin source weights 5, 2 and 1 and at most 3x upsampling."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), keep=["doc_id"]
    )
