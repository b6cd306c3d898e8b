"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve
their input columns. See each stage's operator for how it handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from stormcell.llm.language_id import fit_text_model, identify_languages
from stormcell.llm.mixing import assign_round_robin_weights, mix_sources
from stormcell.llm.near_dedup import drop_near_duplicates
from stormcell.llm.packing import pack_documents
from stormcell.llm.queries import END_ID, SOURCE_WEIGHTS, read_table, load_word_encoder
from stormcell.llm.rows import nest_columns, unnest_columns
from stormcell.llm.substring_dedup import deduplicate_corpus
from stormcell.llm.text import text_digest
from stormcell.scaling.joins import lookup_join
from stormcell.storage import create_scratch_folder, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language can't be identified confidently, such as empty ones, and correct ``lang``.

    The text model is trained on the documents in the data directory. ``lang`` is treated as the declared
    language, which the text can override, and ``source`` is used as the host.
    """
    model = fit_text_model(read_table(spark, sf_dir, "documents"))
    nested = nest_columns(
        docs, digest=text_digest("text"), declared="lang", host="source"
    )
    join_keys = ["digest", "declared", "host"]
    predictions = identify_languages(
        nested, model, col("row.text"), col("declared"), col("host"), keep=join_keys
    )
    # Join back only the few predictions that drop or relabel a document, to avoid copying the documents.
    changes = predictions.where(
        ~col("kept") | ~col("language").eqNullSafe(col("declared"))
    )
    joined = lookup_join(
        nested,
        changes.select(*join_keys, "kept", "language").distinct(),
        join_keys,
        "left",
    )
    identified = joined.where(coalesce("kept", lit(True)))
    return unnest_columns(
        identified.withColumn("lang", coalesce("language", "declared")), "lang"
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and long passages that appear in an earlier document, and drop documents left empty."""
    return deduplicate_corpus(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source's share of words matches its weight (5, 2 or 1, assigned round-robin)."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of all documents as segments of 2048-token sequences, grouping similar texts."""
    return pack_documents(docs, load_word_encoder(spark), END_ID)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_text),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in the data directory and return the final result.

    Each result is written as Parquet under its stage's name and read back by the next stage. Results go to
    ``output_dir``, which should be a new directory, or to scratch space by default.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
