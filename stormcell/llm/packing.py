"""Pack documents into training sequences in Hilbert curve order, so that each sequence contains related texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stormcell.llm.hilbert import compute_hilbert_keys
from stormcell.llm.ragged import RaggedArray
from stormcell.llm.ranges import with_prefix_sum
from stormcell.llm.rows import materialize_with_row_id
from stormcell.llm.text import make_struct_array, make_text_udf, text_or_empty
from stormcell.llm.tokenizing import Encoder
from stormcell.scaling.joins import lookup_join

# Long documents cluster on the curve and cause skew, so ranges are balanced by token count, in units of this size.
_TOKENS_PER_LOAD_UNIT = 512


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
) -> DataFrame:
    """Concatenate tokenized documents in curve order, each followed by ``end_id``, and split them into sequences.

    Every sequence but the last is full. Returns one row per document segment in a sequence, with ``doc_id``,
    ``start`` (token offset in the document), ``length``, ``doc_tokens``, ``sequence_id`` (consecutive from 0),
    ``offset`` (token offset in the sequence), ``copy``, ``curve_key`` and ``input_ids``.

    Null or empty text is encoded as just ``end_id``. Key ties are broken by ``doc_id``, nulls first. Duplicate rows,
    such as those of an upsampled source, get a zero-based ``copy`` number, and the curve is traversed once per
    number, because placing a document next to its duplicate would only teach the model to copy. The result doesn't
    depend on input partitioning.
    """

    def tokenize(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts).ended_with(end_id)
        return make_struct_array(
            ids=ids.to_binary(),
            doc_tokens=ids.lengths,
            curve_key=compute_hilbert_keys(ids, dimensions),
        )

    tokenize_udf = make_text_udf(
        tokenize, "ids binary, doc_tokens long, curve_key long", chunk_bytes=2 << 20
    )
    digest = xxhash64(text_or_empty("text")).alias("digest")
    encoded = docs.select(
        "doc_id", digest, tokenize_udf(make_valid_utf8("text")).alias("tokens")
    )
    materialized = materialize_with_row_id(
        encoded.select("doc_id", "digest", "tokens.*")
    )
    sort_columns = ["copy", "curve_key", "doc_id", "digest"]
    token_count = col("doc_tokens")
    load = ceil(token_count / _TOKENS_PER_LOAD_UNIT).cast("int")
    with_offsets = with_prefix_sum(
        _with_copy_numbers(materialized), "first", token_count, sort_columns, load=load
    )
    return _pieces(with_offsets, sequence_length, encoder.dtype)


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``input_ids``, and its segments' ``doc_ids`` and ``offsets``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "input_ids")))
    grouped = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").cast("int").alias("filled")
    )
    pad_length = when(bit_count("filled") == 1, 0).otherwise(
        sequence_length - col("filled")
    )
    return grouped.select(
        "sequence_id",
        concat(
            flatten("pieces.input_ids"), array_repeat(lit(pad_id), pad_length)
        ).alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _with_copy_numbers(docs: DataFrame) -> DataFrame:
    keys = docs.select("doc_id", "digest", "serial")
    numbered = with_prefix_sum(keys, "copy", lit(1), ["serial"], ["doc_id", "digest"])
    duplicates = numbered.where(col("copy") > 0).select("serial", "copy")
    return lookup_join(docs, duplicates, ["serial"], "left").fillna({"copy": 0})


def _pieces(docs: DataFrame, sequence_length: int, dtype: np.dtype) -> DataFrame:
    """Split documents into segments at sequence boundaries, given their global token offsets in ``first``."""

    def get_sequence_id(position: Column) -> Column:
        return call_function("div", position, lit(sequence_length))

    @arrow_udf("array<int>")
    def deserialize_ids(ids: pa.Array) -> pa.Array:
        raw = RaggedArray.of_bytes(ids)
        return RaggedArray(
            raw.values.view(dtype).astype(np.int32), raw.offsets // dtype.itemsize
        ).to_lists()

    doc_start = col("first")
    doc_end = col("first") + col("doc_tokens")

    def build_segment(ids: Column, sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        segment_start = greatest(doc_start, sequence_start)
        offset_in_doc = segment_start - doc_start
        length = least(doc_end, sequence_start + sequence_length) - segment_start
        segment_bytes = ids.substr(
            (offset_in_doc * dtype.itemsize + 1).cast("int"),
            (length * dtype.itemsize).cast("int"),
        )
        fields = {
            "start": offset_in_doc,
            "length": length,
            "sequence_id": sequence_id,
            "offset": segment_start - sequence_start,
            "own": segment_bytes,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    # Bind the ids as a lambda argument so a long document's ids are read once per row instead of once per segment.
    sequence_ids = sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1))
    segments = transform(
        array("ids"),
        lambda ids: transform(
            sequence_ids, lambda sequence_id: build_segment(ids, sequence_id)
        ),
    )[0]
    exploded = docs.select("*", inline(segments))
    metadata_columns = [
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "curve_key",
    ]
    return exploded.select(*metadata_columns, deserialize_ids("own").alias("input_ids"))
