"""Deduplicate lines, paragraphs and long passages across a corpus, keeping the first occurrence of each.

Lines are grouped by digest. Passages are also matched exactly, but without shuffling a digest for every word:

1. Each sliding window of words selects a shorter n-gram, its anchor, by content (winnowing). Identical windows select
   the same anchor, as do most adjacent windows, so only about one word in eight starts an anchor.
2. Anchors are grouped by digest. Each has a hash of its context (the ``setting`` column): the anchor plus the words on
   both sides that a window containing it can cover. Among identical contexts, all but the first are removed.
3. Differing contexts within a group indicate a nearby passage boundary. Only there is every window hashed and grouped
   by digest, as lines are.
4. A document with a repeated anchor may contain duplicate passages itself. Its windows are compared within its task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from stormcell.llm.ragged import RaggedArray, run_start_mask
from stormcell.llm.rows import nest_columns, unnest_columns
from stormcell.llm.text import (
    SCRAMBLE_1,
    WORD_PATTERN,
    chunks,
    run_hashes,
    span_hashes,
    make_text_udf,
    word_hashes,
    word_spans,
)
from stormcell.scaling.joins import lookup_join
from stormcell.storage import materialize_result

_MAX_RANK = (1 << 63) - 1
# A span of word indices is packed into one integer: start * _SPAN_BASE + end.
_SPAN_BASE = 1 << 32
_DOCUMENT_KEY = ("rank", "text_hash")
_OCCURRENCE_KEY = (*_DOCUMENT_KEY, "turn")
_UNIT_SCHEMA = (
    "high long, low long, setting long, rank long, text_hash long, turn int, start int, end int, "
    "beaten boolean, varied boolean, competes boolean"
)
_CLEANED_SCHEMA = "text string, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class DedupConfig:
    """Configure the text units to deduplicate. Units are compared by their words, ignoring case and whitespace.

    Every line with at least one word is a unit, regardless of length. With ``paragraphs``, blocks separated by blank
    lines are used instead. To catch passages embedded within a line, every window of ``passage_words`` words is
    also a unit, unless that is None. An anchor is ``edge_words`` shorter than a window. This trades the number of
    anchors against the number of windows hashed at passage boundaries, and doesn't change the result.
    """

    paragraphs: bool = False
    passage_words: int | None = 50
    edge_words: int = 14

    def __post_init__(self) -> None:
        if self.passage_words and not 0 <= self.edge_words < self.passage_words / 2:
            raise ValueError("edge_words must be less than half of passage_words")


def remove_repeats(
    docs_df: DataFrame,
    units: DedupConfig = DedupConfig(),
    rank: Column | str = "doc_id",
) -> DataFrame:
    """Remove from ``text`` every unit that also occurs in a document with a lower integer ``rank``.

    Duplicates within a document are also removed if they start after the first occurrence ends. All rows are returned,
    with the remaining ``text``, the ``removed`` spans (``start`` and exclusive ``end`` in code points of the original
    text, sorted and disjoint) and ``removed_chars``. Each span includes its trailing whitespace.

    Null and empty texts are unchanged. Null ranks sort last, and ties are broken by a hash of the text. Rows with
    the same rank and text are treated as one document and all get the same result.
    """
    return unnest_columns(
        _clean_documents(docs_df, units, rank), "text", "removed", "removed_chars"
    )


def deduplicate_corpus(
    docs_df: DataFrame,
    units: DedupConfig = DedupConfig(),
    rank: Column | str = "doc_id",
) -> DataFrame:
    """Deduplicate as in ``remove_repeats``, keeping only the input columns and dropping rows that lost every word."""
    cleaned_df = _clean_documents(docs_df, units, rank)
    return unnest_columns(
        cleaned_df.where((col("removed_chars") == 0) | col("text").rlike(WORD_PATTERN)),
        "text",
    )


def _clean_documents(
    docs_df: DataFrame, units: DedupConfig, rank: Column | str
) -> DataFrame:
    rows_df = nest_columns(docs_df, rank=rank).withColumns(
        {
            "rank": coalesce(col("rank").cast("long"), lit(_MAX_RANK)),
            "text_hash": xxhash64("row.text"),
        }
    )
    # Mark the UDF as nondeterministic so that a downstream filter doesn't make Spark evaluate it twice.
    remove_spans_udf = make_text_udf(
        _remove_spans, _CLEANED_SCHEMA
    ).asNondeterministic()
    cleaned = remove_spans_udf(
        when(array_size("spans") > 0, make_valid_utf8("row.text")), "spans"
    )
    result_cols = {
        "text": coalesce("cleaned.text", "row.text"),
        "removed": col("cleaned.removed"),
        "removed_chars": aggregate(
            "cleaned.removed", lit(0), lambda acc, span: acc + span.end - span.start
        ),
    }
    return (
        _with_duplicate_spans(rows_df, units)
        .withColumn("cleaned", cleaned)
        .withColumns(result_cols)
    )


def _with_duplicate_spans(rows_df: DataFrame, units: DedupConfig) -> DataFrame:
    """Add the ``spans`` to remove. Only documents with a passage boundary are read and joined a second time."""
    text = make_valid_utf8("row.text").alias("text")
    spans_df = _find_duplicate_spans(
        rows_df.select(*_DOCUMENT_KEY, text), _extract_lines_and_anchors, units
    )
    annotated_df = materialize_result(
        rows_df.sparkSession,
        lambda: lookup_join(rows_df, spans_df, _DOCUMENT_KEY, "left"),
    )

    ambiguous_df = annotated_df.where("in_doubt")
    boundary_df = _find_duplicate_spans(
        ambiguous_df.select(*_DOCUMENT_KEY, "doubts", text),
        _extract_ambiguous_windows,
        units,
    )
    resolved_df = lookup_join(
        ambiguous_df,
        boundary_df.select(*_DOCUMENT_KEY, col("spans").alias("edges")),
        _DOCUMENT_KEY,
        "left",
    )
    merged_df = resolved_df.select(
        "row", coalesce(concat("spans", "edges"), "spans").alias("spans")
    )
    return (
        annotated_df.where(~col("in_doubt").eqNullSafe(True))
        .select("row", "spans")
        .union(merged_df)
    )


def _find_duplicate_spans(
    texts: DataFrame,
    extract_fn: Callable[[pa.RecordBatch, DedupConfig], pa.RecordBatch],
    units: DedupConfig,
) -> DataFrame:
    """Return each document's duplicate ``spans`` and its ``doubts``: spans whose anchor has several distinct contexts.

    To limit skew, only one occurrence per batch is sent to a digest's main partition. Duplicates found within the batch
    are salted by document and the rest by context, so even a unit shared by a third of the corpus sends only one
    document per batch to its task.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _deduplicate_batch(
                pa.concat_batches(
                    [extract_fn(batch[chunk], units) for chunk in chunks(batch["text"])]
                )
            )

    salt = when(col("beaten"), F.hash(*_DOCUMENT_KEY)).when(
        ~col("competes"), F.hash("setting")
    )
    units_df = texts.mapInArrow(process_batches, _UNIT_SCHEMA).withColumn(
        "spread", salt
    )
    # This ordering also satisfies the second window, so the rows are sorted only once.
    window = Window.partitionBy("high", "low", "spread").orderBy(
        "setting", *_OCCURRENCE_KEY
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    contexts_differ = F.max("varied").over(window) | (
        F.min("setting").over(window) < F.max("setting").over(window)
    )
    occurrence_rank = F.rank().over(
        Window.partitionBy("high", "low", "spread", "setting").orderBy(*_OCCURRENCE_KEY)
    )
    ranked_df = units_df.withColumn("varied", contexts_differ).withColumn(
        "place", occurrence_rank
    )

    is_duplicate = col("beaten") | (col("place") > 1)
    packed_span = col("start").cast("long") * _SPAN_BASE + col("end")
    return (
        ranked_df.where(is_duplicate | col("varied"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            collect_set(when(is_duplicate, packed_span)).alias("spans"),
            collect_set(when(~is_duplicate, packed_span)).alias("doubts"),
            F.max(~is_duplicate).alias("in_doubt"),
        )
    )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return a batch's distinct units, with flags computed from that batch alone.

    ``beaten`` marks a unit that was already flagged or duplicates an earlier one with the same digest and context.
    ``varied`` marks digests with multiple contexts. ``competes`` marks the earliest occurrence of a digest's first
    context, which represents the digest in comparisons across batches.
    """
    batch = batch.sort_by([(name, "ascending") for name in batch.schema.names])

    def is_run_start(*names: str) -> np.ndarray:
        return run_start_mask(*(batch[name].to_numpy() for name in names))

    is_new_digest = is_run_start("high", "low")
    is_new_context = is_new_digest | is_run_start("setting")
    is_new_occurrence = is_new_context | is_run_start(*_OCCURRENCE_KEY)
    digest_ids = np.cumsum(is_new_digest)
    occurrence_ids = np.cumsum(is_new_occurrence)
    flags = {
        "beaten": pc.or_(
            batch["beaten"],
            occurrence_ids > np.maximum.accumulate(occurrence_ids * is_new_context),
        ),
        "varied": np.bincount(digest_ids[is_new_context])[digest_ids] > 1,
        "competes": occurrence_ids
        == np.maximum.accumulate(occurrence_ids * is_new_digest),
    }
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | flags).filter(
        is_new_occurrence | is_run_start("start")
    )


def _extract_lines_and_anchors(
    docs: pa.RecordBatch, units: DedupConfig
) -> pa.RecordBatch:
    """Extract line and anchor units from a batch of documents.

    Anchor digests use only ``high``. Colliding anchors have different contexts, so comparing their windows resolves
    the collision.
    """
    text_bytes = RaggedArray.of_bytes(pc.utf8_lower(docs["text"]))
    starts, ends = word_spans(text_bytes)
    words = starts.holding(span_hashes(text_bytes.values, starts.values, ends))
    lines = _build_unit_columns(docs, words, *_lines(text_bytes, starts, units))
    unit_batches = [lines | {"turn": lines["start"]}]
    if units.passage_words and words.lengths.max() >= units.passage_words:
        context_starts, context_ends, digests = _select_anchors(words, units)
        contexts = _build_unit_columns(docs, words, context_starts, context_ends)
        unit_batches.append(
            contexts
            | {
                "high": digests,
                "low": np.zeros_like(digests),
                "setting": contexts["low"],
            }
        )
        if len(
            candidates := _find_docs_with_repeated_anchors(
                words, context_starts, digests
            )
        ):
            unit_batches.append(
                _find_intra_document_duplicates(
                    docs.select(_DOCUMENT_KEY).take(candidates),
                    words.take(candidates),
                    units,
                )
            )
    return pa.concat_batches(map(pa.record_batch, unit_batches))


def _find_docs_with_repeated_anchors(
    words: RaggedArray, starts: np.ndarray, digests: np.ndarray
) -> np.ndarray:
    doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    order = np.argsort(digests, kind="stable")
    return np.unique(
        doc_indices[order][~run_start_mask(doc_indices[order], digests[order])]
    )


def _find_intra_document_duplicates(
    docs: pa.RecordBatch, words: RaggedArray, units: DedupConfig
) -> dict:
    """Return the merged spans of windows that start after an identical window in the same document has ended.

    The spans are flagged as duplicates (``beaten``) up front, and their digests are zeroed so that they can't displace
    an identical line.
    """
    width = units.passage_words
    windows = RaggedArray.of_ranges(words.starts, words.lengths - width + 1)
    bounds = windows.values, windows.values + width
    keys = (
        windows.owners,
        run_hashes(words.values, *bounds),
        run_hashes(words.values, *bounds, SCRAMBLE_1),
    )
    order = np.lexsort(keys)
    starts = windows.values[order]
    is_first = run_start_mask(*(key[order] for key in keys))
    duplicate_starts = np.sort(
        starts[starts >= starts[is_first][np.cumsum(is_first) - 1] + width]
    )
    is_span_start = np.diff(duplicate_starts, prepend=-width) > width
    spans = _build_unit_columns(
        docs,
        words,
        duplicate_starts[is_span_start],
        duplicate_starts[np.roll(is_span_start, -1)] + width,
    )
    zeros = np.zeros(is_span_start.sum(), np.int64)
    return spans | {"high": zeros, "low": zeros, "beaten": np.ones(len(zeros), bool)}


def _extract_ambiguous_windows(
    docs: pa.RecordBatch, units: DedupConfig
) -> pa.RecordBatch:
    words = word_hashes(pc.utf8_lower(docs["text"]))
    spans = RaggedArray.of_lists(docs["doubts"])
    starts, ends = np.divmod(spans.values, _SPAN_BASE)
    window_starts = np.sort(
        RaggedArray.of_ranges(
            words.starts[spans.owners] + starts, ends - starts - units.passage_words + 1
        ).values
    )
    window_starts = window_starts[run_start_mask(window_starts)]
    return pa.record_batch(
        _build_unit_columns(
            docs, words, window_starts, window_starts + units.passage_words
        )
    )


def _build_unit_columns(
    docs: pa.RecordBatch, words: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Build unit columns for spans of word hashes: 128-bit digests, document keys and word offsets in the document.

    Windows overlap, so they share one ``turn``; ``_find_intra_document_duplicates`` compares those within a document.
    """
    doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    return {
        "high": run_hashes(words.values, starts, ends).view(np.int64),
        "low": run_hashes(words.values, starts, ends, SCRAMBLE_1).view(np.int64),
        "setting": np.zeros(len(doc_indices), np.int64),
        **{name: docs[name].take(doc_indices) for name in _DOCUMENT_KEY},
        "turn": np.zeros(len(doc_indices), np.int32),
        "start": (starts - words.starts[doc_indices]).astype(np.int32),
        "end": (ends - words.starts[doc_indices]).astype(np.int32),
        "beaten": np.zeros(len(doc_indices), bool),
    }


def _lines(
    text_bytes: RaggedArray, word_starts: RaggedArray, units: DedupConfig
) -> np.ndarray:
    """Return the start (row 0) and exclusive end (row 1) word indices of each non-blank line or paragraph."""
    line_starts = np.searchsorted(
        word_starts.values, np.flatnonzero(text_bytes.values == ord("\n"))
    )
    bounds = np.union1d(
        line_starts[~run_start_mask(line_starts)] if units.paragraphs else line_starts,
        word_starts.offsets,
    )
    return np.stack([bounds[:-1], bounds[1:]])


def _select_anchors(
    words: RaggedArray, units: DedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each window's minimum-hash n-gram as its anchor. Return the context bounds and the anchor digests."""
    anchor_length = units.passage_words - units.edge_words
    starts = np.arange(len(words.values) - anchor_length + 1)
    digests = run_hashes(words.values, starts, starts + anchor_length).view(np.int64)
    minima = digests << 32 | starts
    for _ in range(units.edge_words):
        minima = np.minimum(minima[:-1], minima[1:])
    windows = RaggedArray.of_ranges(
        words.starts, np.maximum(words.lengths - units.passage_words + 1, 0)
    )
    window_anchors = windows.holding(minima[windows.values] & 0xFFFFFFFF)
    anchors = window_anchors.where(run_start_mask(window_anchors.values))
    context_starts = np.maximum(
        anchors.values - units.edge_words, words.offsets[anchors.owners]
    )
    context_ends = np.minimum(
        anchors.values + units.passage_words, words.offsets[anchors.owners + 1]
    )
    return context_starts, context_ends, digests[anchors.values]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word spans from each text and report their code point offsets. Rows without spans get a null text."""
    text_bytes = RaggedArray.of_bytes(texts)
    packed_spans = RaggedArray.of_lists(spans)
    word_starts = word_spans(text_bytes)[0]
    cleaned = [(None, [])] * len(texts)
    for row in np.flatnonzero(packed_spans.lengths):
        byte_offsets = (
            np.append(word_starts.row(row), text_bytes.offsets[row + 1])[
                _merge_span_bounds(packed_spans.row(row))
            ]
            - text_bytes.offsets[row]
        )
        parts = [
            part.tobytes().decode()
            for part in np.split(text_bytes.row(row), byte_offsets)
        ]
        char_offsets = list(accumulate(map(len, parts)))
        cleaned[row] = (
            "".join(parts[::2]),
            list(zip(char_offsets[::2], char_offsets[1::2])),
        )
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        cleaned, pa.struct({"text": pa.string(), "removed": pa.list_(span_type)})
    )


def _merge_span_bounds(spans: np.ndarray) -> list[int]:
    """Merge overlapping or adjacent packed spans into a flat list of alternating starts and ends."""
    bounds = []
    for start, end in (divmod(span, _SPAN_BASE) for span in sorted(spans.tolist())):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [start, end]
    return bounds
