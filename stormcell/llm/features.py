"""Count text features and sum per-feature values over each text."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, log2, struct

from stormcell.llm.ragged import RaggedArray, count_unique
from stormcell.llm.text import chunks, make_struct_array, make_text_udf

# Maps texts to their features, each encoded as a signed 64-bit integer.
FeatureExtractor = Callable[[pa.Array], RaggedArray]

_MAX_BUFFERED_FEATURES = 1 << 21
_ROWS_PER_BATCH = 1 << 16


def count_features(
    df: DataFrame, text: Column, label: Column, features: FeatureExtractor
) -> DataFrame:
    """Return partial counts (``label``, ``feature``, ``count``) over all texts that have an integer label.

    Each task emits one row per distinct label and feature, flushing its counters whenever it has buffered about two
    million of them. The caller must sum the partial counts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(_FeatureCounter)
        for batch in batches:
            for label_value in batch["label"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["label"], label_value))
                for chunk in chunks(texts):
                    counters[label_value].add(features(texts[chunk]).values)
                    if (
                        sum(len(counter.features) for counter in counters.values())
                        > _MAX_BUFFERED_FEATURES
                    ):
                        yield from _flush_counters(counters)
        yield from _flush_counters(counters)

    labelled = df.select(text.alias("text"), label.cast("int").alias("label")).where(
        col("label").isNotNull()
    )
    return labelled.mapInArrow(count_partition, "label int, feature long, count long")


def build_count_matrix(
    partial_counts: DataFrame, num_labels: int, num_buckets: int
) -> np.ndarray:
    """Aggregate partial counts of hashed features into a matrix with one row per label and one column per bucket."""
    totals = (
        partial_counts.groupBy("label", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    matrix = np.zeros((num_labels, num_buckets))
    matrix[totals["label"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    return matrix


class _FeatureCounter:
    """Distinct features in ascending order, with their occurrence counts."""

    def __init__(self) -> None:
        self.features, self.counts = np.empty((2, 0), np.int64)

    def add(self, occurrences: np.ndarray) -> None:
        """Add feature occurrences without re-sorting existing features, using memory for one extra array copy."""
        features, counts = count_unique(occurrences)
        indices = np.searchsorted(self.features, features)
        exists = indices < len(self.features)
        exists[exists] = self.features[indices[exists]] == features[exists]
        self.counts[indices[exists]] += counts[exists]
        self.features = np.insert(self.features, indices[~exists], features[~exists])
        self.counts = np.insert(self.counts, indices[~exists], counts[~exists])


def _flush_counters(counters: dict[int, _FeatureCounter]) -> Iterator[pa.RecordBatch]:
    while counters:
        label, counter = counters.popitem()
        table = pa.table({"feature": counter.features, "count": counter.counts})
        for batch in table.to_batches(_ROWS_PER_BATCH):
            yield batch.add_column(
                0, "label", pa.repeat(pa.scalar(label, pa.int32()), len(batch))
            )


class FeatureLookup:
    """A lookup table of any size (``feature``, ``occurrences``, ``value``, ``known``) for computing per-text sums.

    The most frequent features (the head, at most ``head_size``) are broadcast and summed map-side. The rest (the
    tail) are looked up with a join, which therefore has no hot keys and shuffles no text. Values are integers, so
    the sums don't depend on how features are split between head and tail.
    """

    def __init__(self, table: DataFrame, features: FeatureExtractor, head_size: int):
        self._features = features
        frequency_tier = floor(4 * log2("occurrences"))
        min_head_tier, cumulative_count = float("inf"), 0
        for tier, count in sorted(
            table.groupBy(frequency_tier).count().collect(), reverse=True
        ):
            if (cumulative_count := cumulative_count + count) <= head_size:
                min_head_tier = tier
        head = (
            table.where(frequency_tier >= min_head_tier)
            .select("feature", "value", "known")
            .toArrow()
        )
        self._head = table.sparkSession.sparkContext.broadcast(
            (
                pd.Index(head["feature"].to_numpy()),
                np.append(head["value"], 0),
                np.append(head["known"], False),
            )
        )
        self._tail = table.where(frequency_tier < min_head_tier)

    def head_sums(self, text: Column) -> Column:
        """Return a struct of head sums (``value``, ``known``), feature count (``size``) and non-head features (``rest``)."""
        head = self._head
        extract_features = self._features

        def sum_head_features(texts: pa.Array) -> pa.Array:
            index, values, known = head.value
            features = extract_features(texts)
            positions = index.get_indexer(features.values)
            return make_struct_array(
                value=features.holding(values[positions]).sums(np.int64),
                known=features.holding(known[positions]).sums(np.int64),
                size=features.lengths,
                rest=features.where(positions < 0).to_lists(),
            )

        return make_text_udf(
            sum_head_features,
            "value long, known long, size long, rest array<long>",
            chunk_bytes=1 << 18,
        )(text)

    def completed(self, df: DataFrame, sums_col: str) -> DataFrame:
        """Add tail features to the ``head_sums`` column of a materialized DataFrame, returning totals per ``serial``."""
        tail_features = df.select(
            "serial", explode(f"{sums_col}.rest").alias("feature")
        )
        tail_values = tail_features.join(
            self._tail.hint("merge"), "feature"
        ).withColumn("known", col("known").cast("long"))
        partial_sums = df.select("serial", f"{sums_col}.*").unionByName(
            tail_values, allowMissingColumns=True
        )
        totals = [F.sum(name).alias(name) for name in ("value", "known", "size")]
        return partial_sums.groupBy("serial").agg(struct(*totals).alias(sums_col))
