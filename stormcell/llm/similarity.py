"""Near-duplicate criteria for texts, with column functions to sketch them and to estimate and verify similarity."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from stormcell.llm.ragged import RaggedArray, run_start_mask
from stormcell.llm.set_sketch import REGISTER_DTYPE, estimate_jaccard, sketch
from stormcell.llm.text import run_hashes, make_struct_array, make_text_udf, word_hashes

_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match texts whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are compared after ASCII lowercasing. A text shorter than a shingle counts as one shingle. LSH bands are as
    long as possible while keeping the false negative rate for pairs exactly at the threshold within ``miss_chance``.
    """

    percent: int = 80
    shingle_words: int = 5
    registers: int = 256
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and self.registers > 0 and self.shingle_words > 0
        ):
            raise ValueError(
                "need 1 to 100 percent, and at least one register and one word"
            )

    @property
    def band_length(self) -> int:
        """The number of registers per LSH band."""
        lengths = range(1, self.registers + 1)
        miss_rates = {
            length: (1 - (self.percent / 100) ** length) ** (self.registers // length)
            for length in lengths
        }
        return max(
            (length for length in lengths if miss_rates[length] <= self.miss_chance),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """The minimum Jaccard estimate for a pair to be verified: six standard errors below the threshold."""
        threshold = self.percent / 100
        return threshold - _STANDARD_ERRORS * math.sqrt(
            max(threshold * (1 - threshold), 0.1) / self.registers
        )

    def reaches(
        self, intersection_size: Column | np.ndarray, summed_sizes: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
        return 100 * intersection_size >= self.percent * (
            summed_sizes - intersection_size
        )

    def shingles(self, text: Column | str) -> Column:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""
        return make_text_udf(lambda texts: self._sets(texts).to_lists(), "array<long>")(
            text
        )

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of a text's distinct shingle count, ``n_shingles``, and its SetSketch ``registers``."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sets = self._sets(texts)
            registers = sketch(
                sets.holding(sets.values.view(np.uint64)), self.registers
            )
            register_rows = RaggedArray(
                registers.ravel(), np.arange(len(texts) + 1) * self.registers
            )
            return make_struct_array(
                n_shingles=sets.lengths, registers=register_rows.to_binary()
            )

        return make_text_udf(
            compute_sketches, "n_shingles long, registers binary", chunk_bytes=1 << 19
        )(text)

    def buckets(self, registers: Column) -> Column:
        """Return one LSH bucket key per band: a hash of the band index and its register values."""
        band_bytes = self.band_length * REGISTER_DTYPE.itemsize

        def hash_band(band: Column) -> Column:
            return xxhash64(
                band, registers.substr(band * band_bytes + 1, lit(band_bytes))
            )

        return transform(
            sequence(lit(0), lit(self.registers // self.band_length - 1)), hash_band
        )

    def may_link(self, left_sketch: Column | str, right_sketch: Column | str) -> Column:
        """Check whether the joint Jaccard estimate from two sketches qualifies them as a candidate pair."""

        @arrow_udf("double")
        def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            sizes = (side.field("n_shingles").to_numpy() for side in (left, right))
            return pa.array(
                estimate_jaccard(self._registers(left), self._registers(right), *sizes)
            )

        return estimate_similarity(left_sketch, right_sketch) >= self.least_estimate

    def links(
        self, left_shingles: Column | str, right_shingles: Column | str
    ) -> Column:
        """Check whether two complete, non-empty shingle sets meet the Jaccard threshold."""
        intersection_size = size(array_intersect(left_shingles, right_shingles)).cast(
            "long"
        )
        return self.reaches(
            intersection_size, size(left_shingles).cast("long") + size(right_shingles)
        )

    def links_within(self, members: Column | str) -> Column:
        """Return spanning forest edges (``node``, ``neighbour``) connecting the clusters of near-duplicate members.

        Each member has a cluster ``label``, a ``sketch``, its ``shingles`` and the flags ``left`` and ``right``.
        Left members are compared only with right members that they are not yet connected to.
        """

        @arrow_udf("array<struct<node: long, neighbour: long>>")
        def find_spanning_edges(tiles: pa.Array) -> pa.Array:
            edges = [self._spanning_links(tile.values) for tile in tiles]
            return pa.array(
                edges,
                pa.list_(pa.struct({"node": pa.int64(), "neighbour": pa.int64()})),
            )

        return find_spanning_edges(members)

    def _spanning_links(self, members: pa.StructArray) -> list[tuple[int, int]]:
        labels = members.field("label").to_numpy().copy()
        registers = self._registers(members.field("sketch"))
        left_mask, right_mask = (
            members.field(side).to_numpy(zero_copy_only=False)
            for side in ("left", "right")
        )
        sets = RaggedArray.of_lists(members.field("shingles"))
        sizes, edges = sets.lengths, []
        for i in np.flatnonzero(left_mask):
            right_mask[i] = False
            candidates = np.flatnonzero(right_mask & (labels != labels[i]))
            estimates = estimate_jaccard(
                registers[i], registers[candidates], sizes[i], sizes[candidates]
            )
            candidates = candidates[estimates >= self.least_estimate]
            matches = candidates[
                self.reaches(
                    _intersection_sizes(sets.row(i), sets.take(candidates)),
                    sizes[i] + sizes[candidates],
                )
            ]
            for label in set(labels[matches].tolist()):
                edges.append((int(labels[i]), label))
                labels[labels == label] = labels[i]
        return edges

    def _registers(self, sketches: pa.StructArray) -> np.ndarray:
        return (
            RaggedArray.of_bytes(sketches.field("registers"))
            .values.view(REGISTER_DTYPE)
            .reshape(-1, self.registers)
        )

    def _sets(self, texts: pa.Array) -> RaggedArray:
        words = word_hashes(texts)
        widths = np.clip(words.lengths, 1, self.shingle_words)
        starts = RaggedArray.of_ranges(words.starts, words.lengths - widths + 1)
        ends = starts.values + np.repeat(widths, starts.lengths)
        shingles = starts.holding(
            run_hashes(words.values, starts.values, ends).view(np.int64)
        )
        for row in range(len(texts)):
            shingles.row(row).sort()
        return shingles.where(run_start_mask(shingles.values, shingles.owners))


def _intersection_sizes(query: np.ndarray, sets: RaggedArray) -> np.ndarray:
    """Return the size of the intersection of the sorted ``query`` set with each of ``sets``."""
    return sets.holding(
        query.take(np.searchsorted(query, sets.values), mode="clip") == sets.values
    ).sums(np.int64)
