"""Shard documents with a k-d tree over their metadata, grouping similar documents into shards of near-equal bytes."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count_distinct,
    floor,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from stormcell.llm.ranges import with_prefix_sum
from stormcell.llm.rows import (
    array_literal,
    nest_columns,
    unnest_columns,
    materialize_with_row_id,
)
from stormcell.llm.text import text_or_empty
from stormcell.scaling.joins import LookupTable
from stormcell.storage import materialize

_ID_BYTES = 8
# A position on an axis is a grid coordinate followed by a tie-breaking hash, so a split can separate equal coordinates.
_GRID_BITS, _TIE_BITS = 20, 40
_HISTOGRAM_ROWS = 1 << 16
_SMALL_GROUP_FRACTION = 0.02


def assign_shards(
    docs_df: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the ``keep`` columns with ``size`` (the text's UTF-8 bytes plus 8), ``shard`` and a gapless ``slot``.

    Rows are split recursively at the byte-weighted median of their widest dimension until the leaves reach
    ``target_bytes``, or until there are exactly ``shards`` leaves if given. A node with an odd number of leaves is
    split in proportion to the leaves on each side. Widths are normalized over the whole table. Non-numeric
    dimensions are hashed, and null or non-finite values map to the low end of the axis.

    Duplicate texts use the position of one representative and share a shard. A duplicate group can be split only if
    it exceeds 2% of a shard and a boundary falls inside it. Duplicate rows each get their own slot. Some shards
    are empty if there are too few rows.
    """
    text = text_or_empty("text")
    size = (octet_length(text) + _ID_BYTES).cast("long")
    values = array(*(_encode_dimension(docs_df, dimension) for dimension in dimensions))
    rows_df = materialize_with_row_id(
        nest_columns(
            docs_df, keep, id="doc_id", size=size, digest=xxhash64(text), values=values
        )
    )
    bounds = [
        array(*(agg_fn(col("values")[axis]) for axis in range(len(dimensions))))
        for agg_fn in (F.min, F.max)
    ]
    total_bytes, lows, highs = rows_df.agg(
        coalesce(F.sum("size"), lit(0)), *bounds
    ).first()
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    points_df = _with_positions(
        rows_df, lows, highs, small_group=_SMALL_GROUP_FRACTION * total_bytes / shards
    )
    tree = _build_kd_tree(
        materialize(points_df.select("position", "size")), len(dimensions), shards
    )
    sharded_df = points_df.select(
        "row", "size", "id", "digest", "serial", tree.node().alias("shard")
    )
    numbered_df = with_prefix_sum(
        sharded_df, "slot", lit(1), ["id", "digest", "serial"], ["shard"]
    )
    return unnest_columns(numbered_df, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, as one Parquet file per shard sorted by slot."""
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


@dataclass
class _KDTree:
    """A k-d tree of shard ranges. A node's split axis and value are indexed by the first shard of its upper half."""

    axes: list[int]
    cuts: list[int]
    depth: int = 0

    def node(self) -> Column:
        """Return the first shard of the deepest node built so far that contains a row's ``position``."""
        axes = array_literal(self.axes, "int")
        splits = array_literal(self.cuts, "long")

        def descend(node: Column, _: Column) -> Column:
            middle = shiftright(node[0] + node[1], 1)
            in_lower_half = (middle > node[0]) & (
                col("position")[axes[middle]] < splits[middle]
            )
            return when(in_lower_half, array(node[0], middle)).otherwise(
                array(middle, node[1])
            )

        return aggregate(
            array_repeat(lit(0), self.depth),
            array_literal([0, len(self.cuts)], "int"),
            descend,
        )[0]


def _build_kd_tree(points_df: DataFrame, num_dimensions: int, shards: int) -> _KDTree:
    """Build the tree by splitting all nodes of a level at once. Only aggregates are shuffled, never the points."""
    tree = _KDTree([0] * shards, [0] * shards)
    bounds = [
        array(*(agg_fn(col("position")[axis]) for axis in range(num_dimensions)))
        for agg_fn in (F.min, F.max)
    ]
    leaves = {0: shards}
    while nodes_to_split := {
        node: count for node, count in leaves.items() if count > 1
    }:
        assigned_df = points_df.withColumn("node", tree.node())
        axes = [0] * shards
        searches = {}
        for node, weight, lows, highs in (
            assigned_df.groupBy("node").agg(F.sum("size"), *bounds).collect()
        ):
            if count := nodes_to_split.get(node):
                widths = [
                    (high >> _TIE_BITS) - (low >> _TIE_BITS)
                    for low, high in zip(lows, highs)
                ]
                axes[node] = widths.index(max(widths))
                searches[node] = (
                    lows[axes[node]],
                    highs[axes[node]],
                    weight * (count // 2) / count,
                )
        key = col("position")[array_literal(axes, "int")[col("node")]]
        splits = _find_weighted_splits(
            assigned_df.select("node", "size", key.alias("key")), searches
        )
        for node, count in nodes_to_split.items():
            middle = node + count // 2
            tree.axes[middle], tree.cuts[middle] = axes[node], splits.get(node, 0)
            leaves |= {node: count // 2, middle: count - count // 2}
        tree.depth += 1
    return tree


def _find_weighted_splits(
    points_df: DataFrame, searches: dict[int, tuple[int, int, float]]
) -> dict[int, int]:
    """Find the split value for each node that puts the total weight below it closest to the target.

    ``searches`` maps each node to its minimum key, maximum key and target weight. Each pass uses a histogram to
    narrow the key range to the bin where the cumulative weight reaches the target, until one key remains.
    """
    splits = {}
    while searches:
        num_bins = max(16, _HISTOGRAM_ROWS // len(searches))
        bin_specs = {
            node: [low, high, (high - low) // num_bins + 1]
            for node, (low, high, _) in searches.items()
        }
        bin_spec = get(
            array_literal(
                [bin_specs.get(node) for node in range(max(bin_specs) + 1)],
                "array<long>",
            ),
            col("node"),
        )
        key = col("key")
        histogram = points_df.groupBy(
            "node",
            when(key.between(bin_spec[0], bin_spec[1]), key - key % bin_spec[2]).alias(
                "bin"
            ),
        )
        bins_by_node = defaultdict(list)
        for node, bin_start, *bin_stats in histogram.agg(
            F.min("key"), F.max("key"), F.sum("size")
        ).collect():
            if bin_start is not None:
                bins_by_node[node].append(bin_stats)
        for node, node_bins in bins_by_node.items():
            target_weight = searches.pop(node)[2]
            for low, high, weight in sorted(node_bins):
                if target_weight < weight:
                    break
                target_weight -= weight
            if low < high:
                searches[node] = (low, high, target_weight)
            else:
                splits[node] = low + (target_weight > weight / 2)
    return splits


def _with_positions(
    rows_df: DataFrame, lows: list, highs: list, small_group: float
) -> DataFrame:
    """Add ``position``. Duplicate texts are adjacent on every axis, and those in a small group share one position."""
    groups_df = rows_df.groupBy("digest").agg(
        F.min("values").alias("shared"),
        F.count("*").alias("copies"),
        (count_distinct("id") == F.count("*")).alias("ids_differ"),
    )
    points_df = LookupTable(groups_df.where(col("copies") > 1), ["digest"]).join(
        rows_df, "left"
    )
    member_id = when(col("ids_differ"), xxhash64("id")).otherwise(col("serial"))
    is_splittable = col("copies") * col("size") > small_group
    member_hash = shiftrightunsigned(
        xxhash64(when(is_splittable, member_id)), _TIE_BITS // 2
    )
    tiebreaker = shiftrightunsigned(
        col("digest").bitwiseXOR(member_hash), 64 - _TIE_BITS
    )

    def compute_position(axis: int) -> Column:
        low, high = lows[axis] or 0.0, highs[axis] or 0.0
        normalized = coalesce(
            (coalesce("shared", "values")[axis] - low) / (high - low or 1.0), lit(0.0)
        )
        return shiftleft(floor(normalized * (1 << _GRID_BITS)), _TIE_BITS) + tiebreaker

    return points_df.withColumn(
        "position", array(*map(compute_position, range(len(lows))))
    )


def _encode_dimension(docs_df: DataFrame, dimension: Column | str) -> Column:
    value = col(dimension) if isinstance(dimension, str) else dimension
    if isinstance(docs_df.select(value).schema[0].dataType, NumericType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return when(value.isNotNull(), xxhash64(value).cast("double"))
