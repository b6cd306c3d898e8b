"""Single-linkage clustering of positions by distance, without enumerating all nearby pairs.

Space is divided into a grid of cubes small enough that all points in a cube are within the distance threshold.
The cubes form the nodes of a graph, each with a bounded number of neighbours regardless of point density. Two
cubes are connected if their representative points are within the threshold, and the pair is pruned if their
bounding boxes are not. Only the remaining pairs are subdivided and checked again.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, sequence, shiftleft

from stormcell.functions.places import (
    AXES,
    EARTH_RADIUS_KM,
    bounding_box,
    min_box_distance_km,
    chord_km,
    to_cartesian,
    euclidean_km,
)
from stormcell.scaling.components import with_components
from stormcell.scaling.joins import lookup_join
from stormcell.storage import materialize

_AXIS_BITS = 21
_MARGINS_PER_BLOCK = 4
_SPLIT_FACTOR = 4
_EDGE_COLUMNS = ["node", "neighbour"]


def with_proximity_groups(df: DataFrame, max_distance_km: float) -> DataFrame:
    """Add a ``group`` ID shared by rows whose ``position`` values are linked by hops of at most ``max_distance_km``.

    The input is read several times.
    """
    max_chord_km = chord_km(max_distance_km)
    cube_size = max_chord_km / math.sqrt(3)
    if cube_size * ((1 << (_AXIS_BITS - 1)) - 1) < EARTH_RADIUS_KM:
        raise ValueError("the reach must be at least 11 metres")

    points = df.withColumn("point", to_cartesian(col("position")))
    points = points.withColumn("node", _cube_id(col("point"), cube_size))
    cubes = materialize(_pieces(points, cube_size, 0))
    edges = _build_cube_edges(points, cubes, cube_size, max_chord_km)
    groups = with_components(cubes.select("node"), edges).withColumnRenamed(
        "component", "group"
    )
    return lookup_join(points, groups, ["node"]).drop("point", "node")


def _cube_id(point: Column, cube_size: float) -> Column:
    packed_id = lit(0).cast("long")
    for axis in AXES:
        packed_id = (
            shiftleft(packed_id, _AXIS_BITS)
            + floor(point[axis] / cube_size)
            + (1 << (_AXIS_BITS - 1))
        )
    return packed_id


def _pieces(points: DataFrame, cube_size: float, depth: int) -> DataFrame:
    """Return the non-empty cells after ``depth`` subdivisions, each with a bounding box and representative point."""

    def cell_index(level: int) -> Column:
        return array(
            *(
                floor(col("point")[axis] / cube_size * float(_SPLIT_FACTOR**level))
                for axis in AXES
            )
        )

    return points.groupBy(
        "node", cell_index(depth).alias("piece"), cell_index(depth - 1).alias("parent")
    ).agg(bounding_box(col("point")).alias("box"), F.min("point").alias("example"))


def _alias_as_neighbours(cells: DataFrame) -> DataFrame:
    return cells.toDF(
        *("neighbour" if name == "node" else f"other_{name}" for name in cells.columns)
    )


def _build_cube_edges(
    points: DataFrame, cubes: DataFrame, cube_size: float, max_chord_km: float
) -> DataFrame:
    pairs = _classify_pairs(
        _find_nearby_cubes(cubes, max_chord_km + cube_size), max_chord_km
    )
    edges = pairs.where("linked").select(*_EDGE_COLUMNS)
    unresolved = pairs.where(~col("linked"))
    depth = 0
    while not unresolved.isEmpty():
        depth += 1
        unresolved_nodes = unresolved.select(
            explode(array(*_EDGE_COLUMNS)).alias("node")
        ).distinct()
        cells = _pieces(
            lookup_join(points, unresolved_nodes, ["node"], "left_semi"),
            cube_size,
            depth,
        )
        parents = unresolved.select(
            col("piece").alias("parent"), col("other_piece").alias("other_parent")
        )
        pairs = _classify_pairs(
            parents.join(cells, "parent").join(
                _alias_as_neighbours(cells), "other_parent"
            ),
            max_chord_km,
        )
        new_edges = pairs.where("linked").select(*_EDGE_COLUMNS).distinct()
        edges = edges.union(new_edges)
        unresolved = pairs.join(new_edges, _EDGE_COLUMNS, "left_anti")
    return edges


def _find_nearby_cubes(cubes: DataFrame, margin: float) -> DataFrame:
    """Return candidate cube pairs, including all where one's representative is within ``margin`` of the other's box.

    The join key is a spatial block a few cubes wide, which bounds the number of pairs per key.
    """
    block_size = _MARGINS_PER_BLOCK * margin
    left, right = cubes, _alias_as_neighbours(cubes)
    for axis in AXES:
        low = col("box.low")[axis] - margin
        high = col("box.high")[axis] + margin
        blocks = sequence(floor(low / block_size), floor(high / block_size))
        left = left.withColumn(axis, explode(blocks))
        right = right.withColumn(axis, floor(col("other_example")[axis] / block_size))
    return left.join(right, list(AXES)).where(col("node") < col("neighbour"))


def _classify_pairs(pairs: DataFrame, max_chord_km: float) -> DataFrame:
    """Prune cell pairs whose bounding boxes are too far apart, and flag confirmed connections as ``linked``."""
    is_linked = euclidean_km(col("example"), col("other_example")) <= max_chord_km
    candidates = pairs.where(
        min_box_distance_km(col("box"), col("other_box")) <= max_chord_km
    )
    return materialize(
        candidates.select(
            *_EDGE_COLUMNS, "piece", "other_piece", is_linked.alias("linked")
        )
    )
