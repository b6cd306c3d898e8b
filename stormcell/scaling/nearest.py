"""Exact nearest-neighbour search by great-circle distance, without a full cross join.

Targets that fit the broadcast limit are searched in memory by every task. Otherwise, a hierarchical grid groups
query positions into areas and targets into cells. Each area inherits its parent area's candidate cells and prunes
those that are farther away than a known target. This leaves only a few candidate cells per area, regardless of
the distance to the nearest target.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    pandas_udf,
    sequence,
    struct,
)

from stormcell.functions.places import (
    COORDINATE_FIELDS,
    bounding_box,
    point_to_box,
    min_box_distance_km,
    max_box_distance_km,
    great_circle_km,
    to_cartesian,
)
from stormcell.scaling.arrays import find_nearest_indices
from stormcell.scaling.joins import LookupTable, lookup_join, repartition_for_fanout
from stormcell.storage import materialize

_TOP_CELL_DEGREES = 90.0
_SPLIT_FACTOR = 4
_GRID_LEVELS = 20
_MAX_TARGETS_PER_CELL = 32
_MAX_INITIAL_CELLS = 32
_ROUNDING_TOLERANCE_KM = 1e-6


def with_nearest_target(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the nearest ``target`` and its ``distance_km`` to distinct rows that have a ``position``.

    ``targets`` has a ``target`` name and a ``position``. Ties go to the name that sorts first, and both columns
    are null if there are no targets.
    """
    target_lookup = LookupTable(
        targets.groupBy(col("position").alias("place")).agg(
            F.min("target").alias("target")
        ),
        ["place"],
    )
    if target_lookup.fits_broadcast:
        return _search_in_memory(df, target_lookup.table)
    return _search_by_grid(materialize(df), target_lookup.table)


def _search_in_memory(df: DataFrame, targets: DataFrame) -> DataFrame:
    flat_targets = targets.select("target", "place.*")
    sorted_targets = flat_targets.toArrow().sort_by("target").to_pandas()
    if sorted_targets.empty:
        return df.withColumns(
            {
                "target": lit(None).cast("string"),
                "distance_km": lit(None).cast("double"),
            }
        )
    broadcast_targets = df.sparkSession.sparkContext.broadcast(sorted_targets)

    @pandas_udf(flat_targets.schema)
    def find_nearest(positions: pd.DataFrame) -> pd.DataFrame:
        targets_pdf = broadcast_targets.value
        coordinate_columns = list(COORDINATE_FIELDS)
        return targets_pdf.iloc[
            find_nearest_indices(
                positions[coordinate_columns].to_numpy(),
                targets_pdf[coordinate_columns].to_numpy(),
            )
        ]

    # Sorting keeps the positions in each batch close together, so most targets can be pruned at once.
    matched = df.sortWithinPartitions("position.latitude").withColumn(
        "nearest", find_nearest("position")
    )
    distance = great_circle_km(col("position"), col("nearest")).alias("distance_km")
    return matched.select(*df.columns, "nearest.target", distance)


def _search_by_grid(df: DataFrame, targets: DataFrame) -> DataFrame:
    position = col("position")
    levels = _select_grid_levels(targets)
    candidates = _find_candidates(df.select(position.alias("place")), targets, levels)
    pairs = lookup_join(
        df.withColumn("area", _cell_index(position, levels.stop)),
        candidates,
        ["area"],
        "left",
    )

    distance = great_circle_km(position, col("place")).alias("distance_km")
    nearest = pairs.groupBy(*df.columns).agg(
        F.min(struct(distance, "target")).alias("nearest")
    )
    return nearest.select(*df.columns, "nearest.target", "nearest.distance_km")


def _select_grid_levels(targets: DataFrame) -> range:
    """Return the levels to search, from the finest with few cells to the coarsest with few targets in every cell."""
    targets_by_level = targets.withColumn(
        "level", explode(sequence(lit(0), lit(_GRID_LEVELS)))
    )
    cell_counts = targets_by_level.groupBy(
        "level", _cell_index(col("place"), col("level"))
    ).count()
    level_stats = cell_counts.groupBy("level").agg(count("*"), F.max("count")).collect()
    last = min(
        (
            level
            for level, _, max_targets in level_stats
            if max_targets <= _MAX_TARGETS_PER_CELL
        ),
        default=_GRID_LEVELS,
    )
    first = max(
        (
            level
            for level, num_cells, _ in level_stats
            if num_cells <= _MAX_INITIAL_CELLS
        ),
        default=last,
    )
    return range(min(first, last), last + 1)


def _find_candidates(
    queries: DataFrame, targets: DataFrame, levels: range
) -> DataFrame:
    """Return the candidate nearest targets for each query ``area``, one level finer than the last in ``levels``."""
    position = col("place")
    top_cell = _cell_index(position, levels.start - 1)
    top_target_cells = array(
        *(lit(cell) for (cell,) in targets.select(top_cell).distinct().collect())
    )
    candidates = queries.select(top_cell.alias("area")).distinct()
    candidates = candidates.withColumn(
        "cell", explode(top_target_cells.cast("array<array<bigint>>"))
    )

    point = to_cartesian(position)
    leaf_cells = targets.withColumns(
        {
            "parent": _cell_index(position, levels[-1]),
            "box": point_to_box(point),
            "example": point,
        }
    )
    for level, cells in enumerate(
        [*(_summarize_cells(targets, grid_level) for grid_level in levels), leaf_cells],
        start=levels.start,
    ):
        areas = (
            _summarize_cells(queries, level)
            .select("cell", "parent", "box")
            .toDF("area", "outer", "area_box")
        )
        inherited = repartition_for_fanout(
            areas.join(
                candidates.select("area", "cell").toDF("outer", "parent"), "outer"
            ),
            "area",
        )
        children = LookupTable(cells, ["parent"])
        candidates = _prune_candidates(
            children.join(
                inherited if children.fits_broadcast else materialize(inherited)
            )
        )
    return candidates.select("area", "place", "target")


def _cell_index(position: Column, level: Column | int) -> Column:
    cells_per_top_cell = F.pow(lit(_SPLIT_FACTOR), lit(level))
    return array(
        *(
            floor(position[field] / _TOP_CELL_DEGREES * cells_per_top_cell)
            for field in COORDINATE_FIELDS
        )
    )


def _summarize_cells(df: DataFrame, level: int) -> DataFrame:
    """Return a level's non-empty cells, each with the bounding box of its points and one representative point."""
    position = col("place")
    return (
        df.withColumn("point", to_cartesian(position))
        .groupBy(
            _cell_index(position, level).alias("cell"),
            _cell_index(position, level - 1).alias("parent"),
        )
        .agg(bounding_box(col("point")).alias("box"), F.min("point").alias("example"))
    )


def _prune_candidates(pairs: DataFrame) -> DataFrame:
    """Drop (area, cell) pairs whose minimum distance exceeds the upper bound set by a cell's representative point."""
    area_box = col("area_box")
    upper_bound = F.min(max_box_distance_km(area_box, col("example"))).over(
        Window.partitionBy("area")
    )
    is_within_bound = (
        min_box_distance_km(area_box, col("box"))
        <= col("assured_km") + _ROUNDING_TOLERANCE_KM
    )
    return pairs.withColumn("assured_km", upper_bound).where(is_within_bound)
