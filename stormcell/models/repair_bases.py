"""Placement of repair crew bases by clustering station locations."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    hypot,
    lit,
    struct,
)

from stormcell.functions.places import COORDINATE_FIELDS
from stormcell.operators.stations import get_station_positions
from stormcell.storage import materialize

Centre = tuple[float, float]

_SUMMARY_CELLS_PER_DEGREE = 100


def place_bases(
    registry: DataFrame,
    bases: int = 12,
    tolerance_degrees: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Choose base locations and assign each station with coordinates to the nearest, by Euclidean distance in degrees.

    Initial centres come from k-means on a grid summary, whose size doesn't grow with the station count. They are
    then refined over all stations until every base has stations and is within the tolerance of their centroid,
    and the number of bases reaches ``bases`` or the number of distinct positions.
    """
    stations = materialize(
        get_station_positions(registry).select("numero_estacao", "position.*")
    )
    centres = _fit_initial_centres(stations, bases, seed)
    while True:
        assignments = _with_nearest_base(stations, centres)
        areas = _summarize_service_areas(assignments).collect()
        farthest_points = sorted(
            (area.farthest for area in areas if area.can_split), reverse=True
        )
        new_centres = [
            (point.latitude, point.longitude)
            for point in farthest_points[: bases - len(areas)]
        ]
        if not new_centres and all(
            math.dist(area.mean, centres[area.base_id]) <= tolerance_degrees
            for area in areas
        ):
            return assignments.drop("distance")
        centres = [tuple(area.mean) for area in sorted(areas)] + new_centres


def _fit_initial_centres(stations: DataFrame, bases: int, seed: int) -> list[Centre]:
    cells = [
        floor(col(coord) * _SUMMARY_CELLS_PER_DEGREE).alias(f"cell_{coord}")
        for coord in COORDINATE_FIELDS
    ]
    centroid = array_to_vector(array(*(avg(coord) for coord in COORDINATE_FIELDS)))
    summary = materialize(
        stations.groupBy(*cells).agg(
            centroid.alias("features"), count("*").alias("stations")
        )
    )
    if bases == 1 or summary.isEmpty():
        return [(0.0, 0.0)]
    # The default solver fails if it finds fewer distinct points than bases.
    model = KMeans(
        k=bases, seed=seed, weightCol="stations", maxIter=50, tol=1e-3, solver="row"
    ).fit(summary)
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def _with_nearest_base(stations: DataFrame, centres: list[Centre]) -> DataFrame:
    candidates = [
        struct(
            hypot(col("latitude") - latitude, col("longitude") - longitude).alias(
                "distance"
            ),
            lit(base_id).alias("base_id"),
            lit(latitude).alias("base_latitude"),
            lit(longitude).alias("base_longitude"),
        )
        for base_id, (latitude, longitude) in enumerate(centres)
    ]
    return stations.withColumn("base", array_min(array(*candidates))).select(
        *stations.columns, "base.*"
    )


def _summarize_service_areas(assignments: DataFrame) -> DataFrame:
    """Return each non-empty service area's centroid, farthest station, and whether it has multiple positions."""
    position = struct(*COORDINATE_FIELDS)
    return assignments.groupBy("base_id").agg(
        array(*(avg(coord) for coord in COORDINATE_FIELDS)).alias("mean"),
        F.max(struct("distance", *COORDINATE_FIELDS)).alias("farthest"),
        (F.min(position) != F.max(position)).alias("can_split"),
    )
