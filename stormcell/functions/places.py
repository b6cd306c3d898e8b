"""Geospatial expressions for localities, coordinates and distances."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    greatest,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    struct,
    upper,
    when,
)

from stormcell.functions.text import parse_decimal

EARTH_RADIUS_KM = 6371.0
COORDINATE_FIELDS = ("latitude", "longitude")
AXES = ("x", "y", "z")


@dataclass(frozen=True)
class Locality:
    """A municipality and its state. The municipality name is matched case-insensitively."""

    uf: str
    municipio: str

    def matches(self) -> Column:
        """Return whether a row's ``uf`` and ``municipio`` match this locality."""
        return (col("uf") == self.uf) & (upper("municipio") == self.municipio.upper())


def parse_position(latitude_text: Column, longitude_text: Column) -> Column:
    """Parse a struct of ``latitude`` and ``longitude``; null if either is masked, malformed or out of range."""
    latitude = parse_decimal(latitude_text)
    longitude = parse_decimal(longitude_text)
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return when(
        in_range, struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two positions; null if either is null."""
    sin_half_dlat = sin(radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    # Rounding error can push the haversine of antipodal points just above 1.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def to_cartesian(position: Column) -> Column:
    """Convert a position to Earth-centred Cartesian coordinates, in kilometres.

    Euclidean distances preserve great-circle ordering, with no discontinuity at the poles or the antimeridian.
    """
    latitude = radians(position["latitude"])
    longitude = radians(position["longitude"])
    return struct(
        (EARTH_RADIUS_KM * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def euclidean_km(start: Column, end: Column) -> Column:
    """Return the Euclidean distance between two Cartesian points."""
    return _euclidean_norm([start[axis] - end[axis] for axis in AXES])


def bounding_box(point: Column) -> Column:
    """Aggregate: return the ``low`` and ``high`` corners of the points' axis-aligned bounding box."""
    return struct(
        struct(*(F.min(point[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(point[axis]).alias(axis) for axis in AXES)).alias("high"),
    )


def point_to_box(point: Column) -> Column:
    """Return the bounding box of a single point."""
    return struct(point.alias("low"), point.alias("high"))


def min_box_distance_km(box_a: Column, box_b: Column) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes."""
    return _euclidean_norm(
        [
            greatest(
                box_a["low"][axis] - box_b["high"][axis],
                box_b["low"][axis] - box_a["high"][axis],
                lit(0.0),
            )
            for axis in AXES
        ]
    )


def max_box_distance_km(box: Column, point: Column) -> Column:
    """Return the maximum Euclidean distance from ``point`` to any point in ``box``."""
    return _euclidean_norm(
        [
            greatest(point[axis] - box["low"][axis], box["high"][axis] - point[axis])
            for axis in AXES
        ]
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(sum(F.pow(component, 2) for component in components))
