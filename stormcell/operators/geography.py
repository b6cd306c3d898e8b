"""Geospatial station analysis: nearest gauges, shared sites and correlated failures."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    try_divide,
)

from stormcell.functions.places import parse_position
from stormcell.functions.times import hour_number
from stormcell.operators.rollups import get_alarmed_station_hours
from stormcell.operators.stations import get_station_positions
from stormcell.scaling.components import with_components
from stormcell.scaling.joins import lookup_join
from stormcell.scaling.nearest import with_nearest_target
from stormcell.scaling.proximity import with_proximity_groups
from stormcell.storage import materialize


def find_nearest_gauges(registry: DataFrame, gauges: DataFrame) -> DataFrame:
    """Return the nearest gauge and its distance for each geolocated station, with no distance limit."""
    position = parse_position(col("latitude"), col("longitude"))
    targets = gauges.select(
        col("codigo_posto").alias("target"), position.alias("position")
    ).dropna()
    matches = with_nearest_target(get_station_positions(registry), targets)
    return matches.select(
        "numero_estacao", col("target").alias("codigo_posto"), "distance_km"
    )


def cluster_shared_sites(registry: DataFrame, reach_km: float = 0.05) -> DataFrame:
    """Assign geolocated stations to sites using single-linkage clustering with a ``reach_km`` distance threshold."""
    stations = materialize(
        with_proximity_groups(materialize(get_station_positions(registry)), reach_km)
    )
    sites = stations.groupBy("group").agg(
        F.min("numero_estacao").alias("site_id"), count("*").alias("site_stations")
    )
    return lookup_join(stations, sites, ["group"]).select(
        "numero_estacao", "site_id", "site_stations"
    )


def count_joint_failures(sites: DataFrame, events: DataFrame) -> DataFrame:
    """For each multi-station site, count the hours in which any, several and all of its stations raised alarms.

    A high ``joint_share`` suggests a shared power supply, where a single battery would protect the whole site.
    """
    site_keys = ["site_id", "site_stations"]
    alarmed_count = col("alarmed")
    return (
        sites.where(col("site_stations") > 1)
        .join(get_alarmed_station_hours(events), "numero_estacao", "left")
        .groupBy(*site_keys, "hora")
        .agg(count("hora").alias("alarmed"))
        .groupBy(*site_keys)
        .agg(
            count_if(alarmed_count > 0).alias("hours_any"),
            count_if(alarmed_count > 1).alias("hours_several"),
            count_if(alarmed_count == col("site_stations")).alias("hours_all"),
        )
        .withColumn("joint_share", try_divide("hours_several", "hours_any"))
    )


def cluster_incident_cells(
    registry: DataFrame,
    events: DataFrame,
    cells_per_degree: int = 4,
    min_stations: int = 2,
) -> DataFrame:
    """Cluster (hour, latitude, longitude) grid cells with at least ``min_stations`` alarmed stations into incidents.

    An incident is a connected component of adjacent cells, including diagonals, identified by its minimum cell.
    """
    grid_cols = [
        floor(col(f"position.{coord}") * cells_per_degree).cast("int").alias(name)
        for coord, name in (("latitude", "cell_lat"), ("longitude", "cell_lon"))
    ]
    # Node IDs follow the cell sort order. The stride is padded so neighbour offsets never wrap into another row.
    stride = 360 * cells_per_degree + 2
    node_id = (hour_number(col("hora")) * stride + col("cell_lat")) * stride + col(
        "cell_lon"
    )
    cells = materialize(
        get_alarmed_station_hours(events)
        .join(get_station_positions(registry), "numero_estacao")
        .groupBy("hora", *grid_cols)
        .agg(count("*").alias("stations"))
        .where(col("stations") >= min_stations)
        .withColumn("node", node_id)
    )

    offsets = [
        (d_hour * stride + d_lat) * stride + d_lon
        for d_hour, d_lat, d_lon in product((-1, 0, 1), repeat=3)
    ]
    candidate_edges = cells.select(
        "node", explode(lit([offset for offset in offsets if offset > 0])).alias("step")
    )
    edges = candidate_edges.select(
        "node", (col("node") + col("step")).alias("neighbour")
    ).join(cells.select(col("node").alias("neighbour")), "neighbour", "left_semi")

    labelled_cells = materialize(with_components(cells, edges))
    incidents = labelled_cells.groupBy("component").agg(
        min_by("hora", "node").alias("incident_hora"),
        min_by("cell_lat", "node").alias("incident_lat"),
        min_by("cell_lon", "node").alias("incident_lon"),
        count("*").alias("incident_cells"),
    )
    return lookup_join(labelled_cells, incidents, ["component"]).drop(
        "node", "component"
    )
