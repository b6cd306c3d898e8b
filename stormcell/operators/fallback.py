"""Find the nearest available station of the same operator for each outage.

Each operator's stations are partitioned into bounded-size tiles along a Z-order curve. For each alarm, its own tile
is searched first, then only the tiles that could contain a better match. The search is therefore exact at any
distance, and a task holds one tile and a bounded shard of its alarms.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    getbit,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from stormcell.functions.places import (
    COORDINATE_FIELDS,
    bounding_box,
    point_to_box,
    min_box_distance_km,
    great_circle_km,
    to_cartesian,
)
from stormcell.functions.times import epoch_micros
from stormcell.operators.downtime import build_station_episodes
from stormcell.operators.stations import get_station_positions
from stormcell.scaling.arrays import find_nearest_available
from stormcell.scaling.joins import lookup_join
from stormcell.scaling.ordering import with_global_row_number
from stormcell.storage import materialize

_TILE_KEY = ["prestadora", "tile"]
_Z_ORDER_BITS = 20
_ROUNDING_TOLERANCE_KM = 1e-6


def find_fallback_stations(
    registry: DataFrame,
    events: DataFrame,
    stations_per_tile: int = 1024,
    alarms_per_task: int = 100_000,
) -> DataFrame:
    """Return ``fallback_estacao`` and its ``distance_km`` for each alarm with a positive duration.

    Only stations with a position and an operator are considered, using the minimum of each. The fallback is the nearest
    station that is up when the outage starts, with ties broken by lowest number. Both columns are null if there is none.
    """
    stations = _assign_station_tiles(registry, events, stations_per_tile)
    outages = events.where(col("duracao_estimada_minutos") > 0).select(
        "id_alarme",
        "numero_estacao",
        epoch_micros(col("timestamp_evento")).alias("instant"),
    )
    alarms = materialize(
        lookup_join(outages, stations.drop("down"), ["numero_estacao"])
    )
    same_tile_results = materialize(
        alarms.join(
            _search_tiles(alarms, stations, alarms_per_task), "id_alarme", "left"
        )
    )
    other_tile_results = _search_tiles(
        materialize(_find_candidate_tiles(same_tile_results, stations)),
        stations,
        alarms_per_task,
    )
    return (
        same_tile_results.unionByName(other_tile_results, allowMissingColumns=True)
        .groupBy("id_alarme")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("numero_estacao", "prestadora", "found")
            )
        )
        .select(
            "id_alarme",
            "numero_estacao",
            "prestadora",
            "found.fallback_estacao",
            "found.distance_km",
        )
    )


def _assign_station_tiles(
    registry: DataFrame, events: DataFrame, stations_per_tile: int
) -> DataFrame:
    """Return each station's operator, position, ``tile`` and ``down`` array of alternating outage start and end times."""
    operators = (
        registry.groupBy("numero_estacao")
        .agg(F.min("prestadora").alias("prestadora"))
        .dropna()
    )
    geolocated = (
        get_station_positions(registry)
        .join(operators, "numero_estacao")
        .withColumn("curve", _z_order())
    )
    numbered = with_global_row_number(
        geolocated, ["prestadora", "curve", "numero_estacao"]
    )
    bounds = array(epoch_micros(col("episode_start")), epoch_micros(col("episode_end")))
    transitions = sort_array(flatten(collect_list(bounds))).alias("down")
    stations = numbered.join(
        build_station_episodes(events).groupBy("numero_estacao").agg(transitions),
        "numero_estacao",
        "left",
    )
    return materialize(
        stations.withColumn("tile", floor(col("place") / stations_per_tile)).drop(
            "curve", "place"
        )
    )


def _z_order() -> Column:
    cells = [
        floor((col("position")[coord] + 180) / 361 * (1 << _Z_ORDER_BITS))
        for coord in COORDINATE_FIELDS
    ]

    def interleave(acc: Column, bit: Column) -> Column:
        return 4 * acc + 2 * getbit(cells[0], bit) + getbit(cells[1], bit)

    return aggregate(
        sequence(lit(_Z_ORDER_BITS - 1), lit(0)), lit(0).cast("long"), interleave
    )


def _find_candidate_tiles(alarms: DataFrame, stations: DataFrame) -> DataFrame:
    """Pair each alarm with every other tile of its operator that could contain a better match than ``found``."""
    point = to_cartesian(col("position"))
    best_match = col("found")
    search_radius = (
        coalesce(best_match.distance_km, lit(math.inf)) + _ROUNDING_TOLERANCE_KM
    )
    source_tiles = alarms.groupBy(*_TILE_KEY).agg(
        bounding_box(point).alias("home_box"), F.max(search_radius).alias("reach")
    )
    target_tiles = stations.groupBy("prestadora", col("tile").alias("other")).agg(
        bounding_box(point).alias("box"), F.min("numero_estacao").alias("least")
    )
    candidate_pairs = lookup_join(source_tiles, target_tiles, ["prestadora"]).where(
        (col("tile") != col("other"))
        & (min_box_distance_km(col("home_box"), col("box")) <= col("reach"))
    )
    can_prune = best_match.distance_km.eqNullSafe(0) & (
        best_match.fallback_estacao < col("least")
    )
    return (
        lookup_join(
            alarms,
            candidate_pairs.select(*_TILE_KEY, "other", "box", "least"),
            _TILE_KEY,
        )
        .where(
            (min_box_distance_km(point_to_box(point), col("box")) <= search_radius)
            & ~can_prune
        )
        .select(
            "id_alarme", "instant", "position", "prestadora", col("other").alias("tile")
        )
    )


def _search_tiles(
    alarms: DataFrame, stations: DataFrame, alarms_per_task: int
) -> DataFrame:
    """Return ``id_alarme`` and the nearest available station in its tile as ``found``, omitting unmatched alarms."""

    def search_tile(query_table: pa.Table, station_table: pa.Table) -> pa.Table:
        station_table = station_table.sort_by("numero_estacao")
        nearest_idx = find_nearest_available(query_table, station_table)
        matched_alarms = query_table.filter(nearest_idx >= 0)
        fallbacks = station_table.take(nearest_idx[nearest_idx >= 0])
        columns = [
            matched_alarms["id_alarme"],
            matched_alarms["position"],
            fallbacks["numero_estacao"],
            fallbacks["position"],
        ]
        return pa.table(columns, ["id_alarme", "here", "fallback_estacao", "there"])

    shard_counts = materialize(
        alarms.groupBy(*_TILE_KEY).agg(
            ceil(count("*") / alarms_per_task).alias("shares")
        )
    )
    queries = lookup_join(alarms, shard_counts, _TILE_KEY).withColumn(
        "share", pmod(xxhash64("id_alarme"), "shares")
    )
    tiles = stations.join(shard_counts, _TILE_KEY).withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    queries = queries.select(*_TILE_KEY, "share", "id_alarme", "position", "instant")
    # Both sides derive from the stations DataFrame, so re-alias one side to avoid ambiguous column references.
    tiles = tiles.select(
        *(
            col(name).alias(name)
            for name in (*_TILE_KEY, "share", "numero_estacao", "position", "down")
        )
    )
    cogrouped = queries.groupBy(*_TILE_KEY, "share").cogroup(
        tiles.groupBy(*_TILE_KEY, "share")
    )
    position_type = "struct<latitude: double, longitude: double>"
    pairs = cogrouped.applyInArrow(
        search_tile,
        f"id_alarme string, here {position_type}, fallback_estacao string, there {position_type}",
    )
    distance = great_circle_km(col("here"), col("there")).alias("distance_km")
    return pairs.select(
        "id_alarme", struct(distance, "fallback_estacao").alias("found")
    )
