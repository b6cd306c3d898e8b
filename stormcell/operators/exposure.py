"""Station outage risk from rainfall, and deterministic outage sampling based on that risk.

Stations are joined to hourly rainfall on locality. When only totals are needed, one side is pre-aggregated
before the join to avoid generating every station-hour pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, conv, count, lit, md5, substring, when

from stormcell.functions.bands import DEFAULT_RISK_RULE, RiskRule
from stormcell.functions.places import Locality
from stormcell.functions.times import Period, hour_text
from stormcell.operators.geography import find_nearest_gauges
from stormcell.operators.rain import (
    aggregate_locality_hours,
    aggregate_measured_gauge_hours,
    filter_readings_between,
)
from stormcell.operators.stations import (
    LOCALITY_KEYS,
    count_stations_by_fleet,
    get_fleet_stations,
    get_locality_station_pairs,
)
from stormcell.scaling.joins import lookup_join, repartition_for_fanout
from stormcell.storage import materialize


def get_storm_hours(
    readings: DataFrame, period: Period, locality: Locality | None = None
) -> DataFrame:
    """Return hourly rainfall for a period, optionally filtered to one locality."""
    if locality is not None:
        readings = readings.where(locality.matches())
    return aggregate_locality_hours(
        filter_readings_between(readings, period.start, period.end)
    )


def join_station_hours(stations: DataFrame, hourly_rain: DataFrame) -> DataFrame:
    """Join each station to the hourly rainfall of its locality."""
    return lookup_join(
        repartition_for_fanout(stations, "numero_estacao"), hourly_rain, LOCALITY_KEYS
    )


def exposure_grid(
    registry: DataFrame,
    readings: DataFrame,
    locality: Locality,
    period: Period,
    rule: RiskRule = DEFAULT_RISK_RULE,
) -> DataFrame:
    """Build the station-hour pairs for a locality and period, with outage risk scored from hourly rainfall."""
    rain = col("chuva_mm")
    scored_hours = get_storm_hours(readings, period, locality).withColumns(
        {"prob_queda": rule.probability(rain), "base_minutes": rule.base_minutes(rain)}
    )
    return join_station_hours(
        get_locality_station_pairs(registry.where(locality.matches())), scored_hours
    ).drop(*LOCALITY_KEYS)


def sample_outages(
    stations: DataFrame,
    hourly_rain: DataFrame,
    seed: int,
    rule: RiskRule = DEFAULT_RISK_RULE,
) -> DataFrame:
    """Sample each station-hour pair with its rainfall-based outage probability, and draw ``duracao_minutos``.

    Both random values derive solely from the MD5 digest of ``seed|station|yyyy-MM-dd HH``, so the sample
    is reproducible across input orderings, partitionings, task retries and other tools.
    """
    rain = col("chuva_mm")

    def digest_uint32(start_pos: int) -> Column:
        return conv(substring("_digest", start_pos, 8), 16, 10).cast("long")

    return (
        join_station_hours(
            stations, hourly_rain.withColumn("_hour", hour_text(col("hora")))
        )
        .withColumn(
            "_digest", md5(concat_ws("|", lit(str(seed)), "numero_estacao", "_hour"))
        )
        .where(digest_uint32(1) / 2**32 < rule.probability(rain))
        .withColumn("duracao_minutos", rule.drawn_minutes(rain, digest_uint32(9)))
        .drop("_hour", "_digest")
    )


def compute_station_exposure(
    registry: DataFrame, readings: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE
) -> DataFrame:
    """Compute each station's expected outages and downtime minutes from all rainfall in its locality."""
    locality_exposure = (
        aggregate_locality_hours(readings)
        .groupBy(*LOCALITY_KEYS)
        .agg(*_exposure_aggregates(rule))
    )
    return lookup_join(
        get_locality_station_pairs(registry), locality_exposure, LOCALITY_KEYS, "left"
    ).fillna({"hours": 0})


def compute_nearest_gauge_exposure(
    registry: DataFrame,
    gauges: DataFrame,
    readings: DataFrame,
    rule: RiskRule = DEFAULT_RISK_RULE,
) -> DataFrame:
    """Compute each geolocated station's exposure from the nearest gauge that has rainfall measurements.

    Unlike locality-based exposure, this covers municipalities that have no gauge.
    """
    gauge_exposure = materialize(
        aggregate_measured_gauge_hours(readings)
        .groupBy("codigo_posto")
        .agg(*_exposure_aggregates(rule))
    )
    stations = find_nearest_gauges(
        registry, gauges.join(gauge_exposure, "codigo_posto", "left_semi")
    )
    return lookup_join(stations, gauge_exposure, ["codigo_posto"], "left").fillna(
        {"hours": 0}
    )


def compute_operator_exposure(
    registry: DataFrame, readings: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE
) -> DataFrame:
    """Compute the number of stations exposed to heavy rain and the expected outages, per state, operator and hour."""
    fleet_sizes = count_stations_by_fleet(get_fleet_stations(registry))
    rain = col("chuva_mm")
    station_count = col("stations")
    return (
        fleet_sizes.join(aggregate_locality_hours(readings), list(LOCALITY_KEYS))
        .groupBy("uf", "prestadora", "hora")
        .agg(
            F.sum(station_count).alias("stations"),
            F.sum(when(rule.is_heavy(rain), station_count).otherwise(0)).alias(
                "stations_at_risk"
            ),
            F.sum(station_count * rule.probability(rain)).alias("expected_outages"),
        )
    )


def _exposure_aggregates(rule: RiskRule) -> list[Column]:
    rain = col("chuva_mm")
    probability = rule.probability(rain)
    return [
        count("*").alias("hours"),
        F.sum(probability).alias("expected_outages"),
        F.sum(probability * rule.mean_minutes(rain)).alias("expected_minutes"),
        F.max(probability).alias("worst_probability"),
    ]
