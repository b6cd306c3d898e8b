"""Rule-based attribution of each alarm's likely cause, from rainfall, neighbouring stations and station history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from stormcell.functions.bands import DEFAULT_RISK_RULE, RiskRule
from stormcell.functions.times import hour_number, hourly_sequence
from stormcell.operators.rain import (
    LOCALITY_HOUR_KEYS,
    aggregate_measured_locality_hours,
)
from stormcell.operators.rollups import event_hour, peak_rain
from stormcell.operators.stations import (
    LOCALITY_KEYS,
    normalize_locality,
    count_stations_by_locality,
)
from stormcell.operators.weather_impact import (
    DEFAULT_MASS_OUTAGE_THRESHOLD,
    MassOutageThreshold,
    count_affected_by_hour,
)
from stormcell.scaling.joins import lookup_join
from stormcell.storage import materialize

_STATION_HOUR_KEY = ["numero_estacao", "hora"]


@dataclass(frozen=True)
class CauseThresholds:
    """Thresholds used to classify alarm causes."""

    risk: RiskRule = DEFAULT_RISK_RULE
    mass_outage: MassOutageThreshold = DEFAULT_MASS_OUTAGE_THRESHOLD
    rain_hours: int = 3
    past_hours: int = 72
    least_unexplained_alarms: int = 5


DEFAULT_CAUSE_THRESHOLDS = CauseThresholds()


def attribute_causes(
    events: DataFrame,
    registry: DataFrame,
    readings: DataFrame,
    thresholds: CauseThresholds = DEFAULT_CAUSE_THRESHOLDS,
) -> DataFrame:
    """Label each alarm with a ``cause`` and its supporting evidence. The first matching rule applies.

    ``faulty_station``: in the lookback window, including the current hour, the station sent several alarms that
    neither of the next two causes explains. ``storm``: the station reported heavy rain, or its locality's gauges
    measured it in recent hours. ``grid_failure``: its locality had a mass outage. ``background``: all other alarms.
    """
    is_storm = thresholds.risk.is_heavy(col("rain_mm"))
    is_mass_outage = coalesce(thresholds.mass_outage.reached(), lit(False))
    lookback_window = (
        Window.partitionBy("numero_estacao")
        .orderBy(hour_number(col("hora")))
        .rangeBetween(-thresholds.past_hours, 0)
    )
    unexplained_count = F.sum(
        when(is_storm | is_mass_outage, 0).otherwise(col("alarms"))
    ).over(lookback_window)
    cause = (
        when(
            col("unexplained_alarms") >= thresholds.least_unexplained_alarms,
            "faulty_station",
        )
        .when(is_storm, "storm")
        .when(is_mass_outage, "grid_failure")
        .otherwise("background")
    )
    hourly_causes = (
        _build_evidence(events, registry, readings, thresholds.rain_hours)
        .withColumn("unexplained_alarms", unexplained_count)
        .select(
            *_STATION_HOUR_KEY,
            cause.alias("cause"),
            "rain_mm",
            "stations",
            "affected",
            "unexplained_alarms"
        )
    )
    alarms = events.select(
        "id_alarme", "numero_estacao", "timestamp_evento", event_hour("hora")
    )
    return lookup_join(alarms, hourly_causes, _STATION_HOUR_KEY).drop("hora")


def _build_evidence(
    events: DataFrame, registry: DataFrame, readings: DataFrame, rain_hours: int
) -> DataFrame:
    """Enrich each station-hour that has alarms with recent rainfall and, if registered, locality outage counts."""
    station_hours = materialize(
        events.groupBy("numero_estacao", event_hour("hora")).agg(
            count("*").alias("alarms"), peak_rain()
        )
    )
    primary_localities = materialize(_get_primary_localities(registry))
    gauge_peaks = (
        aggregate_measured_locality_hours(readings)
        .withColumn("hora", explode(hourly_sequence(col("hora"), lit(rain_hours))))
        .groupBy(*LOCALITY_HOUR_KEYS)
        .agg(F.max("chuva_mm").alias("gauge_mm"))
    )
    locality_stats = (
        count_affected_by_hour(station_hours, primary_localities)
        .join(count_stations_by_locality(primary_localities), list(LOCALITY_KEYS))
        .join(gauge_peaks, list(LOCALITY_HOUR_KEYS), "left")
    )
    with_locality = station_hours.join(primary_localities, "numero_estacao", "left")
    evidence = lookup_join(with_locality, locality_stats, LOCALITY_HOUR_KEYS, "left")
    return evidence.withColumn("rain_mm", greatest("gauge_mm", "chuva_maxima_mm"))


def _get_primary_localities(registry: DataFrame) -> DataFrame:
    """Return each station's most frequent locality in the registry."""
    locality_counts = (
        normalize_locality(registry)
        .dropna(subset="numero_estacao")
        .groupBy("numero_estacao", *LOCALITY_KEYS)
        .count()
    )
    most_frequent = min_by(
        struct(*LOCALITY_KEYS), struct(-col("count"), *LOCALITY_KEYS)
    )
    return (
        locality_counts.groupBy("numero_estacao")
        .agg(most_frequent.alias("home"))
        .select("numero_estacao", "home.*")
    )
