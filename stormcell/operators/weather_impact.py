"""Compare alarms with rainfall to validate the risk rule and find outages that the weather does not explain."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from stormcell.functions.bands import DEFAULT_RISK_RULE, RiskRule
from stormcell.functions.times import at, hour_number, hours, hourly_sequence
from stormcell.operators.rain import (
    LOCALITY_HOUR_KEYS,
    find_heavy_rain_spells,
    aggregate_measured_locality_hours,
    filter_readings_before,
)
from stormcell.operators.rollups import get_alarmed_station_hours, event_hour
from stormcell.operators.stations import (
    LOCALITY_KEYS,
    normalize_locality,
    count_stations_by_locality,
    get_locality_station_pairs,
)
from stormcell.scaling.joins import lookup_join
from stormcell.storage import materialize


@dataclass(frozen=True)
class MassOutageThreshold:
    """Minimum count and percentage of a locality's stations that must alarm within one hour for a mass outage."""

    least_stations: int = 3
    least_percent: int = 30

    def reached(self) -> Column:
        """Return whether a row's ``affected`` count, out of its ``stations``, meets both minimums."""
        affected = col("affected")
        return (affected >= self.least_stations) & (
            affected * 100 >= col("stations") * self.least_percent
        )


DEFAULT_MASS_OUTAGE_THRESHOLD = MassOutageThreshold()


def count_affected_by_hour(station_hours: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the stations with an alarm per locality and hour, as ``affected``."""
    with_locality = station_hours.join(stations, "numero_estacao")
    return with_locality.groupBy(*LOCALITY_HOUR_KEYS).agg(count("*").alias("affected"))


def with_affected_counts(
    rain_hours: DataFrame, register: DataFrame, events: DataFrame
) -> DataFrame:
    """Add ``stations`` and ``affected`` counts to each locality-hour, dropping localities with no stations."""
    stations = get_locality_station_pairs(register)
    affected = count_affected_by_hour(get_alarmed_station_hours(events), stations)
    return (
        rain_hours.join(count_stations_by_locality(stations), list(LOCALITY_KEYS))
        .join(affected, list(LOCALITY_HOUR_KEYS), "left")
        .fillna({"affected": 0})
    )


def count_hits_by_rain_class(
    register: DataFrame,
    readings: DataFrame,
    events: DataFrame,
    before: datetime,
    class_columns: list[Column],
) -> DataFrame:
    """Count measured ``station_hours`` and those with an alarm (``hit_hours``) per rain class, before the cutoff."""
    rain_hours = aggregate_measured_locality_hours(
        filter_readings_before(readings, before)
    )
    return (
        with_affected_counts(rain_hours, register, events)
        .groupBy(*class_columns)
        .agg(
            F.sum("stations").alias("station_hours"),
            F.sum("affected").alias("hit_hours"),
        )
    )


def compute_outage_rates(
    register: DataFrame,
    readings: DataFrame,
    events: DataFrame,
    before: datetime,
    rule: RiskRule = DEFAULT_RISK_RULE,
) -> DataFrame:
    """Compare each rain band's rule probability with the observed share of station-hours that had an alarm."""
    rain = col("chuva_mm")
    band_columns = [
        rule.from_mm(rain).alias("band_from_mm"),
        rule.probability(rain).alias("rule_probability"),
    ]
    hit_counts = count_hits_by_rain_class(
        register, readings, events, before, band_columns
    )
    return hit_counts.withColumn(
        "observed_rate", col("hit_hours") / col("station_hours")
    )


def compare_durations_by_band(
    events: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE
) -> DataFrame:
    """Count alarms with a duration below, within or above the expected range, per operator and rain band."""
    rain = col("chuva_mm_no_momento")
    duration = col("duracao_estimada_minutos")
    extra_minutes = col("extra")
    min_extra = rule.least_extra_minutes
    max_extra = rule.most_extra_minutes
    return (
        events.where(duration.isNotNull())
        .withColumn("extra", duration.cast("long") - rule.base_minutes(rain))
        .groupBy("prestadora", rule.from_mm(rain).alias("band_from_mm"))
        .agg(
            count("*").alias("alarms"),
            avg(duration).alias("mean_minutes"),
            count_if(extra_minutes < min_extra).alias("shorter"),
            count_if(extra_minutes.between(min_extra, max_extra)).alias("in_range"),
            count_if(extra_minutes > max_extra).alias("longer"),
        )
    )


def compute_lag_correlations(
    readings: DataFrame, events: DataFrame, before: datetime, max_lag_hours: int = 6
) -> DataFrame:
    """Correlate hourly rainfall with the alarm count ``lag_hours`` later, per locality and lag."""
    alarm_counts = (
        normalize_locality(events)
        .groupBy(*LOCALITY_KEYS, event_hour("hora"))
        .agg(count("*").alias("alarms"))
    )
    lagged_pairs = (
        aggregate_measured_locality_hours(filter_readings_before(readings, before))
        .withColumn("lag_hours", explode(sequence(lit(0), lit(max_lag_hours))))
        .withColumn("hora", col("hora") + hours(col("lag_hours")))
        .join(alarm_counts, list(LOCALITY_HOUR_KEYS), "left")
        .fillna({"alarms": 0})
    )
    has_variance = (F.min("chuva_mm") < F.max("chuva_mm")) & (
        F.min("alarms") < F.max("alarms")
    )
    pearson = try_divide(
        covar_pop("chuva_mm", "alarms"), stddev_pop("chuva_mm") * stddev_pop("alarms")
    )
    return lagged_pairs.groupBy(*LOCALITY_KEYS, "lag_hours").agg(
        count("*").alias("hours"), when(has_variance, pearson).alias("correlation")
    )


def with_recent_rain(rain_hours: DataFrame, span_hours: int) -> DataFrame:
    """Add each locality's ``peak_mm`` and ``measured_hours`` over a trailing window that includes the current hour."""
    window = (
        Window.partitionBy(*LOCALITY_KEYS)
        .orderBy(hour_number(col("hora")))
        .rangeBetween(1 - span_hours, 0)
    )
    return rain_hours.withColumns(
        {
            "peak_mm": F.max("chuva_mm").over(window),
            "measured_hours": count("chuva_mm").over(window),
        }
    )


def find_dry_weather_outages(
    register: DataFrame,
    readings: DataFrame,
    events: DataFrame,
    dry_hours: int = 3,
    threshold: MassOutageThreshold = DEFAULT_MASS_OUTAGE_THRESHOLD,
    rule: RiskRule = DEFAULT_RISK_RULE,
) -> DataFrame:
    """Find mass outages whose trailing window of ``dry_hours`` was fully measured and had no heavy rain."""
    recent_rain = with_recent_rain(
        aggregate_measured_locality_hours(readings), dry_hours
    )
    dry_periods = recent_rain.where(
        (col("measured_hours") == dry_hours) & ~rule.is_heavy(col("peak_mm"))
    )
    outages = with_affected_counts(dry_periods, register, events).where(
        threshold.reached()
    )
    return outages.select(*LOCALITY_HOUR_KEYS, "stations", "affected", "peak_mm")


def compute_spell_impact(
    readings: DataFrame,
    events: DataFrame,
    before: datetime,
    rule: RiskRule = DEFAULT_RISK_RULE,
) -> DataFrame:
    """Aggregate alarms for each heavy rain spell that ended by ``before``, matching on locality and event hour.

    ``recovered_at`` is the latest estimated end time of the matched outages.
    """
    spell_keys = [*LOCALITY_KEYS, "spell_start"]
    spells = materialize(
        find_heavy_rain_spells(readings, rule).where(col("spell_end") <= at(before))
    )
    spell_hours = spells.select(
        *spell_keys,
        explode(hourly_sequence(col("spell_start"), col("hours"))).alias("hora")
    )
    alarms = normalize_locality(events).select(
        *LOCALITY_KEYS, event_hour("hora"), "numero_estacao", "timestamp_fim_estimado"
    )
    impact = (
        lookup_join(alarms, materialize(spell_hours), LOCALITY_HOUR_KEYS)
        .groupBy(*spell_keys)
        .agg(
            count("*").alias("alarms"),
            count_distinct("numero_estacao").alias("stations_hit"),
            F.max("timestamp_fim_estimado").alias("recovered_at"),
        )
    )
    return spells.join(impact, spell_keys, "left").fillna(
        {"alarms": 0, "stations_hit": 0}
    )
