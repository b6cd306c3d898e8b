"""Queries that score station rain risk, validate the risk rule against observed alarms, and train risk models."""

from pyspark.sql import DataFrame, SparkSession

from stormcell.jobs.storm import sample_storm_outages
from stormcell.models.outage_causes import attribute_causes
from stormcell.models.outage_duration import predict_durations
from stormcell.models.outage_probability import (
    predict_outage_probability,
    fit_risk_curve,
)
from stormcell.operators import exposure, geography, weather_impact
from stormcell.operators.stations import get_locality_station_pairs
from stormcell.plans.scenario import (
    CITY,
    COMPLETE_DAYS_END,
    HOLDOUT_PERIOD,
    SEED,
    STORM_PERIOD,
)
from stormcell.sources.datasets import Datasets
from stormcell.storage import create_scratch_folder


def storm_outage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the city's storm outages using the raw files and write them as CSV."""
    data = Datasets(spark, data_dir)
    folder = create_scratch_folder(spark, "outages")
    return sample_storm_outages(
        data.register_files, data.rain_files, folder, CITY, STORM_PERIOD, SEED
    ).outages


def exposure_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outage probability and base duration per station and storm hour for the scenario city."""
    data = Datasets(spark, data_dir)
    return exposure.exposure_grid(data.register, data.readings, CITY, STORM_PERIOD)


def exposure_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's expected outages and downtime from rainfall in its locality."""
    data = Datasets(spark, data_dir)
    return exposure.compute_station_exposure(data.register, data.readings)


def exposure_by_nearest_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's expected outages and downtime from rainfall at its nearest working gauge."""
    data = Datasets(spark, data_dir)
    return exposure.compute_nearest_gauge_exposure(
        data.register, data.gauges, data.readings
    )


def expected_outages_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stations at risk and expected outages per operator, state and hour."""
    data = Datasets(spark, data_dir)
    return exposure.compute_operator_exposure(data.register, data.readings)


def risk_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of storm outages across all localities."""
    data = Datasets(spark, data_dir)
    return exposure.sample_outages(
        get_locality_station_pairs(data.register),
        exposure.get_storm_hours(data.readings, STORM_PERIOD),
        SEED,
    )


def outage_rate_by_rain_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rain band's outage probability with the observed outage rate."""
    data = Datasets(spark, data_dir)
    return weather_impact.compute_outage_rates(
        data.register, data.readings, data.events, COMPLETE_DAYS_END
    )


def duration_by_rain_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's outage durations with the expected range for their rain band."""
    return weather_impact.compare_durations_by_band(Datasets(spark, data_dir).events)


def rain_alarm_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rainfall with alarms per locality at lags of up to six hours."""
    data = Datasets(spark, data_dir)
    return weather_impact.compute_lag_correlations(
        data.readings, data.events, COMPLETE_DAYS_END, max_lag_hours=6
    )


def rain_spell_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alarms, affected stations and recovery time for each heavy rain spell in a locality."""
    data = Datasets(spark, data_dir)
    return weather_impact.compute_spell_impact(
        data.readings, data.events, COMPLETE_DAYS_END
    )


def dry_weather_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mass outages without heavy rain, which suggest a power grid failure."""
    data = Datasets(spark, data_dir)
    return weather_impact.find_dry_weather_outages(
        data.register, data.readings, data.events
    )


def storm_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outages that are adjacent in space and time into incidents, across municipal boundaries."""
    data = Datasets(spark, data_dir)
    return geography.cluster_incident_cells(data.register, data.events)


def rain_risk_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit observed outage probability as a non-decreasing function of rainfall in millimetres."""
    data = Datasets(spark, data_dir)
    return fit_risk_curve(data.register, data.readings, data.events, COMPLETE_DAYS_END)


def outage_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outage probability per locality and hour for the holdout period."""
    data = Datasets(spark, data_dir)
    return predict_outage_probability(
        data.register, data.readings, data.events, HOLDOUT_PERIOD
    ).predictions


def outage_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outage durations for the holdout alarms."""
    return predict_durations(
        Datasets(spark, data_dir).events, HOLDOUT_PERIOD.start
    ).predictions


def outage_cause_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each stored alarm to a faulty station, a storm, a grid failure or background noise."""
    data = Datasets(spark, data_dir)
    return attribute_causes(data.events, data.register, data.readings)
