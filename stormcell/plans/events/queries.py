"""Rollup, dashboard, downtime and audit queries over the stored alarms."""

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.times import utc_now
from stormcell.jobs.archive import AlarmArchive
from stormcell.jobs.dashboard import (
    run_dashboard_pipeline,
    refresh_dashboard,
    serve_dashboard,
)
from stormcell.jobs.rollup_merge import ExactRollup
from stormcell.models.alarm_load import forecast_alarm_load
from stormcell.operators import (
    dashboard,
    downtime,
    estimates,
    event_audit,
    fallback,
    rollups,
    spectrum,
)
from stormcell.plans.scenario import (
    CITY,
    HOLDOUT_PERIOD,
    STORED_PERIOD,
    TRAINING_PERIOD,
)
from stormcell.schemas import ROLLUP_SPEC
from stormcell.sources.datasets import Datasets
from stormcell.sources.parquet_table import ParquetTable
from stormcell.storage import create_scratch_folder


def hourly_rollup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate affected stations, alarm count, mean duration and peak rainfall per municipality and hour."""
    return rollups.exact_rollup(Datasets(spark, data_dir).events)


def rollup_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the hourly rollup from the event table, then merge in new alarms from the topic."""
    data = Datasets(spark, data_dir)
    rollup = ExactRollup(spark, create_scratch_folder(spark, "rollup"))
    rollup.start_from(data.events)
    return rollup.merge(data.messages).drop("janela_fim", ROLLUP_SPEC.stamp)


def alarm_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event table by day, backfill it from the topic, and return a daily summary."""
    data = Datasets(spark, data_dir)
    archive = AlarmArchive(spark, create_scratch_folder(spark, "archive"))
    archive.add_events(data.events)
    archive.backfill(data.messages)
    return archive.daily_summary()


def alarm_drilldown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals at each level from country down to municipality."""
    return rollups.compute_daily_drilldown(Datasets(spark, data_dir).events)


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard panels and return the headline metrics."""
    return refresh_dashboard(
        Datasets(spark, data_dir).events, create_scratch_folder(spark, "dashboard")
    )["headline_figures"]


def served_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup table, then serve the scenario city's dashboard from the rollup and event tables."""
    events = Datasets(spark, data_dir).events
    rollup = ParquetTable(
        spark,
        create_scratch_folder(spark, "rollup"),
        ROLLUP_SPEC.schema,
        ROLLUP_SPEC.key,
    )
    rollup.replace(
        rollups.estimated_rollup(
            events.dropna(subset=rollups.MUNICIPALITY_KEYS)
        ).withColumn(ROLLUP_SPEC.stamp, utc_now())
    )
    return serve_dashboard(events, rollup.read(), CITY.municipio)


def outages_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outage pipeline end to end (CSV, topic, consumer, dashboard) and return the headline metrics."""
    return run_dashboard_pipeline(
        Datasets(spark, data_dir).outages, create_scratch_folder(spark, "chain")
    )["headline_figures"]


def municipality_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the dashboard's municipality filter."""
    return dashboard.list_municipalities(Datasets(spark, data_dir).events)


def municipality_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a municipality on the dashboard, along with its name in the register."""
    data = Datasets(spark, data_dir)
    return event_audit.find_name_variants(data.events, data.register)


def municipality_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time series for the two dashboard charts, covering every hour of the stored period."""
    return dashboard.hourly_series(Datasets(spark, data_dir).events, STORED_PERIOD)


def operator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator ranking for the dashboard."""
    return dashboard.summarize_operators(Datasets(spark, data_dir).events)


def latest_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 alarms per municipality for the dashboard."""
    return dashboard.latest_alarms(Datasets(spark, data_dir).events, count=200)


def republished_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored alarms that duplicate an outage under a new ID."""
    return event_audit.find_republished_alarms(Datasets(spark, data_dir).events)


def alarm_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alarm publish latency per operator and day."""
    return event_audit.compute_publish_latency(Datasets(spark, data_dir).events)


def station_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each station's alarms into continuous outage episodes."""
    return downtime.build_station_episodes(Datasets(spark, data_dir).events)


def operator_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptime per operator and state over the stored period."""
    data = Datasets(spark, data_dir)
    return downtime.operator_availability(data.events, data.register, STORED_PERIOD)


def peak_concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when concurrent station outages peaked in each municipality."""
    return downtime.compute_peak_concurrency(Datasets(spark, data_dir).events)


def stations_down_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations without power and minutes of downtime per municipality and hour."""
    return downtime.compute_hourly_downtime(Datasets(spark, data_dir).events)


def operator_blackouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when all of an operator's stations in a locality were down."""
    data = Datasets(spark, data_dir)
    return downtime.find_blackouts(data.events, data.register)


def battery_backup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the downtime each operator would have avoided with 30 minutes to 8 hours of battery backup."""
    return downtime.compute_backup_coverage(Datasets(spark, data_dir).events)


def outage_fallback_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each outage, find the same operator's nearest station that still had power."""
    data = Datasets(spark, data_dir)
    return fallback.find_fallback_stations(data.register, data.events)


def station_spectrum_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's licensed spectrum and how much of it was lost to outages."""
    data = Datasets(spark, data_dir)
    return spectrum.compute_spectrum_loss(data.register, data.events)


def worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 stations per state by alarms, to prioritize for backup power."""
    return downtime.rank_stations_by_alarms(Datasets(spark, data_dir).events, count=10)


def affected_stations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of affected stations in each state, per day and trailing week."""
    return estimates.estimate_affected_stations(Datasets(spark, data_dir).events)


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outage duration quantiles per operator and state."""
    return estimates.estimate_duration_quantiles(Datasets(spark, data_dir).events)


def alarm_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual alarm counts and one-hour-ahead forecasts per state for the holdout period."""
    return forecast_alarm_load(
        Datasets(spark, data_dir).events, TRAINING_PERIOD, HOLDOUT_PERIOD
    ).predictions
