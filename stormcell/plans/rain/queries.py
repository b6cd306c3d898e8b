"""Queries that ingest, clean and aggregate hourly rainfall."""

from pyspark.sql import DataFrame, SparkSession

from stormcell.jobs.rain import hourly_rain_table, load_delivery, upsert_delivery
from stormcell.operators import rain
from stormcell.plans.scenario import LOCAL_ZONE, MONTH
from stormcell.sources.datasets import Datasets
from stormcell.storage import create_scratch_folder


def rain_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw gauge files into a typed table of hourly rainfall."""
    return load_delivery(
        Datasets(spark, data_dir).rain_files,
        create_scratch_folder(spark, "rain"),
        zone="UTC",
    )


def rain_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the table with the measured hours of earlier readings, then upsert the raw delivery."""
    data = Datasets(spark, data_dir)
    table = hourly_rain_table(spark, create_scratch_folder(spark, "rain"))
    table.replace(rain.aggregate_measured_gauge_hours(data.readings))
    return upsert_delivery(data.rain_files, table)


def rain_hourly_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rainfall value per gauge and hour, flagging blank readings imputed as zero."""
    return rain.clean_gauge_hours(Datasets(spark, data_dir).readings)


def rain_local_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total rainfall and hours in each risk band per gauge and local calendar day."""
    return rain.compute_local_day_totals(Datasets(spark, data_dir).readings, LOCAL_ZONE)


def rain_gauge_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each gauge's measured, blank and missing hours for the month."""
    data = Datasets(spark, data_dir)
    return rain.compute_gauge_completeness(data.gauges, data.readings, MONTH)


def rain_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each gauge's gaps for the month. Missing hours are imputed or marked unknown, never assumed dry."""
    data = Datasets(spark, data_dir)
    return rain.fill_gauge_hours(data.gauges, data.readings, MONTH)


def rain_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 3-, 24- and 72-hour rainfall totals per gauge."""
    return rain.compute_rolling_rain_totals(Datasets(spark, data_dir).readings)


def heavy_rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each locality's periods of continuous rain heavy enough to put stations at risk."""
    return rain.find_heavy_rain_spells(Datasets(spark, data_dir).readings)
