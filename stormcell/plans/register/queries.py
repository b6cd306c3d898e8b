"""Ingestion, data quality and geospatial queries for the station register."""

from pyspark.sql import DataFrame, SparkSession

from stormcell.jobs.register import (
    load_delivery,
    merge_delivery,
    profile_delivery,
    register_table,
)
from stormcell.models.repair_bases import place_bases
from stormcell.operators import geography, register_quality, stations
from stormcell.plans.scenario import CITY, SEED
from stormcell.sources.datasets import Datasets
from stormcell.storage import create_scratch_folder


def register_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a raw register delivery, reporting totals and the most frequent operators and states."""
    return profile_delivery(Datasets(spark, data_dir).register_files).figures


def register_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw register files that match the expected schema into a table."""
    return load_delivery(
        Datasets(spark, data_dir).register_files,
        create_scratch_folder(spark, "register"),
    )


def register_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw delivery into a copy of the register, keyed by station."""
    data = Datasets(spark, data_dir)
    folder = create_scratch_folder(spark, "register")
    register_table(spark, folder).replace(data.register)
    return merge_delivery(data.register_files, folder)


def stations_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate the register to one row per physical station."""
    return stations.deduplicate_stations(Datasets(spark, data_dir).register)


def stations_in_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physical stations in the scenario city."""
    return stations.get_stations_in_locality(Datasets(spark, data_dir).register, CITY)


def register_masked_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of masked register data per operator and state."""
    return register_quality.compute_masked_share(Datasets(spark, data_dir).register)


def register_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each register column's missing values, cardinality, length and most frequent value."""
    return register_quality.profile_columns(Datasets(spark, data_dir).register)


def register_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose rows have conflicting operators or locations."""
    return register_quality.find_station_conflicts(Datasets(spark, data_dir).register)


def operator_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's share of the stations in each municipality."""
    return stations.compute_operator_footprint(Datasets(spark, data_dir).register)


def station_nearest_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest rain gauge to each station."""
    data = Datasets(spark, data_dir)
    return geography.find_nearest_gauges(data.register, data.gauges)


def shared_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations within 50 metres of each other, which are likely to lose power together."""
    return geography.cluster_shared_sites(
        Datasets(spark, data_dir).register, reach_km=0.05
    )


def site_joint_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the stations at each shared site failed together."""
    return geography.count_joint_failures(
        shared_site_groups(spark, data_dir), Datasets(spark, data_dir).events
    )


def repair_base_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose locations for 12 repair crew bases and assign each station to one."""
    return place_bases(Datasets(spark, data_dir).register, bases=12, seed=SEED)
