"""Queries that run the streaming jobs over the messages in a data directory.

Jobs whose results don't depend on batch boundaries process the whole backlog in one micro-batch, as they would
from a broker. Jobs that rely on a watermark get one micro-batch per arrival day.
"""

import hashlib
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormcell.functions.times import at
from stormcell.schemas import EVENTS_SPEC, ROLLUP_SPEC
from stormcell.sources.datasets import Datasets
from stormcell.sources.jdbc_table import Database
from stormcell.sources.parquet_table import ParquetTable
from stormcell.storage import create_scratch_folder, scratch_scope, get_shared_root
from stormcell.streaming import (
    alerts,
    consumer,
    enrichment,
    monitoring,
    rollups,
    stations,
)
from stormcell.streaming.consumer import ConsumerTables
from stormcell.streaming.runner import Schedule, await_all

_RESTART_AT = datetime(2026, 2, 23)


def alarm_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into a typed event with an estimated end time."""
    folder, schedule = _create_workspace(spark)
    await_all(
        [
            consumer.start_event_log(
                Datasets(spark, data_dir).message_stream, folder, schedule
            )
        ]
    )
    return consumer.read_event_log(spark, folder)


def event_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new, valid alarms from the topic into a copy of the event table and return the result."""
    data, (folder, schedule) = Datasets(spark, data_dir), _create_workspace(spark)
    tables = ConsumerTables.at(spark, folder)
    tables.events.replace(data.events)
    await_all([consumer.start_event_load(data.message_stream, tables, schedule)])
    return tables.events.read().drop(EVENTS_SPEC.stamp)


def rollup_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the rollup serving table from the stream and return its final state."""
    folder, schedule = _create_workspace(spark)
    tables = ConsumerTables.at(spark, folder)
    await_all(
        [
            consumer.start_rollup_refresh(
                Datasets(spark, data_dir).message_stream, tables, schedule
            )
        ]
    )
    return tables.rollup.read().drop(ROLLUP_SPEC.stamp)


def alarm_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming hourly rollup per municipality, without deduplication."""
    return _run_single_batch(
        rollups.start_rollup_view, Datasets(spark, data_dir).message_stream
    )


def operator_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming hourly rollup of power failures per municipality and operator."""
    return _run_single_batch(
        rollups.start_operator_rollup, Datasets(spark, data_dir).message_stream
    ).drop("janela_fim")


def deduplicated_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming hourly rollup, deduplicated by alarm ID."""
    rollup = _run_single_batch(
        rollups.start_deduplicated_rollup, Datasets(spark, data_dir).message_stream
    )
    return rollup.drop("duration_sum", "duration_count")


def station_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's latest alarm and expected recovery time."""
    return _run_single_batch(
        stations.start_station_status, Datasets(spark, data_dir).message_stream
    )


def station_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alarm bursts that indicate a flapping station."""
    return _run_single_batch(
        stations.start_bursts, Datasets(spark, data_dir).message_stream
    )


def mass_outage_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a large share of a locality's stations raised alarms."""
    data = Datasets(spark, data_dir)
    return _run_single_batch(
        alerts.start_mass_outage_alerts, data.message_stream, data.register
    )


def rain_warning_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit warnings of expected outages as gauges report heavy rain."""
    data = Datasets(spark, data_dir)
    return _run_single_batch(
        alerts.start_rain_warnings, data.stream("rain_readings"), data.register
    )


def alarm_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alarm with station attributes from the register."""
    data = Datasets(spark, data_dir)
    return _run_single_batch(
        enrichment.start_enrichment, data.message_stream, data.register
    )


def alarm_rain_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the alarm and gauge streams to compare reported and measured rainfall."""
    data = Datasets(spark, data_dir)
    return _run_single_batch(
        enrichment.start_rain_matching,
        data.message_stream,
        data.stream("rain_readings"),
    )


def _create_workspace(spark: SparkSession) -> tuple[str, Schedule]:
    folder = create_scratch_folder(spark, "stream")
    return f"{folder}/output", Schedule(f"{folder}/checkpoint")


def _run_single_batch(
    start: Callable[..., StreamingQuery], stream: DataFrame, *inputs: DataFrame
) -> DataFrame:
    folder, schedule = _create_workspace(stream.sparkSession)
    await_all([start(stream, *inputs, folder, schedule)])
    return ParquetTable.open(stream.sparkSession, folder).read()
