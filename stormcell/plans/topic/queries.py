"""Queries that export and publish outages and audit the topic's messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stormcell.jobs.publishing import publish_outages
from stormcell.jobs.quarantine import (
    extract_new_alarms,
    quarantine_table,
    replay_quarantine,
    split_messages,
)
from stormcell.operators import estimates, schema_drift, topic_audit
from stormcell.operators.constraints import count_constraint_violations
from stormcell.operators.messages import decode_alarms
from stormcell.schemas import ALARM_BODY_SCHEMA, EVENTS_SPEC, MESSAGE_KEY, ROLLUP_SPEC
from stormcell.sources.datasets import Datasets
from stormcell.sources.outage_csv import read_outage_csv, write_outage_csv
from stormcell.sources.parquet_table import ParquetTable
from stormcell.storage import create_scratch_folder
from stormcell.streaming.rollups import compute_message_rollup


def outage_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the outage records as CSV, and read them back as the publisher would."""
    folder = create_scratch_folder(spark, "outages")
    write_outage_csv(Datasets(spark, data_dir).outages, folder)
    return read_outage_csv(spark, folder)


def alarm_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate messages against the event table's constraints and return the rejected ones."""
    validation = split_messages(
        Datasets(spark, data_dir).messages,
        f"{create_scratch_folder(spark, 'screening')}/messages",
    )
    return validation.rejected.select(
        *MESSAGE_KEY, "reason", "id_alarme", length("msg_value").alias("body_bytes")
    )


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into a copy of the event table, then repair and replay the quarantined messages."""
    data = Datasets(spark, data_dir)
    folder = create_scratch_folder(spark, "replay")
    events = ParquetTable(
        spark, f"{folder}/{EVENTS_SPEC.name}", EVENTS_SPEC.schema, EVENTS_SPEC.key
    )
    events.replace(
        data.events.unionByName(
            extract_new_alarms(data.messages, data.events, f"{folder}/quarantine")
        )
    )
    outcomes = replay_quarantine(
        quarantine_table(spark, f"{folder}/quarantine"), events
    )
    return outcomes.select(
        *MESSAGE_KEY, *EVENTS_SPEC.max_lengths, "timestamp_evento", "outcome"
    )


def event_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that would violate each event table constraint."""
    data = Datasets(spark, data_dir)
    alarms = decode_alarms(
        data.messages, *EVENTS_SPEC.max_lengths, "timestamp_evento", keep=()
    )
    return count_constraint_violations(alarms, EVENTS_SPEC, stored=data.events)


def rollup_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly message aggregates that would violate each rollup table constraint."""
    return count_constraint_violations(
        compute_message_rollup(Datasets(spark, data_dir).messages), ROLLUP_SPEC
    )


def alarm_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alarm IDs delivered more than once and report whether their payloads differ."""
    return topic_audit.find_redeliveries(Datasets(spark, data_dir).messages)


def alarm_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in published messages to detect schema drift."""
    return schema_drift.profile_field_types(Datasets(spark, data_dir).messages)


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's offsets, offset gaps, keyless messages and busiest station."""
    return topic_audit.audit_partitions(Datasets(spark, data_dir).messages)


def station_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each station's messages are in a single partition and in event-time order."""
    return topic_audit.audit_station_order(Datasets(spark, data_dir).messages)


def station_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose clocks run ahead or have been reset."""
    return topic_audit.find_faulty_clocks(Datasets(spark, data_dir).messages)


def topic_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic's alarms with the event table by day."""
    data = Datasets(spark, data_dir)
    return topic_audit.reconcile_events(data.messages, data.events)


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late alarms that would be dropped at each watermark delay, from zero to one day."""
    return topic_audit.compute_lateness_tradeoff(Datasets(spark, data_dir).messages)


def chattering_stations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that send more than 0.1% of all messages."""
    return estimates.find_heavy_hitter_stations(
        Datasets(spark, data_dir).messages, one_in=1000
    )
