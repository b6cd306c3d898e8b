"""Publish outage records as alarm messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stormcell.jobs.reporting import report
from stormcell.operators.constraints import first_null_reason
from stormcell.operators.messages import (
    REQUIRED_OUTAGE_COLUMNS,
    serialize_alarm,
    outages_to_alarms,
)
from stormcell.sources.outage_csv import read_outage_csv
from stormcell.sources.parquet_table import ParquetTable
from stormcell.sources.topics import Topic

log = logging.getLogger(__name__)


def publish_outages(outages: DataFrame, topic: Topic, quarantine_folder: str) -> int:
    """Publish one alarm per complete record, keyed by station and in event-time order, and return the count.

    Records missing a station, time or duration are written to a table in ``quarantine_folder``, with the reason.
    """
    incomplete = outages.withColumn(
        "reason", first_null_reason(REQUIRED_OUTAGE_COLUMNS)
    ).where(col("reason").isNotNull())
    if quarantined_count := ParquetTable(
        outages.sparkSession, quarantine_folder, incomplete.schema
    ).replace(incomplete):
        log.warning("set aside %d incomplete outage records", quarantined_count)

    alarms = outages_to_alarms(outages.dropna(subset=REQUIRED_OUTAGE_COLUMNS))
    published_count = topic.publish(
        alarms, "numero_estacao", serialize_alarm(), ["timestamp_evento", "id_alarme"]
    )
    report(f"published {published_count} alarms")
    return published_count


def publish_csv_folder(
    spark: SparkSession, csv_folder: str, topic: Topic, quarantine_folder: str
) -> int:
    """Publish the outages from all CSV files in a folder."""
    return publish_outages(read_outage_csv(spark, csv_folder), topic, quarantine_folder)
