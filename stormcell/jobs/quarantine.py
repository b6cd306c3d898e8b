"""Validate topic messages and quarantine those that violate the event table's constraints."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from stormcell.functions.times import utc_now
from stormcell.jobs.reporting import report
from stormcell.operators.constraints import (
    REJECTED_MESSAGE_SCHEMA,
    filter_valid_alarms,
    rejected_messages,
    repair_alarms,
    validate_messages,
)
from stormcell.operators.messages import deduplicate_alarms
from stormcell.scaling.joins import exclude_stored_keys
from stormcell.schemas import ARRIVAL_ORDER, EVENTS_SPEC, MESSAGE_KEY
from stormcell.sources.parquet_table import ParquetTable
from stormcell.sources.tables import Table
from stormcell.storage import materialize, create_scratch_folder

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """Decoded valid messages, and rejected messages with their raw body and rejection reason."""

    accepted: DataFrame
    rejected: DataFrame


def quarantine_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the table of rejected messages, each with its raw bytes and rejection reason."""
    return ParquetTable(spark, folder, REJECTED_MESSAGE_SCHEMA, MESSAGE_KEY)


def split_messages(messages: DataFrame, folder: str) -> ValidationResult:
    """Validate messages and write them to ``verdict=accepted`` and ``verdict=rejected`` partitions.

    ``folder`` must not exist yet. A single write produces both partitions, so every message is decoded once and
    lands in exactly one of them.
    """
    verdict = when(col("reason").isNull(), "accepted").otherwise("rejected")
    validated = validate_messages(messages).withColumn("verdict", verdict)
    validated.write.partitionBy("verdict").parquet(folder)
    staged = messages.sparkSession.read.schema(validated.schema).parquet(folder)
    return ValidationResult(
        filter_valid_alarms(staged.where(col("verdict") == "accepted")),
        rejected_messages(staged.where(col("verdict") == "rejected")),
    )


def extract_new_alarms(
    messages: DataFrame, stored_events: DataFrame, quarantine_folder: str
) -> DataFrame:
    """Return the first valid message for each id not already stored, as event table rows.

    Invalid messages are inserted into the table in ``quarantine_folder`` unless already present.
    """
    spark = messages.sparkSession
    accepted, rejected = split_messages(
        messages, f"{create_scratch_folder(spark, 'screening')}/messages"
    )
    if quarantined_count := quarantine_table(spark, quarantine_folder).insert_new(
        rejected
    ):
        log.warning("set aside %d invalid messages", quarantined_count)
    return exclude_stored_keys(
        deduplicate_alarms(accepted), stored_events, EVENTS_SPEC.key
    ).withColumn(EVENTS_SPEC.stamp, utc_now())


def replay_quarantine(quarantine: ParquetTable, events: Table) -> DataFrame:
    """Repair quarantined alarms and insert them into the event table, leaving only unrepairable ones in quarantine.

    Returns every message after repair, with its ``outcome``: ``recovered``, ``duplicate`` (its id is already stored
    or appears in an earlier message) or ``unrepairable``. Events are committed first, so an interrupted replay is
    safe to rerun. The consumer must not write concurrently.
    """
    repaired = materialize(repair_alarms(quarantine.read()))
    is_valid = col("reason").isNull()
    first_arrivals = (
        repaired.where(is_valid)
        .groupBy(*EVENTS_SPEC.key)
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("first"))
    )
    new_keys = materialize(
        exclude_stored_keys(first_arrivals, events.read(), EVENTS_SPEC.key)
        .select("first.*")
        .select(*MESSAGE_KEY)
    )
    outcome = (
        when(~is_valid, "unrepairable")
        .when(col("new"), "recovered")
        .otherwise("duplicate")
    )
    classified = repaired.join(
        new_keys.withColumn("new", lit(True)), list(MESSAGE_KEY), "left"
    ).withColumn("outcome", outcome)

    recovered_count = events.insert_new(
        classified.where("new").withColumn(EVENTS_SPEC.stamp, utc_now())
    )
    remaining_count = quarantine.replace(
        quarantine.read().join(
            repaired.where(~is_valid), list(MESSAGE_KEY), "left_semi"
        )
    )
    report(
        f"recovered {recovered_count} alarms; {remaining_count} messages stay in quarantine"
    )
    return classified.drop("new", "reason")
