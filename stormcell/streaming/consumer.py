"""The alarm consumer: one stream of messages feeds the event table and the hourly rollup table."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stormcell.functions.times import utc_now
from stormcell.operators.constraints import (
    REJECTED_MESSAGE_SCHEMA,
    rejected_messages,
    rejection_reason,
    validate_messages,
)
from stormcell.operators.messages import decode_alarms
from stormcell.operators.rollups import MUNICIPALITY_KEYS, event_hour
from stormcell.schemas import (
    ARRIVAL_ORDER,
    EVENTS_SPEC,
    MESSAGE_KEY,
    MESSAGES_SCHEMA,
    ROLLUP_SPEC,
    TEXT,
    TableSpec,
    extend_schema,
)
from stormcell.sources.jdbc_table import Database, JdbcTable
from stormcell.sources.parquet_table import ParquetTable
from stormcell.sources.tables import Table
from stormcell.storage import cached, materialize_split
from stormcell.streaming.rollups import compute_message_rollup
from stormcell.streaming.runner import Schedule, await_all, start, start_foreach_batch
from stormcell.streaming.state import SeededKeys, aggregate_new_keys

log = logging.getLogger(__name__)

LIVE_TRIGGER_INTERVAL = "10 seconds"

_REJECTED_GROUPS_SCHEMA = extend_schema(ROLLUP_SPEC.content, reason=TEXT)
_EVENT_LOG_SCHEMA = StructType(
    [*(MESSAGES_SCHEMA[name] for name in MESSAGE_KEY), *EVENTS_SPEC.content]
)


@dataclass(frozen=True)
class ConsumerTables:
    """The two serving tables, and the quarantine tables for rows that violate their constraints."""

    events: Table
    rollup: Table
    rejected_messages: ParquetTable
    rejected_groups: ParquetTable

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, database: Database | None = None
    ) -> "ConsumerTables":
        """Return the tables under ``folder``. If ``database`` is given, the two serving tables are stored there."""

        def build_serving_table(spec: TableSpec) -> Table:
            if database is not None:
                return JdbcTable(spark, database, spec)
            return ParquetTable(spark, f"{folder}/{spec.name}", spec.schema, spec.key)

        return cls(
            build_serving_table(EVENTS_SPEC),
            build_serving_table(ROLLUP_SPEC),
            ParquetTable(
                spark,
                f"{folder}/rejected_messages",
                REJECTED_MESSAGE_SCHEMA,
                MESSAGE_KEY,
            ),
            ParquetTable(spark, f"{folder}/rejected_groups", _REJECTED_GROUPS_SCHEMA),
        )

    def create(self) -> None:
        """Create all four tables, discarding any existing rows."""
        for table in (
            self.events,
            self.rollup,
            self.rejected_messages,
            self.rejected_groups,
        ):
            table.create()

    def counted_and_stored(self) -> DataFrame:
        """Reconcile each rollup row's alarm count with ``stored_events``; the difference is duplicates and rejects."""
        event_counts_df = (
            self.events.read()
            .groupBy(event_hour(), *MUNICIPALITY_KEYS)
            .agg(count("*").alias("stored_events"))
        )
        rollup_counts_df = self.rollup.read().select(*ROLLUP_SPEC.key, "total_alarmes")
        return rollup_counts_df.join(
            event_counts_df, list(ROLLUP_SPEC.key), "left"
        ).fillna({"stored_events": 0})


def start_event_load(
    messages: DataFrame, tables: ConsumerTables, schedule: Schedule
) -> StreamingQuery:
    """Insert the first valid message for each id not yet in the event table, and quarantine invalid messages once.

    The state store retains every id, since a duplicate can have a different event time and arrive days later. As a
    result, a batch's cost depends only on its own messages, not on the size of the tables.
    """
    spark = messages.sparkSession
    is_valid = col("reason").isNull()
    alarm_key = concat(lit("id "), "id_alarme")
    message_key = concat_ws(" ", *MESSAGE_KEY)
    event_keys = SeededKeys(spark, tables.events, alarm_key, schedule, "events")
    rejected_keys = SeededKeys(
        spark, tables.rejected_messages, message_key, schedule, "rejects"
    )

    dedup_key = when(is_valid, alarm_key).otherwise(message_key)
    incoming_df = validate_messages(messages).select(
        dedup_key.alias("key"), struct("*").alias("message")
    )
    # Keys that are already stored have a null message, so they sort before all incoming messages.
    first_message = min_by(
        "message", struct(*(col("message")[name] for name in ARRIVAL_ORDER))
    ).alias("first")
    stored_keys_df = event_keys.stream().union(rejected_keys.stream())
    new_messages_df = (
        aggregate_new_keys(
            incoming_df.unionByName(stored_keys_df, allowMissingColumns=True),
            ["key"],
            first_message,
        )
        .dropna()
        .select("first.*")
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> int:
        valid_df, invalid_df = materialize_split(batch_df, is_valid)
        if rejected_count := rejected_keys.insert(
            rejected_messages(invalid_df), batch_label
        ):
            log.warning("quarantined %d messages", rejected_count)
        return event_keys.insert(
            valid_df.withColumn(EVENTS_SPEC.stamp, utc_now()), batch_label
        )

    return start_foreach_batch(
        new_messages_df, "update", tables.events, write_batch, schedule
    )


def start_rollup_refresh(
    messages: DataFrame, tables: ConsumerTables, schedule: Schedule
) -> StreamingQuery:
    """Overwrite the rollup table with aggregates of all messages so far, quarantining groups that violate constraints.

    Late alarms are never dropped, so the state and the table grow with the hours covered;
    ``rollups.start_rollup_upserts`` bounds both.
    """
    is_valid = col("reason").isNull()

    def write_batch(batch_df: DataFrame, batch_label: str) -> int:
        with cached(batch_df, eager=False):
            tables.rejected_groups.replace(batch_df.where(~is_valid), batch_label)
            return tables.rollup.replace(
                batch_df.where(is_valid).withColumn(ROLLUP_SPEC.stamp, utc_now()),
                batch_label,
            )

    rollup_df = compute_message_rollup(messages).withColumn(
        "reason", rejection_reason(ROLLUP_SPEC)
    )
    return start_foreach_batch(
        rollup_df, "complete", tables.rollup, write_batch, schedule
    )


def start_consumer(
    messages: DataFrame, tables: ConsumerTables, schedule: Schedule
) -> Iterator[StreamingQuery]:
    """Start the event and rollup queries in order, each with its own checkpoint."""
    yield start_event_load(messages, tables, schedule.for_output("events"))
    yield start_rollup_refresh(messages, tables, schedule.for_output("rollup"))


def run_consumer(
    messages: DataFrame, tables: ConsumerTables, schedule: Schedule
) -> None:
    """Run both queries, resuming from their checkpoints. If one fails, stop the other and raise."""
    await_all(start_consumer(messages, tables, schedule))


def start_event_log(
    messages: DataFrame, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Append every message to a Parquet folder as a decoded event, valid or not."""
    events_df = decode_alarms(messages, keep=MESSAGE_KEY)
    return start(
        events_df,
        lambda writer: writer.format("parquet").option("path", folder),
        schedule,
    )


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events from all fully committed batches in the event log folder."""
    return spark.read.schema(_EVENT_LOG_SCHEMA).parquet(folder)
