"""A long-term alarm archive, partitioned by event day and backfilled from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit

from stormcell.jobs.quarantine import extract_new_alarms
from stormcell.operators.rollups import event_day
from stormcell.scaling.joins import exclude_stored_keys
from stormcell.schemas import DATE, EVENTS_SPEC, FLAG, extend_schema
from stormcell.storage import Folder, scratch_scope

_ARCHIVE_SCHEMA = extend_schema(EVENTS_SPEC.schema, backfilled=FLAG, event_day=DATE)


class AlarmArchive:
    """Alarms stored as plain Parquet under ``<folder>/alarms``, partitioned by event day.

    Writes are append-only and skip ids that are already archived, so runs are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._alarms = Folder(spark, f"{folder}/alarms")
        self._rejects_folder = f"{folder}/rejected_messages"

    def read(self) -> DataFrame:
        """Read the archived alarms, with their ``event_day`` and whether they were ``backfilled`` from a topic."""
        paths = [self._alarms.path] if self._alarms.names() else []
        return self._spark.read.schema(_ARCHIVE_SCHEMA).parquet(*paths)

    @scratch_scope()
    def add_events(self, events: DataFrame) -> None:
        """Append the rows of an event table whose ids aren't archived yet."""
        self._append(
            exclude_stored_keys(events, self.read(), EVENTS_SPEC.key), backfilled=False
        )

    @scratch_scope()
    def backfill(self, messages: DataFrame) -> None:
        """Archive the first valid message for each new id, and quarantine invalid messages."""
        self._append(
            extract_new_alarms(messages, self.read(), self._rejects_folder),
            backfilled=True,
        )

    def daily_summary(self) -> DataFrame:
        """Return daily counts of alarms, backfilled alarms and distinct stations, with first and last event times."""
        return (
            self.read()
            .groupBy("event_day")
            .agg(
                count("*").alias("alarms"),
                count_if("backfilled").alias("added"),
                count_distinct("numero_estacao").alias("stations"),
                F.min("timestamp_evento").alias("first_event"),
                F.max("timestamp_evento").alias("last_event"),
            )
        )

    def _append(self, alarms: DataFrame, backfilled: bool) -> None:
        df = alarms.select(
            *EVENTS_SPEC.schema.names, lit(backfilled).alias("backfilled"), event_day()
        )
        # Rebalance so that a low-volume day gets one file and a skewed day is split across many tasks.
        df.hint("rebalance", "event_day").write.mode("append").partitionBy(
            "event_day"
        ).parquet(self._alarms.path)
