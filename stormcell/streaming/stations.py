"""Streaming per-station aggregations. Late messages are never dropped.

Each job maintains a ``ParquetTable`` in the given folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from stormcell.functions.times import to_instant
from stormcell.operators.messages import decode_alarms
from stormcell.scaling.joins import lookup_join
from stormcell.schemas import ARRIVAL_ORDER
from stormcell.sources.parquet_table import ParquetTable
from stormcell.storage import cached
from stormcell.streaming.runner import Schedule, start_foreach_batch
from stormcell.streaming.state import is_seen_in_batch, with_batch_timestamp


def parse_station_alarms(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse alarms that have a station and an event time, including the additional ``fields``."""
    required_columns = ["numero_estacao", "timestamp_evento"]
    return decode_alarms(messages, *required_columns, *fields).dropna(
        subset=required_columns
    )


def start_station_status(
    messages: DataFrame, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Upsert each station's message count and latest alarm by event time, breaking ties by arrival order."""
    alarm_columns = (
        "id_alarme",
        "tipo_alarme",
        "timestamp_evento",
        "timestamp_fim_estimado",
    )
    latest_alarm = max_by(
        struct(*alarm_columns), struct("timestamp_evento", *ARRIVAL_ORDER)
    )
    status = (
        parse_station_alarms(
            messages, "id_alarme", "tipo_alarme", "timestamp_fim_estimado"
        )
        .groupBy("numero_estacao")
        .agg(count("*").alias("messages"), latest_alarm.alias("latest"))
        .select("numero_estacao", "messages", "latest.*")
    )
    table = ParquetTable(
        messages.sparkSession, folder, status.schema, ["numero_estacao"]
    )
    return start_foreach_batch(status, "update", table, table.upsert, schedule)


def start_bursts(
    messages: DataFrame,
    folder: str,
    schedule: Schedule,
    gap_minutes: int = 30,
    min_messages: int = 3,
) -> StreamingQuery:
    """Sessionize each station's alarms into bursts with at most ``gap_minutes`` between consecutive alarms.

    A late alarm can merge two bursts, so each batch rewrites all bursts, but only for the stations it changed.
    Each task merges its alarms into sessions before the shuffle, so a high-volume station sends only a few
    rows per task to the state store.
    """
    session_window = F.session_window(
        to_instant(col("timestamp_evento")), f"{gap_minutes} minutes"
    )
    bursts = (
        with_batch_timestamp(parse_station_alarms(messages))
        .groupBy("numero_estacao", session_window)
        .agg(
            F.min("timestamp_evento").alias("first_event"),
            F.max("timestamp_evento").alias("last_event"),
            count("*").alias("messages"),
            is_seen_in_batch().alias("changed"),
        )
        .where(col("messages") >= min_messages)
        .drop("session_window")
    )
    table = ParquetTable(
        messages.sparkSession, folder, bursts.drop("changed").schema, ["numero_estacao"]
    )

    def write_batch(all_bursts: DataFrame, batch_label: str) -> int:
        with cached(all_bursts):
            changed_stations = all_bursts.where("changed").select(*table.key).distinct()
            return table.upsert(
                lookup_join(all_bursts, changed_stations, table.key, "left_semi"),
                batch_label,
            )

    return start_foreach_batch(bursts, "complete", table, write_batch, schedule)
