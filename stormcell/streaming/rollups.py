"""Streaming hourly rollups with different strategies for late and duplicate alarms.

Each job maintains a ``ParquetTable`` in the given folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, struct, try_divide
from pyspark.sql.streaming import StreamingQuery

from stormcell.operators.messages import decode_alarms
from stormcell.operators.rollups import (
    MUNICIPALITY_KEYS,
    aggregate_by_hour,
    estimated_rollup,
    event_hour,
    peak_rain,
)
from stormcell.schemas import ARRIVAL_ORDER, POWER_FAILURE, ROLLUP_SPEC
from stormcell.sources.parquet_table import ParquetTable
from stormcell.storage import cached
from stormcell.streaming.runner import Schedule, start_foreach_batch
from stormcell.streaming.state import combine_with_stored, aggregate_new_keys

LATENESS_MINUTES = 120

_COUNT_FIELDS = ("id_alarme", "numero_estacao")
_MEASURE_FIELDS = ("duracao_estimada_minutos", "chuva_mm_no_momento")


def parse_located_alarms(
    messages: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse alarms that have an event time and location, including ``fields``. Only these advance the watermark."""
    required_columns = ["timestamp_evento", *MUNICIPALITY_KEYS]
    return decode_alarms(messages, *fields, *required_columns, keep=keep).dropna(
        subset=required_columns
    )


def compute_message_rollup(messages: DataFrame) -> DataFrame:
    """Aggregate all messages with an event time by hour and municipality, including late and duplicate ones."""
    return estimated_rollup(
        decode_alarms(
            messages,
            "timestamp_evento",
            *MUNICIPALITY_KEYS,
            *_COUNT_FIELDS,
            *_MEASURE_FIELDS,
            keep=()
        )
    )


def start_rollup_view(
    messages: DataFrame, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Overwrite the table with the complete hourly rollup, sorted by hour, after each batch."""
    table = ParquetTable(messages.sparkSession, folder, ROLLUP_SPEC.content)

    def write_batch(batch_df: DataFrame, batch_label: str) -> int:
        # Cache because the sort samples its input first, which would otherwise update and commit the state twice.
        with cached(batch_df):
            return table.replace(batch_df.orderBy(*ROLLUP_SPEC.key), batch_label)

    return start_foreach_batch(
        compute_message_rollup(messages), "complete", table, write_batch, schedule
    )


def start_operator_rollup(
    messages: DataFrame,
    folder: str,
    schedule: Schedule,
    alarm_type: str = POWER_FAILURE,
) -> StreamingQuery:
    """Maintain an hourly rollup by municipality and operator for one alarm type, upserting only changed rows."""
    group_keys = (*MUNICIPALITY_KEYS, "prestadora")
    alarms = decode_alarms(
        messages,
        "timestamp_evento",
        "tipo_alarme",
        *group_keys,
        *_COUNT_FIELDS,
        *_MEASURE_FIELDS,
        keep=()
    )
    rollup = estimated_rollup(
        alarms.where(col("tipo_alarme") == alarm_type), group_keys
    )
    table = ParquetTable(
        messages.sparkSession, folder, rollup.schema, ("janela_inicio", *group_keys)
    )
    return start_foreach_batch(rollup, "update", table, table.upsert, schedule)


def start_rollup_upserts(
    messages: DataFrame,
    folder: str,
    schedule: Schedule,
    lateness_minutes: int = LATENESS_MINUTES,
) -> StreamingQuery:
    """Upsert each batch's updated hourly windows. Windows behind the watermark are final and evicted from state."""
    rollup = estimated_rollup(
        parse_located_alarms(messages, *_COUNT_FIELDS, *_MEASURE_FIELDS),
        MUNICIPALITY_KEYS,
        lateness_minutes,
    )
    table = ParquetTable(messages.sparkSession, folder, rollup.schema, ROLLUP_SPEC.key)
    return start_foreach_batch(rollup, "update", table, table.upsert, schedule)


def start_closed_hours(
    messages: DataFrame,
    folder: str,
    schedule: Schedule,
    lateness_minutes: int = LATENESS_MINUTES,
) -> StreamingQuery:
    """Append each municipality's hourly window once the watermark closes it, with an exact distinct station count.

    State is keyed by station and hour, which spreads a large city across many partitions. All rows for a
    window are emitted in the same batch, where they are aggregated by municipality.
    """
    alarms = parse_located_alarms(messages, *_COUNT_FIELDS)
    agg_exprs = [count("id_alarme").alias("alarms")]
    station_hours = aggregate_by_hour(
        alarms, (*MUNICIPALITY_KEYS, "numero_estacao"), agg_exprs, lateness_minutes
    )

    def aggregate_by_municipality(df: DataFrame) -> DataFrame:
        return df.groupBy("janela_inicio", "janela_fim", *MUNICIPALITY_KEYS).agg(
            count("numero_estacao").alias("erbs_afetadas"),
            F.sum("alarms").alias("total_alarmes"),
        )

    table = ParquetTable(
        messages.sparkSession, folder, aggregate_by_municipality(station_hours).schema
    )
    return start_foreach_batch(
        station_hours,
        "append",
        table,
        lambda batch_df, batch_label: table.append(
            aggregate_by_municipality(batch_df), batch_label
        ),
        schedule,
    )


def start_deduplicated_rollup(
    messages: DataFrame, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain an hourly rollup of only the first message per alarm ID, however late a duplicate arrives.

    Seen IDs are tracked in streaming state. The table stores the sum and count for each average so that
    it can be updated incrementally with each batch's new alarms.
    """
    fields = ("timestamp_evento", *MUNICIPALITY_KEYS, *_MEASURE_FIELDS)
    time_column = ROLLUP_SPEC.time_column
    alarms = decode_alarms(messages, "id_alarme", *fields).dropna(
        subset=["id_alarme", "timestamp_evento"]
    )
    first_record = min_by(struct(*fields), struct(*ARRIVAL_ORDER))
    new_alarms = aggregate_new_keys(
        alarms, ["id_alarme"], first_record.alias("first")
    ).select("first.*")

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(event_hour(), *MUNICIPALITY_KEYS).agg(
            count("*").alias("total_alarmes"),
            avg("duracao_estimada_minutos").alias("duracao_media_minutos"),
            peak_rain(),
            F.sum("duracao_estimada_minutos").alias("duration_sum"),
            count("duracao_estimada_minutos").alias("duration_count"),
        )

    table = ParquetTable(
        messages.sparkSession,
        folder,
        compute_increments(new_alarms).schema,
        ROLLUP_SPEC.key,
        by_day=time_column,
    )
    merge_exprs = [
        *(
            F.sum(name).alias(name)
            for name in ("total_alarmes", "duration_sum", "duration_count")
        ),
        try_divide(F.sum("duration_sum"), F.sum("duration_count")).alias(
            "duracao_media_minutos"
        ),
        F.max("chuva_maxima_mm").alias("chuva_maxima_mm"),
    ]

    def write_batch(batch_df: DataFrame, batch_label: str) -> int:
        with cached(compute_increments(batch_df)) as increments:
            return table.upsert(
                combine_with_stored(table, increments, *merge_exprs), batch_label
            )

    return start_foreach_batch(new_alarms, "update", table, write_batch, schedule)
