"""Monitoring tables for the alarm stream: late alarms and per-batch metrics."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stormcell.functions.times import EARLIEST_TIME, at, hours, minutes_interval
from stormcell.operators.messages import decode_alarms
from stormcell.operators.rollups import MUNICIPALITY_KEYS, event_hour
from stormcell.schemas import DATE, LONG, MESSAGE_KEY, TEXT, TIME, build_schema
from stormcell.sources.parquet_table import ParquetTable
from stormcell.streaming.replay import arrival_day
from stormcell.streaming.rollups import LATENESS_MINUTES, parse_located_alarms
from stormcell.streaming.runner import Schedule, start_foreach_batch
from stormcell.streaming.state import (
    BATCH_TIMESTAMP_COLUMN,
    is_first_seen_in_batch,
    with_batch_timestamp,
)

_LATE_ALARMS_SCHEMA = build_schema(
    msg_partition=LONG,
    msg_offset=LONG,
    id_alarme=TEXT,
    municipio=TEXT,
    uf=TEXT,
    timestamp_evento=TIME,
    watermark=TIME,
)
_BATCH_LOG_SCHEMA = build_schema(
    batch_day=DATE,
    input_rows=LONG,
    untimed_rows=LONG,
    groups_touched=LONG,
    groups_total=LONG,
    watermark_after=TIME,
)


def start_late_alarms(
    messages: DataFrame,
    folder: str,
    schedule: Schedule,
    lateness_minutes: int = LATENESS_MINUTES,
) -> StreamingQuery:
    """Append the late alarms dropped by the watermarked rollups, each with the watermark in effect at the time.

    Spark drops late rows silently, so this query tracks its own watermark. The watermark is observed during
    each batch's write and committed with the rows, so it survives a restart.
    """
    table = ParquetTable(messages.sparkSession, folder, _LATE_ALARMS_SCHEMA)

    def write_batch(alarms: DataFrame, batch_label: str) -> int:
        watermark = at(table.notes().get("watermark", EARLIEST_TIME))
        next_watermark = greatest(
            watermark, F.max("timestamp_evento") - minutes_interval(lateness_minutes)
        )
        observation = Observation()
        late_alarms = alarms.observe(
            observation, next_watermark.cast("string").alias("watermark")
        ).where(event_hour() + hours(1) <= watermark)
        return table.append(
            late_alarms.withColumn("watermark", watermark),
            batch_label,
            notes=lambda: observation.get,
        )

    return start_foreach_batch(
        parse_located_alarms(messages, "id_alarme", keep=MESSAGE_KEY),
        "append",
        table,
        write_batch,
        schedule,
    )


def start_batch_log(
    messages: DataFrame,
    folder: str,
    schedule: Schedule,
    lateness_minutes: int = LATENESS_MINUTES,
) -> StreamingQuery:
    """Append one record per batch with its earliest arrival day, input row counts, rollup size and watermark.

    A single stateful aggregation holds one row per hourly group and one per batch. Each record is computed
    entirely from the rows updated by the batch and the existing log.
    """
    table = ParquetTable(messages.sparkSession, folder, _BATCH_LOG_SCHEMA)
    group_keys = ["janela_inicio", *MUNICIPALITY_KEYS]
    alarms = decode_alarms(
        messages, "timestamp_evento", *MUNICIPALITY_KEYS, keep=["msg_timestamp"]
    ).select("*", event_hour())
    aggregated_df = (
        with_batch_timestamp(alarms)
        .groupingSets(
            [group_keys, [BATCH_TIMESTAMP_COLUMN]], *group_keys, BATCH_TIMESTAMP_COLUMN
        )
        .agg(
            is_first_seen_in_batch().alias("is_new"),
            F.min(arrival_day()).alias("batch_day"),
            count("*").alias("input_rows"),
            count_if(isnull("timestamp_evento")).alias("untimed_rows"),
            (F.max("timestamp_evento") - minutes_interval(lateness_minutes)).alias(
                "watermark_after"
            ),
        )
    )

    def get_batch_metric(name: str) -> Column:
        return F.max(when(col(BATCH_TIMESTAMP_COLUMN).isNotNull(), col(name))).alias(
            name
        )

    is_hourly_group = col("janela_inicio").isNotNull()
    previous_group_count = coalesce(F.max("groups_total"), lit(0))
    log_metrics = [
        *(
            get_batch_metric(name)
            for name in ("batch_day", "input_rows", "untimed_rows")
        ),
        count_if(is_hourly_group).alias("groups_touched"),
        (previous_group_count + count_if(is_hourly_group & col("is_new"))).alias(
            "groups_total"
        ),
        F.max("watermark_after").alias("watermark_after"),
    ]

    def write_batch(batch_df: DataFrame, batch_label: str) -> int:
        existing_log = table.read().select("groups_total", "watermark_after")
        combined_df = batch_df.unionByName(existing_log, allowMissingColumns=True)
        return table.append(
            combined_df.agg(*log_metrics).where(col("input_rows") > 0), batch_label
        )

    return start_foreach_batch(aggregated_df, "update", table, write_batch, schedule)
