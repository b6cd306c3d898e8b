"""Audits of the alarm topic for completeness, duplicates, ordering and lateness."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    shiftleft,
    shiftright,
    struct,
    unhex,
    when,
)

from stormcell.functions.columns import weighted_mode, total
from stormcell.functions.times import MICROS_PER_SECOND, micros_between, minute_number
from stormcell.operators.messages import decode_alarms, deduplicate_alarms
from stormcell.operators.rollups import MUNICIPALITY_KEYS
from stormcell.scaling.joins import lookup_join
from stormcell.scaling.ordering import with_preceding_aggregate
from stormcell.schemas import ARRIVAL_ORDER, MESSAGE_KEY
from stormcell.storage import materialize

_RECONCILED_FIELDS = (
    "numero_estacao",
    "prestadora",
    "municipio",
    "uf",
    "tipo_alarme",
    "timestamp_evento",
    "duracao_estimada_minutos",
)


def find_redeliveries(messages: DataFrame) -> DataFrame:
    """Find alarm IDs delivered more than once, with their distinct body count and first and last arrival times."""
    alarms = decode_alarms(messages, "id_alarme", keep=("msg_timestamp", "msg_value"))
    # Bodies can be many kilobytes long, so shuffle their SHA-256 digests instead.
    digest = unhex(sha2("msg_value", 256))
    return (
        alarms.where(col("id_alarme").isNotNull())
        .groupBy("id_alarme")
        .agg(
            F.count("*").alias("deliveries"),
            count_distinct(digest).alias("distinct_bodies"),
            F.min("msg_timestamp").alias("first_arrival"),
            F.max("msg_timestamp").alias("last_arrival"),
        )
        .where(col("deliveries") > 1)
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report each partition's offset range, offset gaps, null-key message count and most frequent key."""
    is_null_key = isnull("msg_key")
    count = col("count")
    key_stats = (
        messages.groupBy("msg_partition", "msg_key")
        .count()
        .groupBy("msg_partition")
        .agg(
            total(when(is_null_key, count)).alias("keyless"),
            make_valid_utf8(weighted_mode("msg_key", "count").cast("string")).alias(
                "top_key"
            ),
            F.max(when(is_null_key, 0).otherwise(count)).alias("top_key_messages"),
        )
    )
    return _compute_offset_coverage(messages).join(key_stats, "msg_partition")


def _compute_offset_coverage(messages: DataFrame) -> DataFrame:
    """Compute offset ranges and gaps using 64-bit bitmaps, where a set bit after a clear bit starts a new run."""
    word_index = shiftright("msg_offset", 6)
    bitmaps = messages.groupBy("msg_partition", word_index.alias("word")).agg(
        bit_or(expr("shiftleft(1L, int(msg_offset & 63))")).alias("bits"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    word_ends = messages.where(col("msg_offset").bitwiseAND(63) == 63)
    carry_bits = word_ends.select(
        "msg_partition", (word_index + 1).alias("word"), lit(1).alias("carry")
    )
    predecessor_bits = shiftleft("bits", 1).bitwiseOR(coalesce("carry", lit(0)))
    run_starts = bit_count(col("bits").bitwiseAND(bitwise_not(predecessor_bits)))
    offset_count = F.sum(bit_count("bits"))
    return (
        bitmaps.join(carry_bits, ["msg_partition", "word"], "left")
        .groupBy("msg_partition")
        .agg(
            offset_count.alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.max("last_offset") - F.min("first_offset") - offset_count + 1).alias(
                "missing_offsets"
            ),
            (F.sum(run_starts) - 1).alias("gaps"),
        )
    )


def audit_station_order(messages: DataFrame) -> DataFrame:
    """Count each station's partitions and the messages that are out of event-time order within a partition."""
    alarms = decode_alarms(
        messages, "numero_estacao", "timestamp_evento", keep=MESSAGE_KEY
    ).dropna()
    group_keys = ["numero_estacao", "msg_partition"]
    ordered = with_preceding_aggregate(
        materialize(alarms), group_keys, "msg_offset", "timestamp_evento", F.max
    )
    is_out_of_order = col("earlier") > col("timestamp_evento")
    lag_micros = when(
        is_out_of_order, micros_between(col("timestamp_evento"), col("earlier"))
    ).otherwise(0)
    return ordered.groupBy("numero_estacao").agg(
        F.count("*").alias("messages"),
        count_distinct("msg_partition").alias("partitions_used"),
        count_if(is_out_of_order).alias("out_of_order"),
        (F.max(lag_micros) / MICROS_PER_SECOND).alias("max_setback_seconds"),
    )


def find_faulty_clocks(
    messages: DataFrame, tolerance_seconds: int = 60, reset_days: int = 365
) -> DataFrame:
    """Find stations with event times ``ahead`` of the arrival time, or old enough to indicate a clock ``reset``.

    A fast clock advances the watermark for all stations, and a reset clock gets its own alarms dropped as late.
    """
    alarms = decode_alarms(
        messages, "numero_estacao", "timestamp_evento", keep=["msg_timestamp"]
    ).dropna()
    lead_seconds = (
        micros_between(col("msg_timestamp"), col("timestamp_evento"))
        / MICROS_PER_SECOND
    )
    is_ahead = lead_seconds > tolerance_seconds
    is_reset = -lead_seconds > timedelta(reset_days).total_seconds()
    return (
        alarms.groupBy("numero_estacao")
        .agg(
            F.count("*").alias("messages"),
            count_if(is_ahead).alias("ahead"),
            count_if(is_reset).alias("reset"),
            F.max(when(is_ahead, lead_seconds)).alias("max_ahead_seconds"),
            F.max(when(is_ahead | is_reset, col("msg_timestamp"))).alias(
                "last_faulty_arrival"
            ),
        )
        .where(col("last_faulty_arrival").isNotNull())
    )


def reconcile_events(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Count the alarm IDs per event day that are topic-only, table-only, matching or mismatched."""
    alarms = decode_alarms(messages, "id_alarme", *_RECONCILED_FIELDS)
    deduplicated = deduplicate_alarms(
        alarms.dropna(subset=["id_alarme", "timestamp_evento"])
    )
    joined = deduplicated.select(
        "id_alarme", struct(*_RECONCILED_FIELDS).alias("sent")
    ).join(
        events.select("id_alarme", struct(*_RECONCILED_FIELDS).alias("stored")),
        "id_alarme",
        "full",
    )
    sent, stored = col("sent"), col("stored")
    status = (
        when(stored.isNull(), "topic_only")
        .when(sent.isNull(), "table_only")
        .when(sent == stored, "same")
        .otherwise("differs")
    )
    day = coalesce(stored, sent)["timestamp_evento"].cast("date")
    return joined.groupBy(day.alias("event_day"), status.alias("status")).agg(
        F.count("*").alias("alarms")
    )


def compute_lateness_tradeoff(
    messages: DataFrame, delays_minutes: Sequence[int] = (0, 30, 60, 120, 360, 1440)
) -> DataFrame:
    """For each watermark delay, count the alarms that would be dropped and the hourly groups affected.

    This avoids sorting by arrival order: an hourly window is closed by the first message whose event time moves
    the watermark past its end, and an alarm is late if it arrives after the message that closed its window.
    """
    decoded = decode_alarms(messages, "timestamp_evento", *MUNICIPALITY_KEYS).where(
        col("timestamp_evento").isNotNull()
    )
    minute = minute_number(col("timestamp_evento"))
    alarms = materialize(
        decoded.select(*ARRIVAL_ORDER, *MUNICIPALITY_KEYS, minute.alias("minute"))
    )
    alarms = alarms.withColumns(
        {"arrival": struct(*ARRIVAL_ORDER), "hour": floor(col("minute") / 60)}
    )

    late_counts = [
        count_if(col("arrival") > col(f"closed_{delay}")).alias(f"late_{delay}")
        for delay in delays_minutes
    ]
    hourly_counts = (
        lookup_join(alarms, _find_window_close_times(alarms, delays_minutes), ["hour"])
        .groupBy("hour", *MUNICIPALITY_KEYS)
        .agg(F.count("*").alias("alarms"), *late_counts)
    )
    delay_metrics = [
        struct(
            lit(delay).alias("delay_minutes"),
            total("alarms").alias("alarms"),
            total(f"late_{delay}").alias("late_alarms"),
            count_if(col(f"late_{delay}") > 0).alias("groups_hit"),
        )
        for delay in delays_minutes
    ]
    return hourly_counts.agg(array(*delay_metrics).alias("lines")).select(
        inline("lines")
    )


def _find_window_close_times(
    alarms: DataFrame, delays_minutes: Sequence[int]
) -> DataFrame:
    """Compute ``closed_<delay>`` per event hour: the arrival that advanced the watermark past the hour's end."""
    minute, delay = col("minute"), col("delay")
    first_arrivals = alarms.groupBy("minute").agg(F.min("arrival").alias("arrival"))
    # Each event minute emits the latest hour that it closes, plus a placeholder to keep its own hour in the result.
    hour_entries = array(
        struct(
            (floor((minute - delay) / 60) - 1).alias("hour"),
            col("arrival").alias("closer"),
        ),
        struct(floor(minute / 60).alias("hour"), lit(None).alias("closer")),
    )
    hour_desc_window = Window.partitionBy("delay").orderBy(desc("hour"))
    return (
        first_arrivals.withColumn("delay", explode(lit(list(delays_minutes))))
        .select("delay", inline(hour_entries))
        .groupBy("delay", "hour")
        .agg(F.min("closer").alias("closer"))
        .withColumn("closer", F.min("closer").over(hour_desc_window))
        .groupBy("hour")
        .agg(
            *(
                F.min(when(delay == value, col("closer"))).alias(f"closed_{value}")
                for value in delays_minutes
            )
        )
    )
