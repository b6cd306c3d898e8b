"""Constraint validation for the serving tables, run before any write."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    try_validate_utf8,
    when,
)

from stormcell.functions.columns import any_of, total
from stormcell.operators.messages import decode_alarms
from stormcell.schemas import (
    ARRIVAL_ORDER,
    BYTES,
    EVENTS_SPEC,
    LONG,
    TEXT,
    TIME,
    TableSpec,
    build_schema,
)

REJECTED_MESSAGE_SCHEMA = build_schema(
    msg_timestamp=TIME,
    msg_partition=LONG,
    msg_offset=LONG,
    reason=TEXT,
    id_alarme=TEXT,
    msg_key=BYTES,
    msg_value=BYTES,
)

_REASON_IF_NULL = {
    "id_alarme": "no_id",
    "numero_estacao": "no_station",
    "timestamp_evento": "no_event_time",
    "timestamp_queda": "no_event_time",
    "duracao_minutos": "no_duration",
}


def first_null_reason(columns: Sequence[str]) -> Column:
    """Return the rejection reason for the first null column, or null if all are populated."""
    return coalesce(
        *(
            when(isnull(name), _REASON_IF_NULL.get(name, f"no_{name}"))
            for name in columns
        )
    )


def rejection_reason(spec: TableSpec) -> Column:
    """Return the rejection reason for a row's first null required column, or ``too_long``. Null if the row is valid."""
    too_long = any_of(_exceeds_max_length(spec, name) for name in spec.max_lengths)
    return coalesce(first_null_reason(spec.required), when(too_long, "too_long"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and validate them against the event table, adding a rejection ``reason`` (null if valid).

    Only rejected messages keep their raw ``msg_key`` and ``msg_value``.
    """
    raw_cols = ("msg_key", "msg_value")
    alarms = decode_alarms(
        messages, *EVENTS_SPEC.content.names, "broken", keep=(*ARRIVAL_ORDER, *raw_cols)
    )
    return (
        alarms.withColumn(
            "reason",
            when(col("broken"), "broken_body").otherwise(rejection_reason(EVENTS_SPEC)),
        )
        .withColumns(
            {name: when(col("reason").isNotNull(), col(name)) for name in raw_cols}
        )
        .drop("broken")
    )


def repair_alarms(rejected: DataFrame) -> DataFrame:
    """Decode rejected messages again, apply safe repairs and recompute the rejection ``reason``.

    A missing or overlong station id falls back to the message key, and overlong optional fields are set to null.
    """
    station = col("numero_estacao")
    key = try_validate_utf8(col("msg_key").cast("string"))
    optional_cols = [
        name for name in EVENTS_SPEC.max_lengths if name not in EVENTS_SPEC.required
    ]
    repairs = {
        name: when(~_exceeds_max_length(EVENTS_SPEC, name), col(name))
        for name in optional_cols
    }
    repairs["numero_estacao"] = when(
        ~_exceeds_max_length(EVENTS_SPEC, "numero_estacao"), station
    ).otherwise(key)
    alarms = (
        decode_alarms(rejected, keep=(*ARRIVAL_ORDER, "msg_key"))
        .withColumns(repairs)
        .drop("msg_key")
    )
    return alarms.withColumn("reason", rejection_reason(EVENTS_SPEC))


def filter_valid_alarms(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation, with their position in the topic."""
    return validated.where(col("reason").isNull()).select(
        *ARRIVAL_ORDER, *EVENTS_SPEC.content.names
    )


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation."""
    return validated.where(col("reason").isNotNull()).select(
        *REJECTED_MESSAGE_SCHEMA.names
    )


def count_constraint_violations(
    df: DataFrame, spec: TableSpec, stored: DataFrame | None = None
) -> DataFrame:
    """Count the incoming rows that violate each table constraint.

    If ``stored`` is given, also count incoming rows whose key already exists there. The input is scanned once and
    pre-aggregated to one row per key, so that duplicate or null keys don't cause skew.
    """
    key_cols = list(spec.key)
    key_name = ", ".join(spec.key)
    row_rules = [("not_null", name, isnull(name)) for name in spec.required]
    row_rules += [
        ("max_length", name, _exceeds_max_length(spec, name))
        for name in spec.max_lengths
    ]
    per_key = df.groupBy(*key_cols).agg(
        F.count("*").alias("rows"),
        *(
            count_if(violated).alias(f"{rule}_{name}")
            for rule, name, violated in row_rules
        ),
    )

    has_key = ~any_of(isnull(name) for name in key_cols)
    counts = [(rule, name, total(f"{rule}_{name}")) for rule, name, _ in row_rules]
    counts.append(("unique", key_name, total(when(has_key, col("rows") - 1))))
    if stored is not None:
        per_key = per_key.join(
            stored.select(*key_cols, lit(True).alias("taken")), key_cols, "left"
        )
        counts.append(("new_id", key_name, total(when(col("taken"), col("rows")))))

    report_rows = [
        struct(
            lit(rule).alias("rule"),
            lit(name).alias("column_name"),
            count.alias("violations"),
        )
        for rule, name, count in counts
    ]
    report = per_key.agg(
        array(*report_rows).alias("lines"), total("rows").alias("checked")
    )
    return report.select(inline("lines"), "checked")


def _exceeds_max_length(spec: TableSpec, name: str) -> Column:
    return length(name) > spec.max_lengths[name]
