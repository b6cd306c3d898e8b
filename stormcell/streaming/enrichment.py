"""Enrich the alarm stream with the station register and streaming rain gauge readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, size, upper, when
from pyspark.sql.streaming import StreamingQuery

from stormcell.functions.columns import nan_as_null
from stormcell.operators.messages import decode_alarms
from stormcell.operators.rain import LOCALITY_HOUR_KEYS, get_measured_readings
from stormcell.operators.rollups import event_hour
from stormcell.operators.stations import (
    LOCALITY_KEYS,
    STATION_DETAIL_COLUMNS,
    normalize_locality,
    deduplicate_stations,
)
from stormcell.scaling.joins import LookupTable, lookup_join
from stormcell.schemas import (
    DOUBLE,
    LONG,
    MESSAGE_KEY,
    TEXT,
    TIME,
    extend_schema,
    build_schema,
)
from stormcell.sources.parquet_table import ParquetTable
from stormcell.storage import materialize, materialize_in_slices
from stormcell.streaming.rollups import parse_located_alarms
from stormcell.streaming.runner import Schedule, start_foreach_batch

_REGISTER_ALIASES = {name: f"register_{name}" for name in STATION_DETAIL_COLUMNS}
_MESSAGE_KEY_TYPES = {"msg_partition": LONG, "msg_offset": LONG}

_ENRICHED_SCHEMA = build_schema(
    **_MESSAGE_KEY_TYPES,
    id_alarme=TEXT,
    numero_estacao=TEXT,
    **dict.fromkeys(_REGISTER_ALIASES.values(), TEXT),
    status=TEXT,
)
_MATCHES_SCHEMA = build_schema(
    **_MESSAGE_KEY_TYPES, hora=TIME, reported_mm=DOUBLE, gauge_mm=DOUBLE, gauges=LONG
)


def start_enrichment(
    messages: DataFrame, register: DataFrame, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Append each alarm with its station's register attributes and a status showing whether they match the alarm.

    The register is deduplicated by station once, when the query starts.
    """
    station_lookup = LookupTable(
        deduplicate_stations(register).withColumnsRenamed(_REGISTER_ALIASES),
        ["numero_estacao"],
    )
    table = ParquetTable(messages.sparkSession, folder, _ENRICHED_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_label: str) -> int:
        # Materialize before a salted join, which scans the batch an extra time to detect skewed station keys.
        alarms = batch_df if station_lookup.fits_broadcast else materialize(batch_df)
        return table.append(
            station_lookup.join(alarms, "left").withColumn(
                "status", _register_status()
            ),
            batch_label,
        )

    fields = ("id_alarme", "numero_estacao", "prestadora", "municipio", "uf")
    decoded_alarms = decode_alarms(messages, *fields, keep=MESSAGE_KEY)
    return start_foreach_batch(
        decoded_alarms.dropna(subset="numero_estacao"),
        "append",
        table,
        write_batch,
        schedule,
    )


def start_rain_matching(
    messages: DataFrame, readings: DataFrame, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Join each alarm to the gauge rainfall for its locality and hour, regardless of arrival order.

    A native stream-stream join would pair every alarm with every reading in its hour and put a large city's
    hour in a single state partition. Instead, a stateful aggregation reduces the readings to one row per
    locality and hour. Aggregates and alarms are stored in tables partitioned by day, and each batch reads only the
    affected days: the aggregates for its new alarms, and the earlier alarms for its updated aggregates.
    """
    spark = messages.sparkSession
    alarms = normalize_locality(
        parse_located_alarms(messages, "chuva_mm_no_momento", keep=MESSAGE_KEY)
    ).select(
        *MESSAGE_KEY,
        *LOCALITY_KEYS,
        event_hour("hora"),
        nan_as_null(col("chuva_mm_no_momento")).alias("reported_mm"),
    )
    hourly_rain = (
        get_measured_readings(normalize_locality(readings))
        .groupBy(*LOCALITY_HOUR_KEYS)
        .agg(
            F.max("chuva_mm").alias("gauge_mm"),
            size(collect_set("codigo_posto")).cast("long").alias("gauges"),
        )
    )
    alarms_table = ParquetTable(
        spark,
        f"{folder}/alarms",
        extend_schema(alarms.schema, batch=TEXT),
        by_day="hora",
    )
    rain_table = ParquetTable(
        spark, f"{folder}/rain", hourly_rain.schema, LOCALITY_HOUR_KEYS, by_day="hora"
    )
    matches_table = ParquetTable(spark, folder, _MATCHES_SCHEMA, MESSAGE_KEY)

    def write_batch(batch_df: DataFrame, batch_label: str) -> int:
        materialized_df = materialize_in_slices(batch_df)
        is_alarm = col("gauges").isNull()
        new_alarms = materialized_df.where(is_alarm).select(
            *alarms.columns, lit(batch_label).alias("batch")
        )
        rain_updates = materialized_df.where(~is_alarm).select(*hourly_rain.columns)
        earlier_alarms = alarms_table.read_days_of(rain_updates).where(
            col("batch") != batch_label
        )
        alarms_table.append(new_alarms, batch_label)
        rain_table.upsert(rain_updates, batch_label)
        new_matches = lookup_join(
            new_alarms, rain_table.read_days_of(new_alarms), LOCALITY_HOUR_KEYS
        )
        return matches_table.upsert(
            new_matches.unionByName(
                lookup_join(earlier_alarms, rain_updates, LOCALITY_HOUR_KEYS)
            ),
            batch_label,
        )

    # Union both inputs into one stream so that they share a checkpoint.
    return start_foreach_batch(
        alarms.unionByName(hourly_rain, allowMissingColumns=True),
        "update",
        matches_table,
        write_batch,
        schedule,
    )


def _register_status() -> Column:
    matches_register = (
        col("prestadora").eqNullSafe(col("register_prestadora"))
        & col("uf").eqNullSafe(col("register_uf"))
        & upper("municipio").eqNullSafe(upper("register_municipio"))
    )
    return (
        when(isnull("register_rows"), "unknown")
        .when(matches_register, "match")
        .otherwise("mismatch")
    )
