"""Locality-level alerts for heavy rain that threatens stations and for mass outages. Late data is never dropped.

Each job maintains a ``ParquetTable`` in the given folder and reads the register once, at startup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stormcell.functions.bands import DEFAULT_RISK_RULE, RiskRule
from stormcell.operators.rain import LOCALITY_HOUR_KEYS, get_measured_readings
from stormcell.operators.rollups import event_hour
from stormcell.operators.stations import (
    LOCALITY_KEYS,
    normalize_locality,
    count_stations_by_locality,
    get_locality_station_pairs,
)
from stormcell.operators.weather_impact import (
    DEFAULT_MASS_OUTAGE_THRESHOLD,
    MassOutageThreshold,
    count_affected_by_hour,
)
from stormcell.scaling.joins import LookupTable
from stormcell.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from stormcell.sources.parquet_table import ParquetTable
from stormcell.storage import cached, materialize
from stormcell.streaming.runner import Schedule, start_foreach_batch
from stormcell.streaming.state import combine_with_stored, aggregate_new_keys
from stormcell.streaming.stations import parse_station_alarms

_WARNINGS_SCHEMA = build_schema(
    uf=TEXT,
    municipio=TEXT,
    hora=TIME,
    chuva_mm=DOUBLE,
    stations=LONG,
    expected_outages=DOUBLE,
)
_AFFECTED_SCHEMA = build_schema(uf=TEXT, municipio=TEXT, hora=TIME, affected=LONG)
_ALERTS_SCHEMA = build_schema(
    uf=TEXT, municipio=TEXT, janela_inicio=TIME, stations=LONG, affected=LONG
)


def start_rain_warnings(
    readings: DataFrame,
    register: DataFrame,
    folder: str,
    schedule: Schedule,
    rule: RiskRule = DEFAULT_RISK_RULE,
) -> StreamingQuery:
    """Warn of expected outages as soon as a gauge reports heavy rain in a locality that has stations.

    There is one warning per locality and hour, updated when a higher reading arrives. Light rain is filtered out
    before it reaches the state store.
    """
    station_counts = LookupTable(
        count_stations_by_locality(get_locality_station_pairs(register)), LOCALITY_KEYS
    )
    rainfall = col("chuva_mm")
    table = ParquetTable(
        readings.sparkSession, folder, _WARNINGS_SCHEMA, LOCALITY_HOUR_KEYS
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> int:
        with cached(batch_df):
            warnings_df = station_counts.join(batch_df).withColumn(
                "expected_outages", col("stations") * rule.probability(rainfall)
            )
            return table.upsert(warnings_df, batch_label)

    heavy_rain_df = get_measured_readings(normalize_locality(readings)).where(
        rule.is_heavy(rainfall)
    )
    hourly_max_df = heavy_rain_df.groupBy(*LOCALITY_HOUR_KEYS).agg(
        F.max(rainfall).alias("chuva_mm")
    )
    return start_foreach_batch(hourly_max_df, "update", table, write_batch, schedule)


def start_mass_outage_alerts(
    messages: DataFrame,
    register: DataFrame,
    folder: str,
    schedule: Schedule,
    threshold: MassOutageThreshold = DEFAULT_MASS_OUTAGE_THRESHOLD,
) -> StreamingQuery:
    """Raise one alert per locality and hour in the batch that reaches the threshold; later batches update it.

    The state store deduplicates alarms by station and hour so that each station is counted once per hour, and an
    intermediate table holds the running counts.
    """
    spark = messages.sparkSession
    stations_df = materialize(get_locality_station_pairs(register))
    station_counts = LookupTable(count_stations_by_locality(stations_df), LOCALITY_KEYS)
    affected_table = ParquetTable(
        spark, f"{folder}/affected", _AFFECTED_SCHEMA, LOCALITY_HOUR_KEYS, by_day="hora"
    )
    alerts_table = ParquetTable(
        spark, folder, _ALERTS_SCHEMA, [*LOCALITY_KEYS, "janela_inicio"]
    )
    if not alerts_table.exists():
        alerts_table.create()

    def write_batch(batch_df: DataFrame, batch_label: str) -> int:
        with cached(batch_df), cached(
            count_affected_by_hour(batch_df, stations_df)
        ) as new_counts_df:
            totals_df = combine_with_stored(
                affected_table, new_counts_df, F.sum("affected").alias("affected")
            )
            mass_outages_df = station_counts.join(totals_df).where(threshold.reached())
            rows_written = alerts_table.upsert(
                mass_outages_df.withColumnRenamed("hora", "janela_inicio"), batch_label
            )
            affected_table.upsert(totals_df, batch_label)
            return rows_written

    station_hours_df = parse_station_alarms(messages).select(
        "numero_estacao", event_hour("hora")
    )
    return start_foreach_batch(
        aggregate_new_keys(station_hours_df, station_hours_df.columns),
        "update",
        affected_table,
        write_batch,
        schedule,
    )
