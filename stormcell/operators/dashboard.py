"""Queries for the municipality dashboard panels, computed for all municipalities at once.

The dashboard filters by name only, so same-named municipalities in different states are combined. To serve one
municipality, filter the events first; the predicate is pushed down to the scan. All panels except the latest alarms
give the same result on the output of ``pre_aggregate_events``, so they can share one scan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bround,
    col,
    count_distinct,
    desc,
    lit,
    row_number,
    try_divide,
)

from stormcell.functions.times import Period
from stormcell.operators.rollups import event_hour, peak_rain
from stormcell.scaling.joins import repartition_for_fanout
from stormcell.scaling.ordering import with_global_row_number, top_per_group

_WEIGHT_COLUMNS = ("alarms", "timed_alarms", "minutes")
_DISPLAY_COLUMNS = (
    "numero_estacao",
    "prestadora",
    "municipio",
    "uf",
    "timestamp_evento",
    "timestamp_fim_estimado",
    "chuva_mm_no_momento",
    "duracao_estimada_minutos",
)


def pre_aggregate_events(events: DataFrame) -> DataFrame:
    """Aggregate alarms to one weighted row per municipality, state, operator, station and hour."""
    return (
        _with_weights(events)
        .groupBy(
            "municipio",
            "uf",
            "prestadora",
            "numero_estacao",
            event_hour("timestamp_evento"),
        )
        .agg(
            *(F.sum(name).alias(name) for name in _WEIGHT_COLUMNS),
            peak_rain().alias("chuva_mm_no_momento")
        )
    )


def list_municipalities(events: DataFrame) -> DataFrame:
    """Return the distinct names of municipalities with alarms, with their sort position in ``place``."""
    return with_global_row_number(
        _drop_null_municipalities(events).select("municipio").distinct(), ["municipio"]
    )


def headline_figures(events: DataFrame) -> DataFrame:
    """Compute each municipality's alarm count, affected stations, mean duration and peak hourly affected stations."""
    totals = (
        _with_weights(events)
        .groupBy("municipio")
        .agg(
            F.sum("alarms").alias("total_alarmes"),
            count_distinct("numero_estacao").alias("erbs_distintas"),
            bround(_mean_minutes()).cast("long").alias("duracao_media_min"),
        )
    )
    peaks = (
        _drop_null_municipalities(events)
        .where(col("uf").isNotNull())
        .groupBy("municipio", "uf", event_hour())
        .agg(count_distinct("numero_estacao").alias("stations"))
        .groupBy("municipio")
        .agg(F.max("stations").alias("pico_erbs"))
    )
    return totals.join(peaks, "municipio", "left").fillna({"pico_erbs": 0})


def hourly_series(events: DataFrame, period: Period | None = None) -> DataFrame:
    """Return affected stations and peak rainfall for every hour of ``period``, or for hours with alarms if omitted."""
    filtered = (
        events
        if period is None
        else events.where(period.contains(col("timestamp_evento")))
    )
    series = (
        _drop_null_municipalities(filtered)
        .groupBy("municipio", event_hour())
        .agg(count_distinct("numero_estacao").alias("erbs_afetadas"), peak_rain())
    )
    if period is None:
        return series
    time_spine = repartition_for_fanout(
        _drop_null_municipalities(events).select("municipio").distinct()
    ).withColumn("janela_inicio", period.each_hour())
    return time_spine.join(series, ["municipio", "janela_inicio"], "left").fillna(
        {"erbs_afetadas": 0}
    )


def summarize_operators(events: DataFrame) -> DataFrame:
    """Compute metrics for the operators in each municipality, ranked by alarm count."""
    metrics = (
        _with_weights(events)
        .where(col("prestadora").isNotNull())
        .groupBy("municipio", "prestadora")
        .agg(
            F.sum("alarms").alias("total_alarmes"),
            count_distinct("numero_estacao").alias("erbs_distintas"),
            bround(_mean_minutes(), 1).alias("duracao_media_min"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("municipio").orderBy(desc("total_alarmes"), "prestadora")
    )
    return metrics.select(
        "municipio", "prestadora", rank.alias("place"), *metrics.columns[2:]
    )


def latest_alarms(events: DataFrame, count: int = 200) -> DataFrame:
    """Return the latest ``count`` alarms per municipality, ranked newest first in ``place``."""
    alarms = _drop_null_municipalities(events).select("id_alarme", *_DISPLAY_COLUMNS)
    latest = top_per_group(
        alarms, ["municipio"], [desc("timestamp_evento"), asc("id_alarme")], count
    )
    return latest.select("id_alarme", "place", *_DISPLAY_COLUMNS)


def _drop_null_municipalities(events: DataFrame) -> DataFrame:
    return events.where(col("municipio").isNotNull())


def _with_weights(events: DataFrame) -> DataFrame:
    """Drop null municipalities and weight each row as one alarm. Pre-aggregated events are returned unchanged."""
    if set(_WEIGHT_COLUMNS) <= set(events.columns):
        return events
    duration = col("duracao_estimada_minutos")
    return _drop_null_municipalities(events).withColumns(
        dict(zip(_WEIGHT_COLUMNS, [lit(1), duration.isNotNull().cast("int"), duration]))
    )


def _mean_minutes() -> Column:
    return try_divide(F.sum("minutes"), F.sum("timed_alarms"))
