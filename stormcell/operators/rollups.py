"""Alarm metrics aggregated by hour, day and location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    grouping,
    theta_sketch_estimate,
    when,
    window,
)

from stormcell.functions.columns import distinct_sketch, nan_as_null
from stormcell.functions.times import EPOCH, at, hour_of, hours, to_instant

MUNICIPALITY_KEYS = ("municipio", "uf")


def event_hour(name: str = "janela_inicio") -> Column:
    """Return the start time of an alarm's outage, truncated to the hour."""
    return hour_of(col("timestamp_evento")).alias(name)


def event_day() -> Column:
    """Return the UTC date on which an alarm's outage began."""
    return col("timestamp_evento").cast("date").alias("event_day")


def peak_rain() -> Column:
    """Return an aggregate for the maximum rainfall reported by the alarms, ignoring NaN."""
    return F.max(nan_as_null(col("chuva_mm_no_momento"))).alias("chuva_maxima_mm")


def get_alarmed_station_hours(events: DataFrame) -> DataFrame:
    """Return the distinct (station, ``hora``) pairs with an alarm, so a flapping station counts once per hour."""
    return events.select("numero_estacao", event_hour("hora")).distinct()


def exact_rollup(
    events: DataFrame, keys: Sequence[str] = MUNICIPALITY_KEYS
) -> DataFrame:
    """Compute hourly metrics for a batch of alarms, with an exact distinct count of affected stations."""
    return aggregate_by_hour(
        events, keys, _rollup_metrics(count_distinct("numero_estacao"))
    )


def estimated_rollup(
    alarms: DataFrame,
    keys: Sequence[str] = MUNICIPALITY_KEYS,
    lateness_minutes: int | None = None,
) -> DataFrame:
    """Compute hourly metrics for streaming or batch alarms, estimating station counts with a bounded-size sketch."""
    return aggregate_by_hour(alarms, keys, approx_metrics(), lateness_minutes)


def approx_metrics() -> list[Column]:
    """Return aggregates for the approximate station count and the exact alarm count, mean duration and peak rain."""
    return _rollup_metrics(theta_sketch_estimate(distinct_sketch("numero_estacao")))


def aggregate_by_hour(
    alarms: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Column],
    lateness_minutes: int | None = None,
) -> DataFrame:
    """Aggregate alarms with a non-null event time into hourly windows, from ``janela_inicio`` to ``janela_fim``.

    ``lateness_minutes`` sets a watermark: a stream evicts the state of windows that ended at least that long
    before its latest event, and drops late alarms for those windows.
    """
    valid_alarms = alarms.where(col("timestamp_evento").isNotNull())
    group_columns = [event_hour(), *keys]
    if lateness_minutes is not None:
        # Clamp to the epoch: Spark's watermark starts there and would drop earlier alarms even in the first batch.
        instant = to_instant(greatest("timestamp_evento", at(EPOCH)))
        valid_alarms = valid_alarms.withColumn("_instant", instant).withWatermark(
            "_instant", f"{lateness_minutes} minutes"
        )
        group_columns.append(window("_instant", "1 hour"))
    hourly = valid_alarms.groupBy(*group_columns).agg(*metrics).drop("window")
    window_end = col("janela_inicio") + hours(1)
    return hourly.select(
        "janela_inicio", window_end.alias("janela_fim"), *hourly.columns[1:]
    )


def compute_daily_drilldown(events: DataFrame) -> DataFrame:
    """Compute daily metrics at the country, state and municipality levels."""
    level = (
        when(grouping("uf") == 1, "country")
        .when(grouping("municipio") == 1, "state")
        .otherwise("municipality")
    )
    columns = ["event_day", "uf", "municipio"]
    return (
        events.withColumn("event_day", event_day())
        .groupingSets([columns[:1], columns[:2], columns], *columns)
        .agg(
            level.alias("level"),
            count("*").alias("total_alarmes"),
            count_distinct("numero_estacao").alias("erbs_distintas"),
            avg("duracao_estimada_minutos").alias("duracao_media_minutos"),
        )
        .select(
            "event_day",
            "level",
            "uf",
            "municipio",
            "total_alarmes",
            "erbs_distintas",
            "duracao_media_minutos",
        )
    )


def _rollup_metrics(station_count: Column) -> list[Column]:
    return [
        station_count.alias("erbs_afetadas"),
        count("id_alarme").alias("total_alarmes"),
        avg("duracao_estimada_minutos").alias("duracao_media_minutos"),
        peak_rain(),
    ]
