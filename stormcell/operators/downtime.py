"""Station downtime and outage frequency metrics.

An alarm with a positive duration marks its station as down for the half-open interval [event time, event time +
duration). Overlapping alarms are first merged into episodes to avoid double counting. Intermediate timestamps
are integer epoch microseconds, which keeps the arithmetic exact and cheap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
)

from stormcell.functions.columns import floor_to, total
from stormcell.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    Period,
    at,
    epoch_micros,
    from_epoch_micros,
)
from stormcell.operators.rollups import MUNICIPALITY_KEYS
from stormcell.operators.stations import (
    FLEET_KEYS,
    count_stations_by_fleet,
    get_fleet_stations,
)
from stormcell.scaling.joins import lookup_join, repartition_for_fanout
from stormcell.scaling.ordering import top_per_group, with_preceding_aggregate
from stormcell.scaling.quantiles import MIDDLE_RANKS, compute_values_at_ranks
from stormcell.scaling.spans import merge_spans
from stormcell.storage import materialize

_STATION_KEY = ("numero_estacao",)
_TIME_BUCKET_MICROS = 1024 * MICROS_PER_HOUR


def build_station_episodes(events: DataFrame) -> DataFrame:
    """Return each station's continuous outage episodes with their alarm count and duration."""
    return _merge_into_episodes(events, _STATION_KEY).select(
        "numero_estacao",
        *_span_bounds_as_timestamps("episode"),
        col("spans").alias("alarms"),
        _downtime_minutes().alias("down_minutes"),
    )


def operator_availability(
    events: DataFrame, registry: DataFrame, period: Period
) -> DataFrame:
    """Compute the uptime fraction of registered stations over a period, per operator and state."""
    start = epoch_micros(at(period.start))
    end = epoch_micros(at(period.end))
    downtime = (
        _merge_into_episodes(
            events.where(col("timestamp_evento") < at(period.end)), _STATION_KEY
        )
        .where(col("span_end") > start)
        .groupBy("numero_estacao")
        .agg(F.sum(_downtime_minutes_between(start, end)).alias("down_minutes"))
    )
    registered_stations = registry.where(col("numero_estacao").isNotNull()).select(
        "prestadora", "uf", "numero_estacao"
    )
    return (
        registered_stations.distinct()
        .join(downtime, "numero_estacao", "left")
        .groupBy("prestadora", "uf")
        .agg(
            F.count("*").alias("stations"),
            F.count("down_minutes").alias("stations_hit"),
            total("down_minutes").alias("down_minutes"),
        )
        .withColumn(
            "availability",
            1 - col("down_minutes") / (col("stations") * (period.hour_count * 60)),
        )
    )


def compute_backup_coverage(
    events: DataFrame, battery_runtimes_minutes: Sequence[int] = (30, 60, 120, 240, 480)
) -> DataFrame:
    """Compute the episodes fully covered and the downtime saved, per operator and battery runtime.

    Assumes the battery is fully charged at the start of each episode and powers the station until depleted.
    """
    duration = _downtime_minutes()
    battery_runtime = col("autonomy_minutes")
    return (
        _merge_into_episodes(events, ["prestadora", *_STATION_KEY])
        .withColumn("autonomy_minutes", explode(lit(list(battery_runtimes_minutes))))
        .groupBy("prestadora", "autonomy_minutes")
        .agg(
            F.count("*").alias("episodes"),
            count_if(duration <= battery_runtime).alias("episodes_bridged"),
            F.sum(duration).alias("down_minutes"),
            F.sum(least(duration, battery_runtime)).alias("minutes_saved"),
        )
        .withColumn("share_saved", col("minutes_saved") / col("down_minutes"))
    )


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each municipality's peak number of concurrent station outages and when it was first reached."""
    first_peak = from_epoch_micros(min_by("instant", struct(-col("down"), "instant")))
    return (
        _count_stations_down(
            _merge_into_episodes(events, [*MUNICIPALITY_KEYS, *_STATION_KEY]),
            MUNICIPALITY_KEYS,
        )
        .groupBy(*MUNICIPALITY_KEYS)
        .agg(F.max("down").alias("peak_stations"), first_peak.alias("peak_at"))
    )


def find_blackouts(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Find the intervals when all of an operator's registered stations in a locality were down at once."""
    fleet_stations = get_fleet_stations(registry)
    down_counts = _count_stations_down(
        _merge_into_episodes(events, _STATION_KEY).join(
            fleet_stations, "numero_estacao"
        ),
        FLEET_KEYS,
    )

    is_start = col("down") == col("stations")
    is_end = col("down") - col("change") == col("stations")
    # The window only sorts blackout start and end times, which become rarer as fleet size grows.
    next_transition = lead("instant").over(
        Window.partitionBy(*FLEET_KEYS).orderBy("instant")
    )
    return (
        lookup_join(down_counts, count_stations_by_fleet(fleet_stations), FLEET_KEYS)
        .where(is_start | is_end)
        .withColumns({"span_start": col("instant"), "span_end": next_transition})
        .where(is_start)
        .select(
            *FLEET_KEYS,
            "stations",
            *_span_bounds_as_timestamps("blackout"),
            _downtime_minutes().alias("down_minutes"),
        )
    )


def compute_hourly_downtime(events: DataFrame) -> DataFrame:
    """Compute the number of stations down and their total downtime, per municipality and clock hour."""
    bucket_start, hour = col("piece"), col("hour")
    # An outlier duration can span millions of hours, so split it into buckets to spread the explode across tasks.
    bucket_starts = sequence(
        floor_to(col("span_start"), MICROS_PER_HOUR),
        col("span_end") - 1,
        lit(_TIME_BUCKET_MICROS),
    )
    bucket_hours = sequence(
        bucket_start,
        least(bucket_start + _TIME_BUCKET_MICROS, "span_end") - 1,
        lit(MICROS_PER_HOUR),
    )
    # Count each station once per hour, using its first episode that overlaps that hour.
    previous_end = lag("span_end").over(
        Window.partitionBy(*MUNICIPALITY_KEYS, *_STATION_KEY).orderBy("span_start")
    )
    is_first_in_hour = isnull("previous_end") | (col("previous_end") <= hour)
    episodes = _merge_into_episodes(
        events, [*MUNICIPALITY_KEYS, *_STATION_KEY]
    ).withColumn("previous_end", previous_end)
    return (
        repartition_for_fanout(
            episodes.withColumn("piece", explode(bucket_starts)), *_STATION_KEY, "piece"
        )
        .withColumn("hour", explode(bucket_hours))
        .groupBy(*MUNICIPALITY_KEYS, "hour")
        .agg(
            count_if(is_first_in_hour).alias("stations_down"),
            F.sum(_downtime_minutes_between(hour, hour + MICROS_PER_HOUR)).alias(
                "down_minutes"
            ),
        )
        .select(
            *MUNICIPALITY_KEYS,
            from_epoch_micros(hour).alias("janela_inicio"),
            "stations_down",
            "down_minutes",
        )
    )


def rank_stations_by_alarms(events: DataFrame, count: int = 10) -> DataFrame:
    """Return each state's top stations by alarm count, with days affected and median interarrival time."""
    keys = ["uf", "numero_estacao"]
    alarms = events.where(col("uf").isNotNull()).select(*keys, "timestamp_evento")
    alarm_counts = alarms.groupBy(*keys).agg(F.count("*").alias("alarms"))
    top_stations = materialize(
        top_per_group(
            alarm_counts, ["uf"], [desc("alarms"), asc("numero_estacao")], count
        )
    )
    instant_counts = materialize(
        lookup_join(alarms, top_stations, keys, "left_semi")
        .groupBy(*keys, epoch_micros(col("timestamp_evento")).alias("instant"))
        .count()
    )

    day = floor_to(col("instant"), 24 * MICROS_PER_HOUR)
    day_counts = instant_counts.groupBy(*keys).agg(
        count_distinct(day).alias("days_hit")
    )
    median = (col("lower_middle") + col("upper_middle")) / (2 * MICROS_PER_MINUTE)
    return (
        top_stations.join(day_counts, keys)
        .join(
            compute_values_at_ranks(
                materialize(_compute_interarrival_times(instant_counts, keys)),
                keys,
                MIDDLE_RANKS,
            ),
            keys,
            "left",
        )
        .select(
            *keys, "place", "alarms", "days_hit", median.alias("median_gap_minutes")
        )
    )


def _merge_into_episodes(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    start = epoch_micros(col("timestamp_evento"))
    duration = col("duracao_estimada_minutos")
    bounds = {
        "span_start": start,
        "span_end": start + duration.cast("long") * MICROS_PER_MINUTE,
    }
    return merge_spans(
        events.where(duration > 0).withColumns(bounds), keys, shortest=MICROS_PER_MINUTE
    )


def _count_stations_down(episodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's running ``down`` count and net ``change`` at every ``instant`` where the count changes.

    The running sum is computed in one-minute blocks so that a large city isn't processed by a single task.
    """
    down_event = struct(col("span_start").alias("instant"), lit(1).alias("change"))
    up_event = struct(col("span_end").alias("instant"), lit(-1).alias("change"))
    changes = (
        episodes.select(*keys, inline(array(down_event, up_event)))
        .groupBy(*keys, "instant")
        .agg(F.sum("change").alias("change"))
        .where(col("change") != 0)
    )
    running_totals = with_preceding_aggregate(
        changes, keys, "instant", "change", F.sum, block_size=MICROS_PER_MINUTE
    )
    return running_totals.withColumn(
        "down", coalesce("earlier", lit(0)) + col("change")
    ).drop("earlier")


def _span_bounds_as_timestamps(prefix: str) -> list[Column]:
    return [
        from_epoch_micros(col(f"span_{bound}")).alias(f"{prefix}_{bound}")
        for bound in ("start", "end")
    ]


def _downtime_minutes() -> Column:
    return (col("span_end") - col("span_start")) / MICROS_PER_MINUTE


def _downtime_minutes_between(start: Column, end: Column) -> Column:
    """Return an episode's duration in minutes, clipped to [start, end). The episode must overlap that interval."""
    return (least("span_end", end) - greatest("span_start", start)) / MICROS_PER_MINUTE


def _compute_interarrival_times(
    instant_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the microseconds between consecutive alarms from the alarm ``count`` at each ``instant``.

    Zero, within-minute and cross-minute gaps are computed separately so no task sorts a station's full history.
    """
    instant = col("instant")
    unit_weight = lit(1).alias("weight")
    instant_counts = instant_counts.withColumn(
        "minute", floor_to(instant, MICROS_PER_MINUTE)
    )
    zero_gaps = instant_counts.select(
        *keys, lit(0).alias("value"), (col("count") - 1).alias("weight")
    )

    previous_instant = lag(instant).over(
        Window.partitionBy(*keys, "minute").orderBy(instant)
    )
    within_minute_gaps = instant_counts.select(
        *keys, (instant - previous_instant).alias("value"), unit_weight
    )

    minute_bounds = instant_counts.groupBy(*keys, "minute").agg(
        F.min(instant).alias("first"), F.max(instant).alias("last")
    )
    previous_last = lag("last").over(Window.partitionBy(*keys).orderBy("minute"))
    cross_minute_gaps = minute_bounds.select(
        *keys, (col("first") - previous_last).alias("value"), unit_weight
    )

    return (
        zero_gaps.union(within_minute_gaps)
        .union(cross_minute_gaps)
        .where(col("value").isNotNull() & (col("weight") > 0))
    )
