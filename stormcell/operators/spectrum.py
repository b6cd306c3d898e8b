"""Outages weighted by licensed spectrum, since a station with many bands and sectors carries more traffic."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from stormcell.functions.text import parse_decimal
from stormcell.operators.downtime import build_station_episodes
from stormcell.scaling.ordering import with_preceding_aggregate
from stormcell.scaling.sizes import is_crowded
from stormcell.session import get_shuffle_partitions
from stormcell.storage import materialize

_BLOCK_MHZ = 64
_GROUP_KEYS = ("numero_estacao", "is_sector", "azimuth")


def compute_spectrum_loss(register: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the sector count, bandwidth and lost MHz-hours of each station with a valid frequency range.

    Each azimuth, including null, defines one sector. ``sector_mhz`` sums the per-sector bandwidths and
    ``spectrum_mhz`` is the bandwidth of their union. Overlapping ranges and overlapping outages are counted once.
    """
    low, high, azimuth = (
        parse_decimal(col(name))
        for name in ("freq_inicial_mhz", "freq_final_mhz", "azimute")
    )
    is_sector = col("is_sector")
    ranges = register.where(
        col("numero_estacao").isNotNull() & (low < high)
    ).withColumns({"low": low, "high": high, "azimuth": azimuth})
    # Materialize so that no task holds both its sorted ranges and its sorted outages at the same time.
    stations = materialize(
        _compute_incremental_coverage(
            ranges,
            is_crowded(register.dropna(subset="numero_estacao"), ["numero_estacao"]),
        )
        .groupBy("numero_estacao")
        .agg(
            count_if(is_sector & col("is_first")).alias("sectors"),
            F.sum(when(is_sector, col("mhz"))).alias("sector_mhz"),
            F.sum(when(~is_sector, col("mhz"))).alias("spectrum_mhz"),
        )
    )
    downtime = (
        build_station_episodes(events)
        .groupBy("numero_estacao")
        .agg((F.sum("down_minutes") / 60).alias("hours"))
    )
    # Sort-merge instead of broadcast: downtime grows with the station count and is already partitioned by station.
    return stations.join(downtime.hint("merge"), "numero_estacao", "left").select(
        "numero_estacao",
        "sectors",
        "sector_mhz",
        least("spectrum_mhz", "sector_mhz").alias("spectrum_mhz"),
        (col("sector_mhz") * coalesce("hours", lit(0.0))).alias("lost_mhz_hours"),
    )


def _compute_incremental_coverage(ranges: DataFrame, is_skewed: Column) -> DataFrame:
    """Compute the ``mhz`` each range adds to the preceding ranges in its group, and flag the first as ``is_first``.

    A single shuffle by station covers all of a station's groups. Only skewed stations are split across tasks,
    by frequency block, after deduplicating to the widest range for each start frequency.
    """
    # Without an explicit partition count, Spark would size the tasks before the explode doubles their rows.
    regular_ranges = _explode_range_groups(
        ranges.where(~is_skewed).repartition(
            get_shuffle_partitions(ranges.sparkSession), "numero_estacao"
        )
    )
    skewed_ranges = (
        _explode_range_groups(ranges.where(is_skewed))
        .groupBy(*_GROUP_KEYS, "low")
        .agg(F.max("high").alias("high"))
    )
    regular_with_max = with_preceding_aggregate(
        regular_ranges, _GROUP_KEYS, "low", "high", F.max, block_size=None
    )
    skewed_with_max = with_preceding_aggregate(
        skewed_ranges, _GROUP_KEYS, "low", "high", F.max, _BLOCK_MHZ
    )

    low, high = col("low"), col("high")
    # A start that overflows a double to -inf can't be assigned to a block. Its range is infinite regardless of order.
    start = when(low > -math.inf, greatest(low, "earlier")).otherwise(low)
    added_mhz = when(high > start, high - start).otherwise(0.0)
    return regular_with_max.unionByName(skewed_with_max).select(
        *_GROUP_KEYS, added_mhz.alias("mhz"), isnull("earlier").alias("is_first")
    )


def _explode_range_groups(ranges: DataFrame) -> DataFrame:
    """Explode each range into two rows: one for its sector-level group and one for its station-level group."""
    exploded = ranges.withColumn("is_sector", explode(lit([True, False])))
    return exploded.withColumn(
        "azimuth", when(col("is_sector"), col("azimuth"))
    ).select(*_GROUP_KEYS, "low", "high")
