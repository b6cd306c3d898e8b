"""Exact order statistics per group, using iterative histogram refinement instead of a full sort."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    inline,
    least,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from stormcell.scaling.joins import lookup_join
from stormcell.storage import materialize

Rank = Callable[[Column], Column]

_BUCKETS_PER_MAGNITUDE = 64
_BUCKETS_PER_RANGE = 4096

# The median is the mean of the values at these two ranks, which are equal for odd-sized groups.
MIDDLE_RANKS: Mapping[str, Rank] = {
    "lower_middle": lambda size: floor((size + 1) / 2),
    "upper_middle": lambda size: floor(size / 2) + 1,
}


def percentile_rank(percent: int) -> Rank:
    """Return a function that maps a group's size to the rank of the given percentile (nearest-rank method)."""
    return lambda size: ceil(size.cast("decimal(20,0)") * percent / 100).cast("long")


def compute_values_at_ranks(
    samples: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Rank],
    max_values_per_task: int = 1_000_000,
) -> DataFrame:
    """Return one row per group, with one column per named rank holding the value at that rank.

    ``samples`` must have an integer ``value`` and a positive occurrence count, ``weight``; it is read
    at least twice. Ranks are 1-based and computed from the group size. A log-scale histogram locates
    the range containing each rank, and finer histograms narrow the ranges until none has more than
    ``max_values_per_task`` distinct values. Only those values are sorted.
    """
    value = col("value")
    log_bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_MAGNITUDE)
    target_ranks = [
        struct(lit(name).alias("_name"), rank_func(col("_size")).alias("_rank"))
        for name, rank_func in ranks.items()
    ]
    histogram = _build_histogram(samples, keys, log_bucket).select(
        "*", inline(array(*target_ranks))
    )
    ranges = materialize(_find_rank_buckets(histogram, keys))

    def refine_ranges(bucket: Column) -> DataFrame:
        in_range = lookup_join(samples, ranges, keys).where(
            value.between(col("_low"), col("_high"))
        )
        return _find_rank_buckets(
            _build_histogram(in_range, [*keys, "_name", "_rank"], bucket), keys
        )

    width = col("_high") - col("_low") + 1
    while not ranges.where(least("_count", width) > max_values_per_task).isEmpty():
        ranges = materialize(
            refine_ranges(floor((value - col("_low")) / width * _BUCKETS_PER_RANGE))
        )

    pivot_cols = [
        F.max(when(col("_name") == name, col("_low"))).alias(name) for name in ranks
    ]
    return refine_ranges(value).groupBy(*keys).agg(*pivot_cols)


def _build_histogram(
    samples: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy("_bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        samples.groupBy(*keys, bucket.alias("_bucket"))
        .agg(
            F.sum("weight").alias("_count"),
            F.min("value").alias("_low"),
            F.max("value").alias("_high"),
        )
        .withColumns(
            {
                "_below": F.sum("_count").over(running_window) - col("_count"),
                "_size": F.sum("_count").over(full_window),
            }
        )
    )


def _find_rank_buckets(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bucket containing each target rank, with the rank made relative to the start of that bucket."""
    rank_in_bucket = col("_rank") - col("_below")
    return histogram.where(rank_in_bucket.between(1, col("_count"))).select(
        *keys, "_name", rank_in_bucket.alias("_rank"), "_low", "_high", "_count"
    )
