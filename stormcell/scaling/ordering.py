"""Ranking and cumulative aggregates over groups that are too large to sort in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from stormcell.functions.columns import floor_to
from stormcell.storage import materialize

_TOP_N_BUCKETS = 256


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group under a total ordering, with their 1-based rank in ``place``.

    Each input partition shuffles only its local top rows. These are first ranked within buckets, so the final
    ranking task for a group sees at most ``n`` rows per bucket, regardless of the number of partitions.
    """

    def top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).where(col("place") <= n)

    bucketed = df.withColumn("_heat", spark_partition_id() % _TOP_N_BUCKETS)
    return top_n(top_n(bucketed, *keys, "_heat").drop("_heat", "place"), *keys)


def with_global_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``place`` column with the 1-based global row number under a total ordering.

    Rows are sorted in parallel range partitions; only one summary row per partition is collected to the driver.
    """
    helper_cols = {
        "_slice": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(helper_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_slot"), count("*")).collect()
    )
    start_rows = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, start_rows)
    }
    offset_by_partition = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return sorted_df.withColumn(
        "place", col("_slot") + offset_by_partition[col("_slice")]
    ).drop(*helper_cols)


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    block_size: int | None = 1 << 15,
) -> DataFrame:
    """Add an ``earlier`` column with the sum, min or max of ``value_col`` over the group's preceding rows.

    ``order_col`` must hold non-null integers that are unique within a group, so each block of ``block_size``
    values fits in one task. Blocks are scanned independently, each starting with a carry-in row that aggregates
    all preceding blocks. The input is read twice.

    Pass ``block_size=None`` if every group is known to fit in one task. The input is then read once and shuffled
    at most once, and ``order_col`` may contain duplicates, with ties ordered arbitrarily.
    """

    def aggregate_preceding(sort_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(asc_nulls_first(sort_col))
        return agg_func(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if block_size is None:
        return df.withColumn("earlier", aggregate_preceding(order_col, *keys))

    blocks = df.withColumn("_block", floor_to(col(order_col), block_size))
    carry_in_rows = (
        blocks.groupBy(*keys, "_block")
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, aggregate_preceding("_block", *keys))
        .where(col(value_col).isNotNull())
    )
    return (
        blocks.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumn("earlier", aggregate_preceding(order_col, *keys, "_block"))
        .where(col(order_col).isNotNull())
        .drop("_block")
    )
