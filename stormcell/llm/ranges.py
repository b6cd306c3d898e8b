"""Distributed prefix sums over ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    col,
    explode,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
)

from stormcell.llm.rows import array_literal
from stormcell.session import get_shuffle_partitions


class RangePartitioner:
    """Split a DataFrame's sort keys into one range per shuffle partition.

    Computing the boundaries reads only the key and value columns and collects two keys per range to the driver.
    The DataFrame is read again later, so it must be deterministic. Nulls sort first. Ranges are balanced by row
    count or, if given, by the sum of ``load``, a small positive integer weight for each row.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        value: Column,
        group: Sequence[str] = (),
        load: Column | int = 1,
    ):
        self.key = struct(*group, *order)
        padded_values = array_append(
            array_repeat(lit(0).cast("long"), load - 1), value.cast("long")
        )
        keys_df = df.select(*group, *order, explode(padded_values).alias("_value"))
        range_stats_df = (
            keys_df.repartitionByRange(
                get_shuffle_partitions(df.sparkSession), *group, *order
            )
            .groupBy(spark_partition_id().alias("_range"), *group)
            .agg(F.min(self.key).alias("_first"), F.sum("_value").alias("_total"))
            .groupBy("_range")
            .agg(F.min("_first"), F.max(struct("_first", "_total")))
        )
        lower_bounds = []
        offsets = []
        current_group = None
        running_total = 0
        for _, first_key, (last_group_key, last_total) in sorted(
            range_stats_df.collect()
        ):
            lower_bounds.append(first_key.asDict())
            offsets.append(
                running_total if first_key[: len(group)] == current_group else 0
            )
            running_total = last_total + (
                running_total if last_group_key[: len(group)] == current_group else 0
            )
            current_group = last_group_key[: len(group)]
        self.count = max(len(lower_bounds), 1)
        self.firsts = array_literal(
            lower_bounds, df.select(*group, *order).schema.simpleString()
        )
        self.carried = array_literal(offsets, "long")

    @property
    def index(self) -> Column:
        """The range index of each row, found by binary search."""

        def search_step(acc: Column, step: Column) -> Column:
            return when(get(self.firsts, acc + step) <= self.key, acc + step).otherwise(
                acc
            )

        return aggregate(
            lit([1 << bit for bit in reversed(range(self.count.bit_length()))]),
            lit(0),
            search_step,
        )


def with_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    order: Sequence[str],
    group: Sequence[str] = (),
    load: Column | int = 1,
) -> DataFrame:
    """Add the exclusive prefix sum of an integer ``value`` within each group, shuffling the full rows only once.

    Each task sums one key range, offsetting its first group by that group's total from the preceding ranges.
    A skewed group that contains most of the rows is therefore distributed across most of the tasks.
    """
    partitioner = RangePartitioner(df, order, value, group, load)
    range_id = col("_range")
    is_first_group = lit(True)
    for column in group:
        is_first_group &= get(partitioner.firsts, range_id)[column].eqNullSafe(
            col(column)
        )
    window = (
        Window.partitionBy(range_id, *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        F.sum(value).over(window)
        - value
        + when(is_first_group, get(partitioner.carried, range_id)).otherwise(0)
    )
    partitioned_df = df.withColumn("_range", partitioner.index).repartitionById(
        partitioner.count, range_id
    )
    return partitioned_df.withColumn(name, prefix_sum).drop("_range")
