"""Merge overlapping or adjacent spans (intervals), scaling to any number of spans per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from stormcell.functions.columns import floor_to


def merge_spans(spans: DataFrame, keys: Sequence[str], shortest: int) -> DataFrame:
    """Merge overlapping or adjacent spans per key, with the number of merged spans in a ``spans`` column.

    Each span runs from an integer ``span_start`` to a ``span_end`` at least ``shortest`` later. Spans that start in
    the same bucket of that width therefore overlap, so a partial aggregation merges them before the shuffle. The
    number of rows left to sort per key is bounded by the time range covered, regardless of the number of spans.
    """
    bounds = [
        F.min("span_start").alias("span_start"),
        F.max("span_end").alias("span_end"),
    ]
    bucket = floor_to(col("span_start"), shortest).alias("slot")
    pre_aggregated = spans.groupBy(*keys, bucket).agg(
        *bounds, count("*").alias("spans")
    )

    window = Window.partitionBy(*keys).orderBy("span_start")
    max_preceding_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pre_aggregated.withColumn("opens_chain", col("span_start") > max_preceding_end)
        .withColumn("chain", count_if("opens_chain").over(window))
        .groupBy(*keys, "chain")
        .agg(*bounds, F.sum("spans").alias("spans"))
        .drop("chain")
    )
