"""Metrics based on fixed-size sketches, which avoid keeping state for every station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    make_valid_utf8,
    percentile_approx,
    sequence,
    theta_sketch_estimate,
    when,
)

from stormcell.functions.columns import distinct_sketch, union_sketches
from stormcell.operators.rollups import event_day
from stormcell.scaling.sizes import count_rows_by_bucket, hash_bucket

_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
_BUCKETS_PER_CANDIDATE = 16


def estimate_affected_stations(events: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct station counts for each state and day with alarms.

    Each daily sketch is merged into the seven windows that contain that day, so the alarms are scanned only once.
    """
    daily_sketches = events.groupBy("uf", event_day()).agg(
        count("*").alias("alarms"), distinct_sketch("numero_estacao").alias("stations")
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("uf", date_add("event_day", "age").alias("event_day"))
        .agg(
            F.max(when(is_same_day, col("alarms"))).alias("alarms"),
            F.max(when(is_same_day, theta_sketch_estimate("stations"))).alias(
                "stations_day"
            ),
            theta_sketch_estimate(union_sketches("stations")).alias("stations_week"),
        )
        .where(col("alarms").isNotNull())
    )


def estimate_duration_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate duration quantiles per operator and state, with a relative rank error of at most 1 / ``accuracy``."""
    duration = col("duracao_estimada_minutos")
    quantiles = percentile_approx(duration, list(_QUANTILES.values()), accuracy)
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        events.where(duration.isNotNull())
        .groupBy("prestadora", "uf")
        .agg(count("*").alias("alarms"), quantiles.alias("quantiles"))
        .select("prestadora", "uf", "alarms", *quantile_cols)
    )


def find_heavy_hitter_stations(messages: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find the stations that send more than 1 / ``one_in`` of the messages with a non-null key.

    The first pass counts messages in a fixed number of hash buckets. A heavy hitter must fall in one of
    the few buckets above the threshold, so the second pass only counts the stations in those buckets.
    """
    keyed_messages = messages.where(col("msg_key").isNotNull())
    num_buckets = one_in * _BUCKETS_PER_CANDIDATE
    bucket_sizes = count_rows_by_bucket(keyed_messages, ["msg_key"], num_buckets)
    total_count = sum(bucket_sizes.values())
    candidate_buckets = [
        bucket for bucket, size in bucket_sizes.items() if size * one_in > total_count
    ]
    return (
        keyed_messages.where(
            hash_bucket(["msg_key"], num_buckets).isin(candidate_buckets)
        )
        .groupBy("msg_key")
        .count()
        .where(col("count") * one_in > total_count)
        .select(
            make_valid_utf8(col("msg_key").cast("string")).alias("numero_estacao"),
            col("count").alias("messages"),
            lit(total_count).cast("long").alias("keyed_messages"),
        )
    )
