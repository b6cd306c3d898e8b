"""Data quality audits for stored alarms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from stormcell.functions.columns import weighted_mode, min_struct
from stormcell.functions.text import normalize_name
from stormcell.functions.times import MICROS_PER_SECOND, micros_between
from stormcell.operators.stations import LOCALITY_KEYS
from stormcell.scaling.joins import lookup_join, null_safe_join
from stormcell.scaling.quantiles import percentile_rank, compute_values_at_ranks

_OUTAGE_KEY = ("numero_estacao", "timestamp_evento", "tipo_alarme")


def find_republished_alarms(events: DataFrame) -> DataFrame:
    """Find alarms that duplicate an outage under a different ID, along with the earliest published ID."""
    original_id = min_struct("timestamp_publicacao", "id_alarme")["id_alarme"]
    duplicate_outages = (
        events.groupBy(*_OUTAGE_KEY)
        .agg(original_id.alias("original_id"), count("*").alias("alarms"))
        .where(col("alarms") > 1)
    )
    return (
        lookup_join(
            events.select("id_alarme", *_OUTAGE_KEY), duplicate_outages, _OUTAGE_KEY
        )
        .where(col("id_alarme") != col("original_id"))
        .select("id_alarme", "numero_estacao", "timestamp_evento", "original_id")
    )


def compute_publish_latency(events: DataFrame) -> DataFrame:
    """Compute exact outage-to-publish latency statistics in seconds, per operator and publish date."""
    keys = ["prestadora", "publish_day"]
    published_at = col("timestamp_publicacao")
    latencies = events.where(published_at.isNotNull()).select(
        "prestadora",
        published_at.cast("date").alias("publish_day"),
        micros_between(col("timestamp_evento"), published_at).alias("value"),
        lit(1).alias("weight"),
    )
    stats = latencies.groupBy(*keys).agg(
        count("*").alias("alarms"),
        count_if(col("value") < 0).alias("early"),
        count_if(col("value") > 2 * 3600 * MICROS_PER_SECOND).alias("over_2h"),
        F.max("value").alias("max"),
    )
    quantiles = compute_values_at_ranks(
        latencies, keys, {"median": percentile_rank(50), "p95": percentile_rank(95)}
    )
    seconds_cols = [
        (col(name) / MICROS_PER_SECOND).alias(f"{name}_seconds")
        for name in ("median", "p95", "max")
    ]
    return null_safe_join(stats, quantiles, keys).select(
        *keys, "alarms", "early", "over_2h", *seconds_cols
    )


def find_name_variants(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Map each municipality spelling in the alarms to ``standard_name``, its most frequent registry spelling.

    ``status`` is ``standard``, ``variant``, or ``unknown`` if the registry has no match in that state.
    """

    def count_spellings(df: DataFrame) -> DataFrame:
        counts = df.dropna(subset=LOCALITY_KEYS).groupBy(*LOCALITY_KEYS).count()
        return counts.withColumn("name", normalize_name(col("municipio")))

    standard_name = col("standard_name")
    name_lookup = (
        count_spellings(registry)
        .groupBy("uf", "name")
        .agg(weighted_mode("municipio", "count").alias("standard_name"))
    )
    status = (
        when(standard_name.isNull(), "unknown")
        .when(standard_name == col("municipio"), "standard")
        .otherwise("variant")
    )
    return (
        count_spellings(events)
        .join(name_lookup, ["uf", "name"], "left")
        .select(
            *LOCALITY_KEYS,
            col("count").alias("alarms"),
            standard_name,
            status.alias("status"),
        )
    )
