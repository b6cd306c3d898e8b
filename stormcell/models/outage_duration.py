"""Outage duration prediction from rainfall, station, operator and municipality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    rint,
    when,
)

from stormcell.functions.columns import nan_as_null
from stormcell.functions.times import at
from stormcell.models.evaluation import EvaluationResult, evaluate
from stormcell.operators.rollups import MUNICIPALITY_KEYS
from stormcell.scaling.joins import LookupTable, null_safe_join
from stormcell.scaling.quantiles import MIDDLE_RANKS, compute_values_at_ranks
from stormcell.storage import materialize

# Fit station effects early, so that a flapping station doesn't bias the effect of its operator or municipality.
_FACTORS = (
    ("rain_step",),
    ("numero_estacao", "rain_step"),
    ("prestadora", "rain_step"),
    MUNICIPALITY_KEYS,
)
_RAIN_STEP_MM = 10
_MAX_RAIN_STEP = 7
_MIN_ALARMS = 10
_PRIOR_ALARMS = 5
_MIN_DURATION_MINUTES = 1.0


def predict_durations(events: DataFrame, test_start: datetime) -> EvaluationResult:
    """Train on positive durations before ``test_start``, and predict the duration of every alarm from then on.

    The prediction starts at the training median. Each factor in turn adds the median residual of the alarm's
    group, shrunk towards zero for small groups and skipped for very small or unseen ones. Medians suit the
    reported metric, mean absolute error, and are robust to outliers such as multi-day outages.
    """
    rain_bucket = floor(nan_as_null(col("chuva_mm_no_momento")) / _RAIN_STEP_MM)
    alarms = events.withColumnRenamed(
        "duracao_estimada_minutos", "actual_minutes"
    ).withColumn(
        "rain_step",
        when(rain_bucket > _MAX_RAIN_STEP, _MAX_RAIN_STEP).otherwise(rain_bucket),
    )
    actual = col("actual_minutes")
    predicted = col("predicted_minutes")
    is_test = col("timestamp_evento") >= at(test_start)

    train_df = alarms.where(~is_test & (actual > 0))
    global_stats = _compute_medians(
        train_df.withColumn("everything", lit(True)), ("everything",), actual
    ).first()
    median = global_stats["median"] if global_stats else _MIN_DURATION_MINUTES
    train_df = train_df.withColumn("predicted_minutes", lit(median))
    test_df = alarms.where(is_test).withColumn("predicted_minutes", lit(median))
    for factor in _FACTORS:
        effects = LookupTable(materialize(_fit_effects(train_df, factor)), factor)
        train_df = _apply_effects(train_df, effects)
        test_df = _apply_effects(test_df, effects)

    clipped = greatest(predicted, lit(_MIN_DURATION_MINUTES)).alias("predicted_minutes")
    predictions = test_df.select("id_alarme", actual, clipped)
    errors = [
        avg(when(actual > 0, F.abs(actual - estimate)))
        for estimate in (predicted, lit(median))
    ]
    return evaluate(predictions, "mean absolute error in minutes", *errors)


def _compute_medians(
    alarms: DataFrame, keys: tuple[str, ...], minutes: Column
) -> DataFrame:
    """Compute each group's alarm count and exact median of rounded minutes, regardless of row order or partitioning."""
    value_counts = alarms.groupBy(*keys, rint(minutes).cast("long").alias("value")).agg(
        count("*").alias("weight")
    )
    samples = materialize(value_counts)
    group_sizes = samples.groupBy(*keys).agg(F.sum("weight").alias("alarms"))
    middle_values = null_safe_join(
        compute_values_at_ranks(samples, keys, MIDDLE_RANKS), group_sizes, keys
    )
    return middle_values.select(
        *keys, "alarms", (sum(map(col, MIDDLE_RANKS)) / 2).alias("median")
    )


def _fit_effects(train_df: DataFrame, factor: tuple[str, ...]) -> DataFrame:
    alarm_count = col("alarms")
    residual = col("actual_minutes") - col("predicted_minutes")
    return (
        _compute_medians(train_df, factor, residual)
        .where(alarm_count >= _MIN_ALARMS)
        .select(
            *factor,
            (col("median") * alarm_count / (alarm_count + _PRIOR_ALARMS)).alias(
                "effect"
            )
        )
    )


def _apply_effects(alarms: DataFrame, effects: LookupTable) -> DataFrame:
    adjusted = col("predicted_minutes") + coalesce("effect", lit(0.0))
    return (
        effects.join(alarms, "left")
        .withColumn("predicted_minutes", adjusted)
        .drop("effect")
    )
