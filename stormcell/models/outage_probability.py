"""Hourly station outage probability, modelled from locality rainfall."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, least, lit, log, log1p

from stormcell.functions.columns import total
from stormcell.functions.times import Period, at, hour_number
from stormcell.models.evaluation import EvaluationResult, evaluate
from stormcell.operators.rain import (
    LOCALITY_HOUR_KEYS,
    aggregate_measured_locality_hours,
    filter_readings_before,
)
from stormcell.operators.stations import LOCALITY_KEYS
from stormcell.operators.weather_impact import (
    count_hits_by_rain_class,
    with_affected_counts,
)
from stormcell.storage import materialize

# Encode rainfall as threshold indicators (at least this many mm), so the model learns where the risk jumps.
_FEATURE_THRESHOLDS = {"chuva_mm": range(5, 65, 5), "earlier_peak_mm": (10, 20, 30, 50)}
_LOOKBACK_HOURS = 3
_PRIOR_OUTAGES = 30
_MIN_PROBABILITY = 1e-6


def predict_outage_probability(
    registry: DataFrame, readings: DataFrame, events: DataFrame, test_period: Period
) -> EvaluationResult:
    """Fit a logistic model on the hours before ``test_period``, and predict each measured locality-hour in it.

    The features are the hour's rainfall and the peak of the preceding hours. Predictions are then calibrated per
    locality. The metric is log loss per station-hour, and the baseline is the overall training outage rate.
    """
    rain_hours = aggregate_measured_locality_hours(
        filter_readings_before(readings, test_period.end)
    )
    lookback_window = (
        Window.partitionBy(*LOCALITY_KEYS)
        .orderBy(hour_number(col("hora")))
        .rangeBetween(-_LOOKBACK_HOURS, -1)
    )
    rain_hours = rain_hours.withColumn(
        "earlier_peak_mm", coalesce(F.max("chuva_mm").over(lookback_window), lit(0.0))
    )
    indicators = {
        f"{name}_from_{mm}": (col(name) >= mm).cast("double")
        for name in _FEATURE_THRESHOLDS
        for mm in _FEATURE_THRESHOLDS[name]
    }
    outcomes = materialize(
        with_affected_counts(rain_hours, registry, events)
    ).withColumns(indicators)

    # Hours with the same indicators have identical features, so fit the model on their aggregated counts.
    is_train = col("hora") < at(test_period.start)
    train_df = materialize(
        outcomes.where(is_train)
        .groupBy(*indicators)
        .agg(F.sum("stations").alias("stations"), F.sum("affected").alias("affected"))
    )
    station_hours, affected_hours = train_df.agg(
        total("stations"), total("affected")
    ).first()
    base_rate = _clip_probability(
        lit(affected_hours / station_hours if station_hours else 0.5)
    )

    if station_hours:
        scored = _fit_logistic(train_df, list(indicators), base_rate).transform(
            outcomes
        )
    else:
        scored = outcomes.withColumn("prediction", base_rate)
    scored = scored.withColumn("is_wet", col("prediction") > base_rate)
    calibrated = _calibrate_by_locality(scored.where(~is_train), scored.where(is_train))
    probability = _clip_probability(col("prediction")).alias("probability")
    predictions = calibrated.select(
        *LOCALITY_HOUR_KEYS, "stations", "affected", probability
    )
    return evaluate(
        predictions, "log loss", _log_loss(col("probability")), _log_loss(base_rate)
    )


def fit_risk_curve(
    registry: DataFrame, readings: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return total and affected station-hours per whole millimetre of rain, with an isotonic fit of their ratio."""
    counts = materialize(
        count_hits_by_rain_class(
            registry, readings, events, cutoff, [floor("chuva_mm").alias("rain_mm")]
        )
    )
    rates = counts.withColumns(
        {
            "features": col("rain_mm").cast("double"),
            "label": col("hit_hours") / col("station_hours"),
        }
    )
    model = IsotonicRegression(
        weightCol="station_hours", predictionCol="probability"
    ).fit(rates)
    return model.transform(rates).select(*counts.columns, "probability")


def _fit_logistic(
    train_df: DataFrame, feature_cols: list[str], base_rate: Column
) -> PipelineModel:
    # Smooth each group with one station-hour at the base rate, so that no label is exactly 0 or 1.
    smoothed = train_df.withColumn(
        "label", (col("affected") + base_rate) / (col("stations") + 1)
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="stations", regParam=1e-4, tol=1e-3
    )
    return Pipeline(stages=[assembler, regression]).fit(smoothed)


def _calibrate_by_locality(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Scale the odds by each locality's ratio of observed to predicted outages, separately for wet and dry hours."""
    keys = [*LOCALITY_KEYS, "is_wet"]
    predicted = col("prediction")
    ratio = coalesce("ratio", lit(1.0))
    observed = F.sum("affected")
    expected = F.sum(col("stations") * predicted)
    ratios = train_df.groupBy(*keys).agg(
        ((observed + _PRIOR_OUTAGES) / (expected + _PRIOR_OUTAGES)).alias("ratio")
    )
    calibrated = predicted * ratio / (1 - predicted + predicted * ratio)
    return test_df.join(ratios, keys, "left").withColumn("prediction", calibrated)


def _clip_probability(probability: Column) -> Column:
    return least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )


def _log_loss(probability: Column) -> Column:
    affected = col("affected")
    unaffected = col("stations") - col("affected")
    return -F.sum(
        affected * log(probability) + unaffected * log1p(-probability)
    ) / F.sum("stations")
