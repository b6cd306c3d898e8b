"""One-hour-ahead forecast of alarm counts per state."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    greatest,
    lag,
    lit,
    minute,
    try_divide,
    when,
)

from stormcell.functions.times import Period
from stormcell.models.evaluation import EvaluationResult, evaluate
from stormcell.operators.rollups import event_hour
from stormcell.storage import materialize

_FEATURE_COLUMNS = ("alarms", "sustained", "last_quarter", "national")


def forecast_alarm_load(
    events: DataFrame, train_period: Period, test_period: Period
) -> EvaluationResult:
    """Fit one linear model for all states on the training period, and forecast each hour of the test period.

    The features are a state's mean hourly load and one-hour lag features. All of them scale with state size, so
    large and small states can share coefficients. The metric is mean squared error, and the baseline predicts
    the state's mean hourly load.
    """
    if test_period.start < train_period.end:
        raise ValueError("the held-out period must follow the training period")
    features = materialize(
        _build_hourly_features(
            events, train_period, Period(train_period.start, test_period.end)
        )
    )
    train_df = features.where(train_period.contains(col("hora")) & (col("usual") > 0))
    test_df = features.where(test_period.contains(col("hora")))

    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", col("usual"))
    else:
        assembler = VectorAssembler(
            inputCols=["usual", *(f"{name}_before" for name in _FEATURE_COLUMNS)],
            outputCol="features",
        )
        model = LinearRegression(
            labelCol="alarms", fitIntercept=False, solver="normal"
        ).fit(assembler.transform(train_df))
        scored = model.transform(assembler.transform(test_df))

    scored = scored.withColumn("forecast", greatest("prediction", lit(0.0)))
    errors = [
        avg(F.pow(col("alarms") - col(prediction_col), 2))
        for prediction_col in ("forecast", "usual")
    ]
    result = evaluate(scored, "mean squared error", *errors)
    return result._replace(
        predictions=scored.select("uf", "hora", "alarms", "forecast")
    )


def _build_hourly_features(
    events: DataFrame, train_period: Period, full_period: Period
) -> DataFrame:
    """Build one row per state and hour with ``alarms``, the training mean (``usual``) and lag features.

    A grid failure causes a short burst of alarms, while a storm produces them continuously. The features therefore
    include ``sustained``, the alarms outside the hour's busiest quarter, and ``national``, the nationwide
    sustained count scaled by the state's share of the mean load.
    """
    event_time = col("timestamp_evento")
    count = col("count")
    with_state = events.where(col("uf").isNotNull())
    hourly_counts = (
        with_state.where(full_period.contains(event_time))
        .groupBy(
            "uf", event_hour("hora"), floor(minute(event_time) / 15).alias("quarter")
        )
        .count()
        .groupBy("uf", "hora")
        .agg(
            F.sum(count).alias("alarms"),
            (F.sum(count) - F.max(count)).alias("sustained"),
            F.sum(when(col("quarter") == 3, count)).alias("last_quarter"),
        )
    )
    time_spine = (
        with_state.select("uf").distinct().withColumn("hora", full_period.each_hour())
    )

    state_window = Window.partitionBy("uf")
    hour_window = Window.partitionBy("hora")
    load_share = try_divide("usual", F.sum("usual").over(hour_window))
    return (
        time_spine.join(hourly_counts, ["uf", "hora"], "left")
        .fillna(0)
        .withColumn(
            "usual",
            avg(when(train_period.contains(col("hora")), col("alarms"))).over(
                state_window
            ),
        )
        .withColumn("national", F.sum("sustained").over(hour_window) * load_share)
        .withColumns(
            {
                f"{name}_before": lag(name).over(state_window.orderBy("hora"))
                for name in _FEATURE_COLUMNS
            }
        )
        .fillna(0)
    )
