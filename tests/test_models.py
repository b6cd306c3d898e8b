"""Tests for model performance on holdout data and for leakage of that data into the models."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col, when

from stormcell.functions.times import at
from stormcell.models.alarm_load import forecast_alarm_load
from stormcell.models.outage_causes import attribute_causes
from stormcell.models.outage_duration import predict_durations
from stormcell.models.outage_probability import predict_outage_probability
from stormcell.models.repair_bases import place_bases
from stormcell.plans.scenario import HOLDOUT_PERIOD, TRAINING_PERIOD
from stormcell.schemas import EVENTS_SPEC, READINGS_SCHEMA, REGISTER_SCHEMA
from stormcell.sources.datasets import Datasets
from tests.building import event, feb, make_df, reading, register_row, collect_rows


@pytest.fixture
def data(spark, sample_data):
    return Datasets(spark, sample_data)


def test_probability_model_beats_constant_baseline_without_leakage(data):
    model = predict_outage_probability(
        data.register, data.readings, data.events, HOLDOUT_PERIOD
    )
    rows = model.predictions.collect()
    log_losses = [
        -row.affected * math.log(row.probability)
        - (row.stations - row.affected) * math.log(1 - row.probability)
        for row in rows
    ]
    assert model.model_error == pytest.approx(
        sum(log_losses) / sum(row.stations for row in rows)
    )
    assert model.model_error < 0.7 * model.baseline_error

    earlier_events = data.events.where(
        col("timestamp_evento") < at(HOLDOUT_PERIOD.start)
    )
    earlier_readings = data.readings.where(col("data_utc") < "2026/02/17")
    cutoff_predictions = predict_outage_probability(
        data.register, earlier_readings, earlier_events, HOLDOUT_PERIOD
    ).predictions
    assert {
        row[:3]: row.probability for row in cutoff_predictions.collect()
    } == pytest.approx({row[:3]: row.probability for row in rows if row.hora < feb(17)})


@pytest.mark.parametrize("alarm_days", [[], [1, 2, 16]])
def test_probabilities_stay_between_0_and_1_with_single_class_training_data(
    spark, alarm_days
):
    readings = make_df(
        spark,
        READINGS_SCHEMA,
        [reading(feb(day), mm) for day, mm in [(1, "0"), (2, "60"), (16, "999")]],
    )
    events = make_df(
        spark, EVENTS_SPEC.schema, [event("1", feb(day)) for day in alarm_days]
    )
    model = predict_outage_probability(
        make_df(spark, REGISTER_SCHEMA, [register_row()]),
        readings,
        events,
        HOLDOUT_PERIOD,
    )
    assert [0 < row.probability < 1 for row in model.predictions.collect()] == [True]


def test_duration_model_beats_median_baseline_without_leakage(data):
    is_holdout = col("timestamp_evento") >= at(HOLDOUT_PERIOD.start)
    duration = col("duracao_estimada_minutos")
    model = predict_durations(data.events, HOLDOUT_PERIOD.start)
    rows = collect_rows(model.predictions)
    assert [row[:2] for row in rows] == collect_rows(
        data.events.where(is_holdout), "id_alarme", "duracao_estimada_minutos"
    )

    training_median = median(
        row[0]
        for row in data.events.where(~is_holdout & (duration > 0))
        .select(duration)
        .collect()
    )
    eval_pairs = [
        (actual, predicted) for _, actual, predicted in rows if (actual or 0) > 0
    ]
    assert model.model_error == pytest.approx(
        fmean(abs(actual - predicted) for actual, predicted in eval_pairs)
    )
    assert model.model_error < 0.8 * fmean(
        abs(actual - training_median) for actual, _ in eval_pairs
    )

    masked_events = data.events.withColumn(
        "duracao_estimada_minutos", when(~is_holdout, duration)
    )
    masked_model = predict_durations(masked_events.repartition(5), HOLDOUT_PERIOD.start)
    assert [row[2] for row in collect_rows(masked_model.predictions)] == pytest.approx(
        [row[2] for row in rows]
    )


def test_predicted_durations_are_positive_for_unseen_feature_values(spark):
    unseen_events = [
        event(
            "new",
            feb(16),
            None,
            prestadora=None,
            municipio="Nova",
            chuva_mm_no_momento=rain,
        )
        for rain in (None, math.nan, math.inf, -math.inf)
    ]
    model = predict_durations(
        make_df(
            spark, EVENTS_SPEC.schema, [event() for _ in range(20)] + unseen_events
        ),
        feb(15),
    )
    assert collect_rows(model.predictions, "predicted_minutes") == [(30,)] * 4
    assert model.model_error is None


def test_duration_model_does_not_clip_multi_week_outages(spark):
    history = [event(minutes=20_000) for _ in range(9)] + [
        event(start=feb(16), minutes=20_000)
    ]
    model = predict_durations(make_df(spark, EVENTS_SPEC.schema, history), feb(15))
    assert (
        collect_rows(model.predictions, "predicted_minutes") == [(20_000,)]
        and model.baseline_error == 0
    )


def test_load_forecast_beats_mean_baseline_without_leakage(data):
    model = forecast_alarm_load(data.events, TRAINING_PERIOD, HOLDOUT_PERIOD)
    rows = model.predictions.collect()
    alarms = data.events.dropna(subset="uf").select("uf", "timestamp_evento").collect()
    hourly_counts = Counter(
        (uf, time.replace(minute=0, second=0, microsecond=0)) for uf, time in alarms
    )
    training_counts = Counter(
        uf for uf, time in alarms if TRAINING_PERIOD.start <= time < TRAINING_PERIOD.end
    )

    assert len(rows) == 120 * len({uf for uf, _ in alarms})
    assert all(
        row.alarms == hourly_counts[row.uf, row.hora] and 0 <= row.forecast < math.inf
        for row in rows
    )
    assert model.baseline_error == pytest.approx(
        fmean((row.alarms - training_counts[row.uf] / 336) ** 2 for row in rows)
    )
    assert model.model_error == pytest.approx(
        fmean((row.alarms - row.forecast) ** 2 for row in rows)
    )
    assert model.model_error < 0.7 * model.baseline_error

    cutoff = feb(17, 19)
    cutoff_model = forecast_alarm_load(
        data.events.where(col("timestamp_evento") < at(cutoff)),
        TRAINING_PERIOD,
        HOLDOUT_PERIOD,
    )
    forecasts = {row[:2]: row.forecast for row in rows}
    for row in cutoff_model.predictions.where(col("hora") <= at(cutoff)).collect():
        assert row.forecast == pytest.approx(forecasts[row[:2]])


def assert_kmeans_converged(rows, expected_clusters: int) -> None:
    clusters = defaultdict(list)
    for row in rows:
        clusters[row.base_latitude, row.base_longitude].append(
            (row.latitude, row.longitude)
        )
    assert len(clusters) == len({row.base_id for row in rows}) == expected_clusters
    for centroid, points in clusters.items():
        assert math.dist(centroid, list(map(fmean, zip(*points)))) <= 0.01
        assert all(
            math.dist(point, centroid) <= math.dist(point, other) + 1e-12
            for point in points
            for other in clusters
        )


def test_base_placement_converges_with_low_within_cluster_variance(data):
    rows = place_bases(data.register).collect()
    assert_kmeans_converged(rows, 12)
    centroid = [
        fmean(row.latitude for row in rows),
        fmean(row.longitude for row in rows),
    ]
    total_sum_of_squares = sum(math.dist(row[1:3], centroid) ** 2 for row in rows)
    assert (
        sum(math.dist(row[1:3], row[4:6]) ** 2 for row in rows)
        < total_sum_of_squares / 10
    )


@pytest.mark.parametrize(("distinct", "bases"), [(1, 1), (3, 3), (7, 4)])
def test_base_count_is_capped_at_distinct_position_count(spark, distinct, bases):
    register = [
        register_row(str(n), latitude=f"0,100{n % distinct}", longitude="0,1")
        for n in range(21)
    ]
    assert_kmeans_converged(
        place_bases(make_df(spark, REGISTER_SCHEMA, register), bases=4).collect(), bases
    )


def test_attributes_each_alarm_to_expected_cause(spark):
    register = make_df(
        spark, REGISTER_SCHEMA, [register_row(str(number)) for number in range(10)]
    )
    readings = make_df(
        spark, READINGS_SCHEMA, [reading(feb(5, 10), "45"), reading(feb(10, 10), "0")]
    )
    events_by_cause = {
        "storm": [event(n, feb(5, 12, 30)) for n in "1234"]
        + [event("stray", feb(6), chuva_mm_no_momento=25.0)],
        "grid_failure": [event(n, feb(10, 10, 5)) for n in "123"],
        "faulty_station": [event("9", feb(4) + timedelta(minutes=n)) for n in range(5)]
        + [event("9", feb(5, 10))],
        "background": [
            event("1", feb(5, 13)),
            event("9", feb(20)),
            event("stray", feb(10, 10), chuva_mm_no_momento=math.nan),
        ],
    }
    events = make_df(
        spark,
        EVENTS_SPEC.schema,
        [row for rows in events_by_cause.values() for row in rows],
    )
    assert collect_rows(
        attribute_causes(events, register, readings), "id_alarme", "cause"
    ) == sorted(
        (row["id_alarme"], cause)
        for cause, rows in events_by_cause.items()
        for row in rows
    )
