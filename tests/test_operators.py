"""Unit tests for operators, using small inputs whose results can be verified by hand."""

import hashlib
import math
import unicodedata
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, when

from stormcell.functions.bands import DEFAULT_RISK_RULE
from stormcell.functions.places import Locality
from stormcell.functions.times import Period
from stormcell.operators import (
    dashboard,
    downtime,
    estimates,
    exposure,
    rain,
    rollups,
    stations,
    topic_audit,
)
from stormcell.operators.event_audit import find_name_variants
from stormcell.operators.register_quality import profile_register
from stormcell.operators.weather_impact import MassOutageThreshold, compute_spell_impact
from stormcell.schemas import (
    EVENTS_SPEC,
    GAUGES_SCHEMA,
    MESSAGES_SCHEMA,
    READINGS_SCHEMA,
    REGISTER_SCHEMA,
)
from stormcell.sources.datasets import Datasets
from tests.building import (
    make_alarm_body,
    event,
    feb,
    make_df,
    message,
    reading,
    register_row,
    collect_rows,
)


@pytest.fixture
def events(spark):
    return lambda *rows: make_df(spark, EVENTS_SPEC.schema, rows)


def test_locality_match_is_case_insensitive_for_name_only(spark):
    localities = [("MG", name) for name in ("Juiz de Fora", "JUIZ DE FORA", None)]
    localities += [(uf, "Juiz de Fora") for uf in ("SP", "mg")]
    rows = [
        register_row(str(number), uf=uf, municipio=name)
        for number, (uf, name) in enumerate(localities)
    ]
    register = make_df(spark, REGISTER_SCHEMA, rows)
    assert collect_rows(
        stations.get_stations_in_locality(register, Locality("MG", "juiz de fora")),
        "numero_estacao",
    ) == [("0",), ("1",)]


def test_register_profile_keeps_top_n_and_breaks_ties_with_nulls_last(spark):
    latitudes = {None: "*", "B": "1", "A": None}
    rows = [
        register_row("1", prestadora=name, latitude=latitude)
        for name, latitude in latitudes.items()
    ]
    profile = profile_register(make_df(spark, REGISTER_SCHEMA, rows), top_operators=2)
    assert collect_rows(profile) == [
        ("prestadora", 1, "A", 1),
        ("prestadora", 2, "B", 1),
        ("total", 1, "linhas", 3),
        ("total", 2, "mascaradas", 1),
        ("total", 3, "com_valor", 1),
        ("total", 4, "estacoes_distintas", 1),
        ("total", 5, "municipios_distintos", 0),
        ("uf", 1, "MG", 3),
    ]


def test_readings_are_filtered_by_hour_on_boundary_days(spark):
    hours = [feb(day, hour) for day in range(1, 6) for hour in range(24)]
    readings = make_df(spark, READINGS_SCHEMA, [reading(hour, "1") for hour in hours])
    filtered_df = rain.parse_readings(
        rain.filter_readings_between(readings, feb(2, 5), feb(4, 3))
    )
    assert collect_rows(filtered_df, "hora") == [
        (hour,) for hour in hours if feb(2, 5) <= hour < feb(4, 3)
    ]


def test_gauge_completeness_counts_leading_and_trailing_gaps(spark):
    rows = [
        reading(feb(1, 2), "0"),
        reading(feb(1, 2), None),
        reading(feb(1, 3), "x"),
        reading(feb(1, 6), "1"),
    ]
    rows += [reading(feb(1, 8), "1", "G2"), reading(feb(2), "1", "G3")]
    gauges = make_df(spark, GAUGES_SCHEMA, [("G4",)])
    readings = make_df(spark, READINGS_SCHEMA, rows)
    report = rain.compute_gauge_completeness(
        gauges, readings, Period(feb(1), feb(1, 12))
    )
    assert collect_rows(report) == [
        ("G1", 2, 1, 9, 5),
        ("G2", 1, 0, 11, 8),
        ("G3", 0, 0, 12, 12),
        ("G4", 0, 0, 12, 12),
    ]


def test_gap_filling_prefers_locality_readings_over_interpolation(spark):
    gauges = make_df(
        spark,
        GAUGES_SCHEMA,
        [("G1", "MG", "Ubá"), ("G2", "MG", "UBÁ"), ("G3", "SP", "UBÁ")],
    )
    measurements = [
        (0, "0", "G1"),
        (2, "x", "G1"),
        (4, "8", "G1"),
        (9, "1", "G1"),
        (1, "30", "G2"),
        (5, "99", "G3"),
    ]
    readings = make_df(
        spark,
        READINGS_SCHEMA,
        [reading(feb(1, hour), mm, gauge) for hour, mm, gauge in measurements],
    )
    filled_df = rain.fill_gauge_hours(
        gauges, readings, Period(feb(1), feb(1, 10))
    ).where("codigo_posto = 'G1'")
    assert [
        row[1:] for row in collect_rows(filled_df, "hora", "chuva_mm", "source")
    ] == [
        (0, "measured"),
        (30, "locality"),
        (4, "interpolated"),
        (6, "interpolated"),
        (8, "measured"),
        *[(None, "unknown")] * 4,
        (1, "measured"),
    ]


def test_spell_impact_counts_alarms_starting_within_spell(spark, events):
    readings = make_df(
        spark, READINGS_SCHEMA, [reading(feb(1, hour), "25") for hour in (1, 2, 6, 23)]
    )
    alarms = events(
        event("1", feb(1, 1), timestamp_fim_estimado=feb(1, 9)),
        event("1", feb(1, 2, 59), timestamp_fim_estimado=feb(1, 4)),
        event("2", feb(1, 3)),
        event("3", feb(1, 2), uf="SP"),
    )
    impact = compute_spell_impact(readings, alarms, before=feb(1, 23))
    assert collect_rows(
        impact, "spell_start", "alarms", "stations_hit", "recovered_at"
    ) == [
        (feb(1, 1), 2, 1, feb(1, 9)),
        (feb(1, 6), 0, 0, None),
    ]


def test_nearest_gauge_exposure_skips_gauges_without_valid_readings(spark):
    register = make_df(
        spark,
        REGISTER_SCHEMA,
        [register_row(municipio="Sem Posto", latitude="0", longitude="0")],
    )
    gauges = make_df(
        spark,
        GAUGES_SCHEMA,
        [("near", None, None, "0", "0,1"), ("far", None, None, "0", "1")],
    )
    readings = make_df(
        spark,
        READINGS_SCHEMA,
        [reading(feb(1), None, "near"), reading(feb(1), "50", "far")],
    )
    exposure_df = exposure.compute_nearest_gauge_exposure(register, gauges, readings)
    assert collect_rows(exposure_df, "codigo_posto", "hours", "expected_outages") == [
        ("far", 1, 0.7)
    ]


def test_light_rain_or_missing_hour_ends_spell(spark):
    measurements = [(0, "20"), (1, "35"), (1, "5"), (2, "19,9"), (3, "50"), (5, "21")]
    rows = [reading(feb(1, hour), mm) for hour, mm in measurements]
    spells = rain.find_heavy_rain_spells(make_df(spark, READINGS_SCHEMA, rows))
    assert collect_rows(spells, "spell_start", "spell_end", "total_mm") == [
        (feb(1, 0), feb(1, 2), 55),
        (feb(1, 3), feb(1, 4), 50),
        (feb(1, 5), feb(1, 6), 21),
    ]


def test_outage_sampling_follows_risk_bands_regardless_of_partitioning(spark):
    stations_df = stations.get_locality_station_pairs(
        make_df(
            spark,
            REGISTER_SCHEMA,
            [register_row(str(number)) for number in range(3000)],
        )
    )
    one_hour_per_band = [
        reading(feb(1, hour), str(band.from_mm))
        for hour, band in enumerate(DEFAULT_RISK_RULE.bands)
    ]
    readings = make_df(spark, READINGS_SCHEMA, one_hour_per_band)
    hours = exposure.get_storm_hours(readings, Period(feb(1), feb(2)))
    columns = ("hora", "numero_estacao", "duracao_minutos")
    sampled_rows = collect_rows(
        exposure.sample_outages(stations_df, hours, 42), *columns
    )

    for hour, band in enumerate(DEFAULT_RISK_RULE.bands):
        jitter_minutes = [
            minutes - band.base_minutes
            for start, _, minutes in sampled_rows
            if start.hour == hour
        ]
        expected = 3000 * band.probability
        assert abs(len(jitter_minutes) - expected) < 4 * math.sqrt(
            expected * (1 - band.probability)
        )
        assert set(jitter_minutes) <= set(range(-10, 61))
    assert set(jitter_minutes) == set(range(-10, 61))
    start, station, minutes = sampled_rows[-1]
    assert (
        minutes
        == 170
        + int(
            hashlib.md5(f"42|{station}|{start:%Y-%m-%d %H}".encode()).hexdigest()[8:16],
            16,
        )
        % 71
    )
    assert (
        collect_rows(
            exposure.sample_outages(stations_df.coalesce(1), hours.repartition(3), 42),
            *columns,
        )
        == sampled_rows
    )
    assert (
        collect_rows(exposure.sample_outages(stations_df, hours, 43), *columns)
        != sampled_rows
    )


def test_name_variants_map_to_most_frequent_register_spelling(spark, events):
    register = make_df(
        spark,
        REGISTER_SCHEMA,
        [register_row(municipio=name) for name in ("São João", "São João", "SAO JOAO")],
    )
    variants = ["SAO JOAO", " são  joão ", unicodedata.normalize("NFD", "São João")]
    alarms = events(
        *(event(municipio=name) for name in ["São João", "São José", *variants])
    )
    assert collect_rows(
        find_name_variants(alarms, register), "municipio", "standard_name", "status"
    ) == sorted(
        [
            ("São João", "São João", "standard"),
            ("São José", None, "unknown"),
            *((name, "São João", "variant") for name in variants),
        ]
    )


def test_rollup_max_rainfall_ignores_nan(events):
    measurements = [("MG", math.nan), ("MG", 3.0), (None, math.nan)]
    alarms = events(*(event(uf=uf, chuva_mm_no_momento=mm) for uf, mm in measurements))
    for rollup in (rollups.exact_rollup, rollups.estimated_rollup):
        assert collect_rows(
            rollup(alarms), "uf", "erbs_afetadas", "chuva_maxima_mm"
        ) == [(None, 1, None), ("MG", 1, 3.0)]


def test_dashboard_means_round_half_to_even(events):
    durations = {"A": [2, 3], "B": [3, 4], "C": [2, 2, 2, 3], "D": [0] * 13 + [1] * 7}
    alarms = events(
        *(
            event("1", feb(1), minutes, municipio=name)
            for name in durations
            for minutes in durations[name]
        )
    )
    headline_metrics = collect_rows(
        dashboard.headline_figures(alarms), "municipio", "duracao_media_min"
    )
    assert dict(headline_metrics) == {"A": 2, "B": 4, "C": 2, "D": 0}
    operator_metrics = collect_rows(
        dashboard.summarize_operators(alarms), "municipio", "duracao_media_min"
    )
    assert dict(operator_metrics) == {"A": 2.5, "B": 3.5, "C": 2.2, "D": 0.4}


def test_episodes_merge_adjacent_intervals_and_split_on_microsecond_gap(events):
    alarms = events(
        event("1", feb(1, 0), 120),
        event("1", feb(1, 0, 10), 5),
        event("1", feb(1, 2), 60),
        event("1", feb(1, 3, 0, 0, 1), 1),
        event("1", feb(1, 9), 0),
    )
    assert collect_rows(
        downtime.build_station_episodes(alarms),
        "episode_start",
        "alarms",
        "down_minutes",
    ) == [
        (feb(1), 3, 180),
        (feb(1, 3, 0, 0, 1), 1, 1),
    ]


def test_back_to_back_outages_are_not_concurrent(events):
    intervals = [
        ("1", feb(1, 0), 60),
        ("2", feb(1, 1), 60),
        ("2", feb(1, 1, 5), 5),
        ("3", feb(1, 1, 30), 5),
    ]
    alarms = events(*(event(*interval) for interval in intervals))
    assert collect_rows(
        downtime.compute_peak_concurrency(alarms), "peak_stations", "peak_at"
    ) == [(2, feb(1, 1, 30))]


def test_blackout_lasts_while_all_operator_stations_are_down(spark, events):
    rows = [
        register_row("1"),
        register_row("2"),
        *(register_row(station, prestadora="Beta") for station in "23"),
    ]
    alarms = events(
        event("1", feb(1, 0), 60),
        event("1", feb(1, 1), 60),
        event("2", feb(1, 0, 30), 600),
    )
    assert collect_rows(
        downtime.find_blackouts(alarms, make_df(spark, REGISTER_SCHEMA, rows))
    ) == [("MG", "JUIZ DE FORA", "Alfa", 2, feb(1, 0, 30), feb(1, 2), 90)]


def test_battery_backup_covers_short_episodes_and_shortens_long_ones(events):
    alarms = events(
        event("1", feb(1), 60), event("2", feb(1), 60), event("2", feb(1, 1), 120)
    )
    assert collect_rows(downtime.compute_backup_coverage(alarms, [60])) == [
        ("Alfa", 60, 2, 1, 240, 120, 0.5)
    ]


def test_late_arriving_alarm_is_not_flagged_as_faulty_clock(spark):
    event_times = {
        "ahead": feb(20, 0, 5),
        "close": feb(20, 0, 1),
        "late": feb(1),
        "reset": datetime(2000, 1, 1),
    }
    messages = make_df(
        spark,
        MESSAGES_SCHEMA,
        [
            message(make_alarm_body(*item), msg_timestamp=feb(20))
            for item in event_times.items()
        ],
    )
    assert collect_rows(topic_audit.find_faulty_clocks(messages)) == [
        ("ahead", 1, 1, 0, 300, feb(20)),
        ("reset", 1, 0, 1, None, feb(20)),
    ]


def test_hourly_downtime_covers_every_hour_of_long_outage(events):
    hourly_df = downtime.compute_hourly_downtime(
        events(event("1", feb(1, 0, 45), 3000 * 60))
    )
    assert collect_rows(hourly_df, "janela_inicio", "down_minutes") == [
        (feb(1) + timedelta(hours=hour), minutes)
        for hour, minutes in enumerate([15, *[60] * 2999, 45])
    ]


def test_contiguous_offset_ranges_span_bitmap_word_boundaries(spark):
    offsets = [*range(60, 130), 191, 193, 2**40]
    messages = make_df(
        spark, MESSAGES_SCHEMA, [message(None, msg_offset=offset) for offset in offsets]
    )
    audit = topic_audit.audit_partitions(messages)
    assert collect_rows(audit) == [(0, 73, 60, 2**40, 2**40 - 59 - 73, 3, 73, None, 0)]


def test_hourly_window_closes_when_watermark_reaches_window_end(spark):
    event_times = [
        feb(1, 0, 59),
        feb(1, 1, 29),
        feb(1, 0, 10),
        feb(1, 1, 30),
        feb(1, 0, 20),
    ]
    messages = make_df(
        spark,
        MESSAGES_SCHEMA,
        [message(make_alarm_body("1", time)) for time in event_times],
    )
    assert collect_rows(
        topic_audit.compute_lateness_tradeoff(messages, [0, 30, 31])
    ) == [(0, 5, 2, 1), (30, 5, 1, 1), (31, 5, 0, 0)]


def test_mass_outage_requires_both_count_and_ratio_thresholds(spark):
    df = make_df(spark, "affected long, stations long", [(3, 10), (3, 11), (2, 2)])
    assert collect_rows(df.where(MassOutageThreshold().reached())) == [(3, 10)]


def test_station_estimates_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    alarms = spark.range(180_000).select(
        lit(None).cast("string").alias("uf"),
        (col("id") % 20_000 + expr("id div 20000") * 5_000)
        .cast("string")
        .alias("numero_estacao"),
        expr("make_timestamp_ntz(2026, 2, 1 + int(id div 20000), 0, 0, 0)").alias(
            "timestamp_evento"
        ),
    )
    columns = ("event_day", "stations_day", "stations_week")
    approx_counts = collect_rows(estimates.estimate_affected_stations(alarms), *columns)
    assert [
        (day.day, daily_count, weekly_count)
        for day, daily_count, weekly_count in approx_counts
    ] == [
        (
            day,
            pytest.approx(20_000, rel=0.06),
            pytest.approx(15_000 + 5_000 * min(day, 7), rel=0.06),
        )
        for day in range(1, 10)
    ]
    assert (
        collect_rows(
            estimates.estimate_affected_stations(alarms.union(alarms).repartition(5)),
            *columns,
        )
        == approx_counts
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_duration_quantiles_are_within_rank_error_bound(request, spark, data):
    alarms = Datasets(spark, request.getfixturevalue(data)).events
    groups = alarms.groupBy("prestadora", "uf").agg(
        sort_array(collect_list("duracao_estimada_minutos"))
    )
    durations = {
        (operator, uf): values for operator, uf, values in groups.collect() if values
    }
    result = estimates.estimate_duration_quantiles(alarms).collect()
    assert {row[:2]: row.alarms for row in result} == {
        key: len(values) for key, values in durations.items()
    }
    for row in result:
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [
                rank
                for rank, duration in enumerate(durations[row[:2]], start=1)
                if duration == value
            ]
            assert (
                min(abs(rank - quantile * row.alarms) for rank in ranks)
                <= 0.002 * row.alarms + 1
            )


def test_heavy_hitter_counts_are_unaffected_by_hash_collisions(spark):
    key = (
        when(col("id") < 100_000, "loud")
        .when(col("id") < 100_301, "over")
        .when(col("id") < 100_601, "at")
    )
    messages = spark.range(300_000).select(
        key.otherwise(col("id").cast("string")).cast("binary").alias("msg_key")
    )
    assert collect_rows(estimates.find_heavy_hitter_stations(messages)) == [
        ("loud", 100_000, 300_000),
        ("over", 301, 300_000),
    ]
