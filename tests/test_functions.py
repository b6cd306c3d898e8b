"""Edge case tests for column expressions."""

import uuid
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, decode, lit, split, struct, unix_micros

from stormcell.functions import times
from stormcell.functions.bands import DEFAULT_RISK_RULE, Band, RiskRule
from stormcell.functions.columns import weighted_mode, min_struct
from stormcell.functions.places import great_circle_km, parse_position
from stormcell.functions.text import latin1_to_windows_1252, name_uuid, parse_decimal
from stormcell.functions.times import Period
from tests.building import feb, make_df

NAN = float("nan")
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 123456)


def evaluate_expression(spark, data_type: str, build_expr, inputs) -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(build_expr(col("value"))).collect()]


def assert_expression_results(spark, data_type: str, build_expr, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, data_type, build_expr, cases)))
        == cases
    )


def test_parse_decimal_handles_valid_and_invalid_strings(spark):
    valid_cases = {
        "52,4": 52.4,
        ",8": 0.8,
        "3.4": 3.4,
        "12": 12.0,
        "12,": 12.0,
        " -1,5 ": -1.5,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ",",
        "-",
        "*",
        "NaN",
        "Infinity",
        "1,2,4",
        "1e2",
        "+3",
        "1 2",
        "3d",
        "4\n",
        "٣",
    ]
    assert_expression_results(
        spark, "string", parse_decimal, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_windows_1252_conversion_matches_python_codec(spark):
    valid_bytes = bytes(
        byte for byte in range(256) if bytes([byte]).decode("cp1252", errors="ignore")
    )
    decoded = evaluate_expression(
        spark,
        "binary",
        lambda raw: latin1_to_windows_1252(decode(raw, "ISO-8859-1")),
        [valid_bytes],
    )
    assert decoded == [valid_bytes.decode("cp1252")]


def test_name_uuid_returns_valid_distinct_uuids(spark):
    ids = [
        uuid.UUID(text)
        for text in evaluate_expression(spark, "string", name_uuid, ["a", "b", ""])
    ]
    assert len(set(ids)) == 3
    assert {(uid.version, uid.variant) for uid in ids} == {(3, uuid.RFC_4122)}


def test_parse_iso_handles_valid_and_invalid_timestamps(spark):
    valid_cases = {
        "2026-02-23T14:00:00.000-03:00": feb(23, 17),
        "2026-02-23T14:00:00-0030": feb(23, 14, 30),
        "2026-02-23T02:00+05:45": feb(22, 20, 15),
        "2026-02-23 14:00:00+02": feb(23, 12),
        "2026-02-23T14:00Z": feb(23, 14),
        "2026-02-23": feb(23),
        "20260221T030000Z": feb(21, 3),
        "20260221T0330-0300": feb(21, 6, 30),
        "20260221T030405,25+01": feb(21, 2, 4, 5, 250_000),
        "2026-02-21T03Z": feb(21, 3),
        "2026-02-21T03:00:00,5Z": feb(21, 3, 0, 0, 500_000),
        "2026-03-08T02:30:00.1234569": DST_GAP_TIMESTAMP,
    }
    invalid_inputs = [
        None,
        "",
        "2026",
        "14:05",
        "now",
        "2026-02-30T00:00:00Z",
        "2026-02-23T14:00:00+99:00",
        "2026-02-23Tx",
    ]
    assert_expression_results(
        spark, "string", times.parse_iso, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_gauge_hour_handles_valid_and_invalid_inputs(spark):
    cases = {
        "2026/02/23|1400 UTC": feb(23, 14),
        "2026/02/23|23:00": feb(23, 23),
        "2026/03/08|02": datetime(2026, 3, 8, 2),
        **dict.fromkeys(
            [
                "2026/02/23|2400",
                "2026/02/23|",
                "2026/02/23|7",
                "2026-02-23|14",
                "2026/02/30|14",
            ]
        ),
    }
    assert_expression_results(
        spark,
        "string",
        lambda text: times.parse_gauge_hour(*(split(text, r"\|")[i] for i in (0, 1))),
        cases,
    )


def test_hour_truncation_and_formatting_ignore_session_timezone(spark):
    timestamps = [
        DST_GAP_TIMESTAMP,
        feb(1),
        feb(1, 0, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    assert evaluate_expression(spark, "timestamp_ntz", times.hour_of, timestamps) == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert evaluate_expression(spark, "timestamp_ntz", times.hour_text, timestamps) == [
        f"{ts:%Y-%m-%d %H}" for ts in timestamps
    ]


def test_instant_conversion_uses_utc_and_round_trips(spark):
    timestamps = [
        DST_GAP_TIMESTAMP,
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(9999, 12, 31, 1, 2, 3, 4),
    ]
    micros = evaluate_expression(
        spark, "timestamp_ntz", lambda ts: unix_micros(times.to_instant(ts)), timestamps
    )
    assert micros == [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert (
        evaluate_expression(
            spark,
            "timestamp_ntz",
            lambda ts: times.from_instant(times.to_instant(ts)),
            timestamps,
        )
        == timestamps
    )


def test_timezone_aware_literals_are_converted_to_utc(spark):
    local_time = datetime(2026, 2, 23, 21, tzinfo=timezone(timedelta(hours=-3)))
    literal, now = spark.range(1).select(times.at(local_time), times.utc_now()).first()
    assert literal == feb(24)
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_period_through_includes_end_hour(spark):
    period = Period.through(feb(21), feb(25))
    assert period.hour_count == 97
    cases = {feb(20, 23): False, feb(21): True, feb(25): True, feb(25, 1): False}
    assert_expression_results(spark, "timestamp_ntz", period.contains, cases)


@pytest.mark.parametrize(
    "bounds", [(feb(2), feb(1)), (feb(1), feb(1)), (feb(1, 0, 30), feb(2))]
)
def test_period_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        Period(*bounds)


def test_rain_bands_determine_probability_and_duration_range(spark):
    def build_risk_struct(rain):
        min_duration, max_duration = (
            DEFAULT_RISK_RULE.drawn_minutes(rain, lit(draw)) for draw in (71, 70)
        )
        return struct(
            DEFAULT_RISK_RULE.probability(rain),
            min_duration,
            max_duration,
            DEFAULT_RISK_RULE.is_heavy(rain),
        )

    cases = {
        **dict.fromkeys([None, NAN, -1.0, 0.0, 19.99], (0.005, 10, 80, False)),
        **dict.fromkeys([20.0, 29.99], (0.15, 35, 105, True)),
        **dict.fromkeys([30.0, 49.99], (0.40, 80, 150, True)),
        **dict.fromkeys([50.0, 120.0], (0.70, 170, 240, True)),
    }
    assert_expression_results(spark, "double", build_risk_struct, cases)


@pytest.mark.parametrize(
    "bands", [(), (Band(20, 0.1, 5), Band(0, 0.1, 5)), (Band(0, 1.5, 5),)]
)
def test_risk_rule_rejects_invalid_bands(bands):
    with pytest.raises(ValueError):
        RiskRule(bands)


def test_position_parsing_and_great_circle_distance(spark):
    def compute_distance_from_origin(latitude):
        return great_circle_km(
            parse_position(lit("0"), lit("180")), parse_position(latitude, lit("-180"))
        )

    distances = evaluate_expression(
        spark, "string", compute_distance_from_origin, ["0", "-90", "90,1", "*", None]
    )
    assert distances == [
        pytest.approx(0, abs=1e-9),
        pytest.approx(10007.543),
        None,
        None,
        None,
    ]


def test_min_struct_selects_single_row_with_nulls_last(spark):
    df = make_df(
        spark, "a string, b string", [(None, "a"), ("x", None), ("x", "z"), ("é", "a")]
    )
    assert df.agg(min_struct("a", "b")).first()[0] == ("x", "z")


def test_weighted_mode_ignores_nulls_and_breaks_ties_by_code_point(spark):
    df = make_df(
        spark, "value string, n long", [(None, 9), ("a", 2), ("Z", 2), ("A", 1)]
    )
    assert df.agg(weighted_mode("value", "n")).first()[0] == "Z"
