"""Tests for decoding, validating and serializing alarms. The malformed bodies are synthetic."""

import json
import math

import pytest
from pyspark.sql.functions import col

from stormcell.operators.constraints import (
    count_constraint_violations,
    validate_messages,
)
from stormcell.operators.messages import (
    serialize_alarm,
    decode_alarms,
    deduplicate_alarms,
    outages_to_alarms,
)
from stormcell.operators.schema_drift import profile_field_types
from stormcell.schemas import (
    ALARM_BODY_SCHEMA,
    EVENTS_SPEC,
    MESSAGES_SCHEMA,
    OUTAGES_SCHEMA,
    ROLLUP_SPEC,
)
from tests.building import make_alarm_body, feb, make_df, message, outage, collect_rows


def create_messages_df(spark, *bodies):
    return make_df(spark, MESSAGES_SCHEMA, map(message, bodies))


def test_body_is_flagged_broken_unless_single_json_object(spark):
    valid_body = make_alarm_body()
    malformed = [
        None,
        b"",
        b"null",
        b"42",
        b'"x"',
        b"[%s]" % valid_body,
        valid_body[:-1],
        valid_body + b" x",
        valid_body + b"}",
    ]
    malformed += [
        valid_body + valid_body,
        valid_body + b',"x":1',
        b"{'uf': 'MG'}",
        '{"uf": "É"}'.encode("cp1252"),
    ]
    malformed += [
        valid_body + b",null]junk",
        valid_body + b",{}]",
        valid_body + b',{"_seal":"0"}]',
    ]
    malformed += [
        valid_body.replace(b'Alfa"', b"Alfa\n"),
        valid_body.replace(b"Alfa", b"Al\tfa"),
        valid_body.replace(b"Alfa", b"\\q"),
    ]
    rows = decode_alarms(
        create_messages_df(spark, *malformed),
        "broken",
        *EVENTS_SPEC.content.names,
        keep=(),
    ).collect()
    assert rows == [(True, *[None] * len(EVENTS_SPEC.content))] * len(malformed)


def test_body_truncated_at_any_byte_is_flagged_broken(spark):
    body = make_alarm_body(
        minutes=[1, {"a": [2]}],
        chuva_mm_no_momento=math.nan,
        uf=["x"],
        setores=[[1], {"b": "]"}],
    )
    truncated_df = create_messages_df(
        spark, *(body[:length] for length in range(len(body) + 1))
    )
    alarms = decode_alarms(truncated_df, "broken", *ALARM_BODY_SCHEMA.names).collect()
    assert [alarm.broken for alarm in alarms] == [True] * len(body) + [False]


def test_decoding_ignores_whitespace_and_unknown_fields(spark):
    bodies = [
        b"{}",
        b' {\n "origem": {"uf": "ZZ"}, "whole": 1, "uf" : "S\\u00e9" }\r\n',
    ]
    alarms = decode_alarms(create_messages_df(spark, *bodies), "broken", "uf", keep=())
    assert alarms.collect() == [(False, None), (False, "Sé")]


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "duracao_estimada_minutos",
            {
                "-5": -5,
                "10.7": None,
                "10.0": None,
                '"9"': None,
                "2147483648": None,
                "[1]": None,
            },
        ),
        (
            "chuva_mm_no_momento",
            {
                "3": 3.0,
                "1e1": 10.0,
                '"3.5"': None,
                '"NaN"': None,
                '"Infinity"': None,
                "{}": None,
            },
        ),
        (
            "numero_estacao",
            {"42": "42", "true": "true", '""': "", '" 07"': " 07", "null": None},
        ),
        (
            "timestamp_evento",
            {'"2026-02-23T14:00:00-03:00"': feb(23, 17), '"ontem"': None, "2026": None},
        ),
    ],
)
def test_unparseable_field_is_null_and_other_fields_are_preserved(spark, field, cases):
    bodies = [
        f'{{"id_alarme": "a", "{field}": {text}, "uf": "MG"}}'.encode()
        for text in cases
    ]
    rows = decode_alarms(
        create_messages_df(spark, *bodies), "id_alarme", field, "uf", keep=()
    ).collect()
    assert rows == [("a", value, "MG") for value in cases.values()]


def test_number_in_string_field_preserves_original_text(spark):
    numbers = [
        "12345678.0",
        "1.50",
        "NaN",
        "-0",
        "1e3",
        "-2.50E-7",
        "0.1234567890123456789012",
    ]
    cases = {number: number for number in numbers} | {
        '"1.5"': "1.5",
        r'"\"NaN\""': '"NaN"',
    }
    bodies = [
        f'{{"x": {{"numero_estacao": 1.5}}, "uf": ": 1", "numero_estacao" : {text}}}'.encode()
        for text in cases
    ]
    rows = decode_alarms(
        create_messages_df(spark, *bodies), "numero_estacao", keep=()
    ).collect()
    assert [station for station, in rows] == list(cases.values())


def test_unquoted_nan_is_preserved(spark):
    alarms = decode_alarms(
        create_messages_df(spark, make_alarm_body(chuva_mm_no_momento=math.nan))
    )
    assert math.isnan(alarms.first().chuva_mm_no_momento)


def test_estimated_end_is_event_time_plus_duration(spark):
    alarms = decode_alarms(
        create_messages_df(
            spark,
            *(make_alarm_body("1", feb(10), minutes) for minutes in (90, 0, -60, None)),
        )
    )
    assert [row.timestamp_fim_estimado for row in alarms.collect()] == [
        feb(10, 1, 30),
        feb(10),
        feb(9, 23),
        None,
    ]


def test_rejection_reason_is_first_failed_check(spark):
    cases = {
        b"[]": "broken_body",
        b"{}": "no_id",
        make_alarm_body(None, None): "no_station",
        make_alarm_body("1", None, uf="MGX"): "no_event_time",
        make_alarm_body(uf="MGX"): "too_long",
        make_alarm_body("", uf="ÉÉ", id_alarme="", prestadora=None): None,
    }
    validated_rows = validate_messages(create_messages_df(spark, *cases)).collect()
    assert [(row.reason, row.msg_value) for row in validated_rows] == [
        (reason, reason and body) for body, reason in cases.items()
    ]


def test_deduplication_keeps_first_message_by_timestamp_partition_and_offset(spark):
    sort_keys = {
        "later": (feb(2), 0, 1),
        "first": (feb(1), 1, 8),
        "offset": (feb(1), 1, 9),
        "partition": (feb(1), 2, 1),
    }
    messages = [
        message(
            make_alarm_body(station, id_alarme="a"),
            msg_timestamp=timestamp,
            msg_partition=partition,
            msg_offset=offset,
        )
        for station, (timestamp, partition, offset) in sort_keys.items()
    ]
    assert collect_rows(
        deduplicate_alarms(decode_alarms(make_df(spark, MESSAGES_SCHEMA, messages))),
        "numero_estacao",
    ) == [("first",)]


def test_field_profile_reports_raw_json_types(spark):
    literals_by_type = {
        "string": ['"12"', '"{"', r'"a\"b\\"', '"' + "x" * 50_000 + '"'],
        "integer": ["-0", "9" * 50],
        "decimal": ["1.0", "1e2", "NaN"],
        "boolean": ["false"],
        "null": ["null"],
        "array": ['["x"]'],
        "object": ['{"inner": 1}'],
    }
    fields = [
        (f"{json_type}{i}", text, json_type)
        for json_type in literals_by_type
        for i, text in enumerate(literals_by_type[json_type])
    ]
    members = ", ".join(f'"{name}": {text}' for name, text, _ in fields)
    messages = create_messages_df(
        spark, f'{{"again": 1, {members}, "again": "x"}}'.encode(), b"[1]", b'{"cut": "'
    )
    expected = [
        ("again", "string"),
        *((name, json_type) for name, _, json_type in fields),
    ]
    assert collect_rows(
        profile_field_types(messages), "field_name", "json_type"
    ) == sorted(expected)


def test_serialized_body_has_all_fields_in_unescaped_utf8(spark):
    record = outage(
        "007",
        feb(23, 14, 0, 0, 1),
        prestadora=None,
        municipio="São ⚡",
        chuva_mm_no_momento=math.inf,
    )
    body = (
        outages_to_alarms(make_df(spark, OUTAGES_SCHEMA, [record]))
        .select(serialize_alarm())
        .first()[0]
    )
    fields = json.loads(body)
    assert "São ⚡" in body
    assert list(fields) == ALARM_BODY_SCHEMA.names
    assert (
        fields["numero_estacao"],
        fields["prestadora"],
        fields["chuva_mm_no_momento"],
    ) == ("007", None, None)
    assert fields["timestamp_evento"] == "2026-02-23T14:00:00.000001Z"


def test_alarm_ids_are_unique_and_deterministic_for_duplicate_records(spark):
    records = make_df(
        spark,
        OUTAGES_SCHEMA,
        [outage()] * 25 + [outage(uf=None), outage(uf=""), outage(uf="null")],
    )
    ids = collect_rows(outages_to_alarms(records), "id_alarme")
    assert len(set(ids)) == 28
    assert (
        collect_rows(
            outages_to_alarms(records.repartition(5), copies_per_task=4), "id_alarme"
        )
        == ids
    )


def test_reports_constraint_violations_for_composite_key(spark):
    rows = [(feb(1), feb(1, 1), "A", "MG")] * 3 + [(feb(1), None, None, "MGX")] * 2
    report = count_constraint_violations(
        make_df(spark, ROLLUP_SPEC.content, rows), ROLLUP_SPEC
    )
    assert collect_rows(report.where(col("violations") > 0)) == [
        ("max_length", "uf", 2, 5),
        ("not_null", "janela_fim", 2, 5),
        ("not_null", "municipio", 2, 5),
        ("unique", "janela_inicio, municipio, uf", 2, 5),
    ]
