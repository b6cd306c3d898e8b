"""Tests for batch job outputs, reporting and idempotency. The malformed messages are synthetic test data."""

import json
import uuid

import pytest

from stormcell.functions.bands import Band, RiskRule
from stormcell.functions.places import Locality
from stormcell.functions.times import Period
from stormcell.jobs import rain, register, rollup_merge
from stormcell.jobs.archive import AlarmArchive
from stormcell.jobs.dashboard import (
    build_live_panels,
    run_dashboard_pipeline,
    refresh_dashboard,
)
from stormcell.jobs.quarantine import (
    extract_new_alarms,
    quarantine_table,
    replay_quarantine,
    split_messages,
)
from stormcell.jobs.rollup_merge import ExactRollup
from stormcell.jobs.storm import sample_storm_outages
from stormcell.operators.rollups import exact_rollup
from stormcell.scaling.joins import lookup_join
from stormcell.schemas import (
    EVENTS_SPEC,
    MESSAGE_KEY,
    MESSAGES_SCHEMA,
    OUTAGES_SCHEMA,
    RAW_FILES_SCHEMA,
    REGISTER_SCHEMA,
    ROLLUP_SPEC,
)
from stormcell.session import session_settings
from stormcell.sources.datasets import Datasets
from stormcell.sources.parquet_table import ParquetTable
from stormcell.sources.raw_files import FileTable
from tests.building import (
    make_alarm_body,
    event,
    feb,
    make_df,
    gauge_text,
    message,
    outage,
    make_raw_file,
    reading,
    register_row,
    register_text,
    collect_rows,
)
from tests.comparing import counted_work
from tests.comparing import get_physical_plan


@pytest.fixture
def files(spark):
    return lambda *rows: FileTable(make_df(spark, RAW_FILES_SCHEMA, rows))


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: ParquetTable.open(spark, str(tmp_path / name)).read()


def test_profile_prints_schema_preview_and_rejected_files(files, capsys):
    delivery = files(
        make_raw_file("new.csv", register_text(register_row("4711"))),
        make_raw_file("old.csv", "a;b\n1;2"),
    )
    profile = register.profile_delivery(delivery)
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("emissao: string", "4711", "old.csv", "header has 2 fields")
    )
    assert ("total", 1, "linhas", 1) in collect_rows(profile.figures)


def test_register_load_is_idempotent(files, tmp_path, written):
    first_delivery = files(
        make_raw_file("a.csv", register_text(register_row("1"), register_row("1"))),
        make_raw_file("empty.csv", ""),
    )
    register.load_delivery(first_delivery, str(tmp_path))
    register.load_delivery(
        files(make_raw_file("b.csv", register_text(register_row("2")))), str(tmp_path)
    )
    loaded_df = register.load_delivery(first_delivery, str(tmp_path))
    assert collect_rows(loaded_df, "file_name", "numero_estacao") == [
        ("a.csv", "1"),
        ("a.csv", "1"),
        ("b.csv", "2"),
    ]
    assert collect_rows(written("refused_files")) == [("empty.csv", "no header")]


@pytest.mark.parametrize(
    ("job", "text", "row"),
    [
        (register, register_text, register_row()),
        (rain, gauge_text, reading(feb(1), "1")),
    ],
)
def test_reloading_header_only_file_deletes_its_existing_rows(
    files, tmp_path, capsys, job, text, row
):
    job.load_delivery(
        files(make_raw_file("a.csv", text(row)), make_raw_file("b.csv", text(row))),
        str(tmp_path),
    )
    assert collect_rows(
        job.load_delivery(files(make_raw_file("a.csv", text())), str(tmp_path)),
        "file_name",
    ) == [("b.csv",)]
    assert (
        job.load_delivery(
            files(make_raw_file("a.csv", text(row, row, row))), str(tmp_path)
        ).count()
        == 4
    )
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == [
        "2",
        "0",
        "3",
    ]


def test_register_merge_replaces_all_rows_of_matched_stations(
    spark, files, tmp_path, written
):
    table = register.register_table(spark, str(tmp_path))
    table.replace(
        make_df(spark, REGISTER_SCHEMA, map(register_row, ["1", "1", "1", "01", None]))
    )
    incoming_rows = [
        register_row(station, prestadora="New") for station in ["1", "1", "2", None]
    ]
    delivery = files(make_raw_file("a.csv", register_text(*incoming_rows)))

    merged_df = register.merge_delivery(delivery, str(tmp_path))
    assert collect_rows(merged_df, "numero_estacao", "prestadora", "outcome") == [
        (None, "Alfa", "kept"),
        ("01", "Alfa", "kept"),
        ("1", "New", "replaced"),
        ("1", "New", "replaced"),
        ("2", "New", "added"),
    ]
    assert collect_rows(written("refused_records"), "file_name", "prestadora") == [
        ("a.csv", "New")
    ]
    rerun_df = register.merge_delivery(delivery, str(tmp_path))
    assert collect_rows(rerun_df, *REGISTER_SCHEMA.names) == collect_rows(
        merged_df, *REGISTER_SCHEMA.names
    )


def test_rain_load_converts_local_timestamps_to_utc(files, tmp_path):
    delivery = files(
        make_raw_file(
            "a.csv",
            gauge_text(reading(feb(23, 22), "52,4"), reading(feb(23, 23), "abc")),
        )
    )
    for _ in range(2):
        loaded_df = rain.load_delivery(delivery, str(tmp_path), "America/Sao_Paulo")
        assert collect_rows(loaded_df, "hora", "chuva_mm", "imputed") == [
            (feb(24, 1), 52.4, False),
            (feb(24, 2), 0, True),
        ]


def test_rain_upsert_uses_latest_gauge_file(spark, files, tmp_path):
    table = rain.hourly_rain_table(spark, str(tmp_path))
    table.replace(
        make_df(spark, table.schema, [("G1", feb(1, hour), 9.0) for hour in (0, 1)])
    )
    delivery = files(
        make_raw_file(
            "z.csv",
            gauge_text(reading(feb(1, 0), "30"), reading(feb(1, 2), "4")),
            feb(5),
        ),
        make_raw_file(
            "a.csv", gauge_text(reading(feb(1, 0), "1"), reading(feb(1, 1), "")), feb(6)
        ),
    )
    merged_rows = collect_rows(
        rain.upsert_delivery(delivery, table), "hora", "chuva_mm", "outcome"
    )
    assert merged_rows == [
        (feb(1, 0), 1, "updated"),
        (feb(1, 1), 9, "unchanged"),
        (feb(1, 2), 4, "inserted"),
    ]
    assert (
        collect_rows(rain.upsert_delivery(delivery, table), "outcome")
        == [("unchanged",)] * 3
    )


def test_storm_job_applies_custom_locality_period_and_bands(files, tmp_path, capsys):
    (tmp_path / "stale.csv").write_text("header\nleft over")
    sample = sample_storm_outages(
        files(
            make_raw_file(
                "r.csv",
                register_text(
                    *(register_row(n, municipio="Ubá") for n in "112"),
                    register_row("3"),
                ),
            )
        ),
        files(
            make_raw_file(
                "g.csv",
                gauge_text(
                    *(reading(feb(3, hour), str(hour)) for hour in range(6)),
                    municipio="UBÁ",
                ),
            )
        ),
        str(tmp_path),
        Locality("MG", "ubá"),
        Period.through(feb(3, 1), feb(3, 3)),
        seed=1,
        rule=RiskRule(
            (Band(0, 0, 5), Band(3, 1, 60)), least_extra_minutes=0, most_extra_minutes=0
        ),
    )
    assert collect_rows(sample.outages) == [
        (n, "Alfa", "Ubá", "MG", feb(3, 3), 3, 60, feb(3, 4)) for n in "12"
    ]
    stdout = capsys.readouterr().out
    assert (
        "2 stations, 3 hours, 6 pairs, 2 events" in stdout and "First events" in stdout
    )


def test_split_routes_each_message_to_exactly_one_output(spark, awkward_data, tmp_path):
    messages_df = Datasets(spark, awkward_data).messages
    accepted_df, rejected_df = split_messages(messages_df, str(tmp_path / "out"))
    assert sorted(
        collect_rows(accepted_df, *MESSAGE_KEY)
        + collect_rows(rejected_df, *MESSAGE_KEY)
    ) == collect_rows(messages_df, *MESSAGE_KEY)
    raw_columns = [*MESSAGE_KEY, "msg_value"]
    assert (
        rejected_df.select(raw_columns)
        .exceptAll(messages_df.select(raw_columns))
        .isEmpty()
    )


def test_replay_recovers_each_id_once_and_retains_unrepairable_messages(
    spark, tmp_path
):
    cases = [
        (make_alarm_body(None, id_alarme="stored"), b"7", "duplicate"),
        (make_alarm_body(None, id_alarme="a"), b"\xff", "unrepairable"),
        (make_alarm_body("9" * 21, id_alarme="a", uf="MGX"), b"7", "recovered"),
        (make_alarm_body("8", id_alarme="a", uf="MGX"), None, "duplicate"),
        (b"not json", b"7", "unrepairable"),
    ]
    events_table = ParquetTable(
        spark, str(tmp_path / "events"), EVENTS_SPEC.schema, EVENTS_SPEC.key
    )
    quarantine_dir = str(tmp_path / "aside")
    events_table.replace(
        make_df(spark, EVENTS_SPEC.schema, [event("1", id_alarme="stored")])
    )
    extract_new_alarms(
        make_df(
            spark,
            MESSAGES_SCHEMA,
            [message(body, msg_key=key) for body, key, _ in cases],
        ),
        events_table.read(),
        quarantine_dir,
    )

    outcomes_df = replay_quarantine(
        quarantine_table(spark, quarantine_dir), events_table
    ).orderBy("msg_offset")
    assert [row.outcome for row in outcomes_df.collect()] == [
        outcome for _, _, outcome in cases
    ]
    assert (
        collect_rows(
            replay_quarantine(quarantine_table(spark, quarantine_dir), events_table),
            "outcome",
        )
        == [("unrepairable",)] * 2
    )
    assert collect_rows(events_table.read(), "id_alarme", "numero_estacao", "uf") == [
        ("a", "7", None),
        ("stored", "1", "MG"),
    ]
    assert collect_rows(
        quarantine_table(spark, quarantine_dir).read(), "msg_value"
    ) == [(b"not json",), (cases[1][0],)]


def test_backfill_writes_only_to_partitions_with_new_alarms(spark, tmp_path, written):
    def list_files_by_partition():
        return {
            partition.name: set(partition.iterdir())
            for partition in (tmp_path / "alarms").glob("event_day=*")
        }

    archive = AlarmArchive(spark, str(tmp_path))
    existing_df = make_df(
        spark,
        EVENTS_SPEC.schema,
        [event("1", feb(1), id_alarme="old"), event("1", feb(2))],
    )
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        map(
            message,
            [
                make_alarm_body("1", feb(3), id_alarme="old"),
                make_alarm_body("2", feb(2)),
                b"{}",
            ],
        ),
    )
    archive.add_events(existing_df)
    files_before = list_files_by_partition()
    archive.backfill(messages_df)
    files_after = list_files_by_partition()
    assert files_after["event_day=2026-02-01"] == files_before["event_day=2026-02-01"]
    assert files_after["event_day=2026-02-02"] > files_before["event_day=2026-02-02"]

    archive.add_events(existing_df)
    archive.backfill(messages_df)
    assert list_files_by_partition() == files_after
    assert collect_rows(archive.daily_summary(), "alarms", "added") == [(1, 0), (2, 1)]
    assert collect_rows(written("rejected_messages"), "reason") == [("no_id",)]


def test_rollup_merge_matches_full_rebuild_after_partial_failure(
    spark, tmp_path, monkeypatch
):
    rollup = ExactRollup(spark, str(tmp_path))
    rollup.start_from(
        make_df(spark, EVENTS_SPEC.schema, [event("1", feb(1)), event("1", feb(2))])
    )
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        map(
            message,
            [
                make_alarm_body("1", feb(2), 50),
                make_alarm_body("2", feb(2)),
                make_alarm_body("1", feb(3)),
            ],
        ),
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(rollup.events, "append", lambda df: 1 / 0)
        rollup.merge(messages_df)
    rollup.merge(messages_df)
    rerun_df = rollup.merge(messages_df)

    assert collect_rows(rerun_df, "erbs_afetadas", "total_alarmes") == [
        (1, 1),
        (1, 1),
        (2, 3),
    ]
    assert collect_rows(rerun_df, "outcome") == [("unchanged",)] * 3
    assert collect_rows(rerun_df, *ROLLUP_SPEC.content.names) == collect_rows(
        exact_rollup(rollup.events.read())
    )


def test_rollup_merge_scans_new_alarms_only_for_ids_groups_metrics_and_append(
    spark, tmp_path, no_broadcasts
):
    rollup = ExactRollup(spark, str(tmp_path))
    rollup.start_from(make_df(spark, EVENTS_SPEC.schema, [event("1", feb(1))]))
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        [message(make_alarm_body("2", feb(1 + i % 2))) for i in range(1_000)],
    )
    with counted_work(spark) as metrics:
        merged_rows = collect_rows(
            rollup.merge(messages_df), "erbs_afetadas", "total_alarmes", "outcome"
        )
    assert merged_rows == [(1, 500, "inserted"), (2, 501, "updated")]
    assert 1_000 <= metrics["read"] < 4_100


def test_rollup_merge_skips_history_lookup_for_groups_on_new_day(
    spark, tmp_path, monkeypatch
):
    rollup = ExactRollup(spark, str(tmp_path))
    lookup_windows = []

    def spy_on_lookup_join(df, groups_df, *args):
        lookup_windows.extend(collect_rows(groups_df, "janela_inicio"))
        return lookup_join(df, groups_df, *args)

    monkeypatch.setattr(rollup_merge, "lookup_join", spy_on_lookup_join)
    rollup.start_from(make_df(spark, EVENTS_SPEC.schema, [event("1", feb(1, 23))]))
    merged_df = rollup.merge(
        make_df(
            spark,
            MESSAGES_SCHEMA,
            map(
                message,
                [make_alarm_body("2", feb(1, 23, 59)), make_alarm_body("2", feb(2))],
            ),
        )
    )
    assert collect_rows(merged_df, "erbs_afetadas", "outcome") == [
        (1, "inserted"),
        (2, "updated"),
    ]
    assert lookup_windows == [(feb(1, 23),)]


def test_rollup_merge_handles_duplicates_missing_locations_and_malformed_alarms(
    spark, tmp_path, no_broadcasts
):
    rollup = ExactRollup(spark, str(tmp_path))
    pre_epoch_ts = feb(1).replace(year=1960)
    existing_event = event("1", feb(1))
    rollup.start_from(
        make_df(
            spark,
            EVENTS_SPEC.schema,
            [
                existing_event,
                existing_event,
                event("1", pre_epoch_ts),
                event("1", None),
            ],
        )
    )
    bodies = [
        make_alarm_body("2", feb(5), id_alarme=existing_event["id_alarme"]),
        make_alarm_body("2", pre_epoch_ts),
        make_alarm_body("2", feb(1), uf=None),
    ]
    bodies += [
        *(make_alarm_body("2", feb(day), id_alarme="twice") for day in (2, 3)),
        make_alarm_body(None),
        make_alarm_body("2", None),
        b"",
        None,
    ]
    messages_df = make_df(spark, MESSAGES_SCHEMA, map(message, bodies))
    columns = ("janela_inicio", "total_alarmes", "outcome")

    merged_rows = collect_rows(rollup.merge(messages_df), *columns)
    assert merged_rows == [
        (pre_epoch_ts, 2, "updated"),
        (feb(1), 2, "unchanged"),
        (feb(2), 1, "inserted"),
    ]
    for noop_batch_df in (messages_df, messages_df.limit(0)):
        assert collect_rows(rollup.merge(noop_batch_df), *columns) == [
            (*row[:2], "unchanged") for row in merged_rows
        ]
    assert rollup.events.read().count() == 7


def test_empty_events_table_is_logged_and_clears_dashboard(spark, tmp_path, caplog):
    refresh_dashboard(make_df(spark, EVENTS_SPEC.schema, [event()]), str(tmp_path))
    assert "no alarms" not in caplog.text
    panels = refresh_dashboard(make_df(spark, EVENTS_SPEC.schema, []), str(tmp_path))
    assert "no alarms" in caplog.text
    assert all(df.isEmpty() for df in panels.values())


def test_live_panels_are_filtered_by_municipality_sorted_and_include_both_peaks(spark):
    alarms = [
        event(str(n % 3), feb(1 + n * 7 % 20), prestadora="CAB"[n % 7 % 3])
        for n in range(20)
    ]
    events_df = make_df(
        spark, EVENTS_SPEC.schema, [*alarms, event("9", feb(28), municipio="Ubá")]
    )
    rollup_rows = [
        (feb(day), None, "Juiz de Fora", "MG", day) for day in (5, 9, 1, 7, 3)
    ]
    rollup_rows.append((feb(2), None, "Ubá", "MG", 99))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        panels = build_live_panels(
            events_df, make_df(spark, ROLLUP_SPEC.schema, rollup_rows), "Juiz de Fora"
        )
        panel_rows = {name: df.collect() for name, df in panels.items()}
    assert panel_rows["choices"] == [("Juiz de Fora", 1), ("Ubá", 2)]
    assert [
        (row.total_alarmes, row.pico_erbs_exact, row.pico_erbs_approx)
        for row in panel_rows["headline"]
    ] == [(20, 1, 9)]
    assert [row.erbs_afetadas for row in panel_rows["series"]] == [1, 3, 5, 7, 9]
    assert [row.prestadora for row in panel_rows["operators"]] == ["C", "A", "B"]
    assert [row.timestamp_evento.day for row in panel_rows["latest"]] == list(
        range(20, 0, -1)
    )
    assert all(
        "rangepartitioning(place" in get_physical_plan(df)
        for name, df in panels.items()
        if name != "headline"
    )


def test_dashboard_pipeline_is_idempotent(spark, tmp_path, written):
    outages_df = make_df(
        spark,
        OUTAGES_SCHEMA,
        [
            outage(),
            outage(),
            outage("2", duracao_minutos=30),
            outage(uf="MGX"),
            outage(""),
        ],
    )
    for _ in range(2):
        panels = run_dashboard_pipeline(outages_df, str(tmp_path))
        assert collect_rows(panels["headline_figures"]) == [
            ("Juiz de Fora", 3, 2, 70, 2)
        ]
        assert collect_rows(panels["hourly_series"]) == [
            ("Juiz de Fora", feb(23, 14), 2, 31.5)
        ]
        assert collect_rows(panels["operators"]) == [
            ("Juiz de Fora", "Alfa", 1, 3, 2, 70)
        ]
        assert panels["latest_alarms"].count() == 3
        assert collect_rows(written(f"tables/{ROLLUP_SPEC.name}"), "total_alarmes") == [
            (3,)
        ]
        assert collect_rows(written("tables/rejected_messages"), "reason") == [
            ("too_long",)
        ]
