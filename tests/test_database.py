"""Tests for the JDBC serving tables, using the embedded in-memory Derby database bundled with Spark.

All messages, including malformed ones, are synthetic test data.
"""

import math
import uuid
from datetime import date

import pytest
from stormcell.schemas import EVENTS_SPEC, ROLLUP_SPEC
from stormcell.session import session_settings
from stormcell.sources.jdbc_table import (
    Database,
    JdbcTable,
    build_time_range_predicates,
)
from stormcell.streaming.consumer import ConsumerTables, run_consumer
from tests.building import event, feb, make_df, outage, collect_rows


@pytest.fixture
def database(spark, tmp_path):
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2)


def test_events_round_trip_without_duplicates(spark, database):
    table = JdbcTable(spark, database, EVENTS_SPEC)
    table.create()
    first_event = event(
        "007",
        feb(10, 23, 59, 59, 999999),
        id_alarme="a",
        prestadora=None,
        municipio="São",
    )
    second_event = event(
        "2", feb(11), id_alarme="b", chuva_mm_no_momento=math.nan, uf="M\0"
    )

    # The duplicate row simulates a task that wrote to the staging table twice.
    assert (
        table.insert_new(make_df(spark, EVENTS_SPEC.schema, [first_event, first_event]))
        == 1
    )
    assert (
        table.insert_new(
            make_df(spark, EVENTS_SPEC.schema, [event(id_alarme="a"), second_event])
        )
        == 1
    )
    assert collect_rows(table.read(), *first_event) == [
        tuple(first_event.values()),
        tuple((second_event | {"chuva_mm_no_momento": None, "uf": "M\ufffd"}).values()),
    ]


def test_staging_preserves_nan_when_database_supports_it(spark):
    # The URL is a placeholder; no connection is opened.
    table = JdbcTable(
        spark, Database("jdbc:postgresql://db.invalid/outages"), EVENTS_SPEC
    )
    staged_df = table.as_staged(
        make_df(spark, EVENTS_SPEC.schema, [event(chuva_mm_no_momento=math.nan)])
    )
    assert math.isnan(staged_df.first().chuva_mm_no_momento)


def test_range_predicates_split_high_volume_day_across_connections():
    assert build_time_range_predicates(
        "t", {date(2000, 1, 1): 50, date(2026, 2, 23): 200, date(2026, 2, 24): 50}, 3
    ) == [
        "t IS NOT NULL AND t < '2026-02-23 06:00:00'",
        "t >= '2026-02-23 06:00:00' AND t < '2026-02-23 18:00:00'",
        "t >= '2026-02-23 18:00:00'",
    ]
    assert build_time_range_predicates("t", {}, 3) == ["t IS NOT NULL"]


def test_read_retries_after_concurrent_replace(spark, monkeypatch):
    # The URL is a placeholder and the database responses are stubbed.
    table = JdbcTable(
        spark, Database("jdbc:postgresql://db.invalid/outages"), ROLLUP_SPEC
    )
    versions = iter([1, 2, 2, 2])
    read_results = iter([["Old", "New"], ["New", "New"]])
    monkeypatch.setattr(table, "_version", lambda: next(versions))
    monkeypatch.setattr(
        table,
        "_read_in_ranges",
        lambda: make_df(spark, "municipio string", zip(next(read_results))),
    )
    assert collect_rows(table.read()) == [("New",), ("New",)]


def test_replace_preserves_existing_rows_on_key_violation(spark, database):
    table = JdbcTable(spark, database, ROLLUP_SPEC)
    table.create()
    table.replace(
        make_df(spark, ROLLUP_SPEC.schema, [(feb(1), feb(1, 1), "Old", "MG", 1)])
    )
    with pytest.raises(Exception, match="duplicate key"):
        table.replace(
            make_df(
                spark,
                ROLLUP_SPEC.schema,
                [(feb(1), feb(1, 1), "New", "MG", count) for count in (1, 2)],
            )
        )
    assert collect_rows(table.read(), "municipio") == [("Old",)]

    table.create()
    assert table.read().isEmpty()


def test_database_loads_from_settings_and_hides_password_in_repr(spark):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    settings = {
        "spark.stormcell.database.url": "jdbc:x://db.invalid",
        "spark.stormcell.database.password": "pw-1",
    }
    with session_settings(spark, settings):
        database = Database.from_settings(spark)
    assert database == Database("jdbc:x://db.invalid", {"password": "pw-1"})
    assert "pw-1" not in repr(database)
