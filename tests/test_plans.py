"""Tests for scans in physical plans and for result parity between large-data and small-data plans."""

import re

import pytest
from pyspark.sql.functions import lit

from stormcell.jobs.dashboard import build_panels
from stormcell.operators.fallback import find_fallback_stations
from stormcell.plans.catalog import QUERIES, get_reference_sql
from stormcell.scaling.joins import LookupTable
from stormcell.session import session_settings
from stormcell.sources.datasets import Datasets
from stormcell.storage import materialize
from tests.comparing import assert_same_table, get_physical_plan, run_sql


@pytest.fixture
def plan(spark, sample_data):
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_data))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("register_masked_share", {"prestadora", "uf", "latitude"}),
        ("rain_hourly_clean", {"codigo_posto", "data_utc", "hora_utc", "chuva_mm_raw"}),
        (
            "station_outage_episodes",
            {"numero_estacao", "timestamp_evento", "duracao_estimada_minutos"},
        ),
        ("topic_partition_audit", {"msg_partition", "msg_offset", "msg_key"}),
    ],
)
def test_unused_columns_are_pruned(plan, name, columns):
    schemas = "".join(re.findall(r"ReadSchema: (.*)", plan(name)))
    assert set(re.findall(r"(\w+):", schemas)) == columns


def test_filters_are_pushed_down(plan):
    assert re.search(r"PushedFilters: .*EqualTo\(uf,MG\)", plan("exposure_grid"))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(data_utc,2026/02/20\)",
        plan("outage_rate_by_rain_band"),
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(timestamp_evento", plan("operator_availability")
    )


def test_json_body_is_parsed_once_regardless_of_filters(plan):
    assert plan("topic_table_reconciliation").count("from_json") == 1


def test_long_outages_are_repartitioned_for_hourly_expansion(plan):
    assert re.search(
        r"hashpartitioning\(numero_estacao#\d+, piece#", plan("stations_down_by_hour")
    )


def test_only_latest_alarms_panel_rescans_events(spark, sample_data):
    events = Datasets(spark, sample_data).events
    scan_counts = {
        name: get_physical_plan(df).count("alarm_history")
        for name, df in build_panels(events).items()
    }
    assert scan_counts == {
        "headline_figures": 0,
        "hourly_series": 0,
        "operators": 0,
        "latest_alarms": 1,
    }


def test_broadcast_eligibility_uses_uncompressed_size(spark):
    df = materialize(
        spark.range(2_000, numPartitions=1).withColumn("text", lit("x" * 1_000))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        assert LookupTable(df.drop("text"), ["id"]).fits_broadcast
        assert not LookupTable(df, ["id"]).fits_broadcast


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "alarm_enrich_stream",
        "alarm_publish_delay",
        "exposure_by_nearest_gauge",
        "register_delivery_merge",
        "risk_weighted_sample",
        "shared_site_groups",
        "watermark_delay_tradeoff",
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(spark, awkward_data, name):
    assert_same_table(
        QUERIES[name](spark, awkward_data),
        run_sql(get_reference_sql(QUERIES[name]), awkward_data),
    )


@pytest.mark.parametrize(
    ("data", "tile_stations", "task_alarms"),
    [("sample_data", 16, 200), ("awkward_data", 2, 40)],
)
def test_fallback_stations_are_found_across_tiles(
    request, spark, data, tile_stations, task_alarms
):
    datasets = Datasets(spark, request.getfixturevalue(data))
    result = find_fallback_stations(
        datasets.register, datasets.events, tile_stations, task_alarms
    )
    assert_same_table(
        result,
        run_sql(get_reference_sql(QUERIES["outage_fallback_station"]), datasets.folder),
    )
