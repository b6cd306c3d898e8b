"""Tests for streaming jobs across micro-batches, restarts and crashes. Malformed message bodies are synthetic."""

import json
import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct

from stormcell.plans.catalog import QUERIES, get_reference_sql
from stormcell.schemas import MESSAGES_SCHEMA, READINGS_SCHEMA, REGISTER_SCHEMA
from stormcell.sources.datasets import Datasets
from stormcell.sources.parquet_table import ParquetTable
from stormcell.storage import Folder
from stormcell.streaming import alerts, enrichment, stations
from stormcell.streaming.consumer import ConsumerTables
from stormcell.streaming.runner import Schedule, await_all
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
from tests.comparing import assert_same_table, max_rows_per_task, run_sql

VIEWS_WITH_REGISTER = {
    "mass_outage_alert_stream": alerts.start_mass_outage_alerts,
    "alarm_enrich_stream": enrichment.start_enrichment,
}


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "checkpoint"))


@pytest.fixture
def tables(spark, tmp_path):
    return ConsumerTables.at(spark, str(tmp_path / "tables"))


def delete_last_commits(schedule: Schedule) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(schedule.checkpoint).rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@contextmanager
def crash_at_second_commit() -> Iterator[None]:
    """Inject a failure after a batch commits to one table but before it commits to the next."""
    original_write_text = Folder.write_text
    commit_counter = count(1)

    def write_or_crash(folder: Folder, name: str, text: str) -> None:
        if json.loads(text)["batch"] and next(commit_counter) == 2:
            raise OSError("crashed on purpose")
        original_write_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write_text", write_or_crash)
        yield


def assert_matches_sql(result_df, query_name: str, data_dir: str) -> None:
    expected = run_sql(get_reference_sql(QUERIES[query_name]), data_dir)
    assert_same_table(result_df.select(expected.schema.names), expected)


@pytest.mark.parametrize("name", ["mass_outage_alert_stream", "alarm_rain_stream_join"])
def test_restart_recovers_from_crash_between_table_commits(
    spark, tmp_path, schedule, awkward_data, name
):
    datasets = Datasets(spark, awkward_data)
    output_dir = str(tmp_path / "view")
    start_query, second_input = {
        "mass_outage_alert_stream": (
            alerts.start_mass_outage_alerts,
            datasets.register,
        ),
        "alarm_rain_stream_join": (
            enrichment.start_rain_matching,
            datasets.stream("rain_readings"),
        ),
    }[name]

    with crash_at_second_commit(), pytest.raises(
        StreamingQueryException, match="crashed on purpose"
    ):
        await_all(
            [start_query(datasets.message_stream, second_input, output_dir, schedule)]
        )
    await_all(
        [start_query(datasets.message_stream, second_input, output_dir, schedule)]
    )
    assert_matches_sql(ParquetTable.open(spark, output_dir).read(), name, awkward_data)


def test_rain_warning_escalates_with_heavier_rainfall_and_never_downgrades(
    spark, tmp_path, schedule
):
    input_dir = str(tmp_path / "readings")
    output_dir = str(tmp_path / "warnings")
    register_df = make_df(
        spark, REGISTER_SCHEMA, [register_row(str(number)) for number in range(10)]
    )

    def ingest_and_collect_warnings(*amounts_mm):
        readings = [reading(feb(1), mm) for mm in amounts_mm] + [
            reading(feb(1), "99", uf="SP")
        ]
        make_df(spark, READINGS_SCHEMA, readings).write.mode("append").parquet(
            input_dir
        )
        stream = spark.readStream.schema(READINGS_SCHEMA).parquet(input_dir)
        await_all(
            [alerts.start_rain_warnings(stream, register_df, output_dir, schedule)]
        )
        return collect_rows(
            ParquetTable.open(spark, output_dir).read(), "chuva_mm", "expected_outages"
        )

    assert ingest_and_collect_warnings("19,9", "NaN") == []
    assert ingest_and_collect_warnings("30") == [(30, 4)]
    delete_last_commits(schedule)
    assert ingest_and_collect_warnings("20") == [(30, 4)]
    assert ingest_and_collect_warnings("50") == [(50, 7)]


def test_rain_matching_distributes_single_file_backlog_across_tasks(
    spark, tmp_path, schedule, two_files_per_task
):
    datasets = Datasets(spark, str(tmp_path))
    output_dir = str(tmp_path / "view")
    template_df = make_df(
        spark, MESSAGES_SCHEMA, [message(make_alarm_body("1", feb(1, 1)))]
    ).drop("msg_offset")
    backlog_df = (
        spark.range(100_000, numPartitions=1)
        .toDF("msg_offset")
        .crossJoin(broadcast(template_df))
    )
    backlog_df.write.parquet(f"{datasets.folder}/alarm_messages.parquet")
    make_df(spark, READINGS_SCHEMA, [reading(feb(1, 1), "5")]).write.parquet(
        f"{datasets.folder}/rain_readings.parquet"
    )

    streams = datasets.stream("alarm_messages"), datasets.stream("rain_readings")
    await_all([enrichment.start_rain_matching(*streams, output_dir, schedule)])
    matches_df, alarms_df = (
        ParquetTable.open(spark, path).read()
        for path in (output_dir, f"{output_dir}/alarms")
    )
    counts_df = matches_df.groupBy("gauge_mm", "gauges").agg(
        F.count("*"), count_distinct("msg_offset")
    )
    assert collect_rows(counts_df) == [(5, 1, 100_000, 100_000)]
    assert max_rows_per_task(alarms_df) <= 64_000
    assert max_rows_per_task(matches_df) <= 64_000
