"""Tests for scratch storage and ParquetTable."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stormcell.functions.times import at
from stormcell.schemas import LONG, TEXT, TIME, build_schema
from stormcell.sources.parquet_table import ParquetTable
from stormcell.storage import (
    Folder,
    materialize,
    materialize_split,
    create_scratch_folder,
    scratch_scope,
)
from tests.building import feb, make_df, collect_rows
from tests.comparing import counted_work, max_rows_per_task, get_physical_plan

PAIR_SCHEMA = build_schema(name=TEXT, number=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, PAIR_SCHEMA, rows)


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path), PAIR_SCHEMA, ["name"])


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    files = materialize(pairs(("a", 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialize_split_avoids_sort_and_each_split_scans_only_its_rows(spark):
    with counted_work(spark) as metrics:
        matched_df, unmatched_df = materialize_split(
            spark.range(1_000, numPartitions=2), col("id") % 10 == 0
        )
    assert (metrics["stages"], metrics["memory"]) == (1, 0)
    for split_df, expected_count in [(matched_df, 100), (unmatched_df, 900)]:
        with counted_work(spark) as metrics:
            assert len(split_df.collect()) == expected_count
        assert metrics["read"] == expected_count


def test_materialize_split_handles_duplicates_null_conditions_and_empty_splits(pairs):
    def collect_splits(*rows):
        return [
            collect_rows(split_df)
            for split_df in materialize_split(pairs(*rows), col("number") > 0)
        ]

    assert collect_splits(("a", 1), ("a", 1), ("b", None), (None, 0)) == [
        [("a", 1)] * 2,
        [(None, 0), ("b", None)],
    ]
    assert collect_splits(("a", 1)) == [[("a", 1)], []]
    assert collect_splits(("a", 0)) == [[], [("a", 0)]]
    assert collect_splits() == [[], []]


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer = Path(create_scratch_folder(spark, "outer"))
    with scratch_scope():
        inner = Path(create_scratch_folder(spark, "inner"))
        assert inner.exists()
    assert outer.exists() and not inner.exists()


def test_existing_folder_entry_cannot_be_recreated_or_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("kept", "é")
    with pytest.raises(FileExistsError):
        folder.new_entry("kept")
    with pytest.raises(FileExistsError):
        folder.write_text("kept", "other")
    assert folder.read_text("kept") == "é"


def test_append_upsert_insert_new_replace_and_create(spark, tmp_path, table, pairs):
    assert not table.exists() and table.read().isEmpty()
    assert table.append(pairs(("a", 1), ("a", 2), ("b", 1), (None, 1))) == 4
    assert table.upsert(pairs(("a", 3), (None, 3))) == 2
    assert table.insert_new(pairs(("b", 4), ("c", 4))) == 1
    assert collect_rows(ParquetTable.open(spark, str(tmp_path)).read()) == [
        (None, 3),
        ("a", 3),
        ("b", 1),
        ("c", 4),
    ]
    assert table.replace(pairs(("d", 5))) == 1
    assert collect_rows(table.read()) == [("d", 5)]
    table.create()
    assert table.exists() and table.read().isEmpty()


def test_read_snapshot_is_unaffected_by_replace(table, pairs):
    table.replace(pairs(("old", 1)))
    snapshot_df = table.read()
    table.replace(pairs(("new", 2)))
    assert collect_rows(snapshot_df) == [("old", 1)]


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.replace(pairs(("old", 1)))
    failing_df = (
        pairs(("a", 1), ("b", 0))
        .repartition(2)
        .withColumn("number", F.expr("1 div number"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert collect_rows(table.read()) == [("old", 1)]
    assert table.unused_folders() == []
    table.append(pairs(("next", 2)))
    assert collect_rows(table.read()) == [("next", 2), ("old", 1)]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "table_version=2"
    ]


def test_replayed_and_empty_batches_write_nothing(tmp_path, table, pairs):
    table.append(pairs(("a", 1)), "stream/0", notes=lambda: {"seen": "a"})
    files_before = set(tmp_path.rglob("*"))
    assert table.append(pairs(("a", 1)), "stream/0") == 0
    assert table.append(pairs(), "stream/1") == 0
    assert set(tmp_path.rglob("*")) == files_before
    assert table.notes() == {"seen": "a"}


def test_compaction_merges_small_parts_and_deletes_only_current_writer_parts(
    spark, tmp_path, table, pairs
):
    table.replace(pairs(("from an earlier run", 0)))
    writer = ParquetTable(
        spark, str(tmp_path), PAIR_SCHEMA, ["name"], max_parts=3, keep_versions=0
    )
    writer.replace(pairs(*((str(name), 0) for name in range(50))))
    for number in range(1, 7):
        writer.upsert(pairs((str(number % 2), number)))

    assert collect_rows(writer.read().where("number > 0")) == [("0", 6), ("1", 5)]
    assert writer.read().count() == 50
    versions = {path.name for path in tmp_path.glob("table_version=*")}
    assert len(versions) <= 4 and {"table_version=1", "table_version=2"} <= versions


def test_retention_removes_old_versions_and_keeps_recent_snapshots(spark, tmp_path):
    for run in range(2):
        table = ParquetTable(
            spark, str(tmp_path), build_schema(id=LONG), keep_versions=2
        )
        for batch_id in range(25 * run, 25 * run + 25):
            table.replace(
                spark.range(batch_id, batch_id + 1, numPartitions=1),
                f"stream/{batch_id}",
            )
            if batch_id == 47:
                snapshot_df = table.read()
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == ([(47,)], [(49,)])
    assert (
        len(table.unused_folders()) == 5
        and len(list(tmp_path.glob("manifests/*.json"))) == 4
    )


def test_deleted_key_stays_deleted_after_compaction(spark, tmp_path, pairs):
    table = ParquetTable(spark, str(tmp_path), PAIR_SCHEMA, ["name"], max_parts=2)
    table.replace(pairs(*[("gone", 0)] * 9, ("kept", 0)))
    assert table.replace_keys(pairs(("gone", 0)).select("name"), pairs()) == 0
    table.append(pairs(("new", 1)))
    assert collect_rows(table.read()) == [("kept", 0), ("new", 1)]


def test_replace_keys_output_is_readable_as_plain_parquet(
    spark, no_broadcasts, table, pairs
):
    assert (
        table.replace_keys(
            pairs().select("name"),
            pairs(("gone", 0), (None, 0), ("kept", 0), ("changed", 0)),
        )
        == 4
    )
    assert (
        table.replace_keys(
            pairs(("gone", 0), (None, 0)).select("name"),
            pairs(("changed", 1), ("new", 1)),
        )
        == 2
    )
    parquet_df = spark.read.parquet(*table.read().inputFiles())
    assert parquet_df.columns == PAIR_SCHEMA.names
    assert (
        collect_rows(parquet_df)
        == collect_rows(table.read())
        == [("changed", 1), ("kept", 0), ("new", 1)]
    )


def test_read_days_of_prunes_partitions_between_distant_days(spark, tmp_path):
    schema = build_schema(hour=TIME, number=LONG)
    old_timestamp = feb(1).replace(year=2000)
    table = ParquetTable(spark, str(tmp_path), schema, ["hour"], by_day="hour")
    table.replace(
        make_df(
            spark,
            schema,
            [(old_timestamp, 0), *((feb(day), 0) for day in range(1, 10))],
        )
    )
    table.upsert(make_df(spark, schema, [(feb(8), 1), (feb(9), 1)]))

    pruned_df = table.read_days_of(
        make_df(spark, schema, [(old_timestamp, 2), (feb(9, 23), 2)])
    )
    filters = re.findall(r"PartitionFilters: (.*)", get_physical_plan(pruned_df))
    assert collect_rows(pruned_df) == [(old_timestamp, 0), (feb(9), 1)]
    assert len(filters) == 2 and all(
        re.search(r"IN \((10988,20493|20493,10988)\)", expr) for expr in filters
    )
    assert {Path(file).parent.name for file in pruned_df.inputFiles()} == {
        "table_day=10988",
        "table_day=20493",
    }


def test_read_days_of_handles_days_in_later_parts_and_missing_days(spark, tmp_path):
    schema = build_schema(hour=TIME, number=LONG)
    pre_epoch = feb(1).replace(year=1960)
    table = ParquetTable(spark, str(tmp_path), schema, ["hour"], by_day="hour")
    for number, hour in enumerate([feb(1), pre_epoch, feb(2), pre_epoch]):
        table.upsert(make_df(spark, schema, [(hour, number)]))
    assert collect_rows(
        table.read_days_of(make_df(spark, schema, [(pre_epoch, 0), (None, 0)]))
    ) == [(pre_epoch, 3)]
    assert collect_rows(table.read_days_of(make_df(spark, schema, [(feb(3), 0)]))) == []


def test_large_partitioned_write_distributes_duplicate_rows_across_tasks(
    spark, tmp_path, two_files_per_task
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    schema = build_schema(hour=TIME, number=LONG)
    table = ParquetTable(spark, str(tmp_path), schema, by_day="hour")
    scratch_before = set(checkpoint_dir.glob("*"))
    hour = when(col("id") >= 10, at(feb(2))).when(col("id") >= 3, at(feb(1)))
    skewed_df = spark.range(200_000, numPartitions=1).select(
        hour.alias("hour"), lit(7).cast("long").alias("number")
    )

    assert table.append(skewed_df) == 200_000
    assert max_rows_per_task(table.read()) <= 64_000
    assert collect_rows(table.read().groupBy(*schema.names).count()) == [
        (None, 7, 3),
        (feb(1), 7, 7),
        (feb(2), 7, 199_990),
    ]
    assert set(checkpoint_dir.glob("*")) == scratch_before


def test_staged_rows_are_scanned_once_and_distributed_across_tasks(
    spark, tmp_path, no_broadcasts, two_files_per_task
):
    table = ParquetTable(spark, str(tmp_path), build_schema(hour=TIME), by_day="hour")
    hour = when(col("id") >= 10, at(feb(2))).when(col("id") >= 3, at(feb(1)))
    staged = table.stage(
        spark.range(200_000, numPartitions=1).select(hour.alias("hour"))
    )
    with counted_work(spark) as metrics:
        assert table.append(staged) == 200_000
        pruned_df = table.read_days_of(staged)
    assert (metrics["stages"], metrics["read"], pruned_df.count()) == (
        1,
        200_000,
        199_997,
    )
    assert max_rows_per_task(table.read()) <= 64_000


def test_on_stored_days_filters_staged_rows_to_existing_partitions(spark, tmp_path):
    schema = build_schema(hour=TIME)
    pre_epoch = feb(1).replace(year=1960)
    table = ParquetTable(spark, str(tmp_path), schema, by_day="hour")
    staged = table.stage(
        make_df(
            spark,
            schema,
            [(pre_epoch,), (feb(2, 23),), (feb(2, 23),), (feb(3),), (None,)],
        )
    )
    assert collect_rows(table.on_stored_days(staged)) == []
    for hour in (feb(1), pre_epoch, None, feb(2)):
        table.append(make_df(spark, schema, [(hour,)]))
    assert collect_rows(table.on_stored_days(staged)) == [
        (pre_epoch,),
        (feb(2, 23),),
        (feb(2, 23),),
    ]
    assert (
        collect_rows(table.on_stored_days(table.stage(make_df(spark, schema, []))))
        == []
    )


def test_opening_missing_table_or_upserting_without_key_raises(spark, tmp_path, pairs):
    with pytest.raises(FileNotFoundError):
        ParquetTable.open(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no key"):
        ParquetTable(spark, str(tmp_path), PAIR_SCHEMA).upsert(pairs())
