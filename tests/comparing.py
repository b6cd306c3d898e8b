"""Test helpers for inspecting query plans and comparing results against reference SQL in DuckDB."""

import io
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, regexp_extract


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_rows_per_task(df: DataFrame) -> int:
    """Return the maximum row count written by a single task, using the task ID in the scanned file names."""
    task_id = regexp_extract(input_file_name(), r"/part-(\d+)-", 1)
    return (
        df.select(task_id.alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield metrics populated on exit: ``stages`` run, rows ``read`` and ``shuffled``, and execution ``memory``."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        if stage.numCompleteTasks():
            metrics.update(
                stages=1,
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
            )
            metrics.update(memory=stage.peakExecutionMemory())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
