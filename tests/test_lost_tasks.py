"""Tests for write tasks that fail partway through and are retried, as happens on executor loss."""

from pyspark import TaskContext
from pyspark.sql import Column
from pyspark.sql.functions import col, udf

from stormcell.schemas import TEXT, build_schema
from stormcell.sources.parquet_table import ParquetTable
from tests.building import collect_rows

NAMES = sorted((str(i),) for i in range(5000))


def inject_task_failures(column: Column) -> Column:
    """Return the column's values unchanged, but fail a task's first attempt on any value ending in 999."""

    def fail_on_first_attempt(value: str) -> str:
        if value.endswith("999") and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")
        return value

    return udf(fail_on_first_attempt, TEXT, useArrow=False)(column)


def create_names_df(spark):
    return spark.range(len(NAMES), numPartitions=5).select(
        col("id").cast("string").alias("name")
    )


def test_append_writes_each_row_exactly_once_despite_task_retries(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), build_schema(name=TEXT))
    assert table.append(
        create_names_df(spark).withColumn("name", inject_task_failures(col("name")))
    ) == len(NAMES)
    assert collect_rows(table.read()) == NAMES
