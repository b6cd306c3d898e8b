"""Helpers for passing input rows through an operator without column name collisions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    struct,
)

from stormcell.storage import materialize


def nest_columns(
    df: DataFrame, keep: Sequence[str] = ("*",), **working_cols: Column | str
) -> DataFrame:
    """Nest the ``keep`` columns in a ``row`` struct to avoid name collisions, and add the working columns."""
    columns = [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in working_cols.items()
    ]
    return df.select(struct(*keep).alias("row"), *columns)


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the fields of ``row`` and the result columns. A result column replaces a field of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(*(columns | {name: col(name) for name in result_cols}).values())


def materialize_with_row_id(df: DataFrame) -> DataFrame:
    """Materialize rows to scratch storage with a stable ID, ``serial``, that is unique even for duplicate rows."""
    return materialize(df.withColumn("serial", monotonically_increasing_id()))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as a single JSON string, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
