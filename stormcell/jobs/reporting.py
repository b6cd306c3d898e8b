"""Helpers for reporting job results to the user."""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

_PRINT_LOCK = threading.Lock()


def report(message: str) -> None:
    """Print a job result to stdout, regardless of the logging configuration."""
    with _PRINT_LOCK:
        print(message, flush=True)


def preview(title: str, df: DataFrame, num_rows: int) -> None:
    """Print a title followed by the first rows of a DataFrame."""
    with _PRINT_LOCK:
        print(title)
        df.show(num_rows, truncate=False)


def with_merge_outcome(
    after: DataFrame, before: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``outcome`` (inserted, updated or unchanged) by comparing ``value_col`` before and after a merge."""
    previous = col("_earlier")
    outcome = (
        when(previous.isNull(), "inserted")
        .when(previous != col(value_col), "updated")
        .otherwise("unchanged")
    )
    joined = after.join(
        before.select(*key_cols, col(value_col).alias("_earlier")),
        list(key_cols),
        "left",
    )
    return joined.select(*after.columns, outcome.alias("outcome"))
