"""Count rows during a write to avoid recomputing the DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import count, lit


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Call ``write_fn`` with the DataFrame's writer and return the number of rows written."""
    observation = Observation()
    write_fn(df.observe(observation, count(lit(1)).alias("rows")).write)
    return observation.get["rows"]
