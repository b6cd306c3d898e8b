"""Size and skew checks used to choose an execution strategy. They affect performance only, never results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from stormcell.functions.columns import total
from stormcell.session import get_shuffle_partitions

_WORD_BYTES = 8
# Spark's broadcast threshold is meant for compressed sizes, so scale it by this factor for uncompressed rows.
_UNCOMPRESSED_SIZE_FACTOR = 8
# Repetitive Parquet data can decompress to many times its size on disk.
_MAX_COMPRESSION_RATIO = 64
_BUCKETS_PER_TASK = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in uncompressed bytes: 80 MB by default, negative if broadcasting is disabled."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold() * _UNCOMPRESSED_SIZE_FACTOR


def is_tiny(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is small enough to broadcast it without measuring it."""
    return estimate_size_bytes(df) * _MAX_COMPRESSION_RATIO <= get_broadcast_limit(
        df.sparkSession
    )


def is_much_smaller(df: DataFrame, other: DataFrame) -> bool:
    """Return whether an extra scan of ``df`` is cheap compared with a scan of ``other``."""
    return estimate_size_bytes(df) * 10 < estimate_size_bytes(other)


def is_small_scan(df: DataFrame) -> bool:
    """Return whether a scan is too small to give every core a full input split, making it cheap to shuffle."""
    spark = df.sparkSession
    threshold_bytes = (
        spark.sparkContext.defaultParallelism
        * _get_sql_conf(spark).filesMaxPartitionBytes()
    )
    return estimate_size_bytes(df) < threshold_bytes


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size shown by ``explain("cost")``, which Spark derives from files and caches without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def uncompressed_bytes(schema: StructType) -> Column:
    """Return an aggregate expression for the in-memory size of rows with this schema."""
    return total(sum(_value_bytes(col(field.name), field.dataType) for field in schema))


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Hash the key columns into one of ``num_buckets`` buckets."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def count_rows_by_bucket(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> dict[int, int]:
    """Count the rows in each non-empty hash bucket, collecting at most ``num_buckets`` counts for any input.

    A bucket's count is an upper bound for each of its keys, so hot keys can only be in large buckets.
    """
    return dict(df.groupBy(hash_bucket(keys, num_buckets)).count().collect())


def is_crowded(df: DataFrame, keys: Sequence[str]) -> Column:
    """Flag potentially skewed keys, which may have more rows than the average task. Scans only the key columns."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_buckets = num_partitions * _BUCKETS_PER_TASK
    counts = count_rows_by_bucket(df, keys, num_buckets)
    skew_threshold = sum(counts.values()) // num_partitions + 1
    return hash_bucket(keys, num_buckets).isin(
        [bucket for bucket, count in counts.items() if count > skew_threshold]
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    word_size = lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return word_size + sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _value_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, word_size)
    if isinstance(data_type, StringType | BinaryType):
        return word_size + coalesce(octet_length(value), lit(0))
    return word_size


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
