"""Equi-joins for large inputs whose join keys may be null or heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType, StringType, TimestampNTZType

from stormcell.functions.columns import all_of
from stormcell.scaling import sizes
from stormcell.session import get_shuffle_partitions, get_task_count
from stormcell.storage import materialize

_BUCKETS_PER_TASK = 16
_SALTS_PER_TASK = 4
# Salts must be deterministic across task retries, which rules out random numbers and floating-point sums.
_STABLE_TYPES = (IntegralType, StringType, TimestampNTZType)


class LookupTable:
    """A lookup table with few rows per key, for joining to DataFrames whose keys may be skewed.

    Unless the table is tiny, it is materialized once to scratch space and its size is measured during the write.
    It is broadcast if it fits the broadcast limit; otherwise each join is a shuffle join with hot keys salted.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self.table = table
        self.fits_broadcast = sizes.is_tiny(table)
        if not self.fits_broadcast:
            observation = Observation()
            self.table = materialize(
                table.observe(
                    observation, sizes.uncompressed_bytes(table.schema).alias("bytes")
                )
            )
            self.fits_broadcast = observation.get["bytes"] <= sizes.get_broadcast_limit(
                table.sparkSession
            )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table with null-safe equality. Supports inner, left, left semi and left anti joins."""
        if self.fits_broadcast:
            return null_safe_join(df, broadcast(self.table), self._keys, how)
        return _salted_join(
            df, _prefilter_by_keys(self.table, df, self._keys), self._keys, how
        )


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use ``LookupTable``."""
    return LookupTable(table, keys).join(df, how)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks, by key or round-robin, before a step that multiplies the row count.

    Adaptive query execution sizes tasks by their input, so it would coalesce a small input regardless of fan-out.
    """
    return df.repartition(get_task_count(df.sparkSession), *keys)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match, keeping the key columns from the left side."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def exclude_stored_keys(
    df: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``stored``. The key must be unique and non-null on both sides."""
    existing_keys = _prefilter_by_keys(stored.select(*key), df, key)
    return df.join(existing_keys, list(key), "left_anti").select(*df.columns)


def _prefilter_by_keys(
    table: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` with a broadcast semi-join when ``df`` is small enough, to avoid shuffling the full table."""
    if sizes.is_much_smaller(df.select(*keys), table):
        key_lookup = LookupTable(df.select(*keys).distinct(), keys)
        if key_lookup.fits_broadcast:
            return key_lookup.join(table, "left_semi")
    return table


def _salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with skewed key buckets salted in proportion to their size, replicating only their lookup rows.

    The merge hint prevents Spark from broadcasting the table based on its compressed size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_buckets = num_partitions * _BUCKETS_PER_TASK
    counts = sizes.count_rows_by_bucket(df, keys, num_buckets)
    rows_per_partition = sum(counts.values()) // num_partitions + 1
    hot_bucket_salts = {
        bucket: _SALTS_PER_TASK * count // rows_per_partition
        for bucket, count in counts.items()
        if count > rows_per_partition
    }
    if not hot_bucket_salts:
        return null_safe_join(df, table.hint("merge"), keys, how)

    salts_by_bucket = map_from_arrays(
        lit(list(hot_bucket_salts)), lit(list(hot_bucket_salts.values()))
    )
    num_salts = coalesce(
        salts_by_bucket[sizes.hash_bucket(keys, num_buckets).cast("int")], lit(1)
    )
    stable_columns = [
        field.name for field in df.schema if isinstance(field.dataType, _STABLE_TYPES)
    ]
    salted = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *stable_columns), num_salts)
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
