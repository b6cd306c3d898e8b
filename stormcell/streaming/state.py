"""Stateful streaming helpers that pre-aggregate skewed keys before the shuffle."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from stormcell.scaling.joins import lookup_join
from stormcell.sources.parquet_table import ParquetTable
from stormcell.sources.tables import Table
from stormcell.storage import Folder
from stormcell.streaming.runner import Schedule, get_stream_id

BATCH_TIMESTAMP_COLUMN = "batch_stamp"


def with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add the batch timestamp to each row. In a stream, ``current_timestamp`` is the time the batch was planned."""
    return stream.withColumn(BATCH_TIMESTAMP_COLUMN, current_timestamp())


def is_first_seen_in_batch() -> Column:
    """Return an aggregate expression that, in update mode, is true if the group first appears in this batch."""
    return F.min(BATCH_TIMESTAMP_COLUMN) == F.max(BATCH_TIMESTAMP_COLUMN)


def is_seen_in_batch() -> Column:
    """Return an aggregate expression that is true if the group has a row in the current batch."""
    return F.max(BATCH_TIMESTAMP_COLUMN) >= current_timestamp()


def aggregate_new_keys(
    stream: DataFrame, key: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit each key once, aggregated over its rows in the first batch that contains it. Requires update mode.

    Unlike ``dropDuplicates``, this can choose among a batch's duplicates and pre-aggregates them before the shuffle.
    """
    aggregated_df = (
        with_batch_timestamp(stream)
        .groupBy(*key)
        .agg(is_first_seen_in_batch().alias("_new"), *agg_exprs)
    )
    return aggregated_df.where("_new").drop("_new")


class SeededKeys:
    """Deduplicates streaming inserts by key without scanning the target table in every batch.

    Pass ``stream()`` to ``aggregate_new_keys`` along with the input rows to seed the state with keys stored by other
    writers. These keys are snapshotted under the checkpoint when the query first starts, and again only if another
    writer has since modified the table. Database tables need no seeding: their primary key enforces uniqueness.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        key: Column,
        schedule: Schedule,
        name: str,
    ):
        self._spark, self._table = spark, table
        self._seeds = Folder(spark, f"{schedule.checkpoint}/stored_keys/{name}")
        self._may_replay_unseeded = False
        if isinstance(table, ParquetTable) and (last_change := table.last_change()):
            (version, batch_label), stream_id = last_change, get_stream_id(
                spark, schedule
            )
            if not (stream_id and batch_label and batch_label.startswith(stream_id)):
                self._seed(table.read().select(key.alias("key")), f"seed-{version}")
                self._may_replay_unseeded = stream_id is not None

    def stream(self) -> DataFrame:
        """Return a stream of the ``key`` values stored by other writers."""
        return self._spark.readStream.schema("key string").parquet(
            self._seeds / "seed-*"
        )

    def insert(self, df: DataFrame, batch_label: str) -> int:
        """Insert rows whose keys are new to the state, checking the table if the batch may predate the seed."""
        needs_key_check = self._may_replay_unseeded or not isinstance(
            self._table, ParquetTable
        )
        self._may_replay_unseeded = False
        return (
            self._table.insert_new(df, batch_label)
            if needs_key_check
            else self._table.append(df, batch_label)
        )

    def _seed(self, keys: DataFrame, name: str) -> None:
        if not self._seeds.has(name):
            staging_dir = f"draft-{uuid.uuid4().hex}"
            keys.write.parquet(self._seeds / staging_dir)
            self._seeds.rename(staging_dir, name)


def combine_with_stored(
    table: ParquetTable, increments: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return ``increments`` merged by key with the matching rows of a day-partitioned table, using ``agg_exprs``."""
    existing_df = lookup_join(
        table.read_days_of(increments),
        increments.select(*table.key),
        table.key,
        "left_semi",
    )
    return existing_df.unionByName(increments).groupBy(*table.key).agg(*agg_exprs)
