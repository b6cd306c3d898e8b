"""Readers for a data directory with one Parquet file or directory per input table, named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormcell.scaling.sizes import estimate_size_bytes
from stormcell.schemas import DATASET_SCHEMAS, MESSAGE_KEY
from stormcell.sources.raw_files import FileTable

# Decoding 512 KB of stored messages justifies a separate task, but Spark's minimum split size is 4 MB.
_DECODING_TASK_BYTES = 512 << 10
_FEW_SPLITS_BYTES = 16 << 20


@dataclass(frozen=True)
class Datasets:
    """Reader for the tables in a data directory, using their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(DATASET_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table in place as a stream. Existing data arrives in one micro-batch, like a broker's backlog."""
        # The streaming file source rejects a single file path, but accepts a glob that matches one file.
        return self.spark.readStream.schema(DATASET_SCHEMAS[table]).parquet(
            f"{self.folder}/{{{table}.parquet}}"
        )

    @property
    def events(self) -> DataFrame:
        """The event table: one row per stored alarm."""
        return self.read("alarm_history")

    @property
    def messages(self) -> DataFrame:
        """Messages from the alarm topic."""
        return self._spread_if_few(self.read("alarm_messages"))

    @property
    def message_stream(self) -> DataFrame:
        """Messages from the alarm topic, as a streaming DataFrame."""
        return self._spread_if_few(self.stream("alarm_messages"))

    @property
    def outages(self) -> DataFrame:
        """Outage records pending publication."""
        return self.read("outage_records")

    @property
    def register(self) -> DataFrame:
        """The station register: one row per station, frequency and sector."""
        return self.read("station_register")

    @property
    def register_files(self) -> FileTable:
        """A batch of raw station register files."""
        return FileTable(self.read("register_files"))

    @property
    def gauges(self) -> DataFrame:
        """The rain gauges."""
        return self.read("rain_gauges")

    @property
    def readings(self) -> DataFrame:
        """Hourly gauge readings, as unparsed strings."""
        return self.read("rain_readings")

    @property
    def rain_files(self) -> FileTable:
        """A batch of raw rain gauge files."""
        return FileTable(self.read("rain_files"))

    def _spread_if_few(self, messages: DataFrame) -> DataFrame:
        """Repartition a small topic across cores. Larger topics have enough input splits and aren't shuffled."""
        stored_bytes = estimate_size_bytes(self.read("alarm_messages"))
        num_partitions = min(
            stored_bytes // _DECODING_TASK_BYTES,
            self.spark.sparkContext.defaultParallelism,
        )
        if num_partitions > 1 and stored_bytes < _FEW_SPLITS_BYTES:
            return messages.repartition(num_partitions, *MESSAGE_KEY)
        return messages
