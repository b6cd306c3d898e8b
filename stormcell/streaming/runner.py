"""Start streaming queries, write their micro-batches to tables and await termination."""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stormcell.jobs.reporting import report
from stormcell.session import get_task_count, with_cloned_session
from stormcell.sources.tables import Table
from stormcell.storage import Folder, scratch_scope

BatchWriter = Callable[[DataFrame, str], int]

_POLL_SECONDS = 0.05
_STREAMING = "org.apache.spark.sql.execution.streaming"
_STATE_TUNING = {
    # Keep state off-heap and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Also merge session windows before the shuffle, so that a skewed station key doesn't overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# A plain rename is atomic on local disk, where the default manager would spawn subprocesses for every file.
_LOCAL_DISK_TUNING = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    With ``every`` (e.g. ``10 seconds``) the query runs indefinitely; otherwise it processes available data and stops.
    ``closing_batches`` enables no-data micro-batches, which apply an advanced watermark without waiting for input.
    """

    checkpoint: str
    every: str | None = None
    closing_batches: bool = True

    def for_output(self, name: str) -> "Schedule":
        """Return a copy of this schedule with a separate checkpoint for the named output."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def start(
    stream: DataFrame,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    schedule: Schedule,
) -> StreamingQuery:
    """Start a streaming query on ``schedule``, in a cloned session to isolate its settings from other queries."""
    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    writer = with_cloned_session(
        stream, _get_stream_settings(stream.sparkSession, schedule)
    ).writeStream
    return (
        configure_sink(writer)
        .trigger(**trigger)
        .start(checkpointLocation=schedule.checkpoint)
    )


def get_stream_id(spark: SparkSession, schedule: Schedule) -> str | None:
    """Return the query ID that prefixes batch labels, or None if no query has run on this checkpoint."""
    checkpoint = Folder(spark, schedule.checkpoint)
    return (
        json.loads(checkpoint.read_text("metadata"))["id"]
        if checkpoint.has("metadata")
        else None
    )


def start_foreach_batch(
    stream: DataFrame,
    output_mode: str,
    table: Table,
    batch_writer: BatchWriter,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that passes each batch and its label to ``batch_writer``, which must commit to ``table`` last.

    The label is an idempotency key: it is stable when a batch is replayed after a crash and differs per checkpoint.
    """
    spark = stream.sparkSession
    if not table.exists():
        table.create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        )
        if table.holds(batch_label):
            # Consume the batch anyway: streaming state is only committed when its rows are read.
            batch_df.write.format("noop").mode("append").save()
            report(f"{schedule.checkpoint}: batch {batch_id} was written before")
            return
        with scratch_scope():
            rows_written = batch_writer(batch_df, batch_label)
        report(f"{schedule.checkpoint}: batch {batch_id} wrote {rows_written} rows")

    return start(
        stream,
        lambda writer: writer.outputMode(output_mode).foreachBatch(write_batch),
        schedule,
    )


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the started queries and stop them all on exit, or if any of them fails to start."""
    started_queries: list[StreamingQuery] = []
    try:
        for query in queries:
            started_queries.append(query)
        yield started_queries
    finally:
        for query in started_queries:
            query.stop()


def await_all(
    queries: Iterable[StreamingQuery],
    until: Callable[[StreamingQuery], bool] | None = None,
) -> None:
    """Wait until every query terminates or satisfies ``until``. If one fails, stop the others and raise its error."""
    with running(queries) as pending_queries:
        while pending_queries:
            pending_queries = [
                query
                for query in pending_queries
                if not query.awaitTermination(_POLL_SECONDS)
                and not (until and until(query))
            ]


def _get_stream_settings(spark: SparkSession, schedule: Schedule) -> dict[str, str]:
    """Return the settings required for correctness, plus tuning defaults not already set on the session."""
    tuning = _STATE_TUNING | (
        _LOCAL_DISK_TUNING
        if Folder(spark, schedule.checkpoint).scheme == "file"
        else {}
    )
    settings = {
        name: value
        for name, value in tuning.items()
        if spark.conf.get(name, None) is None
    }
    # Each query has one stateful operator. Declaring that makes Spark filter late rows by the current batch's
    # watermark; otherwise it uses the previous batch's, and which rows are dropped depends on idle triggers.
    settings["spark.sql.streaming.statefulOperator.allowMultiple"] = "false"
    settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
        schedule.closing_batches
    ).lower()
    settings["spark.sql.shuffle.partitions"] = str(get_task_count(spark))
    return settings
