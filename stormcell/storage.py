"""File operations on any Hadoop-compatible file system, and scratch space shared by the cluster."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from stormcell.session import is_local_mode, session_settings

# By default, Spark assigns a task at most 32 files, however small they are: maxPartitionBytes / openCostInBytes.
_SLICE_ROWS = 32_000
# Spark sorts the rows of a partitioned write unless the concurrent writer limit exceeds the number of partitions.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
# Each open file buffers a row group. Halving the default row group size lets two writers use the memory of one.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 64 << 20}

_scoped_entries: ContextVar[list["OwnEntry"] | None] = ContextVar(
    "scoped_entries", default=None
)


class Folder:
    """A folder on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._as_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``file``, ``hdfs`` or ``s3a``."""
        return self._files.getUri().getScheme()

    @property
    def renames_atomically(self) -> bool:
        """Whether folder renames are known to be atomic. They are not on object stores."""
        return self.scheme in ("file", "hdfs")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder doesn't exist."""
        path = self._as_path(self.path)
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(path, self._as_filter(pattern))
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._as_path(self / name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._as_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small new file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._as_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._as_path(self / new_name)
        if self._files.exists(target):
            raise FileExistsError(self / new_name)
        if not self._files.rename(self._as_path(self / name), target):
            raise OSError(f"could not rename {self / name} to {new_name}")

    def new_entry(self, name: str) -> "OwnEntry":
        """Return a handle to a path that doesn't exist yet. Entries can only be deleted through such a handle."""
        path = self._as_path(self / name)
        if self._files.exists(path):
            raise FileExistsError(self / name)
        return OwnEntry(self._files, path)


class OwnEntry:
    """A handle to a file or folder owned by this run, at a path that didn't previously exist."""

    def __init__(self, file_system, path):
        self._files = file_system
        self._path = path

    def remove(self) -> None:
        """Delete the entry recursively."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create the entry as a folder that is deleted when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``. It lasts until its scope or the application ends."""
    root = get_shared_root(spark)
    name = f"stormcell-{purpose}-{uuid.uuid4().hex}"
    entry = root.new_entry(name)
    entry.make_temporary_folder()
    if (scope := _scoped_entries.get()) is not None:
        scope.append(entry)
    return root / name


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. DataFrames that read them must not outlive it."""
    entries: list[OwnEntry] = []
    token = _scoped_entries.set(entries)
    try:
        yield
    finally:
        _scoped_entries.reset(token)
        for entry in entries:
            entry.remove()


@contextmanager
def cached(df: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lineage is preserved, so lost partitions are recomputed.

    If the first action in the context scans the whole DataFrame exactly once, pass ``eager=False`` to save a job.
    """
    df.persist()
    try:
        if eager:
            df.count()
        yield df
    finally:
        df.unpersist()


def materialize(df: DataFrame, **options: int | str) -> DataFrame:
    """Write a DataFrame to scratch space with the given writer options and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    return _write_and_read(
        df, create_scratch_folder(df.sparkSession, "rows"), **options
    )


def materialize_in_slices(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that each task reads at most about a million rows, regardless of its total size.

    Spark sizes scan tasks by compressed bytes. Narrow rows compress to a few bytes each, so without this limit a task
    that sorts or shuffles them would hold gigabytes.
    """
    return materialize(df, maxRecordsPerFile=_SLICE_ROWS)


def materialize_split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Materialize matching and non-matching rows in one pass, partitioned so that each set can be read separately."""
    flagged_df = df.withColumn("_meets", coalesce(condition, lit(False)))
    with session_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        materialized_df = materialize(
            flagged_df, partitionBy="_meets", **_SMALL_ROW_GROUP_OPTIONS
        )
    return materialized_df.where(col("_meets")).drop("_meets"), materialized_df.where(
        ~col("_meets")
    ).drop("_meets")


def materialize_result(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute_fn`` and delete any intermediate scratch folders it created."""
    path = create_scratch_folder(spark, "rows")
    with scratch_scope():
        return _write_and_read(compute_fn(), path)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, count(lit(1)).alias("rows"))),
        observation.get["rows"],
    )


def get_shared_root(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names, or else Hadoop's working folder on its default file system."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return Folder(spark, checkpoint_dir)
    fallback = Folder(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))
    if fallback.scheme == "file" and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return fallback


def _write_and_read(df: DataFrame, path: str, **options: int | str) -> DataFrame:
    df.write.save(path, format="parquet", mode="append", compression="zstd", **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)
