"""A versioned Parquet sink that supports concurrent reads and idempotent retries after a crash.

Spark's save modes don't provide these guarantees: an overwrite exposes an empty folder to readers, and an append
duplicates a replayed batch. Instead, each write goes to a new sub-folder, and a small JSON manifest, written last,
lists the active folders. Readers use the latest manifest. A table supports only one writer at a time.
"""

import json
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_date
from pyspark.sql.types import StructType

from stormcell.scaling.joins import lookup_join, exclude_stored_keys
from stormcell.scaling.sizes import is_tiny
from stormcell.schemas import INT, LONG, extend_schema
from stormcell.sources.writes import write_and_count
from stormcell.storage import (
    Folder,
    OwnEntry,
    materialize_and_count,
    materialize_in_slices,
    scratch_scope,
)

CommitMetadata = Mapping[str, str]

_VERSION_COLUMN = "table_version"
_DAY_COLUMN = "table_day"


class StagedRows(NamedTuple):
    """Rows materialized in scratch space for a day-partitioned write, and the day partitions they cover."""

    rows: DataFrame
    days: list[int]


class _Part(NamedTuple):
    """One version folder, its row count, and whether its rows supersede earlier rows with the same key."""

    version: int
    rows: int
    overrides: bool


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    parts: tuple[_Part, ...] = ()
    batch: str | None = None
    notes: CommitMetadata = field(default_factory=dict)


class ParquetTable:
    """A manifest-based Parquet table stored in a folder.

    Write methods return the number of rows written. Streams pass a ``batch`` label; a write with the same label
    as the last commit is a replay and is skipped. Small parts are compacted once there are more than ``max_parts``.
    The last ``keep_versions`` replaced or compacted versions are retained for in-flight readers. Older ones are
    deleted if this instance wrote them; ``unused_folders`` lists those left by earlier runs.

    If ``by_day`` is set, files are partitioned by the date of that timestamp column. All versions of a key must
    then belong to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        *,
        by_day: str | None = None,
        max_parts: int = 32,
        keep_versions: int = 6,
    ):
        self.schema = schema
        self.key = tuple(key)
        self.by_day = by_day
        self._spark = spark
        self._data = Folder(spark, path)
        self._manifests = _manifest_folder(spark, path)
        self._max_parts = max_parts
        self._keep_versions = keep_versions
        self._own_parts: dict[int, OwnEntry] = {}
        self._own_manifests: deque[OwnEntry] = deque()
        self._retired: deque[list[OwnEntry]] = deque()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ParquetTable":
        """Open an existing table using the schema and key recorded in its manifest."""
        manifest_data = _read_latest_manifest(_manifest_folder(spark, path))
        if manifest_data is None:
            raise FileNotFoundError(f"{path} holds no table")
        return cls(
            spark,
            path,
            StructType.fromJson(manifest_data["schema"]),
            manifest_data["key"],
            by_day=manifest_data.get("by_day"),
        )

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._manifest().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._scan(self._manifest().parts)

    def stage(self, df: DataFrame) -> StagedRows:
        """Materialize rows that are needed before a day-partitioned append, so both uses share one scratch copy."""
        observation = Observation()
        staged_df = materialize_in_slices(
            df.observe(observation, collect_set(self._day()).alias("days"))
        )
        return StagedRows(staged_df, list(observation.get["days"]))

    def read_days_of(self, data: DataFrame | StagedRows) -> DataFrame:
        """Read the day partitions matching the ``by_day`` values in ``data``, without listing any other files."""
        if isinstance(data, StagedRows):
            days = data.days
        else:
            days = [
                day for (day,) in data.select(self._day()).dropna().distinct().collect()
            ]
        return self._scan(self._manifest().parts if days else (), days)

    def on_stored_days(self, staged: StagedRows) -> DataFrame:
        """Return the staged rows whose day partition already exists in the table."""
        partition_paths = [
            path
            for part in self._manifest().parts
            for path in self._folders(part, staged.days)
        ]
        return staged.rows.where(
            self._day().isin({int(path.rpartition("=")[2]) for path in partition_paths})
        )

    def last_change(self) -> tuple[int, str | None] | None:
        """Return the sequence number and batch label of the last commit, or None if the table is empty."""
        manifest = self._manifest()
        return (manifest.number, manifest.batch) if manifest.parts else None

    def holds(self, batch: str | None) -> bool:
        """Return whether the last commit was made for this batch."""
        return batch is not None and self._manifest().batch == batch

    def notes(self) -> CommitMetadata:
        """Return the metadata most recently committed with an append."""
        return self._manifest().notes

    def unused_folders(self) -> list[str]:
        """List the folders left by superseded versions and failed writes, excluding any write in progress."""
        active_versions = {part.version for part in self._manifest().parts}
        older_versions = [
            version
            for version in self._versions()
            if version < max(active_versions, default=0)
        ]
        return [
            self._data / _version_folder_name(version)
            for version in older_versions
            if version not in active_versions
        ]

    def create(self) -> None:
        """Create an empty table, or truncate the existing one."""
        self._commit(_Manifest(self._manifest().number))

    def replace(self, df: DataFrame, batch: str | None = None) -> int:
        """Atomically overwrite the table with ``df``."""
        return self._add(df, batch, keep_stored=False)

    def append(
        self,
        data: DataFrame | StagedRows,
        batch: str | None = None,
        notes: Callable[[], CommitMetadata] | None = None,
    ) -> int:
        """Append rows. ``notes`` is called after the write, and the metadata it returns goes into the same commit."""
        return self._add(data, batch, notes=notes)

    def insert_new(self, df: DataFrame, batch: str | None = None) -> int:
        """Insert the rows, one per key, whose key is not already in the table."""
        self._require_key()
        return self._add(exclude_stored_keys(df, self.read(), self.key), batch)

    def upsert(self, df: DataFrame, batch: str | None = None) -> int:
        """Upsert rows, superseding all stored rows with the same keys. Only ``df`` is written (merge-on-read)."""
        self._require_key()
        return self._add(df, batch, overrides=True)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> int:
        """Rewrite the table, deleting the keys in ``keys_df`` and upserting ``df``. Return the row count of ``df``."""
        self._require_key()
        if not self._manifest().parts:
            return self.replace(df)
        with scratch_scope():
            new_df, row_count = materialize_and_count(df.select(*self.schema.names))
            replaced_keys_df = (
                keys_df.select(*self.key).union(new_df.select(*self.key)).distinct()
            )
            self.replace(
                lookup_join(
                    self.read(), replaced_keys_df, self.key, "left_anti"
                ).unionByName(new_df)
            )
        return row_count

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(f"the table in {self._data.path} has no key")

    def _add(
        self,
        data: DataFrame | StagedRows,
        batch: str | None,
        *,
        keep_stored: bool = True,
        overrides: bool = False,
        notes: Callable[[], CommitMetadata] | None = None,
    ) -> int:
        old_manifest = self._manifest()
        if batch is not None and old_manifest.batch == batch:
            return 0
        part = self._write_part(data, overrides)
        parts = old_manifest.parts if keep_stored else ()
        if part.rows:
            parts = self._with_few_parts((*parts, part))
        else:
            self._own_parts.pop(part.version).remove()
        new_manifest = replace(
            old_manifest, parts=parts, notes=notes() if notes else old_manifest.notes
        )
        if new_manifest != old_manifest or not old_manifest.number:
            self._commit(replace(new_manifest, batch=batch))
        return part.rows

    def _versions(self) -> list[int]:
        return sorted(
            int(name.split("=")[1])
            for name in self._data.names()
            if name.startswith(f"{_VERSION_COLUMN}=")
        )

    def _write_part(self, data: DataFrame | StagedRows, overrides: bool) -> _Part:
        version = max(self._versions(), default=0) + 1
        name = _version_folder_name(version)
        self._own_parts[version] = self._data.new_entry(name)
        partition_cols = {_DAY_COLUMN: self._day()} if self.by_day else {}
        is_staged = isinstance(data, StagedRows)
        output_df = (
            (data.rows if is_staged else data)
            .select(*self.schema.names)
            .withColumns(partition_cols)
        )
        with scratch_scope():
            if partition_cols and not is_staged and not is_tiny(output_df):
                # Limit task size, since a partitioned write sorts all of a task's rows by day before writing any.
                output_df = materialize_in_slices(output_df)
            row_count = write_and_count(
                output_df,
                lambda writer: writer.partitionBy(*partition_cols).parquet(
                    self._data / name
                ),
            )
        return _Part(version, row_count, overrides)

    def _with_few_parts(self, parts: tuple[_Part, ...]) -> tuple[_Part, ...]:
        """Compact the recent small parts when ``max_parts`` is exceeded, leaving older large parts unchanged."""
        if len(parts) <= self._max_parts:
            return parts
        split_index = 0
        while split_index < len(parts) - 2 and parts[split_index].rows > sum(
            part.rows for part in parts[split_index + 1 :]
        ):
            split_index += 1
        to_compact = parts[split_index:]
        return (
            *parts[:split_index],
            self._write_part(
                self._scan(to_compact), any(part.overrides for part in to_compact)
            ),
        )

    def _day(self) -> Column:
        return unix_date(col(self.by_day).cast("date"))

    def _scan(
        self, parts: Sequence[_Part], days: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given parts without their superseded rows, optionally pruned to the given day partitions."""
        schema = extend_schema(
            self.schema,
            **{_VERSION_COLUMN: LONG},
            **{_DAY_COLUMN: INT} if self.by_day else {},
        )
        paths_by_part = {part: self._folders(part, days) for part in parts}
        if not (parts := [part for part in parts if paths_by_part[part]]):
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
            return self._spark.range(1).select(*null_cols).limit(0)

        def read_parts(selected_parts: Sequence[_Part]) -> DataFrame:
            reader = self._spark.read.schema(schema).option("basePath", self._data.path)
            df = reader.parquet(
                *(path for part in selected_parts for path in paths_by_part[part])
            )
            return df if days is None else df.where(col(_DAY_COLUMN).isin(*days))

        if not (upsert_parts := [part for part in parts[1:] if part.overrides]):
            return read_parts(parts).select(*self.schema.names)
        latest_versions_df = (
            read_parts(upsert_parts)
            .groupBy(*self.key)
            .agg(F.max(_VERSION_COLUMN).alias("_newest"))
        )
        is_current = col("_newest").isNull() | (col(_VERSION_COLUMN) >= col("_newest"))
        return (
            lookup_join(read_parts(parts), latest_versions_df, self.key, "left")
            .where(is_current)
            .select(*self.schema.names)
        )

    def _folders(self, part: _Part, days: Sequence[int] | None) -> list[str]:
        """Return a part's path, or only its partition paths for ``days``, as Spark lists all files before pruning."""
        path = self._data / _version_folder_name(part.version)
        if days is None:
            return [path]
        folder = Folder(self._spark, path)
        return [
            folder / name
            for name in folder.names(f"{_DAY_COLUMN}={{{','.join(map(str, days))}}}")
        ]

    def _manifest(self) -> _Manifest:
        manifest_data = _read_latest_manifest(self._manifests)
        if manifest_data is None:
            return _Manifest()
        parts = tuple(_Part(*part) for part in manifest_data["parts"])
        return _Manifest(
            manifest_data["number"],
            parts,
            manifest_data["batch"],
            manifest_data["notes"],
        )

    def _commit(self, manifest: _Manifest) -> None:
        manifest = replace(manifest, number=manifest.number + 1)
        name = f"{manifest.number:012d}.json"
        entry = self._manifests.new_entry(name)
        manifest_data = asdict(manifest) | {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "by_day": self.by_day,
        }
        self._manifests.write_text(name, json.dumps(manifest_data))

        # Retain the previous manifest in case a reader has listed it but not yet read it.
        self._own_manifests.append(entry)
        if len(self._own_manifests) > 2:
            self._own_manifests.popleft().remove()
        if unused_versions := self._own_parts.keys() - {
            part.version for part in manifest.parts
        }:
            self._retired.append(
                [self._own_parts.pop(version) for version in unused_versions]
            )
        if len(self._retired) > self._keep_versions:
            for folder in self._retired.popleft():
                folder.remove()


def _version_folder_name(version: int) -> str:
    return f"{_VERSION_COLUMN}={version}"


def _manifest_folder(spark: SparkSession, table_path: str) -> Folder:
    return Folder(spark, f"{table_path}/manifests")


def _read_latest_manifest(manifest_folder: Folder) -> dict | None:
    names = [name for name in manifest_folder.names() if name.endswith(".json")]
    return json.loads(manifest_folder.read_text(names[-1])) if names else None
