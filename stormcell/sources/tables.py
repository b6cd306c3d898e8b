"""The serving table interface used by the consumer, implemented by ``ParquetTable`` and ``JdbcTable``."""

from typing import Protocol

from pyspark.sql import DataFrame


class Table(Protocol):
    """A keyed table with atomic, idempotent writes.

    Streams pass a ``batch`` label with each write. Write methods return the number of rows written.
    """

    def exists(self) -> bool:
        """Return whether the table has been created."""

    def create(self) -> None:
        """Create an empty table, discarding any existing rows."""

    def read(self) -> DataFrame:
        """Read the table's rows."""

    def holds(self, batch: str | None) -> bool:
        """Return whether the batch is known to be committed already and can be skipped."""

    def insert_new(self, df: DataFrame, batch: str | None = None) -> int:
        """Insert the rows, one per key, whose key is not already in the table."""

    def replace(self, df: DataFrame, batch: str | None = None) -> int:
        """Atomically overwrite the table with ``df``."""
