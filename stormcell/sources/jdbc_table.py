"""Serving tables backed by a relational database.

Executors write each batch to a staging table in parallel. A single transaction then loads it into the serving
table, so readers never see a partial write, and task retries and batch replays don't create duplicates. All
statements are standard SQL.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField

from stormcell.functions.columns import nan_as_null
from stormcell.schemas import DOUBLE, INT, LONG, TEXT, TIME, TableSpec
from stormcell.session import get_settings_by_prefix
from stormcell.storage import materialize

_SQL_TYPES = {
    TIME: "TIMESTAMP",
    DOUBLE: "DOUBLE PRECISION",
    INT: "INTEGER",
    LONG: "BIGINT",
}
_DIALECTS_WITHOUT_NAN = (
    "db2",
    "derby",
    "mariadb",
    "mysql",
    "oracle",
    "sqlserver",
    "teradata",
)
_PARALLEL_ATTEMPTS = 2


@dataclass(frozen=True)
class Database:
    """JDBC URL, connection properties and the maximum number of concurrent connections per read or write."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database at ``spark.stormcell.database.url``; further settings there are JDBC properties."""
        properties = get_settings_by_prefix(spark, "spark.stormcell.database.")
        return cls(properties.pop("url"), properties) if properties else None


class JdbcTable:
    """A JDBC table with the constraints and indexes defined by its spec.

    NUL characters are stored as U+FFFD, and NaN is stored as null in databases that don't support it.
    """

    def __init__(self, spark: SparkSession, database: Database, spec: TableSpec):
        self._spark = spark
        self._database = database
        self._spec = spec
        self._staging = f"{spec.name}_staging"

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            name = (
                self._spec.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self._spec.name
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            ).next()

    def create(self) -> None:
        """Create an empty table with its primary key and indexes, dropping any existing table first."""
        spec = self._spec
        column_defs = [
            f'"{column.name}" {self._sql_type(column)}{" NOT NULL" if column.name in spec.required else ""}'
            for column in spec.content
        ]
        column_defs.append(f'"{spec.stamp}" TIMESTAMP DEFAULT CURRENT_TIMESTAMP')
        statements = [f"DROP TABLE {spec.name}"] if self.exists() else []
        statements.append(
            f"CREATE TABLE {spec.name} ({', '.join(column_defs)}, PRIMARY KEY ({_quote_columns(spec.key)}))"
        )
        for i, index_cols in enumerate(spec.indexes, start=1):
            statements.append(
                f"CREATE INDEX {spec.name}_{i} ON {spec.name} ({_quote_columns(index_cols)})"
            )
        self._execute(*statements)

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by ranges of the indexed time column.

        Each partition is read in its own transaction. To get a consistent snapshot, a full-refresh table is
        materialized to scratch storage, and the copy is used only if the table wasn't overwritten during the read.
        If every attempt overlaps an overwrite, fall back to reading the table with a single query.
        """
        if not self._spec.replaced_whole:
            return self._read_in_ranges()
        for _ in range(_PARALLEL_ATTEMPTS):
            version = self._version()
            snapshot = materialize(self._read_in_ranges())
            if self._version() == version:
                return snapshot
        return materialize(self._read(self._spec.name))

    def as_staged(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and replace values that the database can't store."""
        schema = self._spec.schema
        sanitized = {
            name: F.replace(name, lit("\0"), lit("\ufffd"))
            for name in self._spec.max_lengths
        }
        if self._database.url.split(":")[1].lower() in _DIALECTS_WITHOUT_NAN:
            sanitized |= {
                column.name: nan_as_null(col(column.name))
                for column in schema
                if column.dataType == DOUBLE
            }
        return df.select(*schema.names).withColumns(sanitized)

    def holds(self, batch: str | None) -> bool:
        """Always return False: both write operations are idempotent, so committed batches aren't tracked."""
        return False

    def insert_new(self, df: DataFrame, batch: str | None = None) -> int:
        """Insert rows whose key isn't in the table yet, using the primary key index. Expects one row per key."""
        key_condition = " AND ".join(
            f'stored."{name}" = {self._staged(name)}' for name in self._spec.key
        )
        not_exists = f"NOT EXISTS (SELECT 1 FROM {self._spec.name} AS stored WHERE {key_condition})"
        self._stage(df)
        return self._execute(f"{self._insert_staged()} WHERE {not_exists}")

    def replace(self, df: DataFrame, batch: str | None = None) -> int:
        """Atomically overwrite the table's contents with ``df``."""
        self._stage(df)
        return self._execute(f"DELETE FROM {self._spec.name}", self._insert_staged())

    def _sql_type(self, column: StructField) -> str:
        if column.dataType == TEXT:
            return f"VARCHAR({self._spec.max_lengths[column.name]})"
        return _SQL_TYPES[column.dataType]

    def _staged(self, name: str) -> str:
        return f'CAST(staged."{name}" AS {self._sql_type(self._spec.schema[name])})'

    def _insert_staged(self) -> str:
        column_names = self._spec.schema.names
        select_list = ", ".join(self._staged(name) for name in column_names)
        query = f"SELECT DISTINCT {select_list} FROM {self._staging} AS staged"
        return f"INSERT INTO {self._spec.name} ({_quote_columns(column_names)}) {query}"

    def _stage(self, df: DataFrame) -> None:
        writer = self.as_staged(df).write
        writer.options(truncate=True, numPartitions=self._database.connections)
        writer.jdbc(
            self._database.url,
            self._staging,
            "overwrite",
            dict(self._database.properties),
        )

    def _version(self) -> tuple:
        aggregates = f'MAX("{self._spec.stamp}") AS "stamp", COUNT(*) AS "size"'
        return tuple(
            self._read(
                f"(SELECT {aggregates} FROM {self._spec.name}) AS newest"
            ).collect()[0]
        )

    def _read_in_ranges(self) -> DataFrame:
        table = self._spec.name
        time_col = f'"{self._spec.time_column}"'
        day = f"CAST({time_col} AS DATE)"
        counts = self._read(
            f'(SELECT {day} AS "day", COUNT(*) AS "size" FROM {table} GROUP BY {day}) AS days'
        ).collect()
        return self._read(
            table,
            build_time_range_predicates(
                time_col, dict(counts), self._database.connections
            ),
        )

    def _read(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            **self._database.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        return self._spark.read.jdbc(
            self._database.url, source, predicates=predicates, properties=properties
        )

    def _execute(self, *statements: str) -> int:
        """Run statements in one transaction and return the number of rows affected by the last one."""
        with self._transaction() as connection:
            update_counts = [
                connection.createStatement().executeUpdate(statement)
                for statement in statements
            ]
        return update_counts[-1]

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self._spark._jvm
        properties = self._database.properties
        if "driver" in properties:
            # DriverManager can't find a JDBC driver loaded with --packages until Spark has registered it.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                properties["driver"]
            )
        java_properties = jvm.java.util.Properties()
        for key, value in properties.items():
            java_properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(
            self._database.url, java_properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def build_time_range_predicates(
    column: str, counts_by_day: Mapping[date, int], num_partitions: int
) -> list[str]:
    """Build up to ``num_partitions`` SQL predicates covering all timestamps, splitting days to balance row counts."""
    total_rows = sum(counts_by_day.values())
    preceding_rows = 0
    bounds = []
    for day, row_count in sorted(counts_by_day.items()):
        while (
            row_offset := total_rows * (len(bounds) + 1) / num_partitions
            - preceding_rows
        ) < row_count:
            bounds.append(
                datetime.fromordinal(day.toordinal())
                + timedelta(seconds=86_400 * row_offset // row_count)
            )
        preceding_rows += row_count
    lower_clauses = [
        f"{column} IS NOT NULL",
        *(f"{column} >= '{bound}'" for bound in bounds),
    ]
    return [
        *(
            f"{clause} AND {column} < '{bound}'"
            for clause, bound in zip(lower_clauses, bounds)
        ),
        lower_clauses[-1],
    ]


def _quote_columns(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
