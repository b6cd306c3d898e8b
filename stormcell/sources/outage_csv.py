"""Read and write the CSV directory where outages are staged for the publisher."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stormcell.functions.times import ISO_UTC_FORMAT, minutes_interval, parse_iso
from stormcell.schemas import OUTAGES_SCHEMA, TEXT, build_schema
from stormcell.sources.writes import write_and_count

_TIMESTAMP_COLUMNS = ("timestamp_queda", "timestamp_fim_estimado")
_CSV_SCHEMA = build_schema(
    **{field.name: field.dataType for field in OUTAGES_SCHEMA}
    | dict.fromkeys(_TIMESTAMP_COLUMNS, TEXT)
)

# Doubled quotes, a fixed line separator and untrimmed fields let arbitrary strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files aren't splittable, so keep each file small enough for a single task.
_RECORDS_PER_FILE = 1_000_000


def write_outage_csv(outages: DataFrame, path: str) -> int:
    """Overwrite ``path`` with the outages and their estimated end times, and return the row count."""
    estimated_end = col("timestamp_queda") + minutes_interval(col("duracao_minutos"))
    df = outages.select(
        *OUTAGES_SCHEMA.names, estimated_end.alias("timestamp_fim_estimado")
    )
    options = {
        "timestampNTZFormat": ISO_UTC_FORMAT,
        "maxRecordsPerFile": _RECORDS_PER_FILE,
        **_CSV_OPTIONS,
    }
    return write_and_count(
        df, lambda writer: writer.mode("overwrite").options(**options).csv(path)
    )


def read_outage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read outages from all files in ``path``. Timestamps may use any time zone; empty strings are read as null."""
    df = (
        spark.read.schema(_CSV_SCHEMA).options(multiLine=True, **_CSV_OPTIONS).csv(path)
    )
    return df.withColumns(
        {name: _parse_timestamp(col(name)) for name in _TIMESTAMP_COLUMNS}
    )


def _parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, including signed years outside the four-digit range caused by extreme durations."""
    return when(
        text.rlike(r"\A[+-]\d{4,}-.*Z\z"), text.try_cast("timestamp_ntz")
    ).otherwise(parse_iso(text))
