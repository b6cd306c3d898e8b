"""Jobs that load and upsert deliveries of rain gauge files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import convert_timezone, lit

from stormcell.jobs.reporting import report, with_merge_outcome
from stormcell.operators.rain import (
    GAUGE_HOUR_KEYS,
    impute_zero_rain,
    get_latest_gauge_hours,
    parse_readings,
)
from stormcell.schemas import DOUBLE, TEXT, TIME, build_schema
from stormcell.sources.parquet_table import ParquetTable
from stormcell.sources.rain_files import parse_rain_files
from stormcell.sources.raw_files import RawFiles


def load_delivery(files: RawFiles, folder: str, zone: str = "UTC") -> DataFrame:
    """Load every parseable line of a delivery into the table in ``folder`` and return the table's contents.

    Timestamps are converted from the time zone ``zone`` to UTC. Reloading a file replaces all rows previously
    loaded from it, even if it now has none.
    """
    readings = impute_zero_rain(parse_readings(parse_rain_files(files))).select(
        "file_name",
        "codigo_posto",
        "uf",
        "municipio",
        convert_timezone(lit(zone), lit("UTC"), "hora").alias("hora"),
        "chuva_mm",
        "imputed",
    )
    table = ParquetTable(readings.sparkSession, folder, readings.schema, ["file_name"])
    loaded_count = table.replace_keys(files.names(), readings)
    report(f"loaded {loaded_count} hours of rain")
    return table.read()


def hourly_rain_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the rainfall table, which holds one measurement per gauge and hour."""
    return ParquetTable(
        spark,
        folder,
        build_schema(codigo_posto=TEXT, hora=TIME, chuva_mm=DOUBLE),
        GAUGE_HOUR_KEYS,
    )


def upsert_delivery(files: RawFiles, table: ParquetTable) -> DataFrame:
    """Upsert a delivery's hourly measurements and return the table with each row's merge outcome."""
    before = table.read()
    upserted_count = table.upsert(get_latest_gauge_hours(parse_rain_files(files)))
    report(f"merged {upserted_count} hours of rain")
    return with_merge_outcome(table.read(), before, GAUGE_HOUR_KEYS, "chuva_mm")
