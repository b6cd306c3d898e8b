"""Jobs that profile, load and merge deliveries of the station register."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stormcell.jobs.reporting import preview, report
from stormcell.operators.register_quality import profile_register
from stormcell.scaling.joins import lookup_join
from stormcell.schemas import REGISTER_SCHEMA
from stormcell.sources.parquet_table import ParquetTable
from stormcell.sources.raw_files import RawFiles
from stormcell.sources.register_files import (
    get_accepted_register_files,
    get_rejected_register_files,
    parse_register_files,
)
from stormcell.storage import materialize

log = logging.getLogger(__name__)


class Profile(NamedTuple):
    """A delivery's data quality metrics, and the rejected files excluded from them."""

    figures: DataFrame
    refused_files: DataFrame


def profile_delivery(files: RawFiles) -> Profile:
    """Print a delivery's schema, first records and rejected files, and return its profile."""
    records = parse_register_files(files).drop("file_name")
    rejected_files = get_rejected_register_files(files)
    records.printSchema()
    preview("Five records", records, 5)
    preview("Files with a wrong header", rejected_files.orderBy("file_name"), 20)
    return Profile(profile_register(records), rejected_files)


def load_delivery(files: RawFiles, folder: str) -> DataFrame:
    """Load a delivery into the table ``<folder>/records`` and return the table's contents.

    Reloading a file replaces all records previously loaded from it, even if it now has none. Rejected files leave
    the table unchanged and are listed in ``<folder>/refused_files``.
    """
    records = parse_register_files(files)
    table = ParquetTable(
        records.sparkSession, f"{folder}/records", records.schema, ["file_name"]
    )
    loaded_count = table.replace_keys(get_accepted_register_files(files), records)
    report(f"loaded {loaded_count} register records")
    _write_rejected(get_rejected_register_files(files), folder, "files")
    return table.read()


def register_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the register table, keyed by station so that all of a station's rows are replaced together."""
    return ParquetTable(
        spark, f"{folder}/register", REGISTER_SCHEMA, ["numero_estacao"]
    )


def read_register(spark: SparkSession, folder: str) -> DataFrame:
    """Read the merged register table. Raises an error if the table does not exist."""
    return ParquetTable.open(spark, f"{folder}/register").read()


def merge_delivery(files: RawFiles, folder: str) -> DataFrame:
    """Upsert a delivery into the register by station number and return the updated register.

    Each row's ``outcome`` is ``kept`` (station not in the delivery), ``replaced`` (existing station) or ``added``
    (new station). Rejected files and records without a station number are listed in tables next to the register.
    """
    records = materialize(parse_register_files(files))
    has_station = col("numero_estacao").isNotNull()
    _write_rejected(get_rejected_register_files(files), folder, "files")
    _write_rejected(records.where(~has_station), folder, "records")

    table = register_table(records.sparkSession, folder)
    existing_stations = (
        table.read()
        .select("numero_estacao", lit("replaced").alias("outcome"))
        .distinct()
    )
    upserted_count = table.upsert(records.where(has_station))
    report(f"merged {upserted_count} register records")

    incoming_stations = records.where(has_station).select("numero_estacao").distinct()
    outcomes = incoming_stations.join(
        existing_stations, "numero_estacao", "left"
    ).fillna({"outcome": "added"})
    return lookup_join(table.read(), outcomes, ["numero_estacao"], "left").fillna(
        {"outcome": "kept"}
    )


def _write_rejected(rejected: DataFrame, folder: str, kind: str) -> None:
    table = ParquetTable(
        rejected.sparkSession, f"{folder}/refused_{kind}", rejected.schema
    )
    if rejected_count := table.replace(rejected):
        log.warning("refused %d register %s", rejected_count, kind)
