"""Generate a risk-weighted sample of one city's storm outages from raw register and rain gauge files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stormcell.functions.bands import DEFAULT_RISK_RULE, RiskRule
from stormcell.functions.places import Locality
from stormcell.functions.times import Period
from stormcell.jobs.reporting import preview, report
from stormcell.operators.exposure import sample_outages, get_storm_hours
from stormcell.operators.stations import normalize_locality, get_stations_in_locality
from stormcell.sources.outage_csv import read_outage_csv, write_outage_csv
from stormcell.sources.rain_files import parse_rain_files
from stormcell.sources.raw_files import RawFiles
from stormcell.sources.register_files import parse_register_files
from stormcell.storage import materialize_and_count


@dataclass(frozen=True)
class StormSample:
    """The sampled outages as written, with station, hour and event counts."""

    outages: DataFrame
    stations: int
    hours: int
    events: int

    @property
    def pairs(self) -> int:
        """The number of station-hour pairs that the events were sampled from."""
        return self.stations * self.hours


def sample_storm_outages(
    register_files: RawFiles,
    rain_files: RawFiles,
    output_folder: str,
    locality: Locality,
    period: Period,
    seed: int,
    rule: RiskRule = DEFAULT_RISK_RULE,
) -> StormSample:
    """Sample outages for a locality's stations over a period and write them as CSV, overwriting ``output_folder``.

    Events are counted during the write. The previewed and returned rows are read back from the CSV output.
    """
    stations, station_count = materialize_and_count(
        get_stations_in_locality(parse_register_files(register_files), locality)
    )
    hours, hour_count = materialize_and_count(
        get_storm_hours(parse_rain_files(rain_files), period, locality)
    )
    preview("First hours of rain", hours.orderBy("hora"), 5)

    outages = sample_outages(
        normalize_locality(stations.withColumn("as_registered", col("municipio"))),
        hours,
        seed,
        rule,
    )
    column_renames = {
        "as_registered": "municipio",
        "hora": "timestamp_queda",
        "chuva_mm": "chuva_mm_no_momento",
    }
    event_count = write_outage_csv(
        outages.drop("municipio").withColumnsRenamed(column_renames), output_folder
    )

    sample = StormSample(
        read_outage_csv(outages.sparkSession, output_folder),
        station_count,
        hour_count,
        event_count,
    )
    report(
        f"{station_count} stations, {hour_count} hours, {sample.pairs} pairs, {event_count} events"
    )
    preview(
        "First events", sample.outages.orderBy("timestamp_queda", "numero_estacao"), 20
    )
    return sample
