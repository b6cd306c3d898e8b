"""Physical stations derived from the register, which has one row per station, frequency and sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, upper

from stormcell.functions.columns import min_struct
from stormcell.functions.places import Locality, parse_position

LOCALITY_KEYS = ("uf", "municipio")
# A fleet is an operator's stations in one locality.
FLEET_KEYS = (*LOCALITY_KEYS, "prestadora")
STATION_DETAIL_COLUMNS = ("prestadora", "municipio", "uf", "codigo_municipio")


def normalize_locality(df: DataFrame) -> DataFrame:
    """Drop rows with a null locality key and uppercase ``municipio`` so that join keys match across sources."""
    return df.dropna(subset=LOCALITY_KEYS).withColumn("municipio", upper("municipio"))


def deduplicate_stations(register: DataFrame) -> DataFrame:
    """Return one row per station with its ``register_rows`` count, using the minimum details struct for determinism."""
    return (
        register.where(col("numero_estacao").isNotNull())
        .groupBy("numero_estacao")
        .agg(
            min_struct(*STATION_DETAIL_COLUMNS).alias("details"),
            count("*").alias("register_rows"),
        )
        .select("numero_estacao", "details.*", "register_rows")
    )


def get_stations_in_locality(register: DataFrame, locality: Locality) -> DataFrame:
    """Filter the register to one locality, then deduplicate its stations."""
    return deduplicate_stations(register.where(locality.matches())).drop(
        "register_rows"
    )


def get_locality_station_pairs(register: DataFrame) -> DataFrame:
    """Return the distinct (locality, station) pairs. A station registered in two localities appears in both."""
    normalized = normalize_locality(register.where(col("numero_estacao").isNotNull()))
    return normalized.select(*LOCALITY_KEYS, "numero_estacao").distinct()


def count_stations_by_locality(stations: DataFrame) -> DataFrame:
    """Count ``stations`` per locality, given distinct (locality, station) pairs."""
    return stations.groupBy(*LOCALITY_KEYS).agg(count("*").alias("stations"))


def get_fleet_stations(register: DataFrame) -> DataFrame:
    """Return the distinct (locality, operator, station) combinations."""
    return (
        normalize_locality(register)
        .select(*FLEET_KEYS, "numero_estacao")
        .dropna()
        .distinct()
    )


def count_stations_by_fleet(stations: DataFrame) -> DataFrame:
    """Count ``stations`` per locality and operator, given distinct (locality, operator, station) rows."""
    return stations.groupBy(*FLEET_KEYS).agg(count("*").alias("stations"))


def get_station_positions(register: DataFrame) -> DataFrame:
    """Return the minimum valid ``position`` of each station, excluding stations that have none."""
    position = parse_position(col("latitude"), col("longitude"))
    return (
        register.where(col("numero_estacao").isNotNull())
        .groupBy("numero_estacao")
        .agg(F.min(position).alias("position"))
        .where(col("position").isNotNull())
    )


def compute_operator_footprint(register: DataFrame) -> DataFrame:
    """Compute each operator's station count and share of all stations per municipality."""
    stations = (
        register.select("codigo_municipio", "prestadora", "numero_estacao")
        .dropna()
        .distinct()
    )
    per_operator = stations.groupBy("codigo_municipio", "prestadora").agg(
        count("*").alias("stations")
    )
    per_municipality = stations.groupBy("codigo_municipio").agg(
        count_distinct("numero_estacao").alias("municipality_stations"),
        count_distinct("prestadora").alias("operators"),
    )
    share = col("stations") / col("municipality_stations")
    return per_operator.join(per_municipality, "codigo_municipio").withColumn(
        "share", share
    )
