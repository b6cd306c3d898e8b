"""Hourly rainfall aggregations over raw gauge readings.

Readings are aggregated to one row per gauge (or locality) and hour before any window function runs, so the
size of a window partition is bounded by the number of hours in the data.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    first,
    greatest,
    isnull,
    lag,
    last,
    lit,
    row_number,
    struct,
    upper,
    when,
)

from stormcell.functions.bands import DEFAULT_RISK_RULE, RiskRule
from stormcell.functions.columns import pushdown_barrier
from stormcell.functions.text import parse_decimal
from stormcell.functions.times import (
    Period,
    at,
    format_gauge_date,
    hour_number,
    hours,
    parse_gauge_hour,
)
from stormcell.operators.stations import LOCALITY_KEYS, normalize_locality
from stormcell.scaling.joins import lookup_join, repartition_for_fanout
from stormcell.storage import materialize

GAUGE_HOUR_KEYS = ("codigo_posto", "hora")
LOCALITY_HOUR_KEYS = (*LOCALITY_KEYS, "hora")


def parse_readings(readings: DataFrame) -> DataFrame:
    """Parse ``hora`` and ``chuva_mm`` (null if not measured), dropping readings with an unparseable hour."""
    parsed = readings.withColumns(
        {
            "hora": parse_gauge_hour(col("data_utc"), col("hora_utc")),
            "chuva_mm": parse_decimal(col("chuva_mm_raw")),
        }
    )
    return parsed.select(*readings.columns, pushdown_barrier("hora", "chuva_mm")).where(
        col("hora").isNotNull()
    )


def filter_readings_between(
    readings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Filter raw readings to ``[start, end)``. Readings with an unparseable hour may remain.

    The date range is pushed down to the scan, so most out-of-range readings are neither read nor parsed.
    """
    day = col("data_utc")
    first_day = format_gauge_date(start)
    last_day = format_gauge_date(end)
    hour = parse_gauge_hour(day, col("hora_utc"))
    is_in_range = ~day.isin(first_day, last_day) | (
        (hour >= at(start)) & (hour < at(end))
    )
    return readings.where(day.between(first_day, last_day) & is_in_range)


def filter_readings_before(readings: DataFrame, end: datetime) -> DataFrame:
    """Filter raw readings to those before ``end``. Readings with an unparseable hour may remain."""
    return filter_readings_between(readings, datetime.min, end)


def get_measured_readings(readings: DataFrame) -> DataFrame:
    """Return the parsed readings with a valid ``hora`` and a non-null ``chuva_mm``."""
    return parse_readings(readings).where(col("chuva_mm").isNotNull())


def impute_zero_rain(rain: DataFrame) -> DataFrame:
    """Fill null rainfall with 0 and flag those rows as ``imputed``."""
    return rain.withColumns(
        {"chuva_mm": coalesce("chuva_mm", lit(0.0)), "imputed": isnull("chuva_mm")}
    )


def clean_gauge_hours(readings: DataFrame) -> DataFrame:
    """Aggregate readings to the maximum rainfall per gauge and hour, imputing 0 if none was measured."""
    gauge_hours = (
        parse_readings(readings)
        .groupBy(*GAUGE_HOUR_KEYS)
        .agg(_max_rain(), count("*").alias("readings"))
    )
    return impute_zero_rain(gauge_hours).select(
        *GAUGE_HOUR_KEYS, "chuva_mm", "imputed", "readings"
    )


def aggregate_measured_gauge_hours(readings: DataFrame) -> DataFrame:
    """Return the maximum rainfall per gauge and hour, excluding hours with no measurement."""
    return get_measured_readings(readings).groupBy(*GAUGE_HOUR_KEYS).agg(_max_rain())


def aggregate_locality_hours(readings: DataFrame) -> DataFrame:
    """Aggregate readings to the maximum rainfall per locality and hour, treating null rainfall as 0."""
    return (
        impute_zero_rain(parse_readings(normalize_locality(readings)))
        .groupBy(*LOCALITY_HOUR_KEYS)
        .agg(_max_rain())
    )


def aggregate_measured_locality_hours(readings: DataFrame) -> DataFrame:
    """Return the maximum rainfall per locality and hour, excluding hours with no measurement."""
    return (
        get_measured_readings(normalize_locality(readings))
        .groupBy(*LOCALITY_HOUR_KEYS)
        .agg(_max_rain())
    )


def get_latest_gauge_hours(file_readings: DataFrame) -> DataFrame:
    """Deduplicate a delivery's measured readings by gauge and hour, keeping the value from the latest file."""
    latest_rain = F.max(struct("modified_at", "file_name", "chuva_mm"))["chuva_mm"]
    valid_readings = get_measured_readings(file_readings).where(
        col("codigo_posto").isNotNull()
    )
    return valid_readings.groupBy(*GAUGE_HOUR_KEYS).agg(latest_rain.alias("chuva_mm"))


def compute_local_day_totals(
    readings: DataFrame, time_zone: str, rule: RiskRule = DEFAULT_RISK_RULE
) -> DataFrame:
    """Compute total rainfall, peak rainfall and hours in each risk band per gauge and local calendar day."""
    local_day = convert_timezone(lit("UTC"), lit(time_zone), "hora").cast("date")
    bounds = [band.from_mm for band in rule.bands]
    band_columns = [f"hours_under_{bound}" for bound in bounds[1:2]] + [
        f"hours_from_{bound}" for bound in bounds[1:]
    ]
    return (
        aggregate_measured_gauge_hours(readings)
        .withColumn("band", rule.from_mm(col("chuva_mm")))
        .groupBy("codigo_posto", local_day.alias("local_day"))
        .agg(
            F.sum("chuva_mm").alias("total_mm"),
            F.max("chuva_mm").alias("peak_mm"),
            *(
                count_if(col("band") == bound).alias(name)
                for bound, name in zip(bounds, band_columns)
            ),
        )
    )


def compute_gauge_completeness(
    gauges: DataFrame, readings: DataFrame, period: Period
) -> DataFrame:
    """Compute the period's measured, blank and absent hours and longest gap for each gauge in either table."""
    hour_index = hour_number(
        parse_gauge_hour(col("data_utc"), col("hora_utc"))
    ) - hour_number(at(period.start))
    is_measured = parse_decimal(col("chuva_mm_raw")).isNotNull()
    hour = col("hour")
    # A row with a null hour keeps a gauge in the result even if it has no valid readings.
    gauge_hours = (
        readings.select(
            "codigo_posto", hour_index.alias("hour"), is_measured.alias("measured")
        )
        .withColumn("hour", when(hour.between(0, period.hour_count - 1), hour))
        .unionByName(gauges.select("codigo_posto"), allowMissingColumns=True)
        .groupBy("codigo_posto", "hour")
        .agg(F.max(when(col("measured"), hour)).alias("measured_hour"))
    )

    previous_hour = lag("measured_hour").over(
        Window.partitionBy("codigo_posto").orderBy("measured_hour")
    )
    gap_before = col("measured_hour") - coalesce(previous_hour + 1, lit(0))
    trailing_gap = period.hour_count - coalesce(F.max("measured_hour") + 1, lit(0))
    return (
        gauge_hours.withColumn("gap_before", gap_before)
        .groupBy("codigo_posto")
        .agg(
            count("measured_hour").alias("measured_hours"),
            (count(hour) - count("measured_hour")).alias("blank_hours"),
            (period.hour_count - count(hour)).alias("absent_hours"),
            greatest(F.max("gap_before"), trailing_gap).alias("longest_gap_hours"),
        )
    )


def fill_gauge_hours(
    gauges: DataFrame, readings: DataFrame, period: Period, max_gap_hours: int = 3
) -> DataFrame:
    """Build a gap-filled hourly series for each gauge in ``gauges``, recording the ``source`` of each value.

    Hours without a ``measured`` value fall back to the mean of the measurements in the gauge's ``locality``.
    Failing that, gaps of up to ``max_gap_hours`` are ``interpolated``. The rest are ``unknown`` (null, not 0).
    """
    gauge_localities = gauges.select(
        "codigo_posto", "uf", upper("municipio").alias("municipio")
    )
    measured = materialize(
        aggregate_measured_gauge_hours(
            filter_readings_between(readings, period.start, period.end)
        )
    )
    by_locality_hour = measured.join(gauge_localities.dropna(), "codigo_posto").groupBy(
        *LOCALITY_HOUR_KEYS
    )
    gauge_hours = (
        repartition_for_fanout(gauge_localities)
        .withColumn("hora", period.each_hour())
        .join(measured, list(GAUGE_HOUR_KEYS), "left")
    )

    candidates = lookup_join(
        gauge_hours.withColumns(
            {
                "measured": col("chuva_mm"),
                "interpolated": _interpolate_rain(max_gap_hours),
            }
        ),
        by_locality_hour.agg(avg("chuva_mm").alias("locality")),
        LOCALITY_HOUR_KEYS,
        "left",
    )
    sources = ("measured", "locality", "interpolated")
    source = coalesce(
        *(when(col(name).isNotNull(), name) for name in sources), lit("unknown")
    )
    return candidates.select(
        *GAUGE_HOUR_KEYS, coalesce(*sources).alias("chuva_mm"), source.alias("source")
    )


def compute_rolling_rain_totals(readings: DataFrame) -> DataFrame:
    """Compute rolling rainfall totals over the last 3, 24 and 72 clock hours for each measured gauge-hour."""

    def trailing_window(span: int) -> WindowSpec:
        return (
            Window.partitionBy("codigo_posto").orderBy("hour").rangeBetween(1 - span, 0)
        )

    return (
        aggregate_measured_gauge_hours(readings)
        .withColumn("hour", hour_number(col("hora")))
        .select(
            *GAUGE_HOUR_KEYS,
            "chuva_mm",
            *(
                F.sum("chuva_mm").over(trailing_window(span)).alias(f"mm_{span}h")
                for span in (3, 24, 72)
            ),
            count("*").over(trailing_window(24)).alias("measured_24h"),
        )
    )


def find_heavy_rain_spells(
    readings: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE
) -> DataFrame:
    """Find each locality's runs of consecutive hours with rain heavy enough to raise the outage risk."""
    # Gaps and islands: the hour number minus the row number is constant within a run.
    run_id = hour_number(col("hora")) - row_number().over(
        Window.partitionBy(*LOCALITY_KEYS).orderBy("hora")
    )
    return (
        aggregate_locality_hours(readings)
        .where(rule.is_heavy(col("chuva_mm")))
        .withColumn("run", run_id)
        .groupBy(*LOCALITY_KEYS, "run")
        .agg(
            F.min("hora").alias("spell_start"),
            (F.max("hora") + hours(1)).alias("spell_end"),
            count("*").alias("hours"),
            F.sum("chuva_mm").alias("total_mm"),
            F.max("chuva_mm").alias("peak_mm"),
        )
        .drop("run")
    )


def _interpolate_rain(max_gap_hours: int) -> Column:
    """Linearly interpolate a gauge's rainfall across gaps of up to ``max_gap_hours`` between measurements."""
    hour = hour_number(col("hora"))
    measurement = when(
        col("chuva_mm").isNotNull(),
        struct(hour.alias("hour"), col("chuva_mm").alias("mm")),
    )
    gauge_window = Window.partitionBy("codigo_posto").orderBy("hora")
    before = last(measurement, ignorenulls=True).over(
        gauge_window.rowsBetween(-max_gap_hours, -1)
    )
    after = first(measurement, ignorenulls=True).over(
        gauge_window.rowsBetween(1, max_gap_hours)
    )
    span_hours = after["hour"] - before["hour"]
    delta_mm = (after["mm"] - before["mm"]) * (hour - before["hour"]) / span_hours
    return when(span_hours - 1 <= max_gap_hours, before["mm"] + delta_mm)


def _max_rain() -> Column:
    return F.max("chuva_mm").alias("chuva_mm")
