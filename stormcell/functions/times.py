"""Timestamp expressions.

Every timestamp in the library is a ``timestamp_ntz`` in UTC. Spark's ``date_trunc``, ``date_format``
and casts to ``timestamp`` use the session time zone and give wrong results in its daylight-saving gaps, so
these expressions use interval arithmetic, which is independent of the session time zone.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    explode,
    length,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    sequence,
    substr,
    substring,
    timestamp_add,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# An origin before any four-digit year keeps differences positive, so that truncation rounds them down.
EARLIEST_TIME = "0000-01-01"
EPOCH = "1970-01-01"

_ISO_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?)?"
_ISO_ZONE_PATTERN = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"


def at(timestamp: datetime | str | None) -> Column:
    """Return a UTC ``timestamp_ntz`` literal."""
    if isinstance(timestamp, datetime):
        timestamp = (
            timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
        ).isoformat()
    return lit(timestamp).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that a retried task writes the same value."""
    return at(datetime.now(UTC))


def hours(count: Column | int) -> Column:
    """Return an interval of whole hours."""
    return make_dt_interval(hours=lit(count))


def minutes_interval(count: Column | int) -> Column:
    """Return an interval of whole minutes; null if ``count`` is null."""
    return make_dt_interval(mins=lit(count))


def hour_of(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return at(EARLIEST_TIME) + (timestamp - at(EARLIEST_TIME)).cast("interval hour")


def hour_number(timestamp: Column) -> Column:
    """Return a timestamp's hour index; consecutive hours differ by one."""
    return (timestamp - at(EARLIEST_TIME)).cast("interval hour").cast("long")


def minute_number(timestamp: Column) -> Column:
    """Return a timestamp's minute index, which is a multiple of 60 on the hour."""
    return (timestamp - at(EARLIEST_TIME)).cast("interval minute").cast("long")


def hour_text(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH``."""
    return substring(timestamp.cast("string"), 1, 13)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(at(EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", micros, at(EPOCH))


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to Spark's ``timestamp``, the only type that supports watermarks."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert Spark's ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(unix_micros(instant))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time, in basic or extended format, as a UTC timestamp.

    Input without an offset is treated as UTC; malformed input yields null.
    """
    with_date_separators = regexp_replace(
        text, r"\A(\d{4})(\d\d)(\d\d)(?!\d)", "$1-$2-$3"
    )
    extended = regexp_replace(with_date_separators, r"(?<=T\d\d|T\d{4})(?=\d\d)", ":")
    text = when(substring(text, 5, 1) == "-", text).otherwise(extended)
    local_datetime = regexp_extract(
        text, rf"\A({_ISO_DATETIME_PATTERN})(?:{_ISO_ZONE_PATTERN})?\z", 1
    )
    zone = replace(substr(text, length(local_datetime) + 1), lit(":"), lit(""))
    signed_hhmm = when(length(zone) > 1, rpad(zone, 5, "0").try_cast("int")).otherwise(
        0
    )
    offset = make_dt_interval(
        hours=(signed_hhmm / 100).cast("int"), mins=signed_hhmm % 100
    )
    return (
        replace(local_datetime, lit(","), lit(".")).try_cast("timestamp_ntz") - offset
    )


def parse_gauge_hour(date_text: Column, time_text: Column) -> Column:
    """Parse the hour of a gauge reading from a ``yyyy/MM/dd`` date and the first two digits of its time."""
    well_formed = date_text.rlike(r"\A\d{4}/\d\d/\d\d\z") & time_text.rlike(
        r"\A(?:[01]\d|2[0-3])"
    )
    iso = concat(
        replace(date_text, lit("/"), lit("-")), lit("T"), substring(time_text, 1, 2)
    )
    return when(well_formed, iso.try_cast("timestamp_ntz"))


def format_gauge_date(timestamp: datetime) -> Column:
    """Format the UTC date as in gauge files (``yyyy/MM/dd``). It sorts chronologically, so scans can filter on it."""
    return replace(at(timestamp).cast("date").cast("string"), lit("-"), lit("/"))


@dataclass(frozen=True)
class Period:
    """An hour-aligned time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if any(
            bound.minute or bound.second or bound.microsecond
            for bound in (self.start, self.end)
        ):
            raise ValueError("a period starts and ends on the hour")
        if self.end <= self.start:
            raise ValueError("a period ends after it starts")

    @classmethod
    def through(cls, first_hour: datetime, last_hour: datetime) -> "Period":
        """Create a period from ``first_hour`` through ``last_hour``, inclusive."""
        return cls(first_hour, last_hour + timedelta(hours=1))

    @property
    def hour_count(self) -> int:
        """The number of hours in the period."""
        return (self.end - self.start) // timedelta(hours=1)

    def contains(self, timestamp: Column) -> Column:
        """Return whether a timestamp falls within the period."""
        return (timestamp >= at(self.start)) & (timestamp < at(self.end))

    def each_hour(self) -> Column:
        """Explode the period into one row for the start of each hour."""
        return explode(hourly_sequence(at(self.start), lit(self.hour_count)))


def hourly_sequence(start: Column, count: Column) -> Column:
    """Return an array of ``count`` hourly timestamps from ``start``. ``count`` must be at least 1."""
    return transform(sequence(lit(0), count - 1), lambda offset: start + hours(offset))
