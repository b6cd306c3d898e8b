"""Risk rule that maps hourly rainfall to the probability and duration of a power outage."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from stormcell.functions.columns import nan_as_null


@dataclass(frozen=True)
class Band:
    """A station's outage probability and base outage duration for hourly rainfall of at least ``from_mm``."""

    from_mm: int
    probability: float
    base_minutes: int


@dataclass(frozen=True)
class RiskRule:
    """Rainfall bands in ascending order, and the range of extra minutes added to a band's base duration.

    Null, NaN and any rainfall below the second band's threshold fall in the first band.
    """

    bands: tuple[Band, ...]
    least_extra_minutes: int = -10
    most_extra_minutes: int = 60

    def __post_init__(self) -> None:
        if not self.bands or any(
            low.from_mm >= high.from_mm for low, high in pairwise(self.bands)
        ):
            raise ValueError("give at least one band, in rising order of rain")
        if not all(0 <= band.probability <= 1 for band in self.bands):
            raise ValueError("a band's probability lies between 0 and 1")
        if self.most_extra_minutes < self.least_extra_minutes:
            raise ValueError("the range of extra minutes is empty")

    def is_heavy(self, rain_mm: Column) -> Column:
        """Return whether the rainfall is above the first (baseline) band."""
        return self._by_band(rain_mm, lambda band: band is not self.bands[0])

    def from_mm(self, rain_mm: Column) -> Column:
        """Return the lower bound of the band containing this rainfall."""
        return self._by_band(rain_mm, lambda band: band.from_mm)

    def probability(self, rain_mm: Column) -> Column:
        """Return the probability that a station fails in an hour with this rainfall."""
        return self._by_band(rain_mm, lambda band: float(band.probability))

    def base_minutes(self, rain_mm: Column) -> Column:
        """Return the base outage duration for this rainfall."""
        return self._by_band(rain_mm, lambda band: band.base_minutes)

    def mean_minutes(self, rain_mm: Column) -> Column:
        """Return the expected outage duration for this rainfall."""
        return (
            self.base_minutes(rain_mm)
            + (self.least_extra_minutes + self.most_extra_minutes) / 2
        )

    def drawn_minutes(self, rain_mm: Column, random_int: Column) -> Column:
        """Sample an outage duration from a uniformly distributed non-negative integer."""
        range_size = self.most_extra_minutes - self.least_extra_minutes + 1
        return (
            self.base_minutes(rain_mm)
            + self.least_extra_minutes
            + random_int % range_size
        ).cast("int")

    def _by_band(self, rain_mm: Column, get_value: Callable[[Band], object]) -> Column:
        result = lit(get_value(self.bands[0]))
        for band in self.bands[1:]:
            result = when(
                nan_as_null(rain_mm) >= band.from_mm, get_value(band)
            ).otherwise(result)
        return result


# Each band: rainfall in mm per hour, outage probability per station-hour, and base outage duration in minutes.
DEFAULT_RISK_RULE = RiskRule(
    (Band(0, 0.005, 20), Band(20, 0.15, 45), Band(30, 0.40, 90), Band(50, 0.70, 180))
)
