"""Location and date ranges for the predefined queries, covering the February 2026 storm. Times are UTC."""

from datetime import datetime

from stormcell.functions.places import Locality
from stormcell.functions.times import Period

CITY = Locality("MG", "Juiz de Fora")
LOCAL_ZONE = "America/Sao_Paulo"
SEED = 42

MONTH = Period(datetime(2026, 2, 1), datetime(2026, 3, 1))
STORM_PERIOD = Period.through(datetime(2026, 2, 21), datetime(2026, 2, 25))

# The event table has only partial data for 20 February, so complete days end at the start of that day.
STORED_PERIOD = Period(MONTH.start, datetime(2026, 2, 21))
COMPLETE_DAYS_END = datetime(2026, 2, 20)

TRAINING_PERIOD = Period(MONTH.start, datetime(2026, 2, 15))
HOLDOUT_PERIOD = Period(TRAINING_PERIOD.end, COMPLETE_DAYS_END)
