"""Fixed dates and run timestamps that make the predefined plans reproducible."""

from datetime import date, datetime

from playmart.functions.dates import subtract_months

AS_OF = date(2025, 6, 15)
"""The date on which the source data was extracted."""

MONTH_BEFORE = subtract_months(AS_OF, 1)
FIRST_SNAPSHOT = date(2024, 2, 1)
LAST_LOGGED_DAY = date(2025, 6, 30)

FIRST_RUN = datetime(2025, 6, 15, 10)
RERUN = datetime(2025, 6, 16, 10)
SECOND_RUN = datetime(2025, 7, 1, 10)
HALF_YEARLY_RUNS = tuple(
    datetime(year, month, 1, 10) for year in (2024, 2025) for month in (1, 7)
)
EIGHT_DAY_RUNS = (FIRST_RUN, datetime(2025, 6, 23, 10), SECOND_RUN)
