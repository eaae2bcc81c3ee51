"""Date and time expressions that are independent of the session time zone."""

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return ``value`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'")


def round_to_minute(timestamp: Column) -> Column:
    """Round a ``TIMESTAMP_NTZ`` column to the nearest minute; 30 seconds rounds up."""
    shifted = timestamp + F.expr("INTERVAL 30 SECONDS")
    return shifted - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), shifted))


def date_key(date_col: Column | str) -> Column:
    """Return a date as the integer ``yyyyMMdd``."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key_col: str) -> Column:
    """Convert the ``yyyyMMdd`` column ``key_col`` to a date."""
    return F.expr(
        f"make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
    )


def month_key(date_col: Column | str) -> Column:
    """Return a date's month as the integer ``yyyyMM``, which is cheap to group by."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_label(key_col: str) -> Column:
    """Format the ``yyyyMM`` column ``key_col`` as a ``yyyy-MM`` string."""
    return F.expr(f"format_string('%04d-%02d', {key_col} div 100, {key_col} % 100)")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def to_date_key(day: date) -> int:
    """Return a Python date as the integer ``yyyyMMdd``."""
    return to_month_key(day) * 100 + day.day


def to_month_key(day: date) -> int:
    """Return a Python date's month as the integer ``yyyyMM``."""
    return day.year * 100 + day.month


def subtract_months(day: date, months: int) -> date:
    """Subtract ``months`` from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))
