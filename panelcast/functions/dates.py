"""Date arithmetic that is independent of the session time zone.

Dates are represented in Python as epoch days (days since 1970-01-01), which cover the full range
of dates that Spark can store.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.numeric import as_column

SECONDS_PER_DAY = 86_400
# Epoch days of the first Friday and the first Monday of 1970.
FIRST_FRIDAY_EPOCH_DAY = 1
FIRST_MONDAY_EPOCH_DAY = 4

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a string column to a date, returning null for invalid dates.

    Unless a Spark date pattern is given, expect ``yyyy-MM-dd`` and ignore any time component.
    """
    if date_format:
        return F.try_to_date(text, date_format)
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def date_from_epoch_day(epoch_day: int | None) -> Column:
    """Convert an epoch day to a date literal."""
    return F.date_from_unix_date(F.lit(epoch_day))


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Extract calendar year, month, ISO week and day of year: 2021-01-01 is year 2021, week 53."""
    return {
        "cal_year": F.year(date),
        "cal_month": F.month(date),
        "iso_week": F.weekofyear(date),
        "day_of_year": F.dayofyear(date),
    }


def period_number(date: Column | str, days: int = 7) -> Column:
    """Return the index of the ``days``-day period containing the date. Weeks start on Monday."""
    return F.floor((F.unix_date(as_column(date)) - FIRST_MONDAY_EPOCH_DAY) / days).cast(
        "int"
    )


def period_start(period_index: int, days: int = 7) -> Column:
    """Return the first date of a period indexed by :func:`period_number`."""
    return date_from_epoch_day(FIRST_MONDAY_EPOCH_DAY + period_index * days)


def weeks_ahead(issue_date: Column | str, target_date: Column | str) -> Column:
    """Return the forecast horizon in weeks, rounded up: days 1 to 7 are week 1."""
    return F.ceil(F.datediff(target_date, issue_date) / 7).cast("int")


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its date in UTC."""
    epoch_day = F.floor(F.unix_seconds(as_column(timestamp)) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_day.cast("int"))
