"""Date parsing, validation and calendar features, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from apothecast.functions import as_column

FIRST_YEAR, LAST_YEAR = 1678, 2261
CALENDAR_PARTS = {
    "year_num": F.year,
    "month_num": F.month,
    "day_of_year": F.dayofyear,
    "quarter_num": F.quarter,
    "week_of_year": F.weekofyear,
}

_ISO_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_SERIAL_EPOCH = date(1899, 12, 30)
_SECONDS_PER_DAY = 86_400


def is_valid_date(column: Column | str) -> Column:
    """Check for a valid ISO date, with an optional time, within the supported years. Never returns null."""
    text = F.trim(as_column(column).cast("string"))
    well_formed = text.rlike(_ISO_DATETIME_PATTERN) & text.between(
        str(FIRST_YEAR), str(LAST_YEAR + 1)
    )
    return F.coalesce(well_formed & text.try_cast("date").isNotNull(), F.lit(False))


def to_iso_date(column: Column | str, formats: Sequence[str]) -> Column:
    """Convert dates matching the given Spark patterns, such as ``dd/MM/yyyy``, to ISO strings; leave others as is."""
    text = as_column(column)
    parsed_dates = [
        F.try_to_date(F.trim(text), pattern).cast("string") for pattern in formats
    ]
    return F.when(is_valid_date(text), text).otherwise(F.coalesce(*parsed_dates, text))


def serial_to_iso(serial_days: Column) -> Column:
    """Convert an Excel serial date to an ISO string, to the nearest second; null outside the supported years."""
    start, end = (
        (date(year, 1, 1) - _SERIAL_EPOCH).days * _SECONDS_PER_DAY
        for year in (FIRST_YEAR, LAST_YEAR + 1)
    )
    seconds = F.rint(serial_days * _SECONDS_PER_DAY)
    timestamp = start_of_day(_SERIAL_EPOCH) + F.expr(
        "INTERVAL '1' SECOND"
    ) * seconds.cast("long")
    return F.when((seconds >= start) & (seconds < end), timestamp.cast("string"))


def start_of_day(day: date) -> Column:
    """Return midnight on ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def calendar_parts(column: Column | str) -> dict[str, Column]:
    """Return the calendar year, month, day of year, quarter and ISO week, keyed by output column name."""
    return {name: extract(column) for name, extract in CALENDAR_PARTS.items()}


def year_month(column: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(column).cast("date").cast("string"), 1, 7)
