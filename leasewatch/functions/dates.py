"""Date parsing for report cells, and calendar helpers independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Spark's parsers accept more than the reports allow, so validate the format first.
_DAY_MONTH_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_YEAR_MONTH_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date_strict(text: Column) -> Column:
    """Parse a ``d/M/yyyy`` date, returning null unless the entire string is a valid date."""
    return F.when(text.rlike(_DAY_MONTH_YEAR), F.try_to_date(text, "d/M/yyyy"))


def parse_date_lenient(text: Column) -> Column:
    """Parse like ``parse_date_strict``, also accepting surrounding spaces and ``yyyy-MM-dd``."""
    trimmed = F.trim(text)
    iso_date = trimmed.try_cast("date")
    return F.when(trimmed.rlike(_YEAR_MONTH_DAY), iso_date).otherwise(
        parse_date_strict(trimmed)
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def format_file_date(instant: Column | str) -> Column:
    """Format a file timestamp as a ``dd/MM/yyyy`` UTC date for use in reminders."""
    return F.date_format(utc_date(instant), "dd/MM/yyyy")


def month_start_from(day: Column) -> Column:
    """Return the earliest month start on or after ``day``."""
    return F.date_add(F.last_day(F.date_sub(day, 1)), 1)


def explode_days(start: date, end: date) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))


def explode_months(start: date, end: date) -> Column:
    """Generate rows at one-month intervals from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH")))
