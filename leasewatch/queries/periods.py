"""Default reporting dates and cutoffs for the queries."""

from datetime import date, datetime, timezone

RUN_DATE = date(2024, 6, 15)

# The first day covered by the scheduler log.
LOG_START = date(2024, 5, 1)

# Exports completed before this cutoff form the master table's initial load.
FIRST_LOAD_END = datetime(2024, 1, 1, tzinfo=timezone.utc)

# The renewal model is trained on outcomes known before this cutoff.
TRAINING_END = datetime(2023, 10, 1, tzinfo=timezone.utc)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months from ``day`` (earlier if negative)."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
