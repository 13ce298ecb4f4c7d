"""Notice rules as expressions over a lease's ``type_code`` and ``end_date`` columns."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from leasewatch.functions.text import map_values
from leasewatch.rules import Rules


def is_commercial(rules: Rules) -> Column:
    """Check whether ``type_code`` equals the commercial code; false for null or unknown codes."""
    return F.col("type_code").eqNullSafe(rules.commercial_code)


def notice_date(rules: Rules) -> Column:
    """Return the start date of the lease's notice period."""
    offset = F.when(is_commercial(rules), rules.commercial_notice_days)
    return F.date_add("end_date", offset.otherwise(rules.standard_notice_days))


def in_notice(as_of: date | Column, rules: Rules) -> Column:
    """Check whether the notice date is on or before ``as_of``, with no lower bound."""
    return notice_date(rules) <= F.lit(as_of)


def is_alertable(rules: Rules) -> Column:
    """Check whether the lease type is eligible for daily alerts."""
    return F.lit(True) if rules.alert_commercial else ~is_commercial(rules)


def is_due(as_of: date, rules: Rules) -> Column:
    """Check whether the lease is alertable and ``as_of`` is its notice date or end date."""
    return is_alertable(rules) & F.lit(as_of).isin(
        notice_date(rules), F.col("end_date")
    )


def type_label(rules: Rules) -> Column:
    """Map ``type_code`` to its label, falling back to the code itself if unknown."""
    labels = dict(zip(rules.type_codes, rules.type_labels))
    return F.coalesce(map_values(F.col("type_code"), labels), "type_code")


def should_send(rules: Rules) -> Column:
    """Check whether to send a message, based on its ``as_of`` and ``due_count`` columns."""
    return (
        F.lit(rules.send_always)
        | (F.dayofmonth("as_of") == 1)
        | (F.col("due_count") > 0)
    )
