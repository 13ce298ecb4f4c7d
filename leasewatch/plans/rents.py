"""Compute the rent at risk from expiring leases."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.notice import in_notice
from leasewatch.functions.text import cell
from leasewatch.plans.register import lease_register
from leasewatch.rules import DEFAULT_RULES, OPEN_END_DATE, Rules

# Deduplication key: rows that match on all of these columns are the same lease.
_LEASE_KEY_COLUMNS = (
    "portfolio_id",
    "mandate_id",
    "lot",
    "tenant",
    "type_code",
    "end_date",
)


def parse_cents(euros: Column) -> Column:
    """Parse a plain amount such as ``951.08`` into exact cents; return null for any other text."""
    is_amount = euros.rlike(r"\A[0-9]{1,9}(\.[0-9]{1,2})?\z")
    return (F.when(is_amount, euros).cast("decimal(11, 2)") * 100).cast("bigint")


def compute_rent_at_risk(
    status_rows: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute total, in-notice and expired monthly rent and mean days to expiry per portfolio.

    Leases are deduplicated, keeping the rent from the first row. The mean is weighted by rent,
    counts expired leases as zero days, and excludes unknown rents and open-ended leases.
    """
    layout, rent = rules.status_layout, F.col("rent")
    rows_with_rent = status_rows.withColumns(
        {"lot": cell(layout.lot), "rent": parse_cents(cell(layout.rent))}
    )
    register = lease_register(rows_with_rent, rules, carrying=["lot", "rent"])
    leases = register.groupBy(*_LEASE_KEY_COLUMNS).agg(
        F.min_by("rent", "row_no").alias("rent")
    )

    def sum_rent_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, rent)))

    weight = F.when(F.col("end_date") != OPEN_END_DATE, rent)
    days_left = F.greatest(F.datediff("end_date", F.lit(as_of)), F.lit(0))
    # Sum the products as decimals to avoid overflow and keep the result independent of row order.
    weighted_days_sum = F.sum(weight.cast("decimal(11, 0)") * days_left).cast("double")
    return leases.groupBy("portfolio_id").agg(
        F.count("*").alias("leases"),
        F.count_if(rent.isNull()).alias("unpriced"),
        F.zeroifnull(F.sum(rent)).alias("rent_cents"),
        sum_rent_if(in_notice(as_of, rules)).alias("in_notice_cents"),
        sum_rent_if(F.col("end_date") < as_of).alias("expired_cents"),
        F.try_divide(weighted_days_sum, F.sum(weight)).alias("weighted_days_left"),
    )
