"""Data quality checks for lease lines in the status report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.dates import parse_date_lenient
from leasewatch.plans.register import lease_register, parse_status_rows
from leasewatch.rules import DEFAULT_RULES, Rules


def audit_end_dates(status_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse each lease line's end date leniently and flag whether the strict parser accepts it."""
    lenient_date = parse_date_lenient(F.col("end_text"))
    return (
        parse_status_rows(status_rows, rules)
        .filter("is_lease")
        .select(
            "portfolio_id",
            "row_no",
            "end_text",
            lenient_date.alias("end_date"),
            F.date_format(lenient_date, rules.backlog_date_format).alias("shown"),
            F.col("end_date").isNotNull().alias("strict_ok"),
        )
    )


def find_duplicate_leases(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find leases that are duplicated in a report, and therefore also in its reminder."""
    lease_key = ("mandate_id", "tenant", "type_code", "end_date")
    return (
        lease_register(status_rows, rules)
        .groupBy("portfolio_id", *lease_key)
        .agg(
            F.min("row_no").alias("first_row"),
            F.max("row_no").alias("last_row"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("portfolio_id", "first_row", "last_row", *lease_key, "copies")
    )
