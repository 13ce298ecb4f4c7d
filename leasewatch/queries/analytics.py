"""Forecasts and summaries over the current sheets."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from leasewatch.plans import forecasts, rents, summaries, tenants
from leasewatch.queries.periods import RUN_DATE, month_start
from leasewatch.rules import CORRECTED_RULES
from leasewatch.sources.sheets import read_stored_sheets
from leasewatch.sources.tables import read_table


def alert_calendar(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Forecast the next 365 days of alerts for workload planning.

    One row per portfolio and day with an alert under the corrected rules, with a running total.
    """
    sheets = read_stored_sheets(spark, data_dir, CORRECTED_RULES)
    return forecasts.build_alert_calendar(sheets, as_of, as_of + timedelta(days=364))


def backlog_trend(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Project each backlog over the next 24 months, assuming no action is taken.

    One row per portfolio and month start, with the backlog on that date and the leases that entered
    it during the previous month.
    """
    sheets = read_stored_sheets(spark, data_dir)
    return forecasts.compute_backlog_trend(
        sheets, month_start(as_of), month_start(as_of, 23)
    )


def notice_rule_what_if(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compare two alternative interpretations of the notice rule with the current one.

    One row per portfolio and scenario: the rule in days, the rule in calendar months, and the rule
    restricted to the lease types it explicitly lists.
    """
    return forecasts.compare_notice_scenarios(
        read_stored_sheets(spark, data_dir), as_of
    )


def backlog_ageing(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Break down each portfolio's backlog by age.

    One row per portfolio and band of days since the notice date, with the band's share of the
    backlog and its count of expired leases.
    """
    return summaries.compute_backlog_ageing(read_stored_sheets(spark, data_dir), as_of)


def approx_backlog_age_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Estimate backlog age quantiles by lease type.

    One row per type label across all portfolios. The median and the 90th and 99th percentiles are
    approximate; the count and the maximum are exact.
    """
    return summaries.estimate_backlog_age_quantiles(
        read_stored_sheets(spark, data_dir), as_of
    )


def expiry_ladder(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Roll up lease counts by type and expiry year across all portfolios.

    One row per type and end year, plus subtotals per type and per year and a grand total; ``grain``
    identifies the aggregation level. Leases without an address are included.
    """
    return summaries.build_expiry_rollup(
        read_table(spark, data_dir, "status_rows"), as_of
    )


def backlog_by_postcode(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Summarize the backlog by postcode.

    One row per postcode across all portfolios, using the corrected addresses. Addresses without a
    postcode are grouped under "none".
    """
    return summaries.summarize_backlog_by_postcode(
        read_stored_sheets(spark, data_dir, CORRECTED_RULES), as_of
    )


def recipient_summary(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Summarize the day's workload by recipient.

    One row per email address, ignoring case and surrounding spaces, with the number of rejected
    portfolios and the portfolio with the largest backlog.
    """
    portfolios = read_table(spark, data_dir, "portfolios")
    return summaries.summarize_by_recipient(
        read_stored_sheets(spark, data_dir), portfolios, as_of
    )


def rent_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute the rent at risk in each portfolio's backlog.

    One row per portfolio with a lease, with its total, in-notice and expired monthly rent in cents,
    and the rent-weighted mean days to expiry.
    """
    return rents.compute_rent_at_risk(read_table(spark, data_dir, "status_rows"), as_of)


def tenant_exposure(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Find tenants with multiple leases that could be negotiated together.

    One row per name with two or more leases across all portfolios, ignoring case and spacing. Names
    backfilled from another record are excluded.
    """
    return tenants.compute_tenant_exposure(
        read_table(spark, data_dir, "status_rows"), as_of
    )


def approx_tenant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tenant counts by lease end year.

    One row per end year, with the approximate distinct count for that year and the cumulative
    distinct count through that year.
    """
    return tenants.estimate_tenant_counts_by_year(
        read_table(spark, data_dir, "status_rows")
    )
