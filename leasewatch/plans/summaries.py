"""Aggregate leases and backlogs by age, expiry year, postcode and recipient."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasewatch.functions.notice import in_notice, notice_date, type_label
from leasewatch.functions.postal import last_postcode
from leasewatch.functions.text import normalize_email
from leasewatch.operators.joins import lookup_join
from leasewatch.plans.addresses import MANDATE_KEY, address_book
from leasewatch.plans.backlog import lease_terms_with_address, reminder_counts
from leasewatch.plans.register import get_lease_terms
from leasewatch.plans.validation import OK, compute_sheet_verdicts
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources.sheets import Sheets


def compute_backlog_ageing(sheets: Sheets, as_of: date) -> DataFrame:
    """Group each portfolio's backlog into age bands by days since the notice date."""
    age_days = _days_since_notice(as_of, sheets.rules)
    band = (
        F.when(age_days <= 30, "0-30")
        .when(age_days <= 90, "31-90")
        .when(age_days <= 365, "91-365")
    )
    band_counts = (
        lease_terms_with_address(sheets)
        .filter(in_notice(as_of, sheets.rules))
        .groupBy("portfolio_id", band.otherwise("366+").alias("band"))
        .agg(
            F.count("*").alias("leases"),
            F.count_if(F.col("end_date") < as_of).alias("expired"),
            F.min(notice_date(sheets.rules)).alias("oldest_notice"),
        )
    )
    total_backlog = F.sum("leases").over(Window.partitionBy("portfolio_id"))
    return band_counts.withColumn("share", F.col("leases") / total_backlog)


def estimate_backlog_age_quantiles(
    sheets: Sheets, as_of: date, rank_error: float = 0.0005
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of backlog age by lease type."""
    age_days = _days_since_notice(as_of, sheets.rules)
    quantiles = F.percentile_approx(age_days, [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        lease_terms_with_address(sheets)
        .filter(in_notice(as_of, sheets.rules))
        .groupBy(type_label(sheets.rules).alias("type_label"))
        .agg(
            F.count("*").alias("leases"),
            quantiles[0].alias("p50_days"),
            quantiles[1].alias("p90_days"),
            quantiles[2].alias("p99_days"),
            F.max(age_days).alias("max_days"),
        )
    )


def build_expiry_rollup(
    status_rows: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count leases by type and expiry year across portfolios, with subtotals and a grand total.

    Aggregating by mandate, then by portfolio, computes both distinct counts on progressively
    smaller inputs.
    """
    leases = get_lease_terms(status_rows, rules).select(
        *MANDATE_KEY,
        type_label(rules).alias("label"),
        F.year("end_date").alias("year"),
        in_notice(as_of, rules).alias("in_notice"),
    )
    grain = F.col("grain")
    leases_by_grain = leases.withColumn(
        "grain", F.explode(F.lit(["type_year", "type", "year", "all"]))
    ).withColumns(
        {
            "type_label": F.when(grain.isin("type_year", "type"), F.col("label")),
            "end_year": F.when(grain.isin("type_year", "year"), F.col("year")),
        }
    )
    group_keys = ("grain", "type_label", "end_year")
    totals = [F.sum("leases").alias("leases"), F.sum("in_notice").alias("in_notice")]
    return (
        leases_by_grain.groupBy(*group_keys, *MANDATE_KEY)
        .agg(F.count("*").alias("leases"), F.count_if("in_notice").alias("in_notice"))
        .groupBy(*group_keys, "portfolio_id")
        .agg(*totals, F.count("*").alias("mandates"))
        .groupBy(*group_keys)
        .agg(
            *totals,
            F.sum("mandates").alias("mandates"),
            F.count("*").alias("portfolio_count"),
        )
    )


def summarize_backlog_by_postcode(sheets: Sheets, as_of: date) -> DataFrame:
    """Count leases that have an address by postcode, and compute the share in notice."""
    postcode = F.coalesce(last_postcode(F.col("address")), F.lit("none")).alias(
        "postcode"
    )
    postcodes = address_book(sheets.address_rows, sheets.rules).select(
        *MANDATE_KEY, postcode
    )
    return (
        lookup_join(
            get_lease_terms(sheets.status_rows, sheets.rules), postcodes, MANDATE_KEY
        )
        .groupBy("postcode")
        .agg(
            F.count("*").alias("leases"),
            F.count_distinct("portfolio_id").alias("portfolio_count"),
            F.count_if(in_notice(as_of, sheets.rules)).alias("backlog_count"),
        )
        .withColumn("backlog_share", F.col("backlog_count") / F.col("leases"))
    )


def summarize_by_recipient(
    sheets: Sheets, portfolios: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate each reminder recipient's workload on ``as_of`` across all their portfolios."""
    workloads = (
        portfolios.join(compute_sheet_verdicts(sheets), "portfolio_id", "left")
        .join(reminder_counts(sheets, as_of), "portfolio_id", "left")
        .fillna(0, ["due_count", "backlog_count"])
    )
    backlog_count = F.col("backlog_count")
    backlog_sort_key = F.when(
        backlog_count > 0, F.struct(-backlog_count, "portfolio_id")
    )
    return workloads.groupBy(normalize_email(F.col("recipient")).alias("mailbox")).agg(
        F.count("*").alias("portfolio_count"),
        F.count_if(~F.col("verdict").eqNullSafe(OK)).alias("stopped"),
        F.sum("due_count").alias("due_count"),
        F.sum(backlog_count).alias("backlog_count"),
        F.min_by("portfolio_id", backlog_sort_key).alias("busiest_portfolio"),
    )


def _days_since_notice(as_of: date, rules: Rules) -> Column:
    return F.datediff(F.lit(as_of), notice_date(rules))
