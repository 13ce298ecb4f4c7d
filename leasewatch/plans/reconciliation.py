"""Reconcile the status and address reports, and compare results between rule sets."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.notice import in_notice, is_due
from leasewatch.functions.text import cell, loose_key
from leasewatch.operators.joins import lookup_join
from leasewatch.plans.addresses import (
    MANDATE_KEY,
    address_book,
    address_lines,
    addressed_mandates,
)
from leasewatch.plans.register import (
    is_invalid_lease,
    lease_register,
    get_lease_terms,
    parse_status_rows,
)
from leasewatch.rules import CORRECTED_RULES, Rules
from leasewatch.sources.sheets import Sheets


def find_leases_without_address(sheets: Sheets, as_of: date) -> DataFrame:
    """Find leases that are excluded from reminders because they have no address.

    ``cause`` indicates whether the address was dropped during cleaning or absent from the report.
    """
    rules = sheets.rules
    register = lease_register(sheets.status_rows, rules)
    unmatched = lookup_join(
        register, addressed_mandates(sheets.address_rows, rules), MANDATE_KEY, "anti"
    )
    raw_address_keys = sheets.address_rows.select(
        "portfolio_id",
        cell(rules.address_layout.mandate).alias("mandate_id"),
        F.lit("lost_in_cleaning").alias("cause"),
    )
    flagged = unmatched.withColumn("in_notice", in_notice(as_of, rules)).drop(
        "type_code"
    )
    with_cause = lookup_join(
        flagged, raw_address_keys.dropna().distinct(), MANDATE_KEY, "left"
    )
    return with_cause.fillna({"cause": "not_listed"})


def find_addresses_without_lease(sheets: Sheets) -> DataFrame:
    """Find addresses with no matching lease, in portfolios whose register has at least one lease."""
    mandate_counts = (
        parse_status_rows(sheets.status_rows, sheets.rules)
        .filter(F.col("mandate_id").isNotNull())
        .groupBy(*MANDATE_KEY)
        .agg(F.count_if("is_lease").alias("leases"), F.count("*").alias("undated_rows"))
    )
    unmatched = (
        address_book(sheets.address_rows, sheets.rules)
        .join(mandate_counts, list(MANDATE_KEY), "left")
        .fillna(0, ["leases", "undated_rows"])
        .filter(F.col("leases") == 0)
        .drop("leases")
    )
    portfolios_with_leases = (
        get_lease_terms(sheets.status_rows, sheets.rules)
        .select("portfolio_id")
        .distinct()
    )
    return lookup_join(unmatched, portfolios_with_leases, ["portfolio_id"], "semi")


def suggest_mandate_key_repairs(sheets: Sheets) -> DataFrame:
    """Suggest address book entries for mandates without an address by matching normalized keys."""
    normalized_key = loose_key(F.col("mandate_id")).alias("loose_key")
    join_keys = ["portfolio_id", "loose_key"]
    address_keys = addressed_mandates(sheets.address_rows, sheets.rules)
    unmatched = (
        get_lease_terms(sheets.status_rows, sheets.rules)
        .groupBy(*MANDATE_KEY)
        .agg(F.count("*").alias("leases"))
        .join(address_keys, list(MANDATE_KEY), "anti")
        .select("*", normalized_key)
        .filter(F.col("loose_key") != "")
    )
    candidate_counts = address_keys.groupBy("portfolio_id", normalized_key).agg(
        F.count("*").alias("candidates")
    )
    entries = address_book(sheets.address_rows, sheets.rules).select(
        "portfolio_id",
        normalized_key,
        F.col("mandate_id").alias("book_mandate_id"),
        "address",
    )
    return lookup_join(
        entries, unmatched.join(candidate_counts, join_keys), join_keys
    ).select(*MANDATE_KEY, "book_mandate_id", "address", "leases", "candidates")


def count_rows_by_stage(sheets: Sheets, as_of: date) -> DataFrame:
    """Count each portfolio's rows at every pipeline stage, from raw sheets to the day's alerts."""
    rules = sheets.rules
    is_lease = F.col("is_lease")
    always_true = F.lit(True)
    status = parse_status_rows(sheets.status_rows, rules).select(
        *MANDATE_KEY,
        always_true.alias("status_sheet_rows"),
        is_lease.alias("lease_lines"),
        is_invalid_lease().alias("invalid"),
        in_notice(as_of, rules).alias("backlog_count"),
        is_due(as_of, rules).alias("due_count"),
    )
    raw_addresses = sheets.address_rows.select(
        "portfolio_id", always_true.alias("address_sheet_rows")
    )
    lines = address_lines(sheets.address_rows, rules).select(
        *MANDATE_KEY, always_true.alias("address_lines")
    )
    flags = status.unionByName(raw_addresses, allowMissingColumns=True)
    flags = flags.unionByName(lines, allowMissingColumns=True)
    # Aggregating the union by mandate combines lease and address line counts without a join.
    mandate_counts = flags.groupBy(*MANDATE_KEY).agg(
        *(F.count_if(flag).alias(flag) for flag in flags.drop(*MANDATE_KEY).columns)
    )
    has_address = F.col("address_lines") > 0
    is_valid_portfolio = F.sum("invalid") == 0

    def sum_reported(count_column: str) -> Column:
        return F.when(
            is_valid_portfolio,
            F.sum(F.when(has_address, F.col(count_column)).otherwise(0)),
        ).otherwise(0)

    return mandate_counts.groupBy("portfolio_id").agg(
        F.sum("address_sheet_rows").alias("address_sheet_rows"),
        F.sum("address_lines").alias("address_lines"),
        F.count_if(has_address).alias("mandates"),
        F.sum("status_sheet_rows").alias("status_sheet_rows"),
        F.sum("lease_lines").alias("lease_lines"),
        F.when(is_valid_portfolio, F.sum("lease_lines")).otherwise(0).alias("leases"),
        sum_reported("lease_lines").alias("with_address"),
        sum_reported("backlog_count").alias("backlog_count"),
        sum_reported("due_count").alias("due_count"),
    )


def compare_rule_results(
    sheets: Sheets, as_of: date, corrected_rules: Rules = CORRECTED_RULES
) -> DataFrame:
    """Return the leases reported differently under ``corrected_rules`` and ``sheets.rules``."""
    rules_by_mode = {"default": sheets.rules, "corrected": corrected_rules}
    default_book, corrected_book = (
        address_book(sheets.address_rows, rules).withColumnRenamed(
            "address", f"{mode}_address"
        )
        for mode, rules in rules_by_mode.items()
    )
    books = default_book.join(corrected_book, list(MANDATE_KEY), "full")
    flags = {
        f"{mode}_{section}": F.col(f"{mode}_address").isNotNull()
        & predicate(as_of, rules)
        for section, predicate in (("backlog", in_notice), ("due", is_due))
        for mode, rules in rules_by_mode.items()
    }
    # Struct comparison is null-safe, so two null addresses compare as equal.
    outcomes = [
        F.struct(f"{mode}_address", f"{mode}_backlog", f"{mode}_due")
        for mode in rules_by_mode
    ]
    return (
        lookup_join(
            get_lease_terms(sheets.status_rows, sheets.rules), books, MANDATE_KEY
        )
        .withColumns(flags)
        .filter(outcomes[0] != outcomes[1])
        .drop("type_code", "end_date")
    )
