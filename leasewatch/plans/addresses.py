"""Parse the print-formatted address report into one address per mandate.

A record starts with its mandate key and spans one row per address line. Page headers can appear
anywhere within a record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.text import cell, null_if_matches
from leasewatch.operators.blocks import concat_lines, fill_forward
from leasewatch.rules import DEFAULT_RULES, Rules

MANDATE_KEY = ("portfolio_id", "mandate_id")


def address_line(rules: Rules) -> Column:
    """Return a sheet row's address line, or null if it is missing or contains header text."""
    return null_if_matches(cell(rules.address_layout.line), rules.markers)


def record_key(rules: Rules) -> Column:
    """Return the mandate key if the sheet row starts a record, otherwise null."""
    key = null_if_matches(cell(rules.address_layout.mandate), rules.markers)
    return key if rules.keep_lone_keys else F.when(address_line(rules).isNotNull(), key)


def filled_address_lines(
    address_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all address lines with a forward-filled mandate key, null before the first record."""
    has_line = F.col("address_line").isNotNull()
    parsed_rows = address_rows.select(
        "portfolio_id",
        "row_no",
        record_key(rules).alias("mandate_id"),
        address_line(rules).alias("address_line"),
    )
    return fill_forward(parsed_rows, "mandate_id", ["portfolio_id"]).filter(has_line)


def address_lines(address_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the address lines that belong to a mandate."""
    return filled_address_lines(address_rows, rules).filter(
        F.col("mandate_id").isNotNull()
    )


def address_book(address_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Concatenate lines in sheet order into one ``address`` per mandate, across all its records."""
    return concat_lines(
        address_lines(address_rows, rules), MANDATE_KEY, "address_line", "address", " "
    )


def addressed_mandates(
    address_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the keys of mandates with an address, for plans that do not need the address text."""
    if rules.keep_lone_keys:
        return address_lines(address_rows, rules).select(*MANDATE_KEY).distinct()
    # Without key-only rows, every record starts with an address line, so no forward fill is needed.
    keys = address_rows.select("portfolio_id", record_key(rules).alias("mandate_id"))
    return keys.filter(F.col("mandate_id").isNotNull()).distinct()
