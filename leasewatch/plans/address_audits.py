"""Audit address report cleaning to distinguish data loss from header removal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.text import first_marker
from leasewatch.operators.blocks import (
    group_concat_over,
    with_previous_values,
    split_short_groups,
)
from leasewatch.plans.addresses import (
    MANDATE_KEY,
    address_line,
    address_lines,
    record_key,
)
from leasewatch.rules import CORRECTED_RULES, DEFAULT_RULES, Rules


def audit_marker_cells(
    address_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the cells nulled by header cleaning, flagging those that exactly match the marker."""
    cells = address_rows.select(
        "portfolio_id", "row_no", F.posexplode("cells").alias("cell_no", "cell_text")
    )
    is_exact_match = (F.col("cell_text") == F.col("marker")).alias("whole_cell")
    return (
        cells.withColumn("marker", first_marker(F.col("cell_text"), rules.markers))
        .filter(F.col("marker").isNotNull())
        .select(
            "portfolio_id", "row_no", "cell_no", "marker", "cell_text", is_exact_match
        )
    )


def compare_address_line_assignments(
    address_rows: DataFrame,
    default_rules: Rules = DEFAULT_RULES,
    corrected_rules: Rules = CORRECTED_RULES,
) -> DataFrame:
    """Compare the mandate assigned to each address line under the default and corrected rules."""
    parsed_rows = address_rows.select(
        "portfolio_id",
        "row_no",
        address_line(corrected_rules).alias("address_line"),
        address_line(default_rules).isNotNull().alias("kept_by_default"),
        record_key(default_rules).alias("default_key"),
        record_key(corrected_rules).alias("corrected_key"),
    )
    previous_keys = {
        "default_above": F.col("default_key"),
        "corrected_above": F.col("corrected_key"),
    }
    default_mandate = F.when(
        F.col("kept_by_default"), F.coalesce("default_key", "default_above")
    )
    corrected_mandate = F.coalesce("corrected_key", "corrected_above")
    assignment_status = (
        F.when(default_mandate.isNull() & corrected_mandate.isNull(), "orphan")
        .when(default_mandate.isNull(), "lost")
        .when(default_mandate == corrected_mandate, "same")
        .otherwise("moved")
    )
    return (
        with_previous_values(parsed_rows, previous_keys, ["portfolio_id"])
        .filter(F.col("address_line").isNotNull())
        .select(
            "portfolio_id",
            "row_no",
            "address_line",
            default_mandate.alias("default_mandate"),
            corrected_mandate.alias("corrected_mandate"),
            assignment_status.alias("fate"),
        )
    )


def address_lines_with_context(
    address_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each address line with its position in its mandate and all of that mandate's lines."""
    splits = split_short_groups(address_rows, ["portfolio_id"])
    single_block_lines, remaining_lines = (address_lines(df, rules) for df in splits)
    single_block_result = group_concat_over(
        single_block_lines, MANDATE_KEY, "address_line", ",", single_block=True
    )
    return single_block_result.unionByName(
        group_concat_over(remaining_lines, MANDATE_KEY, "address_line", ",")
    )
