"""Profile the raw reports and files before any business rules are applied."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.dates import parse_date_strict
from leasewatch.functions.text import cell
from leasewatch.operators.joins import lookup_join
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources.discovery import match_report_kinds
from leasewatch.sources.sheets import Sheets
from leasewatch.storage.scratch import checkpoint

_POSITION_COLUMNS = ["kind", "cell_no"]


def explode_non_null_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with its position ``cell_no`` and value ``cell_text``."""
    cells = rows.select("*", F.posexplode("cells").alias("cell_no", "cell_text")).drop(
        "cells"
    )
    return cells.filter(F.col("cell_text").isNotNull())


def profile_columns(sheets: Sheets) -> DataFrame:
    """Compute non-null, portfolio, distinct and date counts and max length per report column."""
    cells = explode_non_null_cells(sheets.all_rows())
    # Pre-aggregate so that each distinct value is parsed and measured only once.
    text_counts = cells.groupBy(*_POSITION_COLUMNS, "cell_text").count()
    is_date = parse_date_strict(F.col("cell_text")).isNotNull()
    column_stats = text_counts.groupBy(*_POSITION_COLUMNS).agg(
        F.sum("count").alias("filled"),
        F.count("*").alias("distinct_values"),
        F.sum(F.when(is_date, F.col("count")).otherwise(0)).alias("date_cells"),
        F.max(F.length("cell_text")).alias("max_chars"),
    )
    portfolio_counts = cells.groupBy(*_POSITION_COLUMNS).agg(
        F.count_distinct("portfolio_id").alias("portfolio_count")
    )
    return column_stats.join(portfolio_counts, _POSITION_COLUMNS).select(
        *_POSITION_COLUMNS,
        "filled",
        "portfolio_count",
        "distinct_values",
        "date_cells",
        "max_chars",
    )


def find_frequent_cell_texts(sheets: Sheets, min_support: float = 0.01) -> DataFrame:
    """Find values that occur at a position in at least a ``min_support`` fraction of a report's rows.

    A frequent-items sketch per position avoids shuffling every distinct value. It is sized to keep
    the count error below 10% of the threshold, so no value at the threshold is missed and none
    below 80% of it is reported.
    """
    tolerance = min_support / 10
    top_k = math.ceil(1 / (min_support - 2 * tolerance))
    max_items_tracked = math.ceil(4 / tolerance)
    rows = sheets.all_rows()
    frequent_items = (
        explode_non_null_cells(rows)
        .groupBy(*_POSITION_COLUMNS)
        .agg(
            F.expr(f"approx_top_k(cell_text, {top_k}, {max_items_tracked})").alias(
                "top"
            )
        )
        .select(*_POSITION_COLUMNS, F.inline("top").alias("cell_text", "occurrences"))
    )
    return (
        frequent_items.join(rows.groupBy("kind").count(), "kind")
        .filter(F.col("occurrences") >= F.col("count") * (min_support - tolerance))
        .drop("count")
    )


def detect_layout_drift(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Locate each status sheet's type and end date columns and flag drift from the expected layout.

    Only letter codes identify the type column, since lot numbers look like numeric codes.
    """
    layout = rules.status_layout
    keyed_cells = F.when(cell(layout.mandate).isNotNull(), F.col("cells"))
    text = F.col("cell_text")
    is_code = text.isin([code for code in rules.type_codes if code.isalpha()])
    position_stats = (
        status_rows.select(
            "portfolio_id",
            F.posexplode_outer(keyed_cells).alias("cell_no", "cell_text"),
        )
        .groupBy("portfolio_id", F.when(is_code, F.col("cell_no")).alias("code_at"))
        .agg(
            F.count("*").alias("cells"),
            F.max(F.when(parse_date_strict(text).isNotNull(), F.col("cell_no"))).alias(
                "date_at"
            ),
        )
    )
    most_codes_first = F.when(
        F.col("code_at").isNotNull(), F.struct(-F.col("cells"), "code_at")
    )
    detected_positions = position_stats.groupBy("portfolio_id").agg(
        F.min_by("code_at", most_codes_first).alias("type_cell"),
        F.max("date_at").alias("date_cell"),
    )
    has_drifted = (F.col("type_cell") != layout.type_code) | (
        F.col("date_cell") != layout.end_date
    )
    return detected_positions.withColumn("drifted", has_drifted.eqNullSafe(True))


def find_duplicate_workbooks(files: DataFrame) -> DataFrame:
    """Find byte-identical report files. SHA-256 digests are shuffled instead of file contents."""
    reports = files.filter(
        (F.size(match_report_kinds()) > 0) & (F.length("content") > 0)
    )
    digest = F.sha2("content", 256).alias("sha")
    digests = checkpoint(reports.select("path", "portfolio_id", digest))
    groups = digests.groupBy("sha").agg(
        F.min("path").alias("first_path"),
        F.count("*").alias("copies"),
        F.count_distinct("portfolio_id").alias("portfolio_count"),
    )
    return lookup_join(digests, groups.filter(F.col("copies") > 1), ["sha"]).drop("sha")
