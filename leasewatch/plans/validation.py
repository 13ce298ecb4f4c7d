"""Validate each portfolio's reports before a reminder is sent, and report the failure reason.

Stored sheets and delivered workbooks are both aggregated, in one pass, into the same validation
statistics per portfolio. The verdict is the first check that fails on those statistics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.plans.register import (
    get_invalid_leases,
    is_invalid_lease,
    parse_status_rows,
)
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources.discovery import KINDS, match_report_kinds
from leasewatch.sources.sheets import Sheets

OK = "ok"
BAD_END_DATE = "bad_end_date"
NO_FILES = "no_files"

# Sentinel width for a workbook that could not be opened.
_UNREADABLE_WIDTH = -1


def compute_sheet_verdicts(sheets: Sheets) -> DataFrame:
    """Compute the ``verdict`` of each portfolio with at least one sheet row."""
    return _compute_sheet_stats(sheets).select(
        "portfolio_id", _verdict_expr(sheets.rules)
    )


def filter_valid_portfolios(verdicts: DataFrame) -> DataFrame:
    """Return the IDs of portfolios whose verdict is ``ok``."""
    return verdicts.filter(F.col("verdict") == OK).select("portfolio_id")


def get_ready_portfolios(sheets: Sheets) -> DataFrame:
    """Return the IDs of portfolios whose stored sheets pass validation."""
    return filter_valid_portfolios(compute_sheet_verdicts(sheets))


def sheet_validation(sheets: Sheets, portfolios: DataFrame) -> DataFrame:
    """Return every known portfolio's verdict, first invalid lease and ``can_mail`` flag."""
    first_bad_texts = (
        get_invalid_leases(sheets.status_rows, sheets.rules)
        .groupBy("portfolio_id")
        .agg(F.min_by("end_text", "row_no").alias("first_bad_text"))
    )
    stats = _compute_sheet_stats(sheets).join(first_bad_texts, "portfolio_id", "left")
    return stats.join(portfolios, "portfolio_id", "full").select(
        "portfolio_id",
        _verdict_expr(sheets.rules),
        F.zeroifnull("bad_rows").alias("bad_rows"),
        "first_bad_row",
        "first_bad_text",
        (F.col("sender").isNotNull() & F.col("recipient").isNotNull()).alias(
            "can_mail"
        ),
    )


def with_workbook_verdicts(
    portfolios: DataFrame, decoded_rows: DataFrame, rules: Rules
) -> DataFrame:
    """Add each portfolio's ``verdict``, ``bad_rows`` and ``first_bad_row`` from its workbooks."""
    width = F.when(F.col("error").isNull(), F.zeroifnull(F.array_size("cells")))
    stats = _compute_validation_stats(
        decoded_rows.withColumn("width", width.otherwise(_UNREADABLE_WIDTH)), rules
    )
    return portfolios.join(stats, "portfolio_id", "left").select(
        *portfolios.columns, _verdict_expr(rules), "bad_rows", "first_bad_row"
    )


def validate_workbooks(
    files: DataFrame, decoded_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the verdict of each portfolio in ``files``, with the file and rows that failed.

    A row with a null ``path`` is a placeholder for a portfolio that was expected to deliver files.
    """
    portfolios = (
        files.withColumn("kinds", match_report_kinds())
        .groupBy("portfolio_id")
        .agg(
            F.count("path").alias("files"),
            *(
                F.min(F.when(F.array_contains("kinds", kind), F.col("path"))).alias(
                    f"{kind}_path"
                )
                for kind in KINDS
            ),
        )
    )
    verdict = F.col("verdict")
    failed_path = F.when(verdict.endswith("_address"), F.col("address_path"))
    return with_workbook_verdicts(portfolios, decoded_rows, rules).select(
        "portfolio_id",
        F.when(F.col("files") == 0, NO_FILES).otherwise(verdict).alias("verdict"),
        failed_path.when(verdict != OK, F.col("status_path")).alias("path"),
        F.when(verdict == BAD_END_DATE, F.col("bad_rows")).alias("bad_rows"),
        F.when(verdict == BAD_END_DATE, F.col("first_bad_row")).alias("first_bad_row"),
    )


def _compute_sheet_stats(sheets: Sheets) -> DataFrame:
    return _compute_validation_stats(
        sheets.all_rows().withColumn("width", F.array_size("cells")), sheets.rules
    )


def _compute_validation_stats(rows: DataFrame, rules: Rules) -> DataFrame:
    is_status = F.col("kind") == "status"
    bad_row = F.when(is_status & is_invalid_lease(), F.col("row_no"))
    return (
        parse_status_rows(rows, rules)
        .withColumn("bad_row", bad_row)
        .groupBy("portfolio_id")
        .agg(
            F.max(F.when(~is_status, F.col("width"))).alias("address_width"),
            F.max(F.when(is_status, F.col("width"))).alias("status_width"),
            F.count("bad_row").alias("bad_rows"),
            F.min("bad_row").alias("first_bad_row"),
        )
    )


def _verdict_expr(rules: Rules) -> Column:
    return F.coalesce(
        _report_problem("address", rules.address_layout.width),
        _report_problem("status", rules.status_layout.width),
        F.when(F.col("bad_rows") > 0, BAD_END_DATE).otherwise(OK),
    ).alias("verdict")


def _report_problem(kind: str, min_width: int) -> Column:
    width = F.col(f"{kind}_width")
    return (
        F.when(width.isNull(), f"no_{kind}")
        .when(width == _UNREADABLE_WIDTH, f"unreadable_{kind}")
        .when(width < min_width, f"narrow_{kind}")
    )
