"""Discover each portfolio's address and status reports by file name."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.dates import format_file_date, utc_date
from leasewatch.operators.joins import lookup_join

# File name substring that identifies each report kind.
NAME_FRAGMENTS = {"address": "adresse", "status": "tuation"}
KINDS = tuple(NAME_FRAGMENTS)


def match_report_kinds() -> Column:
    """Return the report kinds matching the file name in ``path``. Lock and hidden files never match."""
    file_name = F.substring_index("path", "/", -1)
    matches = [
        F.when(file_name.rlike(rf"(?is)\A(?!~\$|\.).*{fragment}.*\.xlsx\z"), kind)
        for kind, fragment in NAME_FRAGMENTS.items()
    ]
    return F.array_compact(F.array(*matches))


def find_candidate_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file and report ``kind`` that its name matches."""
    return files_df.withColumn("kind", F.explode(match_report_kinds()))


def select_report_files(files_df: DataFrame) -> DataFrame:
    """Select the file with the lexicographically smallest path for each portfolio and report kind."""
    return (
        find_candidate_files(files_df)
        .groupBy("portfolio_id", "kind")
        .agg(
            F.min(F.struct("path", "modified_at")).alias("file"),
            F.count("*").alias("candidates"),
        )
        .select("portfolio_id", "kind", "file.*", "candidates")
    )


def discover_files(files_df: DataFrame) -> DataFrame:
    """List candidate files with a ``chosen`` flag and the candidate count per portfolio and kind."""
    selected_files_df = select_report_files(files_df).select(
        "portfolio_id", "kind", "candidates", F.col("path").alias("chosen_path")
    )
    is_selected = (F.col("path") == F.col("chosen_path")).alias("chosen")
    return lookup_join(
        find_candidate_files(files_df), selected_files_df, ["portfolio_id", "kind"]
    ).select("portfolio_id", "kind", "path", "candidates", is_selected)


def get_status_sources(selected_files_df: DataFrame) -> DataFrame:
    """Return the path and date of each portfolio's selected status workbook, as shown in its email."""
    return selected_files_df.filter(F.col("kind") == "status").select(
        "portfolio_id",
        F.col("path").alias("source_path"),
        format_file_date("modified_at").alias("source_date"),
        F.col("modified_at").alias("source_modified_at"),
    )


def get_file_provenance(files_df: DataFrame, as_of: date) -> DataFrame:
    """Return each reminder's status workbook, its age and the number of newer candidates skipped."""
    candidates_df = find_candidate_files(files_df).filter(F.col("kind") == "status")
    age_days = F.datediff(F.lit(as_of), utc_date("source_modified_at")).alias(
        "age_days"
    )
    return (
        lookup_join(
            candidates_df,
            get_status_sources(select_report_files(files_df)),
            ["portfolio_id"],
        )
        .groupBy("portfolio_id", "source_path", "source_date", age_days)
        .agg(
            F.count_if(F.col("modified_at") > F.col("source_modified_at")).alias(
                "newer_files"
            )
        )
    )
