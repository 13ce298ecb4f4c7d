"""Clean the feed of historical status sheets.

An export is a full point-in-time snapshot of a portfolio's sheet. Its rows may arrive late,
duplicated or out of order. Leases have no ID, so they are tracked over time as tenancies, keyed by
mandate and tenant.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasewatch.operators.blocks import BLOCK_COLUMN, fill_backward
from leasewatch.operators.joins import lookup_join
from leasewatch.plans.register import (
    LEASE_COLUMNS,
    is_invalid_lease,
    is_lease_or_tenant,
    parse_status_cells,
)
from leasewatch.rules import DEFAULT_RULES, Rules

EXPORT_KEY = ("portfolio_id", "exported_at")
TENANCY_KEY = ("portfolio_id", "mandate_id", "tenant")

_CELL_NAMES = {
    "c0": "mandate_id",
    "c3": "tenant",
    "c17": "type_code",
    "c19": "end_text",
}


def export_lines(export_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse every feed row into the column names and types of a status report line."""
    return parse_status_cells(export_rows.withColumnsRenamed(_CELL_NAMES), rules)


def export_catalog(export_rows: DataFrame) -> DataFrame:
    """Return one row per export with its latest arrival time and first invalid lease row, if any."""
    return (
        export_lines(export_rows)
        .groupBy(*EXPORT_KEY)
        .agg(
            F.max("landed_at").alias("complete_at"),
            F.min(F.when(is_invalid_lease(), F.col("row_no"))).alias("first_bad_row"),
        )
    )


def prune_rows_for_catalog(export_rows: DataFrame) -> DataFrame:
    """Return a feed that yields the same catalog but keeps cell values only for invalid leases.

    Spark can push the filter and projection below any join that selects the rows, which it cannot
    do with the catalog's aggregation.
    """
    invalid_leases = export_lines(export_rows).filter(is_invalid_lease())
    return invalid_leases.unionByName(
        export_rows.select(*EXPORT_KEY, "landed_at"), allowMissingColumns=True
    )


def rejected_exports(catalog: DataFrame) -> DataFrame:
    """Return the exports rejected in full because they contain an invalid end date."""
    return catalog.filter(F.col("first_bad_row").isNotNull())


def accepted_exports(catalog: DataFrame) -> DataFrame:
    """Return valid exports with the timestamps of the portfolio's previous and next valid export."""
    export_window = Window.partitionBy("portfolio_id").orderBy("exported_at")
    return catalog.filter(F.col("first_bad_row").isNull()).select(
        *EXPORT_KEY,
        "complete_at",
        F.lag("exported_at").over(export_window).alias("previous_at"),
        F.lead("exported_at").over(export_window).alias("next_at"),
    )


def export_leases(export_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the deduplicated lease lines of every export, valid or not, with their tenants.

    Like the fill operators, this adds ``BLOCK_COLUMN`` and leaves the rows partitioned by export
    and block.
    """
    lines = export_lines(export_rows, rules).filter(is_lease_or_tenant())
    leases = fill_backward(lines, "tenant", EXPORT_KEY).filter("is_lease")
    # Duplicates get the same fill value and share a block, so deduplication needs no extra shuffle.
    return leases.select(*EXPORT_KEY, BLOCK_COLUMN, *LEASE_COLUMNS).distinct()


def tenancies(
    export_rows: DataFrame, exports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per tenancy in each of ``exports``, joined with that export's columns.

    A tenancy with multiple leases is represented by the one with the latest end date.
    """
    latest_first = F.struct(-F.unix_date("end_date"), "row_no", "type_code", "end_date")
    # Pre-aggregate each block locally, so even a skewed tenancy shuffles only one row per block.
    block_aggregates = (
        export_leases(export_rows, rules)
        .groupBy(*TENANCY_KEY, "exported_at", BLOCK_COLUMN)
        .agg(F.min(latest_first).alias("lease"), F.count("*").alias("leases"))
    )
    # Co-locate all exports of a tenancy in one partition for downstream merges and comparisons.
    tenancies = (
        block_aggregates.repartition(*TENANCY_KEY)
        .groupBy(*TENANCY_KEY, "exported_at")
        .agg(F.min("lease").alias("lease"), F.sum("leases").alias("leases"))
        .select("*", "lease.*")
        .select(*EXPORT_KEY, *LEASE_COLUMNS, "leases")
    )
    return lookup_join(tenancies, exports, EXPORT_KEY)
