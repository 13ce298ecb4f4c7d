"""Queries on the archive of past status exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.jobs import archive
from leasewatch.operators.joins import lookup_join
from leasewatch.plans import history
from leasewatch.plans.exports import EXPORT_KEY, export_catalog
from leasewatch.queries.periods import FIRST_LOAD_END, RUN_DATE, month_start
from leasewatch.sources.tables import read_table
from leasewatch.storage.scratch import checkpoint, new_scratch_path


def export_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tenancy register for every archived export.

    One row per accepted export, mandate and tenant, keeping the lease with the latest end date.
    Exports with an invalid end date are recorded separately.
    """
    export_rows = read_table(spark, data_dir, "export_rows")
    return archive.write_export_registers(
        export_rows, new_scratch_path(spark, "exports")
    )


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes between consecutive exports.

    One row per tenancy that was added, removed, extended, shortened or changed type. A change in
    the spelling of a tenant's name appears as one removal and one addition.
    """
    return history.detect_export_changes(read_table(spark, data_dir, "export_rows"))


def register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exports into the tenancy master table in two batches to simulate incremental loads.

    One row per tenancy ever exported, with its latest terms and when it was first and last seen.
    Tenancies missing from the latest export are marked inactive, never deleted.
    """
    export_rows = read_table(spark, data_dir, "export_rows")
    catalog = checkpoint(export_catalog(export_rows))
    output_path = new_scratch_path(spark, "tenancies")
    in_first_load = F.col("complete_at") < FIRST_LOAD_END
    for batch in (catalog.filter(in_first_load), catalog.filter(~in_first_load)):
        archive.merge_exports(
            lookup_join(export_rows, batch, EXPORT_KEY, "semi"), output_path
        )
    return archive.master_table(spark, output_path).read()


def lease_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each tenancy's terms.

    One row per sequence of consecutive exports with the same type and end date. ``valid_to`` is
    exclusive and null for the current version.
    """
    export_rows = read_table(spark, data_dir, "export_rows")
    return archive.write_lease_history(export_rows, new_scratch_path(spark, "history"))


def backlog_as_known(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute the point-in-time backlog for the last 18 monthly reminders.

    One row per portfolio and month start by which an accepted export had fully arrived, with total
    and in-notice tenancy counts based only on the data available at the time.
    """
    export_rows = read_table(spark, data_dir, "export_rows")
    return history.compute_point_in_time_backlog(
        export_rows, month_start(as_of, -17), month_start(as_of)
    )


def renewal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute renewal rates for tenancies in notice.

    One row per type code. Each tenancy in notice in an export counts as one case, classified as
    extended, removed or still pending based on the next export.
    """
    return history.compute_renewal_rates(read_table(spark, data_dir, "export_rows"))
