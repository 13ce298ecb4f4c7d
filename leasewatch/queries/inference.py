"""Queries for entity resolution, layout inference, lease type imputation and renewal prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leasewatch.jobs import predictions
from leasewatch.plans import layouts, matching, standardization
from leasewatch.queries import leases
from leasewatch.queries.periods import RUN_DATE, TRAINING_END
from leasewatch.rules import CORRECTED_RULES
from leasewatch.sources.sheets import read_foreign_sheets, read_stored_sheets
from leasewatch.sources.tables import read_table
from leasewatch.storage.scratch import new_scratch_path


def near_duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of mandates with near-duplicate addresses.

    One row per pair, within or across portfolios, with a trigram similarity of at least 0.8. There
    are no false positives and identical addresses always match, but a few pairs near the threshold
    may be missed.
    """
    return matching.near_duplicate_addresses(
        leases.address_book_corrected(spark, data_dir)
    )


def property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mandates into properties using connected components of similar addresses.

    One row per mandate whose address has at least three alphanumeric characters. Each property is
    identified by its smallest mandate key. Fewer than one link in 10,000 is missed, even at the
    similarity threshold.
    """
    return matching.property_groups(leases.address_book_corrected(spark, data_dir))


def address_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize addresses for mailing or geocoding.

    One row per mandate, with building, number, street, postcode, town and annexes normalized to
    uppercase, plus the formatted address lines.
    """
    return standardization.standardize_addresses(
        leases.address_book_corrected(spark, data_dir)
    )


def tenant_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each tenant's name.

    One row per portfolio and name. Clusters are connected components of names within edit distance
    1, and the most frequent spelling is the canonical name.
    """
    return matching.cluster_tenant_names(read_table(spark, data_dir, "status_rows"))


def linked_mandates(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Group linked mandates that may be affected by the same decision.

    One row per mandate in the register. Two mandates are linked if they share a tenant within a
    portfolio or an address in any portfolio. Each connected component forms a group.
    """
    return matching.group_linked_mandates(
        read_stored_sheets(spark, data_dir, CORRECTED_RULES), as_of
    )


def sheet_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each portfolio's column positions and header lines from its cell values.

    One row per portfolio, with the positions of the six columns that the reminder requires and the
    failure reason if its leases cannot be extracted.
    """
    return layouts.infer_layouts(read_stored_sheets(spark, data_dir))


def sheet_layout_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each portfolio's leases using an inferred layout.

    One row per lease, with its address, if any, and its source column positions. Moved columns are
    handled, and tenant names are never taken from a caption or another record. A portfolio with no
    extracted leases has a single row with the failure reason.
    """
    return layouts.extract_leases_with_inferred_layouts(
        read_stored_sheets(spark, data_dir, CORRECTED_RULES)
    )


def foreign_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the layouts of reports exported by external systems.

    One row per portfolio with such a report, with the same schema as ``sheet_layouts``.
    """
    return layouts.infer_layouts(read_foreign_sheets(spark, data_dir))


def foreign_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the leases of portfolios managed in external systems.

    One row per lease, or per portfolio with none, with the same schema as ``sheet_layout_inference``.
    """
    return layouts.extract_leases_with_inferred_layouts(
        read_foreign_sheets(spark, data_dir, CORRECTED_RULES)
    )


def lease_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the type of leases whose code is missing or unknown.

    One row per imputed or holdout lease. Leases with a known code on every fifth sheet row form the
    holdout set used to measure accuracy.
    """
    status_rows_df = read_table(spark, data_dir, "status_rows")
    return predictions.write_type_predictions(
        status_rows_df, new_scratch_path(spark, "types")
    )


def renewal_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tenancies in their notice period by renewal probability.

    One row per such tenancy in each export after the training period, with the predicted
    probability and the actual outcome once it appears in a later export.
    """
    export_rows_df = read_table(spark, data_dir, "export_rows")
    output_path = new_scratch_path(spark, "renewals")
    return predictions.write_renewal_predictions(
        export_rows_df, TRAINING_END, output_path
    )
