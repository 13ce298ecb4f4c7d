"""Parse merged free-text addresses into components and convert them to standard postal format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.functions import postal
from leasewatch.operators.joins import lookup_join
from leasewatch.plans.addresses import MANDATE_KEY
from leasewatch.storage.scratch import checkpoint

_STREET_LINE_COLUMNS = ("house_number", "number_suffix", "street_type", "street_name")
_TOWN_LINE_COLUMNS = ("postcode", "town", "cedex")


def standardize_addresses(
    addresses: DataFrame, max_edit_distance: int = 1
) -> DataFrame:
    """Return each address with its components, ``postal_lines`` and a ``deliverable`` flag.

    A town within ``max_edit_distance`` edits of the majority town for its postcode is treated as
    a misspelling, replaced with that town and flagged as ``town_corrected``.
    """
    normalized = F.col("spelled")
    building = F.nullif(
        _format_postal_line("building", "after_street", "after_town"), F.lit("")
    )
    parsed = checkpoint(
        addresses.withColumn("spelled", postal.normalize_address(F.col("address")))
        .withColumns(postal.split_at_town(normalized))
        .withColumns(postal.split_at_street(F.col("delivery_point")))
        .withColumns(
            {
                "cedex": postal.extract_cedex(normalized),
                "units": postal.units(normalized),
            }
        )
        .withColumns(
            {"post_box": postal.extract_post_box(normalized), "building": building}
        )
        .withColumn("street", postal.split_street(F.col("street")))
        .select("*", "street.*")
        .drop("spelled", "delivery_point", "street", "after_street", "after_town")
    )
    is_misspelled = (
        F.levenshtein("town", "usual_town", max_edit_distance) > 0
    ).eqNullSafe(True)
    corrected = lookup_join(
        parsed, _find_majority_towns(parsed), ["postcode"], "left"
    ).withColumns(
        {
            "town": F.when(is_misspelled, F.col("usual_town")).otherwise(F.col("town")),
            "town_corrected": is_misspelled,
        }
    )
    postal_lines = F.array(
        _format_postal_line("building"),
        _format_postal_line(*_STREET_LINE_COLUMNS),
        _format_postal_line("post_box"),
        _format_postal_line(*_TOWN_LINE_COLUMNS),
    )
    is_deliverable = F.col("street_name").isNotNull() & F.col("town").isNotNull()
    return corrected.select(
        *MANDATE_KEY,
        "address",
        "building",
        *_STREET_LINE_COLUMNS,
        "post_box",
        *_TOWN_LINE_COLUMNS,
        "units",
        F.array_remove(postal_lines, "").alias("postal_lines"),
        "town_corrected",
        is_deliverable.alias("deliverable"),
    )


def _find_majority_towns(parsed: DataFrame) -> DataFrame:
    """Return the town used by over half of each postcode's addresses, if any, ignoring nulls."""
    return (
        parsed.dropna(subset="town")
        .groupBy("postcode", "town")
        .count()
        .groupBy("postcode")
        .agg(
            F.max_by("town", "count").alias("usual_town"),
            (2 * F.max("count") > F.sum("count")).alias("has_majority"),
        )
        .filter("has_majority")
    )


def _format_postal_line(*columns: str) -> Column:
    return F.concat_ws(" ", *columns)
