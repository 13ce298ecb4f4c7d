"""Entity resolution: fuzzy-match properties and tenants, and group related mandates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.notice import in_notice
from leasewatch.functions.sketches import trigram_set
from leasewatch.functions.text import normalize_alphanumeric
from leasewatch.operators.components import edges_by_shared_key, with_components
from leasewatch.operators.joins import lookup_join
from leasewatch.operators.partitioning import hash_repartition
from leasewatch.operators.ranking import with_unique_ids
from leasewatch.operators.similarity import (
    BandingConfig,
    find_spanning_edges,
    one_edit_edges,
    find_similar_pairs,
)
from leasewatch.plans.addresses import MANDATE_KEY, address_book
from leasewatch.plans.tenants import get_leases_with_name_keys, named_leases
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources.sheets import Sheets
from leasewatch.storage.scratch import checkpoint

# Mandates that share an address are split into tiles of about this size on each side of a pairing.
_TILE_SIZE = 1_000

# One missed edge can split a component, so grouping uses twice as many LSH bands as pair matching.
_GROUP_BANDING = BandingConfig(bands=40)


def near_duplicate_addresses(book: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find mandate pairs whose addresses have a trigram similarity of at least ``threshold``.

    Addresses are deduplicated before comparison and expanded to mandate pairs only at the end. The
    output is quadratic in the number of mandates per address; ``property_groups`` is the compact
    alternative, with one row per mandate.
    """
    mandates, distinct_addresses = _deduplicate_addresses(book)
    exact_matches = distinct_addresses.filter(F.col("copies") > 1).select(
        F.col("id").alias("id_a"),
        F.col("id").alias("id_b"),
        F.lit(1.0).alias("similarity"),
    )
    matches = find_similar_pairs(
        _with_trigrams(distinct_addresses), threshold
    ).unionByName(exact_matches)

    tile = F.pmod(F.xxhash64(*MANDATE_KEY), F.ceil(F.col("copies") / _TILE_SIZE))
    tiles = mandates.groupBy("id", tile).agg(F.collect_list(F.struct(*MANDATE_KEY)))
    for side in "ab":
        matches = lookup_join(
            matches, tiles.toDF(f"id_{side}", f"tile_{side}", side), [f"id_{side}"]
        )
    pairs = hash_repartition(matches, "id_a", "tile_a", "id_b", "tile_b")
    pairs = pairs.withColumn("a", F.explode("a")).withColumn("b", F.explode("b"))
    return (
        pairs.filter((F.col("id_a") != F.col("id_b")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity"
        )
        .select("a.*", "b.*", "similarity")
        .toDF("portfolio_a", "mandate_a", "portfolio_b", "mandate_b", "similarity")
    )


def property_groups(book: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group mandates into connected components by address similarity, labelled by the minimum key.

    At a threshold of 0.8, the false negative rate is below 1 in 10,000 for an edge exactly at the
    threshold and far lower for closer matches. Edge detection is independent of other addresses.
    """
    mandates, distinct_addresses = _deduplicate_addresses(book)
    edges = find_spanning_edges(
        _with_trigrams(distinct_addresses), threshold, _GROUP_BANDING
    )
    members = checkpoint(
        with_components(mandates.withColumnRenamed("id", "node"), edges)
    )
    groups = members.groupBy("component").agg(
        F.min(F.struct(*MANDATE_KEY)).alias("least"), F.count("*").alias("mandates")
    )
    return lookup_join(members, groups, ["component"]).select(
        *MANDATE_KEY,
        F.col("least.portfolio_id").alias("property_portfolio"),
        F.col("least.mandate_id").alias("property_mandate"),
        "mandates",
    )


def cluster_tenant_names(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster each portfolio's tenant names by transitively linking names one edit apart.

    Each cluster is named after the spelling with the most leases.
    """
    leases_by_name = named_leases(status_rows, rules).groupBy(
        "portfolio_id", "name_key"
    )
    names = with_unique_ids(leases_by_name.agg(F.count("*").alias("leases")), "node")
    members = with_components(
        names, one_edit_edges(names, "name_key", ["portfolio_id"])
    )
    clusters = members.groupBy("component").agg(
        F.min_by("name_key", F.struct(-F.col("leases"), "name_key")).alias(
            "cluster_name"
        ),
        F.count("*").alias("spellings"),
    )
    return lookup_join(members, clusters, ["component"]).drop("node", "component")


def group_linked_mandates(sheets: Sheets, as_of: date) -> DataFrame:
    """Group mandates transitively by shared tenant (within a portfolio) or address (across all).

    Each group is labelled by its minimum mandate key, with counts of mandates and leases in notice.
    """
    node = F.concat_ws(":", *MANDATE_KEY).alias("node")
    mandate_tenants = checkpoint(
        get_leases_with_name_keys(sheets.status_rows, sheets.rules)
        .groupBy(*MANDATE_KEY, "name_key")
        .agg(F.count_if(in_notice(as_of, sheets.rules)).alias("in_notice"))
    )
    tenant_keys = mandate_tenants.dropna(subset="name_key").select(
        F.concat_ws(":", F.lit("tenant"), "portfolio_id", "name_key").alias("key"), node
    )
    address_keys = address_book(sheets.address_rows, sheets.rules).select(
        F.concat_ws(":", F.lit("address"), "address").alias("key"), node
    )
    mandates = mandate_tenants.groupBy(*MANDATE_KEY).agg(
        node, F.sum("in_notice").alias("in_notice")
    )
    members = with_components(
        mandates, edges_by_shared_key(tenant_keys.unionByName(address_keys))
    )
    groups = members.groupBy("component").agg(
        F.min(F.struct(*MANDATE_KEY)).alias("least"),
        F.count("*").alias("group_size"),
        F.sum("in_notice").alias("group_in_notice"),
    )
    return lookup_join(members, groups, ["component"]).select(
        *MANDATE_KEY,
        F.col("least.portfolio_id").alias("group_portfolio"),
        F.col("least.mandate_id").alias("group_mandate"),
        "group_size",
        "group_in_notice",
    )


def _deduplicate_addresses(book: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the mandates with their address's ``id`` and ``copies``, and the distinct addresses."""
    normalized = checkpoint(
        book.select(
            *MANDATE_KEY, normalize_alphanumeric(F.col("address")).alias("text")
        )
    )
    by_address = normalized.filter(F.length("text") >= 3).groupBy("text")
    distinct_addresses = with_unique_ids(
        by_address.agg(F.count("*").alias("copies")), "id"
    )
    return (
        lookup_join(normalized, distinct_addresses, ["text"]).drop("text"),
        distinct_addresses,
    )


def _with_trigrams(addresses: DataFrame) -> DataFrame:
    return addresses.withColumn("tokens", trigram_set(F.col("text")))
