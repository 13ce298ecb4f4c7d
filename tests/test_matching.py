"""Test near-duplicate addresses, name clusters and linked mandates against brute-force results."""

import math
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from leasewatch.operators import similarity
from leasewatch.plans import matching
from leasewatch.queries import inference
from tests.support.brute_force import (
    find_components,
    is_one_edit_apart,
    similar_pairs,
    trigrams,
)
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.rows import make_df

ADDRESS_BOOK_SCHEMA = "portfolio_id bigint, mandate_id string, address string"


def collect_pairs(pairs_df):
    rows = collect_rows(pairs_df)
    pairs = {(row[:2], row[2:4]): row[4] for row in rows}
    assert len(pairs) == len(rows)
    return pairs


def test_near_duplicate_addresses_and_property_groups(spark, any_dir):
    address_rows = collect_rows(run_sql(any_dir, "address_book_corrected"))
    trigram_sets = {row[:2]: trigrams(row[2]) for row in address_rows}
    expected_pairs = similar_pairs(trigram_sets, 0.8)
    actual_pairs = collect_pairs(inference.near_duplicate_addresses(spark, any_dir))
    missed_pairs = expected_pairs.keys() - actual_pairs.keys()
    assert actual_pairs and actual_pairs.items() <= expected_pairs.items()
    assert len(missed_pairs) <= math.ceil(0.02 * len(expected_pairs))
    assert all(expected_pairs[pair] < 1 for pair in missed_pairs)

    groups = find_components(
        [mandate for mandate in trigram_sets if trigram_sets[mandate]], expected_pairs
    )
    expected_groups = [
        (*mandate, *min(group), len(group)) for mandate, group in groups.items()
    ]
    assert_same_rows(inference.property_groups(spark, any_dir), expected_groups)


def test_many_unrelated_addresses_do_not_affect_pairs_or_groups(spark, data_dir):
    addresses_df = spark.createDataFrame(run_sql(data_dir, "address_book_corrected"))
    unrelated_df = spark.range(100_000).selectExpr(
        "-1L", "string(id)", "md5(string(id))"
    )
    for transform in (matching.near_duplicate_addresses, matching.property_groups):
        baseline_df = transform(addresses_df)
        combined_df = transform(addresses_df.union(unrelated_df))
        assert_same_rows(combined_df.filter(combined_df[0] >= 0), baseline_df)


def test_units_in_one_building_are_grouped_with_few_comparisons(spark, monkeypatch):
    num_units = 20_000
    candidate_counts = []
    original_measured = similarity._measured

    def measured_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_measured(candidates_df, *args)

    monkeypatch.setattr(similarity, "_measured", measured_spy)
    address = F.concat(
        F.lit("Résidence Beau Soleil 12 boulevard des Lilas 75011 Paris lot "), "id"
    )
    addresses_df = (
        spark.range(num_units)
        .select(F.col("id").cast("string"))
        .select(F.lit(1), "id", address)
    )
    groups_df = matching.property_groups(
        addresses_df.toDF("portfolio_id", "mandate_id", "address")
    )
    assert_same_rows(
        groups_df.groupBy("property_mandate", "mandates").count(),
        [("0", num_units, num_units)],
    )
    assert sum(candidate_counts) < 10 * num_units


def test_grouping_builds_postings_only_for_addresses_with_candidate_matches(
    spark, monkeypatch
):
    posting_counts = []
    original_postings = similarity._postings

    def postings_spy(sketches_df):
        posting_counts.append(original_postings(sketches_df).count())
        return original_postings(sketches_df)

    monkeypatch.setattr(similarity, "_postings", postings_spy)
    near_duplicates = [
        (1, "a", "12 rue des Lilas 75011 Paris"),
        (1, "b", "2 rue des Lilas 75011 Paris"),
    ]
    unrelated_df = spark.range(2_000).selectExpr("2L", "string(id)", "md5(string(id))")
    groups_df = matching.property_groups(
        make_df(spark, ADDRESS_BOOK_SCHEMA, near_duplicates).union(unrelated_df)
    )
    assert_same_rows(groups_df.groupBy("mandates").count(), [(1, 2_000), (2, 2)])
    assert 0 < sum(posting_counts) < 20


def test_duplicate_addresses_are_paired_once_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(matching, "_TILE_SIZE", 4)
    address = "12 rue des Lilas 75011 Paris"
    spellings = [address, address.upper().replace(" ", ", "), address[1:]]
    address_rows = [(i % 2, f"M{i}", spellings[i % 3]) for i in range(30)]
    address_rows += [(0, "short", "é 1"), (1, "short", "é 1")]
    expected_pairs = similar_pairs(
        {row[:2]: trigrams(row[2]) for row in address_rows}, 0.8
    )
    assert len(expected_pairs) == math.comb(30, 2)
    assert (
        collect_pairs(
            matching.near_duplicate_addresses(
                make_df(spark, ADDRESS_BOOK_SCHEMA, address_rows)
            )
        )
        == expected_pairs
    )


def test_tenant_name_clusters(spark, any_dir):
    tenant_names = run_sql(
        any_dir, "named_leases", "SELECT portfolio_id, name_key FROM result"
    )
    counts_by_portfolio = defaultdict(Counter)
    for portfolio_id, name in collect_rows(tenant_names):
        counts_by_portfolio[portfolio_id][name] += 1
    expected = []
    for portfolio_id, lease_counts in counts_by_portfolio.items():
        one_edit_pairs = (
            pair for pair in combinations(lease_counts, 2) if is_one_edit_apart(*pair)
        )
        for name, cluster in find_components(lease_counts, one_edit_pairs).items():
            _, canonical_name = min(
                (-lease_counts[spelling], spelling) for spelling in cluster
            )
            expected.append(
                (portfolio_id, name, lease_counts[name], canonical_name, len(cluster))
            )
    assert max(row[-1] for row in expected) > 2
    assert_same_rows(inference.tenant_name_clusters(spark, any_dir), expected)


def test_linked_mandates(spark, any_dir):
    build_query = "SELECT portfolio_id, mandate_id, {} FROM result".format
    in_notice_counts = Counter()
    leases = collect_rows(run_sql(any_dir, "dated_leases", build_query("in_notice")))
    for portfolio_id, mandate_id, in_notice in leases:
        in_notice_counts[portfolio_id, mandate_id] += in_notice
    mandates_by_key = defaultdict(list)
    for portfolio_id, mandate_id, name in collect_rows(
        run_sql(any_dir, "named_leases", build_query("name_key"))
    ):
        mandates_by_key[portfolio_id, name].append((portfolio_id, mandate_id))
    for portfolio_id, mandate_id, address in collect_rows(
        run_sql(any_dir, "address_book_corrected")
    ):
        if (portfolio_id, mandate_id) in in_notice_counts:
            mandates_by_key[address].append((portfolio_id, mandate_id))
    edges = (
        pair
        for mandates in mandates_by_key.values()
        for pair in combinations(mandates, 2)
    )
    expected = [
        (
            *mandate,
            *min(group),
            len(group),
            sum(in_notice_counts[member] for member in group),
        )
        for mandate, group in find_components(in_notice_counts, edges).items()
    ]
    assert_same_rows(inference.linked_mandates(spark, any_dir), expected)
