"""Test connected components and similarity search against brute-force implementations."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from leasewatch.operators.components import connected_components, edges_by_shared_key
from leasewatch.operators.similarity import (
    find_spanning_edges,
    one_edit_edges,
    find_similar_pairs,
)
from leasewatch.session import configured
from tests.support.brute_force import find_components, is_one_edit_apart, similar_pairs
from tests.support.compare import collect_rows
from tests.support.rows import make_df
from tests.support.sessions import (
    MANY_PARTITIONS_CONF,
    NO_BROADCAST_CONF,
    get_query_plan,
)


def compute_component_members(edges_df):
    labels = collect_rows(connected_components(edges_df))
    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    assert len(labels) == len(dict(labels))
    return {node: members[component] for node, component in labels}


def test_components_of_chain_star_and_random_edges_across_many_partitions(spark):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(2000)]
    star_edges = [
        (5000, node) if node % 2 else (node, 5000) for node in range(3000, 4000)
    ]
    random_edges = [
        (rng.randrange(6000, 7000), rng.randrange(6000, 7000)) for _ in range(450)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges[:50], (-1, -1)]
    with configured(spark, MANY_PARTITIONS_CONF):
        actual = compute_component_members(
            make_df(spark, "src bigint, dst bigint", edges)
        )
    assert actual == find_components({node for edge in edges for node in edge}, edges)


def test_components_of_string_nodes_across_many_arrow_batches(spark):
    edges = [
        ("é" * length, "é" * (length + 1)) for length in range(500) if length != 123
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = compute_component_members(
            make_df(spark, "src string, dst string", edges)
        )
    assert actual == find_components({node for edge in edges for node in edge}, edges)


def test_empty_graph_has_no_components(spark):
    assert compute_component_members(make_df(spark, "src bigint, dst bigint", [])) == {}


def test_shared_key_produces_one_edge_per_additional_member(spark):
    members = [("big", node) for node in range(100)] + [("alone", 100)]
    edges = collect_rows(
        edges_by_shared_key(make_df(spark, "key string, node int", members))
    )
    assert sorted(edges) == [(0, node) for node in range(1, 100)]


def test_one_edit_edges_are_valid_and_match_brute_force_components(spark):
    rng = random.Random(0)
    words = {"".join(rng.choices("abé𠮷 ", k=rng.randint(3, 7))) for _ in range(700)}
    rows = [(node, node % 2, word) for node, word in enumerate(sorted(words))]
    rows += [(1000, 2, "xy"), (1001, 2, "yx"), (1002, 3, "x"), (1003, 3, "y")]
    one_edit_pairs = {
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    }
    words_df = make_df(spark, "node int, side int, word string", rows)
    edges = collect_rows(one_edit_edges(words_df, "word", ["side"]))
    assert {tuple(sorted(edge)) for edge in edges} <= one_edit_pairs
    nodes = [row[0] for row in rows]
    assert find_components(nodes, edges) == find_components(nodes, one_edit_pairs)


@pytest.fixture(scope="module")
def sets():
    """Build clusters of similar sets around twenty shared tokens, like addresses in one town."""
    rng = random.Random(0)
    variants = set()
    for _ in range(150):
        base_tokens = [*range(20), *rng.sample(range(20, 2000), rng.randint(4, 25))]
        for _ in range(4):
            sampled_tokens = rng.sample(
                base_tokens, len(base_tokens) - rng.randint(0, 3)
            )
            variants.add(
                frozenset(
                    sampled_tokens + rng.sample(range(20, 2000), rng.randint(0, 2))
                )
            )
    return dict(enumerate([*variants, frozenset({1})]))


def make_tokens_df(spark, sets):
    rows = [(set_id, sorted(tokens)) for set_id, tokens in sets.items()]
    return make_df(spark, "id bigint, tokens array<int>", rows)


def search(spark, sets, **options):
    pairs = collect_rows(
        find_similar_pairs(make_tokens_df(spark, sets), 0.8, **options)
    )
    assert len(pairs) == len(set(pairs))
    return {(a, b): similarity for a, b, similarity in pairs}


def test_similarity_search_has_no_false_positives_and_high_recall(spark, sets):
    expected = similar_pairs(sets, 0.8)
    actual = search(spark, sets)
    assert 0.8 in actual.values()
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected)


def test_splitting_oversized_buckets_preserves_pairs(spark, sets, monkeypatch):
    unsplit_pairs = search(spark, sets, crowded_above=10**6)
    assert search(spark, sets, crowded_above=2) == unsplit_pairs
    monkeypatch.setattr("leasewatch.operators.similarity._MAX_BROADCAST_BUCKETS", 0)
    with configured(spark, NO_BROADCAST_CONF):
        assert search(spark, sets, crowded_above=2) == unsplit_pairs


@pytest.mark.parametrize("crowded_above", [2, 500])
def test_spanning_edges_yield_same_components_as_all_similar_pairs(
    spark, sets, crowded_above
):
    edges = collect_rows(
        find_spanning_edges(
            make_tokens_df(spark, sets), 0.8, crowded_above=crowded_above
        )
    )
    assert find_components(sets, edges) == find_components(sets, search(spark, sets))


def test_buckets_too_large_to_prefilter_preserve_pairs(spark, sets, monkeypatch):
    prefiltered_pairs = search(spark, sets)
    monkeypatch.setattr("leasewatch.operators.similarity._MAX_SCREENED_MEMBERS", 2)
    monkeypatch.setattr("leasewatch.operators.similarity._RANKED_TOKENS", 25)
    assert search(spark, sets, crowded_above=2) == prefiltered_pairs


def test_splitting_oversized_buckets_does_not_shuffle_exploded_tokens(spark, sets):
    plan = get_query_plan(
        find_similar_pairs(make_tokens_df(spark, sets), 0.8, crowded_above=2)
    )
    assert "explode(tokens" in plan
    assert not re.search(r"Exchange hashpartitioning\(id#\d+L, bucket", plan)
