"""Test BagMinHash estimates, and duplicate clusters against an all-pairs comparison."""

from collections import Counter
from hashlib import sha256
from itertools import combinations
from random import Random

import numpy as np
import pytest

from leasewatch.llm import near_duplicates
from leasewatch.llm.arrays import mix_hash, offsets
from leasewatch.llm.bag_minhash import Bags, compute_signatures
from leasewatch.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    plain_words,
    make_text,
    words,
)
from tests.support.brute_force import find_components
from tests.support.compare import assert_same_rows, collect_rows


def weighted_jaccard(a, b):
    intersection = sum(min(a[element], b[element]) for element in a.keys() & b.keys())
    return intersection and intersection / (a.total() + b.total() - intersection)


def signed(bags, signature_size):
    elements = mix_hash(
        np.array([element + 1 for bag in bags for element in bag], np.uint64)
    )
    weights = np.array([weight for bag in bags for weight in bag.values()], np.int64)
    return compute_signatures(
        Bags(elements, weights, offsets(list(map(len, bags)))), signature_size
    )


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ({0: 1}, {0: 2}),
        ({0: 5}, {0: 7}),
        ({0: 1000, 1: 3}, {0: 700, 1: 300}),
        (dict.fromkeys(range(300), 1), dict.fromkeys(range(100, 400), 1)),
        ({0: 3}, {1: 3}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(a, b):
    signature_a, signature_b = signed([a, b], 8192)
    expected = weighted_jaccard(Counter(a), Counter(b))
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.02)


def test_union_signature_is_elementwise_minimum():
    a = Counter({0: 1, 1: 37, 2: 4})
    b = Counter({1: 5, 2: 900, 3: 2})
    signature_a, empty_signature, signature_b = signed([a, {}, b], 64)
    assert (signed([a | b], 64)[0] == np.minimum(signature_a, signature_b)).all()
    assert np.isinf(empty_signature).all()


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = rng.choice(["", "so", make_text(rng.random(), 1)])
    return edited


def test_clusters_match_all_pairs_comparison(spark):
    rng, texts = Random(0), []
    for seed in range(6):
        variants = [words(seed, 120)]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 4), rng)
            )
        texts += map(" ".join, variants)
    texts += [
        f"{make_text('shared', 100)} {make_text(-n, rng.randint(5, 30))}"
        for n in range(1, 40)
    ]
    texts += [f"{make_text('loop', 6)} " * repetitions for repetitions in (10, 11, 30)]
    texts += ["one two", "One, two!", "two one", "!!!"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    def count_shingles(text):
        tokens = plain_words(text)
        return Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        )

    docs = {
        doc_id: (text or "", count_shingles(text))
        for doc_id, text in rows
        if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(docs, 2)
        if docs[a][0] == docs[b][0] or weighted_jaccard(docs[a][1], docs[b][1]) >= 0.8
    ]
    expected = [
        (doc_id, min(component))
        for doc_id, component in find_components(docs, edges).items()
    ]
    assert_same_rows(find_duplicate_clusters(make_documents_df(spark, rows)), expected)


def test_duplicate_id_keeps_row_used_for_comparison(spark):
    rows = [(None, "no id", "en")] * 2
    expected = [(None, "no id", "en")] * 2
    for doc_id in range(12):
        texts = [make_text(doc_id), make_text(f"other {doc_id}")]
        canonical, copied = sorted(
            texts, key=lambda text: sha256(text.encode()).digest()
        )
        rows += [
            (doc_id, copied, "de"),
            (doc_id, canonical, "fr"),
            (doc_id, canonical, "en"),
            (doc_id + 50, copied, "en"),
        ]
        expected += [(doc_id, canonical, "en"), (doc_id + 50, copied, "en")]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "map(1, 2) AS row", "*", "0 AS place", "0 AS `a.b`"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text", "lang"), expected)


def test_large_clusters_and_shared_passage_need_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verified = near_duplicates._verified

    def spy_verified(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", spy_verified)
    monkeypatch.setattr(near_duplicates, "_MAX_BROADCAST_KEYS", 0)
    rng, original = Random(0), words("original", 150)
    texts = [" ".join(apply_random_edits(original, i % 2, rng)) for i in range(2000)]
    texts += [
        f"{make_text('common', 100)} w{i} {make_text(i, 12)}" for i in range(1000)
    ]
    clusters = dict(
        collect_rows(
            find_duplicate_clusters(make_documents_df(spark, list(enumerate(texts))))
        )
    )
    assert clusters == {
        doc_id: 0 if doc_id < 2000 else doc_id for doc_id in range(3000)
    }
    assert sum(pair_counts) < 5 * len(texts)
