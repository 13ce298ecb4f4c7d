"""Test cross-entropy difference against dictionary-based reference n-gram models."""

import math
import re
from collections import Counter
from random import Random

import pytest

from leasewatch.llm.cross_entropy import (
    NgramModel,
    _assign_shards,
    cross_entropy_difference,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, words
from tests.support.compare import collect_rows


def extract_ngrams(text, order):
    """Return the n-grams of ``text``, padded with start and end markers."""
    tokens = re.findall(r"[\w\u0300-\u036f]+|[^\w\s]+", (text or "").lower())
    padded = ["<s>"] * (order - 1) + tokens + ["</s>"]
    return [tuple(padded[start : start + order]) for start in range(len(tokens) + 1)]


def count_ngrams(texts, order):
    ngrams = [
        ngram[i:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for i in range(order)
    ]
    return Counter(ngrams + [(*ngram[:-1], None) for ngram in ngrams])


def brute_force_scores(rows, target_ids, model):
    background_counts = count_ngrams([text for _, text in rows], model.order)
    target_counts = count_ngrams(
        [text for doc_id, text in rows if doc_id in target_ids], model.order
    )

    def compute_loss(text, counts, excluded_counts):
        bits = []
        for ngram in extract_ngrams(text, model.order):
            probability = background_counts[ngram[-1:]] / background_counts[None,]
            for suffix in (ngram[i:] for i in reversed(range(model.order))):
                if (
                    context_count := counts[(*suffix[:-1], None)]
                    - excluded_counts[(*suffix[:-1], None)]
                ):
                    relative_freq = (
                        counts[suffix] - excluded_counts[suffix]
                    ) / context_count
                    probability = (
                        model.weight * relative_freq + (1 - model.weight) * probability
                    )
            bits.append(-math.log2(probability))
        return sum(bits) / len(bits)

    for doc_id, text in rows:
        doc_counts = count_ngrams([text], model.order)
        doc_target_counts = doc_counts if doc_id in target_ids else Counter()
        losses = compute_loss(text, target_counts, doc_target_counts), compute_loss(
            text, background_counts, doc_counts
        )
        yield doc_id, (len(extract_ngrams(text, 1)), *losses, losses[0] - losses[1])


@pytest.fixture(scope="module")
def rows():
    """Return documents with one vocabulary for even IDs and another for odd, plus edge cases."""
    rng = Random(0)
    topics = [words("even", 15) + ["the", "."], words("odd", 15) + ["The", "."]]
    return [
        (doc_id, " ".join(rng.choices(topics[doc_id % 2], k=60)))
        for doc_id in range(40)
    ] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("order", "sizes"), [(2, {}), (3, {"lot_bytes": 9000, "max_packets": 4})]
)
def test_losses_match_brute_force_and_separate_target_topic(spark, rows, order, sizes):
    target_ids = [*range(0, 20, 2), 905]
    model = NgramModel(order)
    targets_df = make_documents_df(
        spark, [(doc_id,) for doc_id in [*target_ids, 0, None, 12345]]
    )
    actual = collect_rows(
        cross_entropy_difference(
            make_documents_df(spark, rows), targets_df, model, **sizes
        )
    )
    expected = dict(brute_force_scores(rows, target_ids, model))
    assert Counter(row[0] for row in actual) == Counter(doc_id for doc_id, _ in rows)
    assert all(row[1:] == pytest.approx(expected[row[0]], abs=1e-9) for row in actual)

    scores = {row[0]: row[-1] for row in actual}
    assert max(map(scores.get, range(20, 40, 2))) < min(
        map(scores.get, range(1, 40, 2))
    )


def test_skewed_ids_and_texts_are_distributed_across_shards(spark, rows):
    rows = rows[:40] + [rows[0], rows[1], (None, rows[2][1])] * 100
    docs_df = make_documents_df(spark, rows)
    targets_df = make_documents_df(spark, [(0,), (4,)])
    sharded_df, num_shards = _assign_shards(docs_df, targets_df, lot_bytes=30_000)
    row_counts = Counter(
        collect_rows(sharded_df.dropna(subset="text").select("doc_id", "lot"))
    )
    assert num_shards >= 4 and max(row_counts.values()) < 50

    actual = collect_rows(
        cross_entropy_difference(docs_df, targets_df, lot_bytes=30_000)
    )
    expected = dict(brute_force_scores(rows, [0, 4], NgramModel()))
    assert Counter(row[0] for row in actual) == Counter(doc_id for doc_id, _ in rows)
    assert all(row[1:] == pytest.approx(expected[row[0]], abs=1e-9) for row in actual)


def test_handles_empty_documents_or_targets(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        cross_entropy_difference(empty_df, make_documents_df(spark, [(1,)])).collect()
        == []
    )
    (row,) = cross_entropy_difference(
        make_documents_df(spark, [(1, "a")]), empty_df
    ).collect()
    assert row == (1, 2, 1.0, 1.0, 0.0)
