"""Test Hilbert curve indexing, and nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest

from leasewatch.llm.hilbert import hilbert_index
from leasewatch.llm.neighbours import CurveSearchConfig, nearest_neighbours
from leasewatch.llm.tables import SCHEMAS
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_df


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint8)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(index)].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


def search(spark, rows, k, every=20, **settings):
    embeddings_df = with_clashing_columns(make_df(spark, SCHEMAS["embeddings"], rows))
    queries_df = embeddings_df.filter(f"vec_id % {every} = 0")
    return nearest_neighbours(
        queries_df, embeddings_df, k, CurveSearchConfig(**settings)
    )


def recall(spark, vectors, **settings):
    vectors = vectors.astype(np.float32).astype(float)
    neighbours = sorted(
        collect_rows(search(spark, list(enumerate(vectors.tolist())), 10, **settings))
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert [row[:2] for row in neighbours] == list(
        product(range(0, len(vectors), 20), range(1, 11))
    )
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        row[3] == pytest.approx(scores[row[0], row[2]], rel=1e-12) for row in neighbours
    )
    top10_cutoffs = np.sort(scores, axis=1)[:, -10]
    return np.mean(
        [
            scores[query_id, vec_id] >= top10_cutoffs[query_id]
            for query_id, _, vec_id, _ in neighbours
        ]
    )


def test_calibrated_window_meets_recall_target_on_unnormalized_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))
    assert recall(spark, vectors, probes=40, segment_rows=500) >= 0.9


def test_narrow_window_gives_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = np.tile(rng.normal(size=(101, 24)), (25, 1)) + rng.normal(
        0, 0.1, (2525, 24)
    )
    assert (
        recall(spark, vectors / np.linalg.norm(vectors, axis=1)[:, None], window=15)
        >= 0.95
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, float("nan")],
        [float("inf"), 9.0],
    ]
    rows = [
        *((vec_id, [1.0, 1.0]) for vec_id in range(8)),
        (8, [-2.0]),
        (8, [-2.0]),
        (None, [9.0, 9.0]),
    ]
    rows += list(enumerate(invalid_vectors, start=20))
    expected = [(8, 1, 0, -2.0), (8, 2, 1, -2.0)]
    for query_id in range(8):
        first, second, *_ = (vec_id for vec_id in range(8) if vec_id != query_id)
        expected += [(query_id, 1, first, 2.0), (query_id, 2, second, 2.0)]
    assert_same_rows(search(spark, rows, 2, every=1), expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [1.0])], []), ([(0, [1.0]), (1, [3.0])], [(0, 1, 1, 3.0)])],
)
def test_handles_empty_input_no_queries_and_fewer_than_k_candidates(
    spark, rows, expected
):
    assert_same_rows(search(spark, rows, 20), expected)
