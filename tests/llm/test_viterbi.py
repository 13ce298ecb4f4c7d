"""Test batched Viterbi decoding and forward-backward against reference implementations."""

from itertools import product

import numpy as np
import pytest

from leasewatch.llm.arrays import offsets
from leasewatch.llm.crf import ChainModel
from leasewatch.llm.viterbi import viterbi_decode, viterbi_decode_sparse


def sequential_viterbi(scores, transitions):
    trellis = list(scores[:1])
    for emissions in scores[1:]:
        trellis.append((trellis[-1][:, None] + transitions).max(axis=0) + emissions)
    path = []
    for path_scores in reversed(trellis):
        path.append((path_scores + (transitions[:, path[-1]] if path else 0)).argmax())
    return path[::-1]


@pytest.mark.parametrize("seed", range(40))
def test_batched_decoding_matches_sequential_viterbi(seed):
    rng = np.random.default_rng(seed)
    num_states = 1 + seed % 5
    bounds = offsets([0, 1, 2, 0, 17, 300, 33, 0])
    transitions = rng.integers(-6, 3, (num_states, num_states), dtype=np.int32)
    emissions = rng.integers(-seed, seed + 1, (40, num_states), dtype=np.int32)
    emissions[2:, 0] += 3 * seed
    symbols = rng.integers(len(emissions), size=bounds[-1])
    sequences = np.split(emissions[symbols], bounds[1:-1])
    expected = [
        state
        for scores in sequences
        for state in sequential_viterbi(scores, transitions)
    ]
    assert viterbi_decode(emissions[symbols], transitions, bounds).tolist() == expected
    for default_state in (0, rng.integers(num_states, size=len(sequences))):
        assert (
            viterbi_decode_sparse(
                default_state, symbols, emissions, transitions, bounds
            ).tolist()
            == expected
        )


def test_single_emission_breaks_ties_across_long_sequence():
    scores = np.zeros((500, 2), np.int32)
    scores[3, 1] = 1
    assert viterbi_decode(
        scores, np.array([[0, -9], [-9, 0]], np.int32), np.array([0, 500])
    ).all()


def test_marginals_are_sums_over_all_paths():
    rng = np.random.default_rng(0)
    model = ChainModel(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(6, size=(2, 4))
    scores = model.scores(features)
    state_weights = np.zeros((4, 3))
    transition_weights = np.zeros((3, 3))
    for path in product(range(3), repeat=4):
        weight = np.exp(
            scores[range(4), path].sum() + model.transitions[path[:-1], path[1:]].sum()
        )
        state_weights[range(4), path] += weight
        np.add.at(transition_weights, (path[:-1], path[1:]), weight)
    state_marginals, transition_marginals = model.marginals(features, np.array([0, 4]))
    assert np.allclose(state_marginals, state_weights / state_weights[0].sum())
    assert np.allclose(
        transition_marginals, transition_weights / state_weights[0].sum()
    )
