"""MinHash signatures of multisets whose match rate estimates the weighted Jaccard index.

Based on Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018). Each element has a
unit-rate Poisson process for every integer weight level 1, 2, 3, ..., and each point is assigned to
a random signature slot. A slot stores the earliest arrival time across the levels covered by the
bag's weights. Two bags match in a slot if and only if the earliest point of their union lies in
their intersection, which makes the estimate unbiased.

To avoid iterating over every level, a range of levels is treated as one process with their combined
rate, and is bisected only while its next point is early enough to affect the signature.
"""

from typing import NamedTuple

import numpy as np

from leasewatch.llm.arrays import combine_hashes, owners, concat_ranges

# Points are sampled in batches of increasing size, up to this limit.
_POINTS_PER_BATCH = 1 << 18


class Bags(NamedTuple):
    """Flattened multisets: distinct ``elements``, their ``weights`` and each bag's offsets."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return one row of ``num_slots`` minimum arrival times per bag, infinite for an empty bag.

    Points are sampled up to a time horizon by which every slot is very likely filled. The horizon
    is extended for the few bags with empty slots, so the result matches unbounded sampling.
    """
    bag_idx = owners(np.diff(bags.bounds))
    total_weights = np.bincount(bag_idx, bags.weights, len(bags.bounds) - 1)
    min_times = np.full((len(total_weights), num_slots), np.inf)
    horizon = num_slots * (np.log(num_slots) + 2) / np.maximum(total_weights, 1)
    pending = np.arange(len(bag_idx))
    while len(pending):
        element_idx, seed, time = _first_points(
            bags.elements[pending], bags.weights[pending], horizon[bag_idx[pending]]
        )
        _update_min_times(min_times, horizon, bag_idx[pending[element_idx]], seed, time)
        pending = np.flatnonzero(np.isinf(min_times).any(axis=1)[bag_idx])
        horizon *= 1.5
    return min_times


def _first_points(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, seed and time of each level's first point, if within the horizon.

    Bisection starts from the ranges (0, 1], (1, 2], (2, 4], ... that a weight overlaps. On each
    split, a random half inherits the point and the other samples a new waiting time from there.
    """
    num_ranges = 1 + np.frexp(weights - 1)[1]
    element_idx = owners(num_ranges)
    high = 1 << concat_ranges(0, num_ranges)
    low = high >> 1
    width = high - low
    seed = combine_hashes(elements[element_idx], high)
    time = _exponential_variates(seed) / width
    levels = []
    while len(element_idx):
        is_active = (time < horizons[element_idx]) & (low < weights[element_idx])
        leaves = np.flatnonzero(is_active & (width == 1))
        parents = np.flatnonzero(is_active & (width > 1))
        levels.append((element_idx[leaves], seed[leaves], time[leaves]))
        low = low[parents]
        half = width[parents] >> 1
        seed = seed[parents]
        time = time[parents]
        heir_seed = combine_hashes(~seed, 1)
        sibling_seed = combine_hashes(~seed, 2)
        in_upper = combine_hashes(~seed, 3) % 2 == 1
        element_idx = np.tile(element_idx[parents], 2)
        width = np.tile(half, 2)
        low = np.concatenate([low + half * in_upper, low + half * ~in_upper])
        seed = np.concatenate([heir_seed, sibling_seed])
        time = np.concatenate([time, time + _exponential_variates(sibling_seed) / half])
    return tuple(map(np.concatenate, zip(*levels)))


def _update_min_times(
    min_times: np.ndarray,
    horizon: np.ndarray,
    bag_idx: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
) -> None:
    """Sample each level from its first point to the horizon, updating ``min_times`` in place."""
    num_slots, num_drawn = min_times.shape[1], 0
    while len(bag_idx):
        batch_size = max(1, min(num_drawn // 2, _POINTS_PER_BATCH // len(bag_idx)))
        draws = combine_hashes(
            seed, np.arange(num_drawn, num_drawn + batch_size)[:, None]
        )
        times = _cumulative_sums(np.vstack([time, _exponential_variates(draws)]))
        within_horizon = times < horizon[bag_idx]
        slots = bag_idx * num_slots + ((draws & 0xFFFF) * num_slots >> 16).view(
            np.int64
        )
        points = np.where(within_horizon[:-1], times[:-1], np.inf)
        np.minimum.at(min_times.ravel(), slots.ravel(), points.ravel())
        active = np.flatnonzero(within_horizon[-1])
        bag_idx = bag_idx[active]
        seed = seed[active]
        time = times[-1, active]
        num_drawn = num_drawn + batch_size


def _cumulative_sums(rows: np.ndarray) -> np.ndarray:
    """Return column-wise cumulative sums. NumPy's ``cumsum`` is slow on short, wide arrays."""
    if len(rows) > 16:
        return rows.cumsum(axis=0)
    for prev_row, row in zip(rows, rows[1:]):
        row += prev_row
    return rows


def _exponential_variates(draws: np.ndarray) -> np.ndarray:
    """Generate unit-rate exponential variates from the bits not used for slot selection."""
    return -np.log(((draws >> 16).view(np.int64) + 0.5) * 2.0**-48)
