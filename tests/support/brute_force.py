"""Brute-force reference implementations of the library's scalable algorithms."""

import re
from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np


def find_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            small, large = sorted((components[a], components[b]), key=len)
            large |= small
            components.update(dict.fromkeys(small, large))
    return components


def is_one_edit_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    deletions = (long[:index] + long[index + 1 :] for index in range(len(long)))
    return len(long) - len(short) == 1 and short in deletions


def trigrams(text: str) -> frozenset[str]:
    normalized = re.sub("[^A-Za-z0-9]", "", text).lower()
    return frozenset(
        normalized[start : start + 3] for start in range(len(normalized) - 2)
    )


def similar_pairs(token_sets: dict, threshold: float) -> dict[tuple, float]:
    """Return Jaccard similarities at or above the threshold, keyed by (smaller key, larger key)."""
    keys = sorted(key for key in token_sets if token_sets[key])
    sizes = np.array([len(token_sets[key]) for key in keys])
    inverted_index = defaultdict(lambda: np.zeros(len(keys), np.int16))
    for index, key in enumerate(keys):
        for token in token_sets[key]:
            inverted_index[token][index] = 1
    pairs = {}
    for index, key in enumerate(keys):
        intersection_sizes = sum(inverted_index[token] for token in token_sets[key])
        similarity = intersection_sizes / (sizes + sizes[index] - intersection_sizes)
        for other_index in np.flatnonzero(similarity[:index] >= threshold):
            pairs[keys[other_index], key] = float(similarity[other_index])
    return pairs
