"""Suffix array construction by grouping, and equivalence classes of identical substrings.

Implements the algorithm from Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array
Construction" (2016), which needs neither recursion nor renaming.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from leasewatch.llm.arrays import find_runs

# Number of bytes treated as one symbol. Only suffixes that start on a symbol boundary are sorted.
SYMBOL_BYTES = 32


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, where a proper prefix sorts first."""
    group, prev_smaller = lyndon_groups(symbols)
    size = len(group)
    # A suffix's rank within its group is determined by the suffix following its Lyndon prefix.
    # Scan in sorted order from the empty suffix, inducing those whose prefix ends just before each.
    sorted_suffixes = [0] * size
    next_free = list(range(size))
    for rank in range(-1, size - 1):
        suffix = (sorted_suffixes[rank] if rank >= 0 else size) - 1
        while suffix >= 0 and (group_id := group[suffix]) >= 0:
            sorted_suffixes[next_free[group_id]] = suffix
            next_free[group_id] += 1
            group[suffix] = -1
            suffix = prev_smaller[suffix]
    return np.array(sorted_suffixes, np.int64)


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Group the suffixes by their longest Lyndon prefix.

    Returns each suffix's group ID (the group's first rank) and its previous-smaller suffix (the
    nearest one to its left in a smaller group, or -1). Groups are initialised by first symbol and
    processed in descending order. The current group's prefix extends that of each member's
    previous-smaller suffix, which therefore moves to a new group just above its old one.
    """
    by_symbol = np.argsort(symbols, kind="stable")
    starts, ends = find_runs(symbols[by_symbol])
    initial_slots = np.argsort(by_symbol)
    initial_sizes = np.zeros(len(symbols), np.int64)
    initial_sizes[starts] = ends - starts
    order = by_symbol.tolist()
    slot = initial_slots.tolist()
    group_size = initial_sizes.tolist()
    group = np.repeat(starts, ends - starts)[initial_slots].tolist()
    prev_smaller = [-1] * len(order)

    def split_groups(suffixes: dict[int, int]) -> None:
        for suffix in suffixes:
            group_id = group[suffix]
            group_size[group_id] -= 1
            last_slot = group_id + group_size[group_id]
            current_slot = slot[suffix]
            displaced = order[last_slot]
            order[current_slot], slot[displaced] = displaced, current_slot
            order[last_slot], slot[suffix] = suffix, last_slot
        for suffix in suffixes:
            group[suffix] += group_size[group[suffix]]
        for suffix in suffixes:
            group_size[group[suffix]] += 1

    end = len(order)
    while end:
        start = group[order[end - 1]]
        extensions: dict[int, int] = {}
        for suffix in sorted(order[start:end]):
            smaller = suffix - 1
            while smaller >= 0 and group[smaller] >= start:
                smaller = prev_smaller[smaller]
            prev_smaller[suffix] = smaller
            if smaller >= 0 and group_size[group[smaller]] > 1:
                extensions[smaller] = extensions.get(smaller, 0) + 1
        # A suffix moves to a higher group once for each extension of its prefix.
        while extensions:
            split_groups(extensions)
            extensions = {
                suffix: count - 1 for suffix, count in extensions.items() if count > 1
            }
        end = start
    return group, prev_smaller


def substring_classes(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Assign an equivalence class ID to each substring of ``length`` bytes at ``starts``.

    Identical substrings share an ID if and only if their starts are equal modulo ``SYMBOL_BYTES``.
    Each substring is split into a head shorter than one symbol and a prefix of a sorted suffix.
    Equal prefixes are adjacent in the suffix array, as are equal heads when sorted by their
    reversed bytes.
    """
    padding = length + -(len(data) + length) % SYMBOL_BYTES
    text = np.frombuffer(bytes(SYMBOL_BYTES) + data + bytes(padding), np.uint8)
    symbols = text.reshape(-1, SYMBOL_BYTES)
    head_lengths = -starts % SYMBOL_BYTES
    suffixes = (starts + head_lengths) // SYMBOL_BYTES + 1
    is_used = np.zeros(len(symbols), bool)
    is_used[suffixes] = True

    suffix_order = suffix_array(_as_byte_strings(symbols))
    suffix_order = suffix_order[is_used[suffix_order]]
    head_order = suffix_order[
        np.argsort(_as_byte_strings(symbols[suffix_order - 1, ::-1]))
    ]
    shifts = np.arange(SYMBOL_BYTES)
    class_ids = head_lengths
    for order, strings, depths in (
        (
            suffix_order,
            sliding_window_view(text, length)[suffix_order * SYMBOL_BYTES],
            length - shifts,
        ),
        (head_order, symbols[head_order - 1, ::-1], shifts),
    ):
        intervals = np.cumsum(
            _common_prefix_lengths(strings) < depths[:, None], axis=1, dtype=np.int32
        )
        rank = np.empty(len(symbols), np.int64)
        rank[order] = np.arange(len(order))
        class_ids = (
            class_ids * (len(order) + 1) + intervals[head_lengths, rank[suffixes]]
        )
    return class_ids


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row; 0 for the first."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)
