"""Batched Smith-Waterman local alignment of word sequence pairs."""

from collections.abc import Sequence

import numpy as np

from leasewatch.llm.arrays import offsets, owners

MATCH, MISMATCH, GAP = 2, -1, -1


def local_alignments(
    items: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each pair's best alignment score and its start and end positions in the passage.

    Passages are concatenated along the columns of one scoring matrix, which is filled row by row.
    Each cell stores its score in the high bits and its alignment's start column in the low bits, so
    no traceback is needed. Ties are broken by latest start, then by earliest end.
    """
    order = np.argsort([-len(item) for item in items], kind="stable")
    item_lengths = np.array([len(items[pair]) for pair in order])
    item_words = np.concatenate([items[pair] for pair in order])
    item_starts = offsets(item_lengths)
    widths = np.array([len(passages[pair]) + 1 for pair in order])
    col_offsets = offsets(widths)
    pair_idx = owners(widths)
    words = np.insert(
        np.concatenate([passages[p] for p in order]), offsets(widths - 1)[:-1], 0
    )

    zero_cells = np.arange(len(words))
    scale = 1 << len(words).bit_length()
    # Adding this bias to a row turns gap extension into a running maximum that resets at each pair.
    bias = (pair_idx * (MATCH * item_lengths[0] + 1) - zero_cells * GAP) * scale
    cells, col_max = zero_cells, zero_cells.copy()
    for row in range(item_lengths[0]):
        num_active = np.count_nonzero(item_lengths > row)
        width = col_offsets[num_active]
        row_words = np.repeat(
            item_words[item_starts[:num_active] + row], widths[:num_active]
        )
        match_scores = np.where(
            words[1:width] == row_words[1:], MATCH * scale, MISMATCH * scale
        )
        diagonal = cells[: width - 1] + match_scores
        cells = np.maximum(cells[:width] + GAP * scale, zero_cells[:width])
        np.maximum(cells[1:], diagonal, out=cells[1:])
        cells[col_offsets[:num_active]] = col_offsets[:num_active]
        cells = np.maximum.accumulate(cells + bias[:width]) - bias[:width]
        np.maximum(col_max[:width], cells, out=col_max[:width])

    best = np.maximum.reduceat(col_max, col_offsets[:-1])
    best_cols = np.flatnonzero(col_max == best[pair_idx])
    ends = best_cols[np.searchsorted(best_cols, col_offsets[:-1])]
    alignments = np.column_stack(
        [best // scale, best % scale - col_offsets[:-1], ends - col_offsets[:-1]]
    )
    return alignments[np.argsort(order)]
