"""Shifted Hilbert curves over random projections of vectors."""

from typing import NamedTuple

import numpy as np

_AXES, _BITS = 12, 5

# Each grid is shifted by up to this fraction of its side, so cell boundaries differ between curves.
_MAX_GRID_SHIFT = 0.25


class HilbertCurves(NamedTuple):
    """Per-curve projection ``directions``, scaled to give the data unit variance, and grid ``shifts``."""

    centre: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's Hilbert index on each curve."""
        centred, keys = points - self.centre, []
        for directions, shift in zip(self.directions, self.shifts):
            # Approximate the normal CDF to distribute points evenly across cells.
            uniform = 0.5 + 0.5 * np.tanh(0.85 * (centred @ directions))
            cells = (uniform + shift) / (1 + _MAX_GRID_SHIFT) * (1 << _BITS)
            keys.append(hilbert_index(cells.astype(np.uint8), _BITS))
        return np.column_stack(keys)


def fit_curves(sample: np.ndarray, num_curves: int, seed: int) -> HilbertCurves:
    """Generate ``num_curves`` curves, each with its own random projection, scaled to the sample."""
    rng = np.random.default_rng(seed)
    u, _, vh = np.linalg.svd(
        rng.normal(size=(num_curves, sample.shape[1], _AXES)), False
    )
    directions, centre = u @ vh, sample.mean(axis=0)
    std = ((sample - centre) @ directions).std(axis=1, keepdims=True)
    shifts = rng.uniform(0, _MAX_GRID_SHIFT, (num_curves, _AXES))
    return HilbertCurves(centre, directions / np.maximum(std, 1e-12), shifts)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index for each row of coordinates, which must be below ``2 ** bits``.

    Uses the reflections and exchanges of Skilling, "Programming the Hilbert curve" (2004). The
    index must fit into 63 bits.
    """
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            reflect_mask = (axis >> level & 1) * lower_bits
            exchange_mask = (axes[0] ^ axis) & (lower_bits ^ reflect_mask)
            axes[0] ^= reflect_mask | exchange_mask
            axis ^= exchange_mask
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form the index's Gray code, which is decoded incrementally.
            index = index << 1 | (index ^ axis >> level) & 1
    return index
