"""Shifted Hilbert curves over random projections, giving several locality-preserving orderings of vectors."""

from dataclasses import dataclass

import numpy as np

from quotekeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

_AXES, _BITS = 12, 16
# Each curve's grid is shifted by up to this fraction of its width, so that cell boundaries differ between curves.
_SHIFT = 0.25


@dataclass(frozen=True)
class Curves:
    """Parameters per curve and axis: projection direction, mean and standard deviation along it, and grid shift."""

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> "Curves":
        """Generate ``n_curves`` random curves and scale their grids to a sample of unit vectors."""
        rng = np.random.default_rng(seed)
        n_axes = min(_AXES, sample.shape[1])
        directions = np.linalg.qr(
            rng.normal(size=(n_curves, sample.shape[1], n_axes))
        ).Q
        projected = sample @ directions
        stddevs = np.maximum(projected.std(axis=1, keepdims=True), 1e-6)
        shifts = rng.uniform(0, _SHIFT, stddevs.shape)
        return cls(directions, projected.mean(axis=1, keepdims=True), stddevs, shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys of unit vectors as rows of bytes, ordered by curve and then by vector."""
        z_scores = (vectors @ self.directions - self.centres) / self.spreads
        # Approximate the normal CDF so that vectors are distributed roughly evenly across cells.
        quantiles = 0.5 + 0.5 * np.tanh(0.85 * z_scores)
        cells = ((quantiles + self.shifts) / (1 + _SHIFT) * 2**_BITS).astype(np.uint32)
        return compute_hilbert_keys(cells.reshape(-1, cells.shape[2]), _BITS)


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, as big-endian bytes.

    Uses the transform from Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip_mask = np.zeros_like(axes[-1])
    for level in range(1, bits):
        flip_mask ^= axes[-1] >> level
    axes ^= flip_mask
    interleaved_bits = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.ascontiguousarray(np.packbits(interleaved_bits.T, axis=1))
