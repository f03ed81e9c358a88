"""Order vectors along shifted Hilbert curves, so that vectors with large inner products tend to sort close together."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Number of projection axes. Each is quantized to one byte, so this is also the key length in bytes.
AXES = 16

# Grid width in standard deviations. The grid is randomly shifted by up to half a standard deviation.
_GRID_STDDEVS = 8


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Return the Hilbert index of each row of byte coordinates, as big-endian bytes (Skilling, 2004)."""
    axes = cells.T.copy()
    for bit in (128, 64, 32, 16, 8, 4, 2):
        low_mask = np.uint8(bit - 1)
        for axis in axes:
            is_bit_set = axis & bit != 0
            swap_mask = (axes[0] ^ axis) & low_mask * ~is_bit_set
            axes[0] ^= swap_mask | low_mask * is_bit_set
            axis ^= swap_mask
    gray_code = np.unpackbits(axes[None], axis=0).reshape(8 * len(axes), -1)
    return np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each with its own random projection and grid shift.

    Maximum inner product search is first reduced to nearest-neighbor search. Each data vector is divided by the
    maximum norm (`longest`) and augmented with one component that gives it unit norm. Queries are normalized and
    augmented with 0. A smaller distance to a query then corresponds to a larger original inner product.
    """

    longest: float
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, num_curves: int, seed: int
    ) -> "Curves":
        """Generate `num_curves` random curves, with grids centered on the sample and scaled to its spread."""
        rng = np.random.default_rng(seed)
        points = _project_to_sphere(sample, max_norm)
        random_matrices = rng.standard_normal(
            (num_curves, max(points.shape[1], AXES), AXES)
        )
        projections = np.linalg.qr(random_matrices).Q[:, : points.shape[1]]
        stddev = np.sqrt((points @ projections).var(axis=1).mean())
        projections = projections / (_GRID_STDDEVS * max(stddev, 1e-9))
        shifts = (
            0.5
            + rng.uniform(-0.5, 0.5, (num_curves, AXES)) / _GRID_STDDEVS
            - points.mean(axis=0) @ projections
        )
        return cls(max_norm, projections, shifts)

    def keys(
        self, vectors: np.ndarray, as_queries: bool, curve_indices: Sequence[int]
    ) -> list[np.ndarray]:
        """Return the Hilbert keys of `vectors` for each curve in `curve_indices`."""
        points = _project_to_sphere(
            vectors,
            (
                np.hypot.reduce(vectors, axis=1, keepdims=True)
                if as_queries
                else self.longest
            ),
        )
        cells = (
            np.clip(
                256 * (points @ self.projections[curve] + self.shifts[curve]), 0, 255
            )
            for curve in curve_indices
        )
        return [hilbert_keys(cell.astype(np.uint8)) for cell in cells]


def _project_to_sphere(vectors: np.ndarray, norm: float | np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(norm)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
