"""Convert between Arrow list columns and NumPy matrices in tasks that vectorize over many series."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from quotekeep.session import register_pickle_by_value

register_pickle_by_value(__name__)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``max_rows`` rows to limit the size of the matrices built from them."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def padded(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one row per list, and a mask of the non-padding entries."""
    lengths = lists.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = lists.flatten().to_numpy()
    return matrix, mask


def unpad_matrix(matrix: np.ndarray, mask: np.ndarray) -> pa.Array:
    """Convert a padded matrix back to an Arrow list array. Inverse of ``padded``."""
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix[mask])


def scattered(
    positions: pa.Array, values: pa.Array, width: int, fill_value: float = 0.0
) -> np.ndarray:
    """Scatter ``values`` to their ``positions`` in a dense matrix with ``width`` columns and one row per list."""
    matrix = np.full((len(values), width), fill_value)
    row_indices = np.repeat(np.arange(len(values)), values.value_lengths().to_numpy())
    matrix[row_indices, positions.flatten().to_numpy()] = values.flatten().to_numpy()
    return matrix
