"""An IVF-style cell index over return vectors, used to generate candidates for the peer search.

Items are clustered with spherical k-means, and each cluster is split into layers by cosine similarity to
its centroid. Most of a stock's movement is idiosyncratic, so the few low-noise items in the innermost
layers tend to be the nearest neighbours of all the others. A cell is one layer of one cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotekeep.analytics.comovement import to_dense_returns
from quotekeep.functions.matrices import slice_batches
from quotekeep.operators.reductions import sum_over_partitions
from quotekeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CLUSTERING_PASSES = 2
# Layer boundaries, as quantiles of the items' cosine similarity to their nearest centroid.
_LAYER_EDGES = (0.5, 0.75, 0.9)


@dataclass(frozen=True)
class Items:
    """L2-normalized return vectors, each with a unique id (``numbers``) and a salt for shard assignment."""

    units: np.ndarray
    numbers: np.ndarray
    salts: np.ndarray | None = None

    @classmethod
    def of(cls, batch: pa.RecordBatch, num_dates: int) -> "Items":
        """Build items from a batch of sparse vectors over ``num_dates`` dates."""
        returns = to_dense_returns(batch, num_dates)
        unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
        return cls(unit_vectors, batch["number"].to_numpy(), batch["salt"].to_numpy())

    @classmethod
    def of_codes(cls, batch: pa.RecordBatch, num_dates: int) -> "Items":
        """Decode items from a batch of quantized ``codes``. Cosine similarities have an error of about 0.001."""
        decoded = (
            np.frombuffer(b"".join(batch["code"].to_pylist()), np.int8)
            .reshape(-1, num_dates)
            .astype(np.float32)
        )
        return cls(
            decoded / np.linalg.norm(decoded, axis=1, keepdims=True),
            batch["number"].to_numpy(),
        )

    def codes(self) -> pa.Array:
        """Quantize each vector to int8, using one byte per date."""
        scaled = self.units * (127 / np.abs(self.units).max(axis=1, keepdims=True))
        return pa.array(map(bytes, scaled.round().astype(np.int8)), pa.binary())

    def similarities(self, others: "Items") -> np.ndarray:
        """Return pairwise cosine similarities with ``others``, with self-matches set to ``-inf``."""
        cosines = self.units @ others.units.T
        cosines[self.numbers[:, None] == others.numbers] = -np.inf
        return cosines


@dataclass(frozen=True)
class ClusterGrid:
    """Cluster centroids and the cosine similarity thresholds that split each cluster into layers."""

    centres: np.ndarray
    edges: tuple[float, ...] = ()

    @property
    def width(self) -> int:
        """The number of dates."""
        return self.centres.shape[1]

    @property
    def cell_count(self) -> int:
        return len(self.centres) * (len(self.edges) + 1)

    def home(self, items: Items) -> np.ndarray:
        """Return the id of the cell that each item is assigned to."""
        cosines = items.units @ self.centres.T
        return cosines.argmax(axis=1) * (len(self.edges) + 1) + np.searchsorted(
            self.edges, cosines.max(axis=1)
        )


@dataclass(frozen=True)
class CellIndex:
    """A cluster grid with the mean vector, item count and shard count of each cell."""

    grid: ClusterGrid
    means: np.ndarray
    sizes: np.ndarray
    shards: np.ndarray

    def seen_before(self, items: Items) -> np.ndarray:
        """Return, per item and cell, the number of candidates in the cells earlier in the item's probe order."""
        probe_order = np.argsort(-(items.units @ self.means.T), axis=1, kind="stable")
        offsets = np.empty(probe_order.shape)
        np.put_along_axis(
            offsets,
            probe_order,
            self.sizes[probe_order].cumsum(axis=1) - self.sizes[probe_order],
            axis=1,
        )
        return offsets

    def shards_visited(self, items: Items, probe_size: int) -> np.ndarray:
        """Return, per item and cell, the number of shards to probe to scan ``probe_size`` candidates in total."""
        candidate_counts = np.clip(probe_size - self.seen_before(items), 0, self.sizes)
        return np.ceil(
            candidate_counts / np.maximum(self.sizes, 1) * self.shards
        ).astype(np.int64)


def build_cells(
    vectors: DataFrame, seeds: Items, sample: Items, shard_rows: int
) -> CellIndex:
    """Cluster ``vectors`` with ``seeds`` as initial centroids, estimating layer boundaries from ``sample``."""
    centroids = seeds.units
    for _ in range(_CLUSTERING_PASSES):
        sums, sizes = _compute_cell_totals(vectors, ClusterGrid(centroids))
        centroids = (
            sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        )[sizes > 0]

    # Offset the boundaries slightly so that rounding error cannot split duplicate vectors across layers.
    edges = np.quantile((sample.units @ centroids.T).max(axis=1), _LAYER_EDGES) - 1e-9
    grid = ClusterGrid(centroids, tuple(edges))
    sums, sizes = _compute_cell_totals(vectors, grid)
    divisors = np.maximum(sizes, 1)
    return CellIndex(
        grid,
        sums / divisors[:, None],
        sizes,
        np.ceil(divisors / shard_rows).astype(np.int64),
    )


def _compute_cell_totals(
    vectors: DataFrame, grid: ClusterGrid
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the vectors in each cell."""
    totals = sum_over_partitions(
        vectors,
        partial(_compute_partial_totals, grid=grid),
        (grid.cell_count, grid.width + 1),
    )
    return totals[:, :-1], totals[:, -1]


def _compute_partial_totals(
    batches: Iterator[pa.RecordBatch], grid: ClusterGrid
) -> np.ndarray:
    totals = np.zeros((grid.cell_count, grid.width + 1))
    for batch in slice_batches(batches):
        items = Items.of(batch, grid.width)
        np.add.at(totals, grid.home(items), np.c_[items.units, np.ones(batch.num_rows)])
    return totals
