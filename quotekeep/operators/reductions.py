"""Distributed element-wise sums of fixed-size arrays computed per partition."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from quotekeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CHUNK_SIZE = 4096


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition of ``df`` and sum the resulting arrays.

    The arrays are split into chunks that are summed in parallel, so only the total is collected to the driver.
    """

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).ravel()
        offsets = range(0, len(values), _CHUNK_SIZE)
        yield pa.record_batch(
            {
                "start": offsets,
                "piece": [values[offset : offset + _CHUNK_SIZE] for offset in offsets],
            }
        )

    chunk_sums = (
        df.mapInArrow(compute_chunks, "start bigint, piece array<double>")
        .groupBy("start")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("piece"))))
        .collect()
    )
    total = np.zeros(shape)
    for offset, chunk in chunk_sums:
        total.flat[offset : offset + len(chunk)] = chunk
    return total
